"""Account-level reports: trial balances, account ledgers, customers and suppliers.

Running balances are summed by ranges of postings, so that no task ever holds all
postings of one account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.functions.accounts import account_parent
from ksiega.operators.joins import broadcast_if_small
from ksiega.operators.ranking import top_k_per_group
from ksiega.operators.running import running_sums
from ksiega.plans.loading import raw_from_tables
from ksiega.plans.staging import staged_from_tables
from ksiega.sources.tables import read_account_chart

CUSTOMER_PREFIX = "200-KLIENT-"
SUPPLIER_ACCOUNT_PREFIX = "210-DOSTAWCA-"
REVENUE_ACCOUNT = "700"
TOP_N = 10


def _postings(df: DataFrame, amount: str, extra: list[str]) -> DataFrame:
    """One row per side of each line with a non-blank account: (side, account, debit, credit)."""
    amt = F.col(amount)
    sides = F.array(
        F.struct(F.lit("debit").alias("side"), F.col("debit_account").alias("account"),
                 amt.alias("debit_amt"), F.lit(None).cast("decimal(20,4)").alias("credit_amt"),
                 *[F.col(c) for c in extra]),
        F.struct(F.lit("credit").alias("side"), F.col("credit_account").alias("account"),
                 F.lit(None).cast("decimal(20,4)").alias("debit_amt"), amt.alias("credit_amt"),
                 *[F.col(c) for c in extra]),
    )
    return df.select(F.explode(sides).alias("p")).select("p.*").where(F.col("account") != "")


def _turnover(debit: str = "debit_amt", credit: str = "credit_amt") -> list[Column]:
    return [F.coalesce(F.sum(debit), F.lit(0)).cast("decimal(30,4)").alias("debit_turnover"),
            F.coalesce(F.sum(credit), F.lit(0)).cast("decimal(30,4)").alias("credit_turnover")]


def trial_balance(stg: DataFrame, chart: DataFrame) -> DataFrame:
    """Debit and credit turnover and balance per exact account, with parent and category."""
    per_account = _postings(stg, "amount_pln", []).groupBy("account").agg(*_turnover())
    with_parent = per_account.withColumn("parent", account_parent("account"))
    dim = broadcast_if_small(chart.select(F.col("account_code").alias("parent"), "account_category"))
    return with_parent.join(dim, "parent", "left").select(
        "account", "parent", "account_category", "debit_turnover", "credit_turnover",
        (F.col("debit_turnover") - F.col("credit_turnover")).cast("decimal(31,4)").alias("balance"))


def trial_balance_by_period(stg: DataFrame) -> DataFrame:
    """Monthly turnover per parent account with the closing balance carried forward.

    After the monthly aggregation a parent has at most one row per month, so
    the cumulative window per parent stays small however many lines it has.
    """
    dated = stg.where(F.col("posting_date").isNotNull()).select(
        "posting_year", "posting_month_num", "amount_pln",
        F.col("debit_account"), F.col("credit_account"),
        F.col("debit_account_parent"), F.col("credit_account_parent"))
    sides = dated.select("posting_year", "posting_month_num", F.explode(F.array(
        F.struct(F.col("debit_account").alias("account"), F.col("debit_account_parent").alias("parent"),
                 F.col("amount_pln").alias("debit_amt"),
                 F.lit(None).cast("decimal(20,4)").alias("credit_amt")),
        F.struct(F.col("credit_account").alias("account"), F.col("credit_account_parent").alias("parent"),
                 F.lit(None).cast("decimal(20,4)").alias("debit_amt"),
                 F.col("amount_pln").alias("credit_amt")),
    )).alias("p")).select("posting_year", "posting_month_num", "p.*").where(F.col("account") != "")
    monthly = sides.groupBy("parent", "posting_year", "posting_month_num").agg(*_turnover())
    upto = (Window.partitionBy("parent").orderBy("posting_year", "posting_month_num")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(
        "closing_balance",
        F.sum(F.col("debit_turnover") - F.col("credit_turnover")).over(upto).cast("decimal(38,4)"))


def account_running_balance(raw: DataFrame) -> DataFrame:
    """Every posting to every account in order, with the account's running balance.

    Order within an account: posting date, document number, export file, line
    number, then side ('credit' before 'debit'). An account's postings, even those
    of one day, are summed by several tasks.
    """
    lines = raw.where(F.col("amount_pln_raw").isNotNull() & F.col("posting_date_raw").isNotNull())
    posting = F.col("posting_date_raw").cast("date").alias("posting_date")
    amt = F.col("amount_pln_raw")
    postings = lines.select(
        "export_file", "line_no", "document_number", posting,
        F.explode(F.array(
            F.struct(F.lit("debit").alias("side"), F.col("debit_account").alias("account"),
                     amt.alias("signed_amount")),
            F.struct(F.lit("credit").alias("side"), F.col("credit_account").alias("account"),
                     (-amt).cast("decimal(20,4)").alias("signed_amount")),
        )).alias("p"),
    ).select("p.account", "export_file", "line_no", "p.side", "posting_date",
             "document_number", "p.signed_amount").where(F.col("account") != "")

    order = ["posting_date", "document_number", "export_file", "line_no", "side"]
    return running_sums(postings, "account", order, {"running_balance": F.col("signed_amount")}).withColumn(
        "running_balance", F.col("running_balance").cast("decimal(38,4)"))


def counterparty_balances(stg: DataFrame) -> DataFrame:
    """Turnover, balance and last activity of every supplier and customer account."""
    amt = F.col("amount_pln")
    none = F.lit(None).cast("decimal(20,4)")
    same = F.col("debit_account") == F.col("credit_account")
    touched = F.when(same, F.array(
        F.struct(F.col("debit_account").alias("account"), amt.alias("d"), amt.alias("c"))
    )).otherwise(F.array(
        F.struct(F.col("debit_account").alias("account"), amt.alias("d"), none.alias("c")),
        F.struct(F.col("credit_account").alias("account"), none.alias("d"), amt.alias("c")),
    ))
    rows = stg.select("posting_date", F.explode(touched).alias("t")).select("posting_date", "t.*")
    kind_segment = F.split_part(F.col("account"), F.lit("-"), F.lit(2))
    rows = rows.where(kind_segment.isin("DOSTAWCA", "KLIENT"))
    per_account = rows.groupBy("account").agg(
        *_turnover("d", "c"),
        F.max("posting_date").alias("last_activity"),
        F.count(F.lit(1)).alias("line_count"))
    return per_account.select(
        "account",
        F.when(F.split_part(F.col("account"), F.lit("-"), F.lit(2)) == "DOSTAWCA", "supplier")
        .otherwise("customer").alias("kind"),
        "debit_turnover", "credit_turnover",
        (F.col("debit_turnover") - F.col("credit_turnover")).cast("decimal(31,4)").alias("balance"),
        "last_activity", "line_count")


def net_sales_lines(stg: DataFrame) -> DataFrame:
    """Sales and credit-note lines debiting a customer account and crediting revenue."""
    return stg.where(F.col("posting_date").isNotNull()
                     & F.col("document_category").isin("sales_invoice", "credit_note")
                     & F.col("debit_account").startswith(CUSTOMER_PREFIX)
                     & (F.col("credit_account") == REVENUE_ACCOUNT))


def revenue_by_customer_month(stg: DataFrame) -> DataFrame:
    """Net sales and line count per customer account, posting year and month."""
    return net_sales_lines(stg).groupBy(
        F.col("debit_account").alias("account"), "posting_year", "posting_month_num"
    ).agg(F.sum("amount_pln").cast("decimal(30,4)").alias("net_sales"),
          F.count(F.lit(1)).alias("line_count"))


def top_customers_by_revenue(stg: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` customer accounts with the highest net sales in each posting year."""
    per_year = net_sales_lines(stg).groupBy(
        "posting_year", F.col("debit_account").alias("account")
    ).agg(F.sum("amount_pln").cast("decimal(30,4)").alias("net_sales"))
    ranked = top_k_per_group(per_year, ["posting_year"],
                             [F.col("net_sales").desc(), F.col("account").asc()], n)
    return ranked.select("posting_year", "rank", "account", "net_sales")


def top_suppliers_by_cost(stg: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` supplier accounts with the highest invoiced costs in each posting year."""
    lines = stg.where(F.col("posting_date").isNotNull()
                      & (F.col("document_category") == "purchase_invoice")
                      & F.col("credit_account").startswith(SUPPLIER_ACCOUNT_PREFIX)
                      & (F.col("account_category") == "cost"))
    per_year = lines.groupBy("posting_year", F.col("credit_account").alias("account")).agg(
        F.sum("amount_pln").cast("decimal(30,4)").alias("cost_pln"))
    ranked = top_k_per_group(per_year, ["posting_year"],
                             [F.col("cost_pln").desc(), F.col("account").asc()], n)
    return ranked.select("posting_year", "rank", "account", "cost_pln")


def currency_exposure_by_month(stg: DataFrame) -> DataFrame:
    """Foreign-currency lines, amounts and implied average rate per month and currency."""
    lines = stg.where(~F.col("is_in_pln") & F.col("amount_original").isNotNull()
                      & F.col("posting_date").isNotNull())
    sums = lines.groupBy("posting_year", "posting_month_num", "currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount_original").cast("decimal(30,4)").alias("amount_original"),
        F.sum("amount_pln").cast("decimal(30,4)").alias("amount_pln"))
    return sums.withColumn("avg_rate", F.try_divide(F.col("amount_pln").cast("double"),
                                                    F.col("amount_original").cast("double")))


def invoice_vat_rates(stg: DataFrame) -> DataFrame:
    """Implied VAT rate of each purchase and sales invoice: VAT lines over net lines."""
    cat = F.col("document_category")
    amt = F.col("amount_pln")
    purchase, sale = cat == "purchase_invoice", cat == "sales_invoice"
    is_vat = (purchase & (F.col("debit_account") == "223-1")) | (sale & (F.col("debit_account") == "222-1"))
    is_net = ((purchase & F.col("account_category").eqNullSafe("cost"))
              | (sale & (F.col("credit_account") == REVENUE_ACCOUNT)))
    sums = stg.where(purchase | sale).groupBy("document_number").agg(
        F.min("document_category").alias("document_category"),
        F.sum(F.when(is_net, amt)).cast("decimal(30,4)").alias("net_pln"),
        F.sum(F.when(is_vat, amt)).cast("decimal(30,4)").alias("vat_pln"))
    return sums.where((F.col("net_pln") != 0) & (F.col("vat_pln") != 0)).withColumn(
        "implied_rate", F.col("vat_pln").cast("double") / F.col("net_pln").cast("double"))


# The main bank account.
CASH_ACCOUNT = "131"


def cash_flow_by_month(stg: DataFrame, cash_account: str = CASH_ACCOUNT) -> DataFrame:
    """Money in and out of the bank account per posting year and month.

    Inflows are lines debiting the account, outflows lines crediting it; a
    line on both sides moves nothing. Counterparty kind comes from the other
    side's analytical segment (supplier, customer, or other).
    """
    d, c = F.col("debit_account"), F.col("credit_account")
    lines = stg.where(F.col("posting_date").isNotNull() & ((d == cash_account) != (c == cash_account)))
    other = F.when(d == cash_account, c).otherwise(d)
    segment = F.split_part(other, F.lit("-"), F.lit(2))
    kind = (F.when(segment == "DOSTAWCA", "supplier").when(segment == "KLIENT", "customer")
            .otherwise("other"))
    amount = F.col("amount_pln")
    flows = lines.groupBy("posting_year", "posting_month_num", kind.alias("counterparty_kind")).agg(
        F.coalesce(F.sum(F.when(d == cash_account, amount)), F.lit(0)).cast("decimal(30,4)")
        .alias("inflow_pln"),
        F.coalesce(F.sum(F.when(c == cash_account, amount)), F.lit(0)).cast("decimal(30,4)")
        .alias("outflow_pln"),
        F.count(F.lit(1)).alias("line_count"))
    return flows.withColumn("net_pln", (F.col("inflow_pln") - F.col("outflow_pln"))
                            .cast("decimal(31,4)"))


def approx_amount_quantiles_by_account(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of line amounts per debit parent account.

    ``percentile_approx`` keeps a mergeable sketch per group, so a huge account
    costs no more shuffle than a small one; rank error is at most n/accuracy.
    """
    return stg.where(F.col("debit_account_parent").isNotNull()).groupBy(
        F.col("debit_account_parent").alias("parent")
    ).agg(F.count(F.lit(1)).alias("lines"),
          F.percentile_approx("amount_pln", 0.5, accuracy).cast("decimal(20,4)").alias("p50"),
          F.percentile_approx("amount_pln", 0.99, accuracy).cast("decimal(20,4)").alias("p99"))


# -- jobs over a folder of delivered tables -----------------------------------

def run_trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit turnover and balance per exact account, with parent and category."""
    return trial_balance(staged_from_tables(spark, source_dir), read_account_chart(spark, source_dir))


def run_trial_balance_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly turnover per parent account with the closing balance carried forward."""
    return trial_balance_by_period(staged_from_tables(spark, source_dir))


def run_account_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting to every account in order, with the account's running balance."""
    return account_running_balance(raw_from_tables(spark, source_dir))


def run_counterparty_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover, balance and last activity of every supplier and customer account."""
    return counterparty_balances(staged_from_tables(spark, source_dir))


def run_revenue_by_customer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales and line count per customer account, posting year and month."""
    return revenue_by_customer_month(staged_from_tables(spark, source_dir))


def run_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` customer accounts with the highest net sales in each posting year."""
    return top_customers_by_revenue(staged_from_tables(spark, source_dir))


def run_top_suppliers_by_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` supplier accounts with the highest invoiced costs in each posting year."""
    return top_suppliers_by_cost(staged_from_tables(spark, source_dir))


def run_currency_exposure_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency lines, amounts and implied average rate per month and currency."""
    return currency_exposure_by_month(staged_from_tables(spark, source_dir))


def run_invoice_vat_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implied VAT rate of each purchase and sales invoice: VAT lines over net lines."""
    return invoice_vat_rates(staged_from_tables(spark, source_dir))


def run_cash_flow_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money in and out of the bank account per posting year and month."""
    return cash_flow_by_month(staged_from_tables(spark, source_dir))


def run_approx_amount_quantiles_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of line amounts per debit parent account."""
    return approx_amount_quantiles_by_account(staged_from_tables(spark, source_dir))
