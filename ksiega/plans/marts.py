"""The report marts: profit and loss, accounts payable and VAT.

Every mart is a DataFrame over staged lines. The ``run_*`` jobs stage the
delivered tables, store the mart (replacing all rows) and return it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.functions.accounts import vat_category
from ksiega.plans.staging import staged_copies_from_tables, staged_from_tables
from ksiega.schemas import PL_MONEY
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_ledger_export

# Document categories whose lines enter the P&L. Journal entries stay out.
PL_CATEGORIES = ["purchase_invoice", "sales_invoice", "bank_statement", "credit_note"]
# Lines touching a group-1 (cash and bank) account stay out of the P&L.
PL_EXCLUDED_GROUP = "1"
# Supplier settlement accounts start with this prefix.
SUPPLIER_PREFIX = "210"
# Debit accounts of VAT lines: output VAT and input VAT.
VAT_DEBIT_ACCOUNTS = ["222-1", "223-1"]


# -- profit and loss ----------------------------------------------------------

def pl_lines(stg: DataFrame, categories: list[str] = PL_CATEGORIES,
             excluded_group: str = PL_EXCLUDED_GROUP) -> DataFrame:
    """Lines that enter the P&L: listed categories, neither side in the excluded group."""
    return stg.where(F.col("document_category").isin(categories)
                     & (F.col("debit_group") != excluded_group)
                     & (F.col("credit_group") != excluded_group))


def pl_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, cost and their difference per key.

    Revenue and cost are each the sum over one chart category, rounded half
    up to 2 places; a key whose lines carry only other categories gets zeros.
    One aggregation with map-side partial sums, so the shuffle carries a few
    rows per key and task.
    """
    cat = F.col("account_category")
    amount = F.col("amount_pln")

    def total(category: str):
        return F.coalesce(F.round(F.sum(F.when(cat == category, amount)), 2), F.lit(0))

    sums = lines.groupBy(*keys).agg(total("revenue").alias("rev"), total("cost").alias("cost"))
    return sums.select(
        *keys,
        F.col("rev").cast(PL_MONEY).alias("total_revenue"),
        F.col("cost").cast(PL_MONEY).alias("total_cost"),
        (F.col("rev") - F.col("cost")).cast(PL_MONEY).alias("revenue_minus_cost"),
    )


def mart_pl_by_period(stg: DataFrame) -> DataFrame:
    """P&L per posting month number, years merged, sorted by month (NULL last)."""
    return (pl_totals(pl_lines(stg), ["posting_month_num"])
            .orderBy(F.col("posting_month_num").asc_nulls_last()))


def mart_pl_by_year_month(stg: DataFrame) -> DataFrame:
    """P&L per posting year and month, sorted by year then month (NULLs last)."""
    return (pl_totals(pl_lines(stg), ["posting_year", "posting_month_num"])
            .orderBy(F.col("posting_year").asc_nulls_last(),
                     F.col("posting_month_num").asc_nulls_last()))


def pl_restatements(staged_traced: DataFrame, export: DataFrame) -> DataFrame:
    """Each month's P&L as it stood after every export that changed it, with the change.

    Amounts are first summed per month and export, so the running totals cover
    one row per export, not its lines. Lines without a posting date form a month
    of their own. The last row of a month is its current P&L.
    """
    line = ["export_file", "line_no"]
    month = ["posting_year", "posting_month_num"]
    exported = export.groupBy(*line).agg(F.min("exported_at").alias("exported_at"))
    lines = pl_lines(staged_traced).select(*line, *month, "account_category", "amount_pln")

    def added(category: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("account_category") == category, F.col("amount_pln"))), F.lit(0))

    sums = lines.join(exported, line).groupBy(*month, "exported_at").agg(
        added("revenue").alias("revenue"), added("cost").alias("cost"))
    in_order = Window.partitionBy(*month).orderBy("exported_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sums.select(*month, "exported_at",
                        F.round(F.sum("revenue").over(so_far), 2).cast(PL_MONEY).alias("total_revenue"),
                        F.round(F.sum("cost").over(so_far), 2).cast(PL_MONEY).alias("total_cost"))
            .withColumn("revenue_minus_cost", (F.col("total_revenue") - F.col("total_cost")).cast(PL_MONEY))
            .withColumn("change", (F.col("revenue_minus_cost") - F.lag("revenue_minus_cost").over(in_order))
                        .cast(PL_MONEY)))


def branch_of(export_file: str = "export_file"):
    """Branch code of an export file name: the text between its first two '_'."""
    return F.split_part(F.col(export_file), F.lit("_"), F.lit(2))


def mart_pl_by_branch_month(staged_traced: DataFrame) -> DataFrame:
    """P&L per branch (from the export file name), posting year and month."""
    lines = pl_lines(staged_traced).withColumn("branch", branch_of())
    return pl_totals(lines, ["branch", "posting_year", "posting_month_num"])


# -- accounts payable ---------------------------------------------------------

def ap_invoice_lines(stg: DataFrame, prefix: str = SUPPLIER_PREFIX) -> DataFrame:
    """Purchase-invoice lines crediting a supplier account (net and VAT lines apart)."""
    return stg.where((F.col("document_category") == "purchase_invoice")
                     & F.col("credit_account").startswith(prefix))


def ap_payment_lines(stg: DataFrame, prefix: str = SUPPLIER_PREFIX) -> DataFrame:
    """Bank-statement lines debiting a supplier account."""
    return stg.where((F.col("document_category") == "bank_statement")
                     & F.col("debit_account").startswith(prefix))


def latest_invoice_date(stg: DataFrame, prefix: str = SUPPLIER_PREFIX):
    """The latest posting date of any supplier invoice line, as a scalar column."""
    return ap_invoice_lines(stg, prefix).agg(F.max("posting_date")).scalar()


def payment_status(payment_date: Column) -> Column:
    """'paid' where a dated payment is paired with the invoice line, else 'outstanding'."""
    return F.when(payment_date.isNotNull(), "paid").otherwise("outstanding")


def mart_accounts_payable(stg: DataFrame, prefix: str = SUPPLIER_PREFIX,
                          as_of=None) -> DataFrame:
    """Each invoice line paired with every payment on its supplier account.

    Grain: invoice line x payment of the same account (or one row with no
    payment), so summing invoice amounts over rows double-counts by design.
    Unpaid lines age up to the latest invoice posting date, a scalar computed
    once and shipped to the tasks, so no single-partition window is needed.
    ``as_of`` may supply that scalar from a cheaper source (copies of lines
    do not change a maximum).
    The equi-join on the account shuffles both sides; adaptive execution
    splits a hot supplier's partition.
    """
    invoices = ap_invoice_lines(stg, prefix).select(
        "document_number", "invoice_number",
        F.col("posting_date").alias("invoice_date"),
        "counterparty_name", "counterparty_nip",
        F.col("amount_pln").alias("invoice_amount_pln"),
        "credit_account", "currency",
    )
    payments = ap_payment_lines(stg, prefix).select(
        F.col("debit_account").alias("supplier_account"),
        F.col("posting_date").alias("payment_date"),
        F.col("amount_pln").alias("payment_amount_pln"),
    )
    if as_of is None:
        as_of = invoices.agg(F.max("invoice_date")).scalar()
    paired = invoices.join(payments, invoices["credit_account"] == payments["supplier_account"],
                           "left")
    paid = F.col("payment_date").isNotNull()
    return paired.select(
        "document_number", "invoice_number", "invoice_date", "counterparty_name",
        "counterparty_nip", "invoice_amount_pln", "credit_account", "currency",
        "payment_date", "payment_amount_pln",
        payment_status(F.col("payment_date")).alias("payment_status"),
        F.when(paid, F.datediff("payment_date", "invoice_date"))
        .otherwise(F.datediff(as_of, F.col("invoice_date"))).cast("int").alias("days_outstanding"),
    )


def payables_fanout_by_supplier(stg: DataFrame, prefix: str = SUPPLIER_PREFIX) -> DataFrame:
    """Rows the payables mart holds per supplier account, without building the pairs.

    Invoice lines and payments are counted per account separately (small
    aggregates), then joined: invoice_lines x max(1, payments).
    """
    lines = ap_invoice_lines(stg, prefix).groupBy("credit_account").agg(
        F.count(F.lit(1)).alias("invoice_lines"))
    pays = ap_payment_lines(stg, prefix).groupBy(
        F.col("debit_account").alias("credit_account")).agg(F.count(F.lit(1)).alias("payments"))
    joined = lines.join(pays, "credit_account", "left")
    n_pay = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    return joined.select(
        "credit_account", "invoice_lines", n_pay.alias("payments"),
        (F.col("invoice_lines") * F.greatest(n_pay, F.lit(1))).cast("bigint").alias("mart_rows"))


# -- VAT ------------------------------------------------------------------------

def vat_lines(stg: DataFrame, debit_accounts: list[str] = VAT_DEBIT_ACCOUNTS) -> DataFrame:
    """VAT lines (by exact debit account) with their VAT category."""
    return (stg.where(F.col("debit_account").isin(debit_accounts))
            .withColumn("vat_category", vat_category("debit_account", "credit_account")))


def vat_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys, "vat_category").agg(
        F.sum("amount_pln").cast("decimal(30,4)").alias("total_vat"),
        F.count(F.lit(1)).alias("document_count"))


def mart_vat_summary(stg: DataFrame) -> DataFrame:
    """VAT per posting month number and category, years merged; unrounded sums."""
    return vat_totals(vat_lines(stg), ["posting_month_num"])


def mart_vat_by_year_month(stg: DataFrame) -> DataFrame:
    """VAT per posting year, month and category."""
    return vat_totals(vat_lines(stg), ["posting_year", "posting_month_num"])


def vat_return_by_year_month(vat: DataFrame) -> DataFrame:
    """Monthly VAT return in whole zloty from VAT per year, month and category.

    Output and input VAT are each rounded, halves away from zero, before the
    payable balance is taken. Lines without a posting date form a month of their own.
    """
    def filed(categories: Column) -> Column:
        return F.round(F.coalesce(F.sum(F.when(categories, F.col("total_vat"))), F.lit(0)), 0).cast("decimal(38,0)")

    return (vat.groupBy("posting_year", "posting_month_num")
            .agg(filed(F.col("vat_category").startswith("output")).alias("output_vat"),
                 filed(F.col("vat_category") == "input").alias("input_vat"))
            .withColumn("payable", (F.col("output_vat") - F.col("input_vat")).cast("decimal(38,0)")))


# -- jobs over a folder of delivered tables -----------------------------------

def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return TableStore(spark).replace(name, df)


def run_mart_pl_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """P&L per posting month number, years merged, sorted by month (NULL last)."""
    stored = _stored(spark, "mart_pl_by_period",
                     mart_pl_by_period(staged_from_tables(spark, source_dir)))
    return stored.orderBy(F.col("posting_month_num").asc_nulls_last())


def run_mart_pl_by_period_month_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The P&L with ambiguous dotted dates read month first, as legacy reports did."""
    return mart_pl_by_period(staged_from_tables(spark, source_dir, day_first=False))


def run_mart_pl_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """P&L per posting year and month, sorted by year then month (NULLs last)."""
    stored = _stored(spark, "mart_pl_by_year_month",
                     mart_pl_by_year_month(staged_from_tables(spark, source_dir)))
    return stored.orderBy(F.col("posting_year").asc_nulls_last(),
                          F.col("posting_month_num").asc_nulls_last())


def run_pl_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's P&L changed with every later export."""
    return pl_restatements(staged_from_tables(spark, source_dir, keep_trace=True),
                           read_ledger_export(spark, source_dir))


def run_mart_pl_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """P&L per branch (from the export file name), posting year and month."""
    return mart_pl_by_branch_month(staged_from_tables(spark, source_dir, keep_trace=True))


def run_mart_accounts_payable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice line paired with every payment on its supplier account."""
    as_of = latest_invoice_date(staged_copies_from_tables(spark, source_dir))
    return _stored(spark, "mart_accounts_payable",
                   mart_accounts_payable(staged_from_tables(spark, source_dir), as_of=as_of))


def run_mart_vat_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT per posting month number and category, years merged; unrounded sums."""
    return _stored(spark, "mart_vat_summary",
                   mart_vat_summary(staged_from_tables(spark, source_dir)))


def run_mart_vat_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT per posting year, month and category."""
    return mart_vat_by_year_month(staged_from_tables(spark, source_dir))


def run_vat_return_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Output VAT, input VAT and the payable balance per year and month, as filed."""
    return vat_return_by_year_month(mart_vat_by_year_month(staged_from_tables(spark, source_dir)))


def run_payables_fanout_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the payables mart holds per supplier account, without building the pairs."""
    return payables_fanout_by_supplier(staged_from_tables(spark, source_dir))
