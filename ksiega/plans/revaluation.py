"""Year-end revaluation of unpaid foreign-currency invoices.

Amounts are first summed per invoice and posting year. Each year's sums then count
at that year's balance date and all later ones, so open balances at every date
come from one pass over the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.operators.joins import broadcast_if_small
from ksiega.plans.marts import SUPPLIER_PREFIX
from ksiega.plans.payables import payment_matches
from ksiega.plans.staging import staged_once_from_tables
from ksiega.sources.tables import read_fx_rates

CUSTOMER_PREFIX = "200-KLIENT-"


def _quotient(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole, rounded half up to 2 places, for a positive whole.

    Whole-number division keeps the rounding exact. Amounts from about 10 billion up
    may not fit; they take Spark's division, exact to 6 places before it is rounded.
    """
    product = (F.abs(amount).try_cast("decimal(16,4)") * part.try_cast("decimal(16,4)")).try_cast("decimal(34,8)")
    narrow = whole.try_cast("decimal(16,4)")
    twice_hundredths = product * F.lit(200).cast("decimal(3,0)") + narrow
    hundredths = F.call_function("div", twice_hundredths, narrow * F.lit(2).cast("decimal(1,0)"))
    exact = F.signum(amount).cast("int") * hundredths.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")
    return F.coalesce(exact.try_cast("decimal(30,2)"), F.round(amount * (part / whole), 2).try_cast("decimal(30,2)"))


def foreign_invoices(stg: DataFrame) -> DataFrame:
    """Foreign-currency invoices per posting year: kind, document, account, currency, booked amounts, number."""
    sale = (F.col("document_category") == "sales_invoice") & F.col("debit_account").startswith(CUSTOMER_PREFIX)
    purchase = (F.col("document_category") == "purchase_invoice") & F.col("credit_account").startswith(SUPPLIER_PREFIX)
    currency = F.upper(F.trim("currency"))
    return (stg.where((sale | purchase) & F.col("amount_original").isNotNull() & ~currency.isin("", "PLN"))
            .groupBy(F.when(sale, "receivable").otherwise("payable").alias("kind"), "document_number",
                     F.when(sale, F.col("debit_account")).otherwise(F.col("credit_account")).alias("account"),
                     currency.alias("currency"), "posting_year")
            .agg(F.sum("amount_pln").alias("book"), F.sum("amount_original").alias("original"),
                 F.max("invoice_number").alias("invoice_number")))


def payments_by_number(stg_traced: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bank payments that name an invoice number, per kind, account, number and posting year."""
    bank = stg_traced.where(F.col("document_category") == "bank_statement")
    paid = []
    for kind, side in (("receivable", "credit_account"), ("payable", "debit_account")):
        wanted = numbers.where(F.col("kind") == kind).select(
            F.col("invoice_number").alias("document_number"), F.col("account").alias("credit_account"), "invoice_number")
        lines = bank.select("export_file", "line_no", F.col(side).alias("debit_account"), "description",
                            "posting_date", "amount_pln")
        paid.append(payment_matches(wanted, lines).groupBy(
            F.lit(kind).alias("kind"), F.col("credit_account").alias("account"), "invoice_number",
            F.year("payment_date").alias("paid_year")).agg(F.sum("payment_pln").alias("paid")))
    return paid[0].unionByName(paid[1])


def fx_year_end_revaluation(stg_traced: DataFrame, rates: DataFrame) -> DataFrame:
    """Open foreign-currency invoices at the end of each posted year, at book and at the closing rate.

    An invoice is a document's lines on one customer or supplier account in one
    currency; bank lines on that account whose description names its number pay it.
    Only lines posted by the balance date count. What is open in foreign currency is
    the share of the original amount that is unpaid in PLN. Without a rate up to
    the date, the closing columns are NULL.
    """
    dated = stg_traced.where(F.col("posting_date").isNotNull())
    # One value per year of bookkeeping.
    years = sorted(r[0] for r in dated.select("posting_year").distinct().collect())
    balance_year = F.explode(F.array(*map(F.lit, years)).cast("array<int>"))

    invoice = ["kind", "document_number", "account", "currency"]
    balances = (foreign_invoices(dated).withColumn("balance_year", balance_year)
                .where("posting_year <= balance_year").groupBy("balance_year", *invoice)
                .agg(F.sum("book").alias("book"), F.sum("original").alias("original"),
                     F.max("invoice_number").alias("invoice_number")).where("book > 0"))
    numbers = balances.where("invoice_number != ''").select("kind", "account", "invoice_number").distinct()
    paid = (payments_by_number(dated, numbers).withColumn("balance_year", balance_year)
            .where("paid_year <= balance_year").groupBy("balance_year", "kind", "account", "invoice_number")
            .agg(F.sum("paid").alias("paid")))
    open_pln = (F.col("book") - F.coalesce("paid", F.lit(0))).cast("decimal(31,4)")
    still_open = (balances.join(paid, ["balance_year", "kind", "account", "invoice_number"], "left")
                  .withColumn("open_pln", open_pln).where("open_pln > 0")
                  .withColumn("balance_date", F.make_date("balance_year", F.lit(12), F.lit(31))))

    closing = (rates.withColumn("balance_year", balance_year)
               .withColumn("balance_date", F.make_date("balance_year", F.lit(12), F.lit(31)))
               .where("rate_date <= balance_date").groupBy("balance_date", "currency")
               .agg(F.max_by("mid_rate", F.struct("rate_date", "rate_id")).cast("decimal(18,6)").alias("closing_rate")))
    valued = still_open.join(broadcast_if_small(closing), ["balance_date", "currency"], "left").withColumn(
        "open_original", _quotient(F.col("original"), F.col("open_pln"), F.col("book")))
    closing_pln = F.round(F.col("open_original").cast("decimal(19,2)") * F.col("closing_rate"), 2).cast("decimal(38,2)")
    return valued.select(
        "balance_date", *invoice, "open_original", "open_pln", "closing_rate", closing_pln.alias("closing_pln"),
        (closing_pln - F.col("open_pln")).cast("decimal(38,4)").alias("difference_pln"))


# -- jobs over a folder of delivered tables -----------------------------------

def run_fx_year_end_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revalue unpaid foreign-currency invoices at each year's closing exchange rate."""
    return fx_year_end_revaluation(staged_once_from_tables(spark, source_dir, keep_trace=True),
                                   read_fx_rates(spark, source_dir))
