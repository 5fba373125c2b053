"""Invoice-level payables: open items, aging, payment behaviour and FIFO settlement.

``ap_open_items`` matches a payment to an invoice when the payment's
description contains the invoice number. Instead of pairing every invoice of
a supplier with every payment and testing each pair, each description is cut
into its substrings of exactly the lengths that the supplier's invoice
numbers have, and those are equi-joined with the invoice numbers. The match
is exact, and the join emits only real matches.

FIFO settlement accumulates amounts per (account, day) first; per account the
payment history is then at most one entry per calendar day, whatever the
volume of lines, so it can travel as one array per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.plans.marts import ap_invoice_lines, ap_payment_lines, latest_invoice_date
from ksiega.plans.loading import raw_from_tables
from ksiega.plans.staging import (
    staged_copies_from_tables, staged_from_tables, staged_once_from_tables,
)
from ksiega.session import ensure_checkpoint_dir
from ksiega.sources.store import TableStore

# Upper bounds (days, inclusive) of the aging buckets; older items are '90+'.
AGING_BOUNDS = (30, 60, 90)
# What invoices and their payments are made of.
SETTLEMENT_COLUMNS = ("document_number", "document_category", "posting_date", "debit_account", "credit_account",
                      "amount_pln", "invoice_number")
# Pairs of an invoice day and a payment day that one task holds, about.
DAY_PAIRS_PER_TASK = 1_000_000


def open_invoices(stg: DataFrame) -> DataFrame:
    """Invoices: (document_number, credit_account) of supplier invoice lines."""
    return _invoices_of(ap_invoice_lines(stg))


def _invoices_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("document_number", "credit_account").agg(
        F.max("invoice_number").alias("invoice_number"),
        F.min("posting_date").alias("invoice_date"),
        F.sum("amount_pln").cast("decimal(30,4)").alias("gross_pln"))


def payment_matches(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """(invoice, payment) pairs where the payment description contains the invoice number.

    ``payments`` needs export_file and line_no to identify a payment line.
    """
    numbered = invoices.where(F.col("invoice_number") != "").select(
        "document_number", "credit_account", "invoice_number",
        F.length("invoice_number").alias("n_len"))
    lengths = numbered.groupBy("credit_account").agg(
        F.collect_set("n_len").alias("lengths"))
    pays = payments.select(
        "export_file", "line_no", F.col("debit_account").alias("credit_account"),
        "description", F.col("posting_date").alias("payment_date"),
        F.col("amount_pln").alias("payment_pln"))
    with_len = pays.join(lengths, "credit_account").select(
        "*", F.explode("lengths").alias("n_len")).drop("lengths")
    windows = with_len.where(F.length("description") >= F.col("n_len")).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("description") - F.col("n_len") + 1))
        .alias("pos"))
    pieces = windows.select(
        "export_file", "line_no", "credit_account", "payment_date", "payment_pln",
        F.substring(F.col("description"), F.col("pos"), F.col("n_len")).alias("invoice_number"))
    matched = pieces.join(numbered.drop("n_len"), ["credit_account", "invoice_number"])
    return matched.dropDuplicates(["document_number", "credit_account", "export_file", "line_no"])


def ap_open_items(stg_traced: DataFrame) -> DataFrame:
    """Per invoice: gross, paid by payments naming its number, open amount and status."""
    return _open_items(open_invoices(stg_traced), ap_payment_lines(stg_traced))


def _open_items(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    matches = payment_matches(invoices, payments)
    paid = matches.groupBy("document_number", "credit_account").agg(
        F.sum("payment_pln").alias("paid"),
        F.max("payment_date").alias("last_payment_date"))
    joined = invoices.join(paid, ["document_number", "credit_account"], "left")
    paid_pln = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(30,4)")
    open_pln = (F.col("gross_pln") - paid_pln).cast("decimal(31,4)")
    return joined.select(
        "document_number", "credit_account", "invoice_number", "invoice_date", "gross_pln",
        paid_pln.alias("paid_pln"), open_pln.alias("open_pln"), "last_payment_date",
        F.when(F.col("paid").isNull(), "unpaid").when(open_pln <= 0, "paid")
        .otherwise("partial").alias("status"))


def mart_ap_aging(open_items: DataFrame, stg: DataFrame,
                  bounds: tuple[int, int, int] = AGING_BOUNDS) -> DataFrame:
    """Open invoice amounts per supplier account and age bucket.

    Age counts from the latest posting date of any supplier invoice line in
    ``stg``, a scalar computed once (copies of lines in ``stg`` do not matter).
    """
    return _aged(open_items, latest_invoice_date(stg), bounds)


def _aged(open_items: DataFrame, as_of: Column, bounds: tuple[int, int, int]) -> DataFrame:
    age = F.datediff(as_of, F.col("invoice_date"))
    b1, b2, b3 = bounds
    bucket = (F.when(F.col("invoice_date").isNull(), "unknown")
              .when(age <= b1, f"0-{b1}")
              .when(age <= b2, f"{b1 + 1}-{b2}")
              .when(age <= b3, f"{b2 + 1}-{b3}")
              .otherwise(f"{b3}+"))
    return open_items.where(F.col("open_pln") > 0).groupBy("credit_account", bucket.alias("bucket")).agg(
        F.sum("open_pln").cast("decimal(38,4)").alias("open_pln"),
        F.count(F.lit(1)).alias("invoice_count"))


def customer_aging(stg_traced: DataFrame, bounds: tuple[int, int, int] = AGING_BOUNDS) -> DataFrame:
    """Open sales-invoice amounts per customer account and age bucket.

    An invoice is the receivable (200-KLIENT-x) plus its output VAT, which is
    posted to the customer's tax account (220-KLIENT-x). Receipts reduce the
    invoices whose number their description names.
    """
    debit, credit = F.col("debit_account"), F.col("credit_account")
    account = (F.when(debit.startswith("200-KLIENT-"), debit)
               .when((debit == "222-1") & credit.startswith("220-KLIENT-"),
                     F.concat(F.lit("200"), F.substring(credit, 4, 2**31 - 1))))
    lines = (stg_traced.where(F.col("document_category") == "sales_invoice")
             .withColumn("credit_account", account).where("credit_account is not null"))
    receipts = (stg_traced.where((F.col("document_category") == "bank_statement")
                                 & credit.startswith("200-KLIENT-"))
                .withColumn("debit_account", credit))
    as_of = lines.agg(F.max("posting_date")).scalar()
    return _aged(_open_items(_invoices_of(lines), receipts), as_of, bounds).withColumnRenamed(
        "credit_account", "account")


def payment_exceptions(raw: DataFrame) -> DataFrame:
    """Bank payments to suppliers whose description names none of the supplier's invoices."""
    known = (raw.where((F.col("document_type") == "FV") & F.col("invoice_number").rlike(r"(?U)\S"))
             .select(F.lit("").alias("document_number"), "credit_account", "invoice_number").distinct())
    payments = raw.where((F.col("document_type") == "WB") & F.col("debit_account").startswith("210")).select(
        "export_file", "line_no", "document_number", F.col("posting_date_raw").cast("date").alias("posting_date"),
        "debit_account", "counterparty_name", F.col("amount_pln_raw").alias("amount_pln"), "description")
    named = payment_matches(known, payments).select("export_file", "line_no")
    return payments.join(named, ["export_file", "line_no"], "left_anti").withColumnRenamed(
        "debit_account", "supplier_account")


def duplicate_purchase_invoices(stg: DataFrame) -> DataFrame:
    """Supplier invoices booked under several document numbers.

    Invoice numbers are compared by their letters and digits in upper case.
    """
    folded = F.upper(F.regexp_replace("invoice_number", r"[^\p{L}\p{Nd}]", ""))
    documents = (ap_invoice_lines(stg).withColumn("folded_number", folded)
                 .where((F.col("folded_number") != "") & F.col("document_number").rlike(r"(?U)\S"))
                 .groupBy("credit_account", "folded_number", "document_number")
                 .agg(F.sum("amount_pln").alias("gross")))
    return (documents.groupBy("credit_account", "folded_number")
            .agg(F.count(F.lit(1)).alias("document_count"),
                 F.array_sort(F.collect_list("document_number")).alias("documents"),
                 F.sum("gross").cast("decimal(30,4)").alias("gross_pln"),
                 (F.min("gross") == F.max("gross")).alias("same_amount"))
            .where("document_count > 1"))


def days_to_pay_by_supplier(open_items: DataFrame) -> DataFrame:
    """Per supplier account: paid invoices and days from invoice to its last payment."""
    paid = open_items.where((F.col("status") == "paid") & F.col("invoice_date").isNotNull()
                            & F.col("last_payment_date").isNotNull())
    days = F.datediff("last_payment_date", "invoice_date")
    return paid.groupBy("credit_account").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.min(days).cast("int").alias("min_days"))


def settle_payments_fifo(stg: DataFrame) -> DataFrame:
    """Settle each supplier's payments against its invoices, oldest invoice first.

    Invoices are ordered by date (NULL last), then document number. An
    invoice is settled by what the account's payments leave after all earlier
    invoices; it is settled on the first payment day at which the account's
    cumulative payments reach everything up to and including it.
    """
    invoices = open_invoices(stg).select("document_number", "credit_account", "invoice_date",
                                         "gross_pln")
    # Gross of earlier invoices: day totals accumulated per account, plus earlier ones that day.
    day_totals = invoices.groupBy("credit_account", "invoice_date").agg(
        F.sum("gross_pln").alias("day_gross"))
    days_before = (Window.partitionBy("credit_account")
                   .orderBy(F.col("invoice_date").asc_nulls_last())
                   .rowsBetween(Window.unboundedPreceding, -1))
    day_offsets = day_totals.select(
        "credit_account", "invoice_date",
        F.coalesce(F.sum("day_gross").over(days_before), F.lit(0)).alias("day_offset"))
    same_day_before = (Window.partitionBy("credit_account", "invoice_date")
                       .orderBy("document_number")
                       .rowsBetween(Window.unboundedPreceding, -1))
    ordered = invoices.withColumn(
        "same_day_before", F.coalesce(F.sum("gross_pln").over(same_day_before), F.lit(0)))
    # Null-safe on the date, so invoices without a date find their (last) day offset.
    offsets = day_offsets.withColumnsRenamed({"credit_account": "o_account", "invoice_date": "o_date"})
    ordered = ordered.join(offsets, (ordered["credit_account"] == offsets["o_account"])
                           & ordered["invoice_date"].eqNullSafe(offsets["o_date"]), "left")
    ordered = ordered.withColumn("g_before", F.col("day_offset") + F.col("same_day_before")).drop(
        "o_account", "o_date", "day_offset")

    payments = ap_payment_lines(stg).select(
        F.col("debit_account").alias("credit_account"), "posting_date", "amount_pln")
    totals = payments.groupBy("credit_account").agg(F.sum("amount_pln").alias("paid_total"))
    pay_days = payments.where(F.col("posting_date").isNotNull()).groupBy(
        "credit_account", "posting_date").agg(F.sum("amount_pln").alias("day_paid"))
    upto = (Window.partitionBy("credit_account").orderBy("posting_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = pay_days.withColumn("cum", F.sum("day_paid").over(upto)).withColumn(
        "reach", F.max("cum").over(upto))
    history = reached.groupBy("credit_account").agg(
        F.sort_array(F.collect_list(F.struct("posting_date", "reach"))).alias("history"))

    joined = ordered.join(totals, "credit_account", "left").join(history, "credit_account", "left")
    paid_total = F.coalesce(F.col("paid_total"), F.lit(0))
    left_for_it = F.greatest(paid_total - F.col("g_before"), F.lit(0))
    settled = F.least(F.col("gross_pln"), left_for_it).cast("decimal(38,4)")
    target = F.col("g_before") + F.col("gross_pln")
    first_day = F.try_element_at(F.filter("history", lambda h: h["reach"] >= target), F.lit(1))
    return joined.select(
        "document_number", "credit_account", "invoice_date", "gross_pln",
        settled.alias("settled_pln"),
        (F.col("gross_pln") - settled).cast("decimal(38,4)").alias("open_pln"),
        F.when(F.col("gross_pln") > 0, first_day["posting_date"]).alias("settled_on"))


def days_outstanding_quantiles(stg: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Median and 90th percentile of days outstanding per supplier account, as in the payables mart.

    The mart pairs every invoice line with every payment of its account. Here lines
    and payments are first counted per day, and days are paired instead, so an
    account costs at most the square of its calendar days however busy it is. The
    pairs are far more than the days they come from, so the tasks are dealt by pairs.
    Counts are exact, and so are the quantiles: values at ranks ceil(p x rows).
    """
    ensure_checkpoint_dir(stg.sparkSession)
    invoices = ap_invoice_lines(stg).where(F.col("posting_date").isNotNull()).groupBy(
        "credit_account", F.col("posting_date").alias("invoiced")).agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    # A payment without a date leaves its invoice lines outstanding.
    payments = ap_payment_lines(stg).groupBy(
        F.col("debit_account").alias("credit_account"), F.col("posting_date").alias("paid")).agg(
        F.count(F.lit(1)).alias("payments")).checkpoint()
    pairs = (invoices.groupBy("credit_account").agg(F.count(F.lit(1)).alias("i"))
             .join(payments.groupBy("credit_account").agg(F.count(F.lit(1)).alias("p")), "credit_account")
             .agg(F.sum(F.col("i") * F.col("p"))).first()[0] or 0)
    tasks = max(int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // DAY_PAIRS_PER_TASK + 1)
    until = F.coalesce(F.col("paid"), latest_invoice_date(stg) if as_of is None else as_of)
    days = invoices.repartition(tasks, "credit_account").join(
        payments.repartition(tasks, "credit_account"), "credit_account", "left").groupBy(
        "credit_account", F.datediff(until, F.col("invoiced")).alias("days")).agg(
        F.sum(F.col("lines") * F.coalesce(F.col("payments"), F.lit(1))).alias("n"))
    account = Window.partitionBy("credit_account")
    ranked = days.withColumns({
        "upto": F.sum("n").over(account.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "rows": F.sum("n").over(account)})

    def quantile(percent: int) -> Column:
        # The first value whose rank range reaches ceil(percent / 100 x rows).
        return F.min(F.when(F.col("upto") * 100 >= F.col("rows") * percent, F.col("days"))).cast("int")

    return ranked.groupBy("credit_account").agg(
        F.first("rows").cast("bigint").alias("rows"), quantile(50).alias("p50"), quantile(90).alias("p90"))


# -- jobs over a folder of delivered tables -----------------------------------

def run_ap_open_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice: gross, paid by payments naming its number, open amount and status."""
    return ap_open_items(staged_from_tables(spark, source_dir, keep_trace=True))


def run_mart_ap_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the aging mart, replacing all rows."""
    stg = staged_from_tables(spark, source_dir, keep_trace=True)
    aging = mart_ap_aging(ap_open_items(stg), staged_copies_from_tables(spark, source_dir))
    return TableStore(spark).replace("mart_ap_aging", aging)


def run_customer_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the receivables aging mart, replacing all rows."""
    stg = staged_once_from_tables(spark, source_dir, True, ("sales_invoice", "bank_statement"),
                                  ("export_file", "line_no", *SETTLEMENT_COLUMNS, "description"))
    return TableStore(spark).replace("customer_aging", customer_aging(stg))


def run_payment_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier payments to match by hand: their description names no known invoice."""
    return payment_exceptions(raw_from_tables(spark, source_dir))


def run_duplicate_purchase_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier invoices that were probably booked more than once."""
    return duplicate_purchase_invoices(staged_from_tables(spark, source_dir))


def run_days_to_pay_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier account: paid invoices and days from invoice to its last payment."""
    return days_to_pay_by_supplier(ap_open_items(staged_from_tables(spark, source_dir, keep_trace=True)))


def run_settle_payments_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settle each supplier's payments against its invoices, oldest invoice first."""
    return settle_payments_fifo(staged_once_from_tables(
        spark, source_dir, False, ("purchase_invoice", "bank_statement"), SETTLEMENT_COLUMNS))


def run_approx_days_outstanding_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of days outstanding per supplier account."""
    as_of = latest_invoice_date(staged_copies_from_tables(spark, source_dir))
    return days_outstanding_quantiles(staged_from_tables(spark, source_dir), as_of)
