"""Export and load quality reports: rejects, unmapped accounts, redeliveries, profiles.

All of these are single-pass aggregations or filters over the export lines,
the raw ledger or staging, so they scale with the data and shuffle only
their (small) grouped results.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.functions.parsing import parse_decimal, parse_timestamp
from ksiega.operators.joins import broadcast_if_small
from ksiega.plans.loading import LINE_KEY, lines_once, raw_from_tables
from ksiega.plans.staging import staged_from_tables
from ksiega.schemas import DOCUMENT_CATEGORIES, EXPORT_FIELDS, KNOWN_CURRENCIES
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_account_chart, read_fx_rates, read_ledger_export

# Lines entered this many days or more after posting count as late entries.
LATE_ENTRY_DAYS = 30
# Largest accepted gap (PLN) between a foreign line's PLN amount and amount x rate.
FX_TOLERANCE_PLN = 0.05
# Largest accepted gap between a booked rate and the reference rate, as a share of the latter.
FX_RATE_TOLERANCE = Decimal("0.02")


def _one_sided(debit: str = "debit_account", credit: str = "credit_account"):
    return (F.col(debit) == "") != (F.col(credit) == "")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw-ledger lines that lose data or break a rule, with every reason that applies."""
    reasons = F.array_compact(F.array(
        F.when(F.col("amount_pln_raw").isNull(), "amount_pln_unparsed"),
        F.when(F.col("posting_date_raw").isNull(), "posting_date_unparsed"),
        F.when(F.col("document_date_raw").isNull(), "document_date_unparsed"),
        F.when(F.col("entered_at_raw").isNull(), "entered_at_unparsed"),
        F.when(~F.col("document_type").isin(list(DOCUMENT_CATEGORIES)), "unknown_document_type"),
        F.when(~F.col("currency").isin(KNOWN_CURRENCIES), "unknown_currency"),
        F.when(_one_sided(), "one_sided"),
    ))
    return (raw.select("export_file", "line_no", "document_number", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def unmapped_accounts(stg: DataFrame, chart: DataFrame) -> DataFrame:
    """Accounts whose parent is missing or not in the chart, with the lines they hide."""
    sides = stg.select(F.explode(F.array(
        F.struct(F.lit("debit").alias("side"), F.col("debit_account").alias("account"),
                 F.col("debit_account_parent").alias("parent"), F.col("amount_pln").alias("amt")),
        F.struct(F.lit("credit").alias("side"), F.col("credit_account").alias("account"),
                 F.col("credit_account_parent").alias("parent"), F.col("amount_pln").alias("amt")),
    )).alias("s")).select("s.*").where(F.col("account") != "")
    codes = broadcast_if_small(chart.select(F.col("account_code").alias("parent")))
    unmapped = sides.join(codes, "parent", "left_anti")
    return unmapped.groupBy("side", "account", "parent").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amt").cast("decimal(30,4)").alias("amount_pln"),
    ).select("side", "account", "parent", "line_count", "amount_pln")


def redelivered_files(export: DataFrame) -> DataFrame:
    """Export files delivered more than once: copies = rows / distinct line numbers."""
    per_file = export.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("lines"))
    return (per_file.select("export_file", (F.col("rows") / F.col("lines")).cast("bigint")
                            .alias("copies"), F.col("lines").cast("bigint"))
            .where(F.col("copies") > 1))


def identical_line_groups(export: DataFrame) -> DataFrame:
    """Sets of two or more identical lines (all 17 fields equal), copies removed first.

    Identical lines have equal hashes, so only lines whose hash occurs again are
    grouped by their fields; all others cost a task 8 bytes each.
    """
    lines = lines_once(export).withColumn("_hash", F.xxhash64(*EXPORT_FIELDS))
    again = broadcast_if_small(lines.groupBy("_hash").count().where("count > 1").select("_hash"))
    groups = (lines.join(again, "_hash", "left_semi")
              .groupBy(*EXPORT_FIELDS).agg(F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2).select(
        "nr_dok", "konto_wn", "konto_ma", "kwota_pln", "copies")


def period_mismatch_lines(raw: DataFrame) -> DataFrame:
    """Lines whose accounting period differs from their posting month."""
    posting = F.col("posting_date_raw").cast("date")
    return raw.where(F.col("posting_date_raw").isNotNull()
                     & (F.col("accounting_period") != F.date_format(posting, "yyyy-MM"))).select(
        "export_file", "line_no", "document_number", posting.alias("posting_date"),
        "accounting_period")


def late_entries(raw: DataFrame, min_days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Lines entered ``min_days`` or more after their posting date."""
    posting = F.col("posting_date_raw").cast("date")
    days = F.datediff(F.to_date("entered_at_raw"), posting)
    return raw.where(days >= min_days).select(
        "export_file", "line_no", "document_number", posting.alias("posting_date"),
        F.col("entered_at_raw").alias("entered_at"), days.cast("int").alias("days_late"))


def fx_rate_deviations(raw: DataFrame, rates: DataFrame,
                       tolerance: Decimal = FX_RATE_TOLERANCE) -> DataFrame:
    """Foreign-currency lines booked far from the last reference rate before the document's day.

    Each rate is spread over the days it applies to, so lines find theirs by an
    equi-join. Lines older than any rate of their currency are returned as well.
    """
    last = rates.agg(F.max("rate_date")).first()[0]
    after_last = F.date_add(F.lit(last).cast("date"), 1)  # stands for every later day
    following = F.lead("rate_date").over(Window.partitionBy("rate_currency").orderBy("rate_date"))
    days = (rates.groupBy(F.col("currency").alias("rate_currency"), "rate_date")
            .agg(F.max_by("mid_rate", "rate_id").alias("reference_rate"))
            .withColumn("until", F.coalesce(following, after_last))
            .withColumn("day", F.explode(F.sequence(F.date_add("rate_date", 1), F.col("until")))).drop("until"))
    document_date = F.col("document_date_raw").cast("date")
    code = F.upper(F.trim("currency"))
    lines = raw.where(F.col("exchange_rate_raw").isNotNull() & document_date.isNotNull()
                      & ~code.isin("", "PLN")).select(
        "export_file", "line_no", "document_number", document_date.alias("document_date"), "currency",
        F.col("exchange_rate_raw").alias("exchange_rate"), code.alias("rate_currency"),
        F.least(document_date, after_last).alias("day"))
    gap = (F.col("exchange_rate") - F.col("reference_rate")).cast("decimal(19,6)")
    return (lines.join(broadcast_if_small(days), ["rate_currency", "day"], "left").withColumn("gap", gap)
            .where(F.col("gap").isNull() | (F.abs("gap") > F.col("reference_rate") * F.lit(tolerance)))
            .select("export_file", "line_no", "document_number", "document_date", "currency",
                    "exchange_rate", "rate_date", "reference_rate", "gap"))


def fx_rate_consistency(raw: DataFrame, tolerance_pln: float = FX_TOLERANCE_PLN) -> DataFrame:
    """Foreign-currency lines whose PLN amount differs from amount x rate by more than the tolerance.

    The product and the gap are exact: operands are narrowed so that Spark's
    decimal arithmetic keeps all 10 fractional digits. Where a rate or product
    is too large for that, the gap is computed in floating point, so no line is lost.
    """
    implied = (F.col("amount_original_raw").cast("decimal(20,4)")
               * F.col("exchange_rate_raw").try_cast("decimal(17,6)"))
    exact = (F.col("amount_pln_raw").cast("decimal(37,10)") - implied.try_cast("decimal(37,10)"))
    rough = (F.col("amount_pln_raw").cast("double")
             - F.col("amount_original_raw").cast("double") * F.col("exchange_rate_raw").cast("double"))
    gap = F.coalesce(exact.cast("decimal(38,10)"), rough.try_cast("decimal(38,10)"))
    foreign = raw.where((~F.col("currency").eqNullSafe("PLN"))
                        & F.col("amount_original_raw").isNotNull()
                        & F.col("amount_pln_raw").isNotNull()
                        & F.col("exchange_rate_raw").isNotNull())
    return foreign.select(
        "export_file", "line_no", "currency",
        F.col("amount_original_raw").alias("amount_original"),
        F.col("exchange_rate_raw").alias("exchange_rate"),
        F.col("amount_pln_raw").alias("amount_pln"),
        gap.alias("gap"), rough.alias("rough"),
    ).where(F.coalesce(F.abs("gap") > F.lit(tolerance_pln), F.abs("rough") > F.lit(tolerance_pln))).drop("rough")


def column_profile(export: DataFrame) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of each of the 17 export fields.

    The fields are unpivoted to (column, value) pairs so one grouped
    aggregation profiles them all; repeated values collapse map-side.
    """
    once = lines_once(export).select(*EXPORT_FIELDS)
    pairs = once.unpivot([], EXPORT_FIELDS, "column_name", "value")
    v = F.col("value")
    return pairs.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v.rlike(r"(?U)^\s*$")).alias("blank_count"),
        F.count_distinct(v).alias("distinct_count"),
        F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias("max_length"),
    )


def document_summary(raw: DataFrame) -> DataFrame:
    """One row per document number: lines, types, posting range, totals, faults."""
    posting = F.col("posting_date_raw").cast("date")
    return raw.groupBy("document_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("document_type").alias("type_count"),
        F.min(posting).alias("first_posting"),
        F.max(posting).alias("last_posting"),
        F.sum("amount_pln_raw").cast("decimal(30,4)").alias("amount_pln"),
        F.count_if(F.col("amount_pln_raw").isNull()).alias("unparsed_amounts"),
        F.count_if(_one_sided()).alias("one_sided_lines"),
    )


def load_reconciliation(export: DataFrame) -> DataFrame:
    """Per export file: rows received, lines loaded, staged and dropped, NULL posting dates.

    Lines are collapsed once (copies counted on the way), then only the two
    fields that decide staging are parsed.
    """
    per_line = export.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("kwota_pln").alias("kwota_pln"),
        F.first("data_ks").alias("data_ks"),
    )
    amount = parse_decimal(F.coalesce(F.col("kwota_pln"), F.lit("")), 20, 4)
    posting = parse_timestamp(F.coalesce(F.col("data_ks"), F.lit("")))
    per_file = per_line.groupBy("export_file").agg(
        F.sum("copies").cast("bigint").alias("rows_received"),
        F.count(F.lit(1)).alias("lines_loaded"),
        F.count_if(amount.isNotNull()).alias("lines_staged"),
        F.count_if(posting.isNull()).alias("null_posting_dates"),
    )
    return per_file.select(
        "export_file", "rows_received", "lines_loaded", "lines_staged",
        (F.col("lines_loaded") - F.col("lines_staged")).alias("lines_dropped"),
        "null_posting_dates")


def document_type_counts_by_month(export: DataFrame) -> DataFrame:
    """Lines and distinct documents per accounting period and document type, as exported (NULL stays NULL)."""
    return lines_once(export).groupBy(
        F.col("okres_ks").alias("accounting_period"), F.col("typ_dok").alias("document_type")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("nr_dok").alias("document_count"))


def late_supplement_impact(export: DataFrame) -> DataFrame:
    """Per late supplementary file (name ending '_2.csv'): lag behind its regular file, lines, PLN."""
    exported = export.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))
    per_file = lines_once(export).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(parse_decimal(F.coalesce(F.col("kwota_pln"), F.lit("")), 20, 4))
        .cast("decimal(30,4)").alias("amount_pln"),
    ).join(exported, "export_file")
    late = per_file.where(F.col("export_file").endswith("_2.csv")).withColumn(
        "regular_name", F.regexp_replace("export_file", r"_2\.csv$", "_1.csv"))
    regular = per_file.select(F.col("export_file").alias("regular_file"),
                              F.col("exported_at").alias("regular_exported_at"))
    joined = late.join(regular, late["regular_name"] == regular["regular_file"], "left")
    return joined.select(
        "export_file", "regular_file",
        F.datediff(F.to_date("exported_at"), F.to_date("regular_exported_at")).cast("int")
        .alias("lag_days"),
        F.col("lines").cast("bigint"), "amount_pln")


def monthly_activity_by_user(raw: DataFrame, late_after_days: int = LATE_ENTRY_DAYS) -> DataFrame:
    """Lines, documents and late lines entered per login and entry month."""
    entered = raw.where(F.col("entered_at_raw").isNotNull())
    late = F.datediff(F.to_date("entered_at_raw"), F.col("posting_date_raw").cast("date")) > late_after_days
    return entered.groupBy(
        "entered_by", F.date_format("entered_at_raw", "yyyy-MM").alias("entry_month")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("document_number").alias("document_count"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
    )


# -- jobs over a folder of delivered tables -----------------------------------

def run_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of rejected lines, stored next to the raw ledger."""
    return TableStore(spark).replace("rejected_lines", rejected_lines(raw_from_tables(spark, source_dir)))


def run_unmapped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose parent is missing or not in the chart, with the lines they hide."""
    return unmapped_accounts(staged_from_tables(spark, source_dir),
                             read_account_chart(spark, source_dir))


def run_redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files delivered more than once: copies = rows / distinct line numbers."""
    return redelivered_files(read_ledger_export(spark, source_dir))


def run_identical_line_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of two or more identical lines (all 17 fields equal), copies removed first."""
    return identical_line_groups(read_ledger_export(spark, source_dir))


def run_period_mismatch_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose accounting period differs from their posting month."""
    return period_mismatch_lines(raw_from_tables(spark, source_dir))


def run_late_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines entered ``min_days`` or more after their posting date."""
    return late_entries(raw_from_tables(spark, source_dir))


def run_fx_rate_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency lines booked at a rate far from the published one."""
    return fx_rate_deviations(raw_from_tables(spark, source_dir), read_fx_rates(spark, source_dir))


def run_fx_rate_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency lines whose PLN amount differs from amount x rate by more than the
    tolerance.
    """
    return fx_rate_consistency(raw_from_tables(spark, source_dir))


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest value of each of the 17 export fields."""
    return column_profile(read_ledger_export(spark, source_dir))


def run_document_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document number: lines, types, posting range, totals, faults."""
    return document_summary(raw_from_tables(spark, source_dir))


def run_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: rows received, lines loaded, staged and dropped, NULL posting dates."""
    return load_reconciliation(read_ledger_export(spark, source_dir))


def run_document_type_counts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and distinct documents per accounting period and raw document type."""
    return document_type_counts_by_month(read_ledger_export(spark, source_dir))


def run_late_supplement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per late supplementary file (name ending '_2.csv'): lag behind its regular file, lines, PLN.
    """
    return late_supplement_impact(read_ledger_export(spark, source_dir))


def run_monthly_activity_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, documents and late lines entered per login and entry month."""
    return monthly_activity_by_user(raw_from_tables(spark, source_dir))
