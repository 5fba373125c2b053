"""Loading: ledger export lines into the typed raw ledger, plus the load report.

The raw ledger has one row per (export_file, line_no). Redelivered files repeat
every row exactly, so copies collapse on that key; identical lines at other
positions are legal bookkeeping and all stay. Parsing is a single projection
with no shuffle besides the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.functions.parsing import clean_tax_id, parse_decimal, parse_timestamp
from ksiega.operators.joins import listed_if_small
from ksiega.schemas import (
    AMOUNT_FIELDS, DATE_FIELDS, EXPORT_FIELDS, RATE_FIELD, RAW_FIELDS, RAW_LEDGER_SCHEMA,
)
from ksiega.sources.audit import LOAD_REPORT_SCHEMA, LoadAudit
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_ledger_export, with_parallelism_floor

LINE_KEY = ["export_file", "line_no"]


def files_received(export: DataFrame, *more: str) -> DataFrame:
    """Per export file: its ``rows``, whether it ``repeats`` a line number, and the minimum of ``more`` columns.

    Line numbers are counted 64 at a time: each block of them keeps its number of
    rows and one bit per line number seen. Tasks combine neighbouring lines before
    the shuffle, which carries blocks, not lines.
    """
    line = F.col("line_no")
    seen = F.call_function("shiftleft", F.lit(1).cast("bigint"), line.bitwiseAND(63).cast("int"))
    blocks = export.groupBy("export_file", F.shiftright(line, 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(seen).alias("seen"), *[F.min(c).alias(c) for c in more])
    # Lines without a number are copies of one another.
    repeats = F.col("rows") > F.coalesce(F.bit_count("seen"), F.lit(1))
    return blocks.groupBy("export_file").agg(
        F.sum("rows").alias("rows"), F.bool_or(repeats).alias("repeats"), *[F.min(c).alias(c) for c in more])


def files_with_copies(export: DataFrame) -> DataFrame:
    """Names of the files that hold a line number more than once."""
    return files_received(export).where("repeats").select("export_file")


def lines_once(export: DataFrame, repeated: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """Collapse redelivered copies: one row per (export_file, line_no), without exported_at.

    Rows sharing that key are copies of one line (a file delivered again
    repeats every row). Only files that actually repeat a key need
    de-duplication: ``files_with_copies`` finds them, and when their list is small
    enough to broadcast, the rows of all other files pass straight through
    with no shuffle, while the repeated files' rows are de-duplicated by a
    hash aggregation that combines copies map-side (so a file delivered many
    times shrinks before the shuffle). With a long list of repeated files the
    whole input is de-duplicated the same way. The rows that skip the
    shuffle keep the scan's partitioning unless it is narrower than the
    session's parallelism.

    A caller that has looked through the files already names the ``repeated`` ones.
    Lines whose keys are in ``known`` are left out; only ``repeated`` files may hold any.
    """
    columns = [*LINE_KEY, *EXPORT_FIELDS]

    def once(lines: DataFrame) -> DataFrame:
        lines = lines.select(*columns)
        return (lines if known is None else lines.join(known, LINE_KEY, "left_anti")).distinct()

    small = listed_if_small(files_with_copies(export) if repeated is None else repeated)
    if small is None:
        return once(export)
    single = with_parallelism_floor(
        export.join(small, "export_file", "left_anti").select(*columns), source=export)
    return single.unionByName(once(export.join(small, "export_file", "left_semi")))


def export_as_raw_text(export: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename the 17 export fields to raw-ledger names; NULL text reads as ''."""
    renamed = [F.coalesce(F.col(src), F.lit("")).alias(dst)
               for src, dst in zip(EXPORT_FIELDS, RAW_FIELDS)]
    return export.select("export_file", "line_no", *renamed, *keep)


def typed_columns(day_first: bool = True) -> dict[str, Column]:
    """Parsed dates, amounts, rate and cleaned tax ID over raw-text columns."""
    cols: dict[str, Column] = {c: parse_timestamp(c, day_first) for c in DATE_FIELDS}
    cols.update({c: parse_decimal(c, 20, 4) for c in AMOUNT_FIELDS})
    cols[RATE_FIELD] = parse_decimal(RATE_FIELD, 18, 6)
    cols["counterparty_nip"] = clean_tax_id("counterparty_nip")
    return cols


def type_raw_text(raw_text: DataFrame, day_first: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw-text rows (export_file, line_no and 17 text fields) as the raw ledger."""
    typed = raw_text.withColumns(typed_columns(day_first))
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in RAW_LEDGER_SCHEMA.fields], *keep)


def load_ledger(export: DataFrame, day_first: bool = True) -> DataFrame:
    """Raw ledger rows from ledger_export rows: de-duplicate, rename, parse."""
    return type_raw_text(export_as_raw_text(lines_once(export)), day_first)


def load_report(raw: DataFrame) -> DataFrame:
    """One-row report of a load: step flags, NULLs after parsing, lines per type.

    Counts per document type are computed first (a handful of rows), then
    folded into the single report row, so the whole input is read once.
    """
    per_type = raw.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount_pln_raw").isNull()).alias("null_amount_pln"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in DATE_FIELDS],
    )
    flags = ["file_loaded", "columns_stripped", "dates_converted", "nip_cleaned",
             "numbers_converted", "table_written"]
    return per_type.agg(
        F.coalesce(F.sum("null_amount_pln"), F.lit(0)).cast("bigint").alias("null_amount_pln"),
        F.map_from_arrays(
            F.array(*[F.lit(c) for c in DATE_FIELDS]),
            F.array(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in DATE_FIELDS]),
        ).alias("null_dates"),
        F.map_from_entries(F.collect_list(F.struct("document_type", "lines"))).alias("lines_per_type"),
    ).select(
        F.current_timestamp().alias("run_time"),
        *[F.lit(True).alias(f) for f in flags],
        F.col("null_amount_pln"),
        F.col("null_dates"),
        F.coalesce(F.col("lines_per_type"),
                   F.create_map().cast("map<string,bigint>")).alias("lines_per_type"),
    )


def store_raw_ledger(export: DataFrame, store: TableStore, audit: LoadAudit,
                     day_first: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Replace the stored raw ledger and append the load report.

    Returns the stored table and the appended one-row report. An input with no
    lines leaves the previous table unchanged and appends no report.
    """
    spark = export.sparkSession
    if export.isEmpty():
        previous = (store.read("raw_ledger") if store.exists("raw_ledger")
                    else spark.createDataFrame([], RAW_LEDGER_SCHEMA))
        return previous, None
    stored = store.replace("raw_ledger", load_ledger(export, day_first))
    report_row = load_report(stored).collect()
    report = spark.createDataFrame(report_row, LOAD_REPORT_SCHEMA)
    audit.append_reports(report)
    return stored, report


# -- jobs over a folder of delivered tables -----------------------------------

def run_load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load ledger_export into the stored raw ledger; returns the stored rows."""
    audit = LoadAudit(spark)
    try:
        # Files are read while the table is stored, so damaged ones show up only there.
        return store_raw_ledger(read_ledger_export(spark, source_dir), TableStore(spark), audit)[0]
    except Exception as exc:
        audit.record_error("ledger_export", exc)
        raise


def run_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw ledger and return this run's load report (also appended to the audit).

    Without input lines nothing is written: the report counts no line and says so.
    """
    store, audit = TableStore(spark), LoadAudit(spark)
    stored, report = store_raw_ledger(read_ledger_export(spark, source_dir), store, audit)
    if report is not None:
        return report
    return load_report(stored.limit(0)).withColumn("table_written", F.lit(False))


def raw_from_tables(spark: SparkSession, source_dir: str, day_first: bool = True) -> DataFrame:
    """The raw ledger computed from ledger_export, without storing it."""
    return load_ledger(read_ledger_export(spark, source_dir), day_first)


def raw_text_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """ledger_export lines once per (export_file, line_no), renamed, still text."""
    return export_as_raw_text(lines_once(read_ledger_export(spark, source_dir)))
