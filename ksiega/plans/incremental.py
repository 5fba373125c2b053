"""Incremental loading: arrival batches that skip loaded files, and keyed upserts.

``load_new_files`` appends only files the stored table does not hold yet; the
table itself is the record of loaded files, so a batch that committed is
never loaded twice and one that did not commit left nothing behind. Reruns
and restarts therefore converge to one full load.

``merge_batch`` upserts a batch by (export_file, line_no): new keys are
inserted, present keys take the row with the later exported_at (the incoming
row on a tie). Only rows of files that both sides hold are shuffled;
the new snapshot replaces the table atomically.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.operators.joins import broadcast_if_small
from ksiega.plans.loading import (
    LINE_KEY, export_as_raw_text, files_with_copies, load_ledger, load_report, type_raw_text,
)
from ksiega.schemas import RAW_LEDGER_SCHEMA
from ksiega.sources.audit import LOAD_REPORT_SCHEMA, LoadAudit
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_ledger_export

INCREMENTAL_TABLE = "raw_ledger_incremental"
MERGED_TABLE = "raw_ledger_merged"


def for_source(table: str, source_dir: str) -> str:
    """Table name kept apart per source folder, so two inputs never feed one target."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{table}_{digest}"


def arrival_cutoffs(export: DataFrame, batches: int = 4) -> list:
    """Export times splitting the files into about ``batches`` arrival batches (oldest first)."""
    per_file = export.groupBy("export_file").agg(F.min("exported_at").alias("t"))
    probs = [i / batches for i in range(1, batches)] + [1.0]
    row = per_file.agg(F.percentile_approx("t", probs, 10000).alias("cuts")).first()
    return sorted(set(c for c in (row.cuts or []) if c is not None))


def load_new_files(export: DataFrame, store: TableStore, audit: LoadAudit,
                   table: str = INCREMENTAL_TABLE, until=None, day_first: bool = True) -> DataFrame:
    """Append the lines of files exported up to ``until`` that the table does not hold.

    Appends one load report per run (covering this run's lines). Returns the
    stored table.
    """
    spark = export.sparkSession
    arrived = export if until is None else export.where(F.col("exported_at") <= F.lit(until))
    if store.exists(table):
        loaded = broadcast_if_small(store.read(table).select("export_file").distinct())
        arrived = arrived.join(loaded, "export_file", "left_anti")
    batch = load_ledger(arrived, day_first)
    if not arrived.isEmpty():
        # The report reads the lines as stored, so they are parsed once.
        batch = store.append(table, batch, batch=f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    audit.append_reports(spark.createDataFrame(load_report(batch).collect(), LOAD_REPORT_SCHEMA))
    return store.read(table) if store.exists(table) else spark.createDataFrame([], RAW_LEDGER_SCHEMA)


def latest_lines(export: DataFrame) -> DataFrame:
    """One row per (export_file, line_no): the copy with the latest exported_at.

    Only files that repeat a line are grouped, the lines of all others pass through.
    """
    fields = [c for c in export.columns if c not in LINE_KEY]
    best = F.max_by(F.struct(*fields), F.col("exported_at")).alias("row")
    repeated = broadcast_if_small(files_with_copies(export))
    copied = export.join(repeated, "export_file", "left_semi")
    return (export.join(repeated, "export_file", "left_anti").select(*LINE_KEY, *fields)
            .unionByName(copied.groupBy(*LINE_KEY).agg(best).select(*LINE_KEY, "row.*")))


def typed_with_export_time(export: DataFrame, day_first: bool = True) -> DataFrame:
    """Raw-ledger rows of the latest copy of each line, keeping exported_at."""
    keep = ("exported_at",)
    return type_raw_text(export_as_raw_text(latest_lines(export), keep), day_first, keep)


def merge_batch(batch_export: DataFrame, store: TableStore, table: str = MERGED_TABLE,
                day_first: bool = True) -> DataFrame:
    """Upsert one batch of export rows into the stored table; all-or-nothing."""
    if not store.exists(table):
        return store.replace(table, typed_with_export_time(batch_export, day_first))
    target = store.read(table)
    stored = target.select("export_file").distinct()
    shared = broadcast_if_small(
        batch_export.select("export_file").distinct().join(stored, "export_file", "left_semi"))
    incoming = typed_with_export_time(batch_export, day_first)
    both = (target.join(shared, "export_file", "left_semi").withColumn("_incoming", F.lit(0))
            .unionByName(incoming.join(shared, "export_file", "left_semi").withColumn("_incoming", F.lit(1))))
    fields = [c for c in target.columns if c not in LINE_KEY]
    winners = both.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct(*fields), F.struct("exported_at", "_incoming")).alias("row")
    ).select(*LINE_KEY, *[F.col(f"row.{c}") for c in fields])
    others = [df.join(shared, "export_file", "left_anti").select(*target.columns) for df in (target, incoming)]
    return store.replace(table, others[0].unionByName(others[1]).unionByName(winners.select(*target.columns)))


# -- jobs over a folder of delivered tables -----------------------------------

def run_incremental_load_ledger(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Load ledger_export in arrival batches (by export time), then once more with nothing new."""
    export = read_ledger_export(spark, source_dir)
    store, audit = TableStore(spark), LoadAudit(spark)
    table = for_source(INCREMENTAL_TABLE, source_dir)
    for cutoff in arrival_cutoffs(export, batches):
        load_new_files(export, store, audit, table=table, until=cutoff)
    final = load_new_files(export, store, audit, table=table)
    return final.select(*RAW_LEDGER_SCHEMA.fieldNames())


def run_merge_raw_ledger_upsert(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Merge ledger_export into the stored table in arrival batches; returns its rows."""
    export = read_ledger_export(spark, source_dir)
    store = TableStore(spark)
    table = for_source(MERGED_TABLE, source_dir)
    previous = None
    # The last batch has no end: files delivered again later belong to it.
    for cutoff in [*arrival_cutoffs(export, batches)[:-1], None]:
        part = export if cutoff is None else export.where(F.col("exported_at") <= F.lit(cutoff))
        if previous is not None:
            part = part.where(F.col("exported_at") > F.lit(previous))
        merge_batch(part, store, table=table)
        previous = cutoff
    return store.read(table).select(*RAW_LEDGER_SCHEMA.fieldNames())

