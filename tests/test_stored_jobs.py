"""Stored tables, resumable refresh, incremental loads, upserts and the streaming sink."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ksiega.plans import incremental, loading, marts, refresh, staging
from ksiega.schemas import CHART_SCHEMA, RAW_LEDGER_SCHEMA
from ksiega.sources.audit import LoadAudit
from ksiega.sources.store import TableStore
from tests.compare import assert_same_rows, spark_rows
from tests.ledger_rows import export_row, frame, golden_rows
from tests.test_golden_ledger import CHART


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


@pytest.fixture()
def store(spark):
    return TableStore(spark, _fresh("store"))


def clean_rows():
    return [r for r in golden_rows() if not r[3].startswith("X")]


@pytest.fixture(scope="module")
def tables_dir(spark):
    """A tables folder holding a clean ledger and the chart."""
    folder = _fresh("tables")
    frame(spark, clean_rows()).write.parquet(os.path.join(folder, "ledger_export.parquet"))
    spark.createDataFrame(CHART, CHART_SCHEMA).write.parquet(
        os.path.join(folder, "account_chart.parquet"))
    return folder


def test_replace_is_atomic(spark, store):
    first = spark.range(3).withColumnRenamed("id", "n")
    store.replace("t", first)
    failing = spark.range(5).select(
        F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("n"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.n for r in TableStore(spark, store.root).read("t").collect()) == [0, 1, 2]


def test_append_same_batch_supersedes(spark, store):
    store.append("a", spark.range(2), "b1")
    store.append("a", spark.range(3), "b2")
    store.append("a", spark.range(3), "b1")
    reader = TableStore(spark, store.root)
    assert reader.read("a").count() == 6
    assert reader.read("a", exclude_batch="b2").count() == 3
    assert reader.batches("a") == {"b1", "b2"}


def test_refresh_resumes_after_stop(spark, tables_dir):
    root = _fresh("refresh")
    seen: list[str] = []

    def stop_at_payables(step: str) -> None:
        seen.append(step)
        if step == "mart_accounts_payable":
            raise RuntimeError("stopped")

    store = TableStore(spark, root)
    audit = LoadAudit(spark, root + "/_audit")
    with pytest.raises(RuntimeError):
        refresh.refresh_reports(spark, tables_dir, store, audit, before_step=stop_at_payables)
    after_stop = TableStore(spark, root)
    assert after_stop.exists("mart_pl_by_period") and not after_stop.exists("mart_accounts_payable")

    resumed: list[str] = []
    result = refresh.refresh_reports(spark, tables_dir, TableStore(spark, root), audit,
                                     before_step=resumed.append)
    assert resumed == ["mart_accounts_payable", "mart_vat_summary", "finished"]
    assert result.count() == 23 and all(r.passed for r in result.collect())

    final = TableStore(spark, root)
    raw = loading.load_ledger(frame(spark, clean_rows()))
    stg = staging.stg_ledger(raw, spark.createDataFrame(CHART, CHART_SCHEMA))
    assert_same_rows(spark_rows(final.read("raw_ledger")), spark_rows(raw))
    for name, build in [("mart_pl_by_period", marts.mart_pl_by_period),
                        ("mart_accounts_payable", marts.mart_accounts_payable),
                        ("mart_vat_summary", marts.mart_vat_summary)]:
        assert_same_rows(spark_rows(final.read(name)), spark_rows(build(stg)))
    # A stop, then another job replaces the raw ledger: the resumed run loads again.
    def stop_at_vat(step: str) -> None:
        if step == "mart_vat_summary":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh_reports(spark, tables_dir, TableStore(spark, root), audit,
                                before_step=stop_at_vat)
    TableStore(spark, root).replace("raw_ledger", raw.limit(3))
    redone: list[str] = []
    refresh.refresh_reports(spark, tables_dir, TableStore(spark, root), audit,
                            before_step=redone.append)
    assert redone == ["load", "seed", *refresh.MARTS, "finished"]
    assert TableStore(spark, root).read("raw_ledger").count() == raw.count()
    # A later run starts afresh and runs every step.
    again: list[str] = []
    refresh.refresh_reports(spark, tables_dir, TableStore(spark, root), audit,
                            before_step=again.append)
    assert again[:2] == ["load", "seed"]


def test_failed_staging_checks_keep_old_marts(spark, tables_dir):
    root = _fresh("refresh-fail")
    store = TableStore(spark, root)
    audit = LoadAudit(spark, root + "/_audit")
    refresh.refresh_reports(spark, tables_dir, store, audit)
    before = spark_rows(TableStore(spark, root).read("mart_pl_by_period"))

    faulty = _fresh("tables-faulty")
    frame(spark, golden_rows()).write.parquet(os.path.join(faulty, "ledger_export.parquet"))
    spark.createDataFrame(CHART, CHART_SCHEMA).write.parquet(
        os.path.join(faulty, "account_chart.parquet"))
    with pytest.raises(refresh.ChecksFailed) as failure:
        refresh.refresh_reports(spark, faulty, TableStore(spark, root), audit)
    rows = failure.value.results.collect()
    marts_rows = [r for r in rows if r.table_name != "stg_ledger"]
    assert len(rows) == 23 and all(r.failures is None and r.passed is None for r in marts_rows)
    assert spark_rows(TableStore(spark, root).read("mart_pl_by_period")) == before


def _two_deliveries(spark):
    """Golden lines split over two files exported a month apart, the first delivered twice."""
    early = [export_row("gl_b001_202101_1.csv", i, *g[3:10])
             for i, g in enumerate(golden_rows(False)[:9], 1)]
    late = [export_row("gl_b001_202101_2.csv", i, *g[3:10], exported_at=dt.datetime(2021, 5, 3))
            for i, g in enumerate(golden_rows(False)[9:], 1)]
    again = [r[:2] + (dt.datetime(2021, 6, 1),) + r[3:] for r in early]
    return frame(spark, early + late + again)


def test_incremental_load_converges(spark):
    export = _two_deliveries(spark)
    store = TableStore(spark, _fresh("incr"))
    audit = LoadAudit(spark, store.root + "/_audit")
    incremental.load_new_files(export, store, audit, until=dt.datetime(2021, 4, 30))
    incremental.load_new_files(export, store, audit, until=dt.datetime(2021, 4, 30))
    incremental.load_new_files(export, store, audit)
    final = incremental.load_new_files(export, TableStore(spark, store.root), audit)
    assert_same_rows(spark_rows(final.select(*RAW_LEDGER_SCHEMA.fieldNames())),
                     spark_rows(loading.load_ledger(export)))
    assert audit.reports().count() == 4


def test_merge_upsert_later_row_wins(spark):
    store = TableStore(spark, _fresh("merge"))
    base = golden_rows(False)[:4]
    incremental.merge_batch(frame(spark, base), store)
    changed = list(base[1])
    changed[2] = dt.datetime(2021, 5, 1)
    changed[11] = "999"
    stale = list(base[2])
    stale[2] = dt.datetime(2021, 1, 1)
    stale[11] = "1"
    new_line = export_row(base[0][0], 99, "A9", "FV", "01.02.2021", "401", "210-DOSTAWCA-1",
                          "5", "PLN")
    incremental.merge_batch(frame(spark, [tuple(changed), tuple(stale), new_line]), store)
    got = {(r.line_no, str(r.amount_pln_raw)) for r in store.read(incremental.MERGED_TABLE).collect()}
    assert got == {(1, "1000.0000"), (2, "999.0000"), (3, "500.5000"), (4, "300.0000"),
                   (99, "5.0000")}


def test_refresh_starts_over_on_new_input(spark, tables_dir, tmp_path):
    """A run stopped on the old input is not resumed once another file has arrived."""
    root, folder = _fresh("refresh-input"), str(tmp_path)
    export = spark.read.parquet(f"{tables_dir}/ledger_export.parquet").limit(500)
    export.write.parquet(f"{folder}/ledger_export.parquet")
    spark.read.parquet(f"{tables_dir}/account_chart.parquet").write.parquet(f"{folder}/account_chart.parquet")
    audit = LoadAudit(spark, f"{root}/audit")

    def stop(step: str) -> None:
        if step == "mart_pl_by_period":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh_reports(spark, folder, TableStore(spark, root), audit, before_step=stop)
    before = TableStore(spark, root).read("raw_ledger").count()
    export.limit(1).withColumn("export_file", F.lit("late.csv")).write.mode("append").parquet(
        f"{folder}/ledger_export.parquet")
    steps: list[str] = []
    refresh.refresh_reports(spark, folder, TableStore(spark, root), audit, before_step=steps.append,
                            raise_on_failure=False)
    assert steps[0] == "load"
    assert TableStore(spark, root).read("raw_ledger").count() == before + 1
