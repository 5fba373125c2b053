"""Jobs read, parse and shuffle each line no more often than they need to; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ksiega.functions.accounts import account_parent
from ksiega.functions.parsing import parse_timestamp
from ksiega.operators import running
from ksiega.plans import incremental, loading, parties, payables, quality, refresh
from ksiega.schemas import CHART_SCHEMA
from ksiega.sources.audit import LoadAudit
from ksiega.sources.store import TableStore
from tests.ledger_rows import export_row, frame, golden_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _line(file: str, number: int, amount: str = "5", **more):
    return export_row(file, number, f"D{number}", "PK", "01.02.2021", "431", "231", amount, "PLN", **more)


@pytest.fixture(scope="module")
def export_files(spark) -> str:
    """A tables folder with the golden lines and an empty chart."""
    folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    frame(spark, golden_rows()).write.parquet(f"{folder}/ledger_export.parquet")
    spark.createDataFrame([], CHART_SCHEMA).write.parquet(f"{folder}/account_chart.parquet")
    return folder


def test_files_with_copies_are_found_by_blocks_of_lines(spark):
    rows = [_line("whole.csv", i) for i in range(1, 200)]
    rows += [_line("edge.csv", i) for i in (63, 64, 127, 128, 64)]
    rows += [_line("apart.csv", i) for i in (1, 65, 129)]
    found = loading.files_with_copies(frame(spark, rows)).collect()
    assert [r.export_file for r in found] == ["edge.csv"]


def test_a_date_is_matched_once(spark):
    df = spark.createDataFrame([("1.2.2021 7:05",)], "t string").select(parse_timestamp("t").alias("d"))
    assert df.first().d == dt.datetime(2021, 2, 1, 7, 5)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 1 and "split(" not in plan


def test_load_reports_read_the_stored_lines(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-report-", dir="/tmp")
    reported = []
    monkeypatch.setattr(incremental, "load_report", lambda df: reported.append(df) or loading.load_report(df))
    incremental.load_new_files(frame(spark, golden_rows()), TableStore(spark, root), LoadAudit(spark, f"{root}/audit"))
    assert reported[0].inputFiles() and all(root in f for f in reported[0].inputFiles())


def test_latest_lines_groups_only_files_with_copies(spark):
    later = dt.datetime(2021, 5, 1)
    export = frame(spark, [_line("a.csv", 1), _line("b.csv", 1), _line("b.csv", 1, "7", exported_at=later)])
    latest = incremental.latest_lines(export)
    assert sorted((r.export_file, r.kwota_pln) for r in latest.collect()) == [("a.csv", "5"), ("b.csv", "7")]
    assert "LeftAnti" in _plan(latest)


def test_running_sums_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 2)
    df = spark.range(100).select(F.lit("a").alias("account"), "id")
    sums = running.running_sums(df, "account", ["id"], {"total": F.col("id")})
    assert ", 51)" in _plan(sums)
    assert [r.total for r in sums.orderBy("id").collect()] == [i * (i + 1) // 2 for i in range(100)]


def test_identical_lines_are_found_by_hash(spark):
    same = export_row("a.csv", 1, "D", "PK", "01.02.2021", "431", "231", "5", "PLN")
    rows = [same, ("a.csv", 2, *same[2:]), _line("a.csv", 3)]
    groups = quality.identical_line_groups(frame(spark, rows))
    assert [(r.nr_dok, r.copies) for r in groups.collect()] == [("D", 2)]
    assert "xxhash64" in _plan(groups)


def test_entities_are_built_from_pairs_cleaned_once(spark, export_files):
    entities = parties.counterparty_entity_resolution(spark.read.parquet(f"{export_files}/ledger_export.parquet"))
    assert not entities.inputFiles()


def test_a_date_takes_one_pattern_and_a_parent_account_no_array(spark):
    df = spark.createDataFrame([("1.2.2021", "210-DOSTAWCA-9")], "t string, a string").select(
        parse_timestamp("t").alias("d"), account_parent("a").alias("parent"))
    assert df.first() == (dt.datetime(2021, 2, 1), "210")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") + plan.count("regexp_replace(") == 1 and "split" not in plan


def test_pairs_of_days_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(payables, "DAY_PAIRS_PER_TASK", 1)
    day = dt.date(2021, 1, 1)
    rows = [("purchase_invoice", "400", "210-A", day + dt.timedelta(i)) for i in range(10)]
    rows += [("bank_statement", "210-A", "131", day + dt.timedelta(20 + i)) for i in range(10)]
    found = payables.days_outstanding_quantiles(spark.createDataFrame(
        rows, "document_category string, debit_account string, credit_account string, posting_date date"))
    assert [tuple(r) for r in found.collect()] == [("210-A", 100, 20, 25)]
    assert found.rdd.getNumPartitions() > 100


def _kept_for(spark, monkeypatch, folder, job):
    """The staged lines that a job keeps in the checkpoint folder."""
    kept, stage = [], payables.staged_once_from_tables
    monkeypatch.setattr(payables, "staged_once_from_tables", lambda *a, **b: kept.append(stage(*a, **b)) or kept[0])
    job(spark, folder)
    return kept[0]


def test_customer_aging_keeps_only_what_it_uses(spark, monkeypatch, export_files):
    kept = _kept_for(spark, monkeypatch, export_files, payables.run_customer_aging)
    assert "counterparty_name" not in kept.columns
    assert {r[0] for r in kept.select("document_category").distinct().collect()} <= {"sales_invoice", "bank_statement"}


def test_settlement_keeps_only_what_it_uses(spark, monkeypatch, export_files):
    kept = _kept_for(spark, monkeypatch, export_files, payables.run_settle_payments_fifo)
    assert kept.columns == list(payables.SETTLEMENT_COLUMNS)


def test_files_with_copies_are_looked_for_once(spark):
    export = frame(spark, [_line("twice.csv", i) for i in (1, 2, 2)] + [_line("once.csv", 1)])
    once = loading.lines_once(export)
    assert "bit_or" not in _plan(once)  # their names are a list by now
    assert sorted(map(tuple, once.select("export_file", "line_no").collect())) == [
        ("once.csv", 1), ("twice.csv", 1), ("twice.csv", 2)]


def test_the_state_of_the_input_is_read_from_its_files_alone(spark):
    root = tempfile.mkdtemp(prefix="run-input-", dir="/tmp")
    for table in ("ledger_export", "account_chart"):
        os.makedirs(f"{root}/{table}.parquet")
        with open(f"{root}/{table}.parquet/part-0.parquet", "wb") as out:
            out.write(b"not a table")  # made up for the test: reading any line would fail
    before = refresh.input_fingerprint(spark, root)
    assert before == refresh.input_fingerprint(spark, root)
    with open(f"{root}/ledger_export.parquet/part-1.parquet", "wb") as out:
        out.write(b"more")
    assert before != refresh.input_fingerprint(spark, root)
