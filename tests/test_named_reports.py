"""Folders of CSV files, tables by name, simultaneous audits and the outcome of refreshes."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ksiega.plans import refresh
from ksiega.schemas import CHART_SCHEMA, EXPORT_HEADERS
from ksiega.sources.audit import LoadAudit
from ksiega.sources.csv_export import scan_export_files, scan_export_folder, validate_export_files
from ksiega.sources.store import TableStore
from tests.compare import assert_same_rows, spark_rows
from tests.ledger_rows import frame, golden_rows
from tests.test_golden_ledger import CHART

HEADER = ";".join(EXPORT_HEADERS)


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def _line(amount: str, posted: str = "15.01.2021") -> str:
    """An invoice line, made up for the tests."""
    return f"A1;FV;{posted};{posted};401;210-DOSTAWCA-1;{amount};PLN;{amount};1;x;Party;101;F1;2021-01;me;{posted} 10:00"


def _deliver(files: dict[str, str]) -> str:
    folder = _fresh("csv")
    for name, body in files.items():
        Path(folder, name).write_bytes(body.encode("utf-8"))
    return folder


def test_large_file_is_shared_among_tasks_with_right_positions(spark):
    body = HEADER + "\r\n" + "".join(_line(str(i)) + ("\r\n\r\n" if i % 7 == 0 else "\n") for i in range(1, 400))
    files = {"big one+é.csv": body, "blank first.csv": "\n" + HEADER + "\n" + _line("1"), "empty.csv": "",
             "header.csv": HEADER, "short.csv": "Nr_dok;Kwota\n1;2\n", "inner\tcr.csv": f" {HEADER} \na\rb;c;" + ";" * 20}
    as_rows = spark.createDataFrame(list(files.items()), "file_name string, body string")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        validation, lines = scan_export_folder(spark, _deliver(files))
        tasks = spark.read.text(_deliver({"a": body})).rdd.getNumPartitions()
        assert tasks > 10
        assert_same_rows(spark_rows(lines), spark_rows(scan_export_files(as_rows)))
        assert_same_rows(spark_rows(validation), spark_rows(validate_export_files(as_rows)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_refresh_from_folder_names_tables_for_later_sessions(spark):
    root = _fresh("named")
    store, audit = TableStore(spark, root), LoadAudit(spark, root + "/_audit")
    chart = spark.createDataFrame(CHART, CHART_SCHEMA)
    first = _deliver({"a.csv": "\n".join([HEADER, _line("100"), _line("20", "01.02.2022")]), "bad.csv": "x"})
    expected = [(1, "0", "100", "-100"), (2, "0", "20", "-20")]
    for _ in range(2):  # the second run changes nothing
        assert_same_rows(spark_rows(refresh.refresh_from_csv_folder(spark, first, chart, store, audit)), expected)
    nothing = _deliver({"header.csv": HEADER})
    assert_same_rows(spark_rows(refresh.refresh_from_csv_folder(spark, nothing, chart, store, audit)), expected)
    assert sorted(r.status for r in audit.file_records().collect()) == ["error"] * 2 + ["success"] * 3
    later = f"""
from pyspark.sql import SparkSession
from ksiega.plans.refresh import open_reports
from ksiega.sources.store import TableStore
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {_fresh("later")!r}).getOrCreate())
names = open_reports(spark, TableStore(spark, {root!r}))
print("ROWS", [(n, spark.sql("SELECT * FROM " + n).count()) for n in names])
"""
    run = subprocess.run([sys.executable, "-c", later], capture_output=True, text=True, timeout=300,
                         cwd=Path(__file__).parents[1], env=os.environ)
    found = [line for line in run.stdout.splitlines() if line.startswith("ROWS")]
    assert found == ["ROWS " + str([("raw.raw_ledger", 2), ("chart_of_accounts", len(CHART)), ("mart_pl_by_period", 2),
                                    ("mart_accounts_payable", 2), ("mart_vat_summary", 0), ("stg_ledger", 2)])], run.stderr


def test_name_of_a_table_with_its_own_data_is_left_alone(spark):
    from ksiega.sources.catalog import name_stored_table

    store = TableStore(spark, _fresh("owned"))
    store.replace("mine", spark.range(2))
    spark.sql("CREATE TABLE someones (id BIGINT) USING parquet")
    with pytest.raises(ValueError):
        name_stored_table(store, "mine", "someones")
    assert spark.table("someones").count() == 0


def test_simultaneous_audits_lose_nothing(spark):
    root = _fresh("audit")

    def write(writer: int) -> None:
        for n in range(3):
            LoadAudit(spark, root).record_error(f"{writer}-{n}", ValueError("made up"))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, range(8)))
    assert sorted(r.file_name for r in LoadAudit(spark, root).file_records().collect()) == sorted(
        f"{w}-{n}" for w in range(8) for n in range(3))


def _tables(spark, rows) -> str:
    folder = _fresh("tables")
    frame(spark, rows).write.parquet(f"{folder}/ledger_export.parquet")
    spark.createDataFrame(CHART, CHART_SCHEMA).write.parquet(f"{folder}/account_chart.parquet")
    return folder


def test_outcome_of_a_refresh_is_recorded(spark):
    store = TableStore(spark, _fresh("outcome"))
    audit = LoadAudit(spark, store.root + "/_audit")
    # A first export without lines: nothing to load, nothing to fault.
    results = refresh.refresh_reports(spark, _tables(spark, []), store, audit)
    assert results.count() == 23 and not store.exists("raw_ledger")
    refresh.refresh_reports(spark, _tables(spark, golden_rows()), store, audit, raise_on_failure=False)
    assert [r.outcome for r in refresh.refresh_runs(store).orderBy("run_id").collect()] == ["passed", "failed"]
