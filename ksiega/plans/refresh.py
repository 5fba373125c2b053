"""End-to-end refresh: load, seed, stage, check, rebuild the marts, check again.

Every stored table is replaced atomically, so a stop at any point leaves each
table with either its previous or its new complete contents. A journal
records the steps each run completed; a rerun on the same, unchanged input
resumes at the first step not yet done and repeats all that follow. The marts are rebuilt only when all staging
checks pass; otherwise they keep their previous contents and the mart checks
are reported as not run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ksiega.plans.checks import BALANCE_TOLERANCE, VAT_BOUND, mart_checks, staging_checks
from ksiega.plans.files import load_export_folder
from ksiega.plans.loading import store_raw_ledger
from ksiega.plans.marts import mart_accounts_payable, mart_pl_by_period, mart_vat_summary
from ksiega.plans.staging import seed_chart, stage_view, stg_ledger
from ksiega.schemas import RAW_LEDGER_SCHEMA
from ksiega.sources.audit import LoadAudit
from ksiega.sources.catalog import TABLE_NAMES, name_stored_tables
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_account_chart, read_ledger_export

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
_JOURNAL = "refresh_journal"
_JOURNAL_SCHEMA = "run_id string, source string, step string, table_version string, outcome string"
# The stored table each step writes; a resumed run trusts a done step only
# while that table is still at the version the step wrote.
STEP_TABLES = {"load": "raw_ledger", "seed": "chart_of_accounts",
               "mart_pl_by_period": "mart_pl_by_period",
               "mart_accounts_payable": "mart_accounts_payable",
               "mart_vat_summary": "mart_vat_summary"}
MARTS = {"mart_pl_by_period": mart_pl_by_period, "mart_accounts_payable": mart_accounts_payable,
         "mart_vat_summary": mart_vat_summary}


class ChecksFailed(RuntimeError):
    """A refresh whose checks failed; ``results`` holds every check's outcome."""

    def __init__(self, results: DataFrame, stage: str):
        self.results = results
        super().__init__(f"{stage} checks failed")


class RefreshJournal:
    """Steps completed by each refresh run, kept as an append-only stored table."""

    def __init__(self, store: TableStore):
        self.store = store

    def _rows(self) -> list:
        if not self.store.exists(_JOURNAL):
            return []
        return self.store.read(_JOURNAL).collect()

    def resume_or_start(self, source: str) -> tuple[str, set[str]]:
        """The latest unfinished run on ``source`` with its still-valid done steps, or a new run."""
        runs: dict[str, dict[str, str | None]] = {}
        for r in self._rows():
            if r.source == source:
                runs.setdefault(r.run_id, {})[r.step] = r.table_version
        open_runs = sorted(rid for rid, steps in runs.items() if "finished" not in steps)
        if not open_runs:
            return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", set()
        run_id = open_runs[-1]
        done = set()
        for step, version in runs[run_id].items():
            table = STEP_TABLES.get(step)
            if table is None or self.store.version(table) == version:
                done.add(step)
        return run_id, done

    def mark(self, run_id: str, source: str, step: str, outcome: str | None = None) -> None:
        table = STEP_TABLES.get(step)
        version = self.store.version(table) if table else None
        row = self.store.spark.createDataFrame([(run_id, source, step, version, outcome)], _JOURNAL_SCHEMA)
        self.store.append(_JOURNAL, row, batch=f"{run_id}/{step}")


def refresh_runs(store: TableStore) -> DataFrame:
    """Finished refresh runs with their outcome, 'passed' or 'failed': run_id, source, outcome."""
    if not store.exists(_JOURNAL):
        return store.spark.createDataFrame([], "run_id string, source string, outcome string")
    return store.read(_JOURNAL).where("step = 'finished'").select("run_id", "source", "outcome")


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """The folder with a digest of its input files' paths, sizes and times of change.

    A run is resumed only on the same input; new or changed files start a new one.
    """
    digests = []
    for table in ("ledger_export", "account_chart"):
        # Without the column of contents this only lists the files; no line is read.
        files = spark.read.format("binaryFile").load(f"{source_dir}/{table}.parquet").select(
            "path", "length", "modificationTime")
        n, total = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        digests.append(f"{n}:{total}")
    return f"{source_dir}#{'/'.join(digests)}"


def refresh_reports(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                    audit: LoadAudit | None = None, bound: float = VAT_BOUND,
                    tolerance: float = BALANCE_TOLERANCE, raise_on_failure: bool = True,
                    before_step: Callable[[str], None] | None = None) -> DataFrame:
    """Refresh raw ledger, chart and marts from a tables folder; returns the 23 check rows.

    ``before_step`` is called with each step's name before it runs (for
    monitoring; raising there stops the run like a crash would). The run is
    recorded as failed when a check fails (see ``refresh_runs``), whether or not
    that is raised.
    """
    store = store or TableStore(spark)
    audit = audit or LoadAudit(spark)
    journal = RefreshJournal(store)
    source = input_fingerprint(spark, source_dir)
    run_id, done = journal.resume_or_start(source)

    def step(name: str, work: Callable[[], object]) -> None:
        if name in done:
            return
        done.clear()  # whatever follows was built on what this step replaces
        if before_step:
            before_step(name)
        work()
        journal.mark(run_id, source, name)

    step("load", lambda: store_raw_ledger(read_ledger_export(spark, source_dir), store, audit))
    step("seed", lambda: seed_chart(read_account_chart(spark, source_dir), store))
    # A first export without lines stores nothing.
    raw = store.read("raw_ledger") if store.exists("raw_ledger") else spark.createDataFrame([], RAW_LEDGER_SCHEMA)
    stg = stg_ledger(raw, store.read("chart_of_accounts"))
    stg.createOrReplaceTempView("stg_ledger")
    staged_rows = staging_checks(stg, tolerance).collect()
    staging_ok = all(r.passed for r in staged_rows)
    if staging_ok:
        for name, build in MARTS.items():
            step(name, lambda name=name, build=build: store.replace(name, build(stg)))
        mart_rows = mart_checks(*[store.read(n) for n in MARTS], bound=bound).collect()
    else:
        not_run = mart_checks(*[stg.limit(0).selectExpr(*_empty_columns(n)) for n in MARTS],
                              bound=bound).collect()
        mart_rows = [(r.table_name, r.check_name, r.column_name, None, None) for r in not_run]
    if before_step:
        before_step("finished")
    failed = [r for r in staged_rows + mart_rows if r[4] is False]
    journal.mark(run_id, source, "finished", "failed" if failed else "passed")
    results = spark.createDataFrame([tuple(r) for r in staged_rows] + [tuple(r) for r in mart_rows],
                                    CHECK_SCHEMA)
    if raise_on_failure and failed:
        raise ChecksFailed(results, "staging" if not staging_ok else "mart")
    return results


def _empty_columns(mart: str) -> list[str]:
    """Typed placeholder columns of a mart, used to list its checks without data."""
    columns = {
        "mart_pl_by_period": ["CAST(NULL AS INT) AS posting_month_num",
                              "CAST(NULL AS DECIMAL(28,2)) AS total_revenue",
                              "CAST(NULL AS DECIMAL(28,2)) AS total_cost",
                              "CAST(NULL AS DECIMAL(28,2)) AS revenue_minus_cost"],
        "mart_accounts_payable": ["CAST(NULL AS STRING) AS document_number",
                                  "CAST(NULL AS STRING) AS payment_status"],
        "mart_vat_summary": ["CAST(NULL AS INT) AS posting_month_num",
                             "CAST(NULL AS STRING) AS vat_category",
                             "CAST(NULL AS DECIMAL(30,4)) AS total_vat",
                             "CAST(NULL AS BIGINT) AS document_count"],
    }
    return columns[mart]


def refresh_from_csv_folder(spark: SparkSession, folder: str, chart: DataFrame, store: TableStore | None = None,
                            audit: LoadAudit | None = None, strict: bool = False) -> DataFrame:
    """Load a folder of CSV export files, rebuild the three marts and name all tables; returns the P&L by its name.

    Files in error are recorded and skipped; with ``strict`` they stop the refresh
    before any table changes. No data-quality checks run. A folder without any data
    line leaves all tables as they are.
    """
    store = store or TableStore(spark)
    raw, replaced = load_export_folder(spark, folder, store, audit or LoadAudit(spark), strict)
    if replaced:
        stg = stg_ledger(raw, seed_chart(chart, store))
        for name, build in MARTS.items():
            store.replace(name, build(stg))
    if not store.exists("mart_pl_by_period"):
        return mart_pl_by_period(stg_ledger(raw, chart))
    name_stored_tables(store)
    return spark.table(TABLE_NAMES["mart_pl_by_period"])


def open_reports(spark: SparkSession, store: TableStore | None = None) -> list[str]:
    """Make the stored tables and the staging view of earlier sessions queryable by name; returns the names."""
    store = store or TableStore(spark)
    names = name_stored_tables(store)
    if store.exists("raw_ledger") and store.exists("chart_of_accounts"):
        stage_view(store)
        names.append("stg_ledger")
    return names


# -- jobs over a folder of delivered tables -----------------------------------

def run_refresh_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh everything and return the check report (failed checks are reported, not raised)."""
    return refresh_reports(spark, source_dir, raise_on_failure=False)
