"""Plan shape: built-in expressions only, no single-partition windows, a broadcast chart."""

from __future__ import annotations

import contextlib
import io

import pytest

from ksiega.plans import checks, ledgers, loading, marts, payables, quality, staging
from ksiega.sources.tables import read_account_chart, read_ledger_export
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stg_traced(spark):
    return staging.staged_from_tables(spark, data_dir("sf0.001"), keep_trace=True)


def _jobs(spark, stg_traced):
    stg = stg_traced.select(*staging.STG_COLUMNS)
    chart = read_account_chart(spark, data_dir("sf0.001"))
    export = read_ledger_export(spark, data_dir("sf0.001"))
    return {
        "pl": marts.mart_pl_by_period(stg),
        "ap": marts.mart_accounts_payable(stg),
        "vat": marts.mart_vat_summary(stg),
        "suite": checks.check_double_entry(stg),
        "trial": ledgers.trial_balance(stg, chart),
        "running": ledgers.account_running_balance(loading.raw_from_tables(spark, data_dir("sf0.001"))),
        "open_items": payables.ap_open_items(stg_traced),
        "fifo": payables.settle_payments_fifo(stg),
        "profile": quality.column_profile(export),
    }


def test_no_python_evaluation(spark, stg_traced):
    for name, df in _jobs(spark, stg_traced).items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_no_unpartitioned_window(spark, stg_traced):
    for name, df in _jobs(spark, stg_traced).items():
        for line in plan_text(df).splitlines():
            if line.strip().startswith("Arguments:") and "windowspecdefinition(" in line:
                assert "windowspecdefinition(specifiedwindowframe" not in line, name
            assert "Window [" not in line or "], [], [" not in line, name


def test_chart_is_broadcast(spark, stg_traced):
    text = plan_text(marts.mart_pl_by_period(stg_traced.select(*staging.STG_COLUMNS)))
    assert "BroadcastHashJoin" in text and "account_chart" in text
