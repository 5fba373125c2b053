"""Each job against its reference SQL (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from ksiega.plans import ledgers, loading, parties, quality
from ksiega.plans.sql import reference_sql
from ksiega.sources.tables import read_account_chart, read_ledger_export
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def export(spark):
    return read_ledger_export(spark, data_dir())


@pytest.fixture(scope="module")
def chart(spark):
    return read_account_chart(spark, data_dir())


@pytest.fixture(scope="module")
def raw(export):
    return loading.load_ledger(export).cache()


CASES = {
    "raw_ledger": lambda s: s["raw"],
    "seed_chart_of_accounts": lambda s: s["chart"],
    "rejected_lines": lambda s: quality.rejected_lines(s["raw"]),
    "redelivered_files": lambda s: quality.redelivered_files(s["export"]),
    "identical_line_groups": lambda s: quality.identical_line_groups(s["export"]),
    "period_mismatch_lines": lambda s: quality.period_mismatch_lines(s["raw"]),
    "late_entries": lambda s: quality.late_entries(s["raw"]),
    "fx_rate_consistency": lambda s: quality.fx_rate_consistency(s["raw"]),
    "column_profile": lambda s: quality.column_profile(s["export"]),
    "document_summary": lambda s: quality.document_summary(s["raw"]),
    "load_reconciliation": lambda s: quality.load_reconciliation(s["export"]),
    "document_type_counts_by_month": lambda s: quality.document_type_counts_by_month(s["export"]),
    "late_supplement_impact": lambda s: quality.late_supplement_impact(s["export"]),
    "monthly_activity_by_user": lambda s: quality.monthly_activity_by_user(s["raw"]),
    "account_running_balance": lambda s: ledgers.account_running_balance(s["raw"]),
    "tax_id_validation": lambda s: parties.tax_id_validation(s["export"]),
    "counterparty_master": lambda s: parties.counterparty_master(s["raw"]),
    "counterparty_name_variants": lambda s: parties.counterparty_name_variants(s["export"]),
    "approx_heavy_counterparties": lambda s: parties.approx_heavy_counterparties(s["export"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(name, export, chart, raw, duck):
    frames = {"export": export, "chart": chart, "raw": raw}
    df = CASES[name](frames)
    expected = duck_rows(duck, reference_sql(name))
    assert len(expected) > 0 or name in {"identical_line_groups"}
    assert_same_rows(spark_rows(df), expected)
