"""P&L restatements, marts published to a database, and classifiers with many codes.

All ledger rows are made up for the tests and their results worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ksiega.plans import loading, marts, staging
from ksiega.schemas import CHART_SCHEMA
from tests.ledger_rows import export_row, frame

FIRST, LATER = dt.datetime(2023, 2, 1), dt.datetime(2023, 5, 1)
LINES = [
    (FIRST, "S1", "FS", "10.01.2023", "700", "222-1", "100", "PLN"),
    (FIRST, "P1", "FV", "11.01.2023", "401", "210-A", "30,005", "PLN"),
    (LATER, "P2", "FV", "12.01.2023", "401", "210-A", "20", "PLN"),
    (LATER, "P3", "FV", "n/a", "401", "210-B", "5", "PLN"),
    (LATER, "V1", "FV", "10.03.2023", "223-1", "210-B", "7", "PLN"),
    (LATER, "B1", "WB", "12.02.2023", "210-A", "131", "50", "PLN"),
]


@pytest.fixture(scope="module")
def export(spark):
    rows = [export_row(f"gl_b001_{at:%Y%m}_1.csv", i, *line, exported_at=at)
            for i, (at, *line) in enumerate(LINES, start=1)]
    return frame(spark, rows + rows[:2])  # two lines were delivered twice


@pytest.fixture(scope="module")
def stg(spark, export):
    chart = spark.createDataFrame([("700", "Sales", "revenue", "sales"), ("401", "Costs", "cost", "operating_expense")],
                                  CHART_SCHEMA)
    return staging.stage_lines(loading.load_ledger(export), chart, keep_trace=True)


def test_months_are_restated_by_later_exports(stg, export):
    rows = marts.pl_restatements(stg, export).collect()
    assert {tuple(r) for r in rows if r.posting_month_num != 3} == {
        (2023, 1, FIRST, D("100.00"), D("30.01"), D("69.99"), None),
        (2023, 1, LATER, D("100.00"), D("50.01"), D("49.99"), D("-20.00")),
        (None, None, LATER, D("0.00"), D("5.00"), D("-5.00"), None)}
