"""Aging, payment exceptions, double bookings, VAT returns and rate deviations, worked out by hand.

All ledger rows and exchange rates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ksiega.plans import loading, marts, payables, quality, staging
from ksiega.schemas import CHART_SCHEMA
from tests.ledger_rows import export_row, frame

LINES = [
    # document, type, posting date, debit, credit, amount, currency, description, invoice
    ("S1", "FS", "01.01.2023", "200-KLIENT-1", "700", "100", "PLN", "", "F/1"),
    ("S1", "FS", "01.01.2023", "222-1", "220-KLIENT-1", "23,50", "PLN", "", "F/1"),
    ("S2", "FS", "01.04.2023", "200-KLIENT-1", "700", "50", "EUR", "", "F/2"),
    ("R1", "WB", "05.01.2023", "131", "200-KLIENT-1", "20", "PLN", "for F/1", ""),
    ("R2", "WB", "05.04.2023", "131", "200-KLIENT-1", "50", "PLN", "for F/2", ""),
    ("P1", "FV", "01.01.2023", "401", "210-A", "10", " eur", "", "fv 12/2023"),
    ("P2", "FV", "02.01.2023", "401", "210-A", "10", "PLN", "", "FV-12-2023"),
    ("P3", "FV", "02.01.2023", "223-1", "210-B", "7", "PLN", "", "77"),
    ("B1", "WB", "03.01.2023", "210-A", "131", "10", "PLN", "pays fv 12/2023 today", ""),
    ("B2", "WB", "n/a", "210-A", "131", "x", "PLN", "pays FV 12/2023", ""),
    ("B3", "WB", "03.01.2023", "210-C", "131", "1", "PLN", "77", ""),
]


@pytest.fixture(scope="module")
def raw(spark):
    return loading.load_ledger(frame(spark, [
        export_row("gl_b001_202301_1.csv", i, *line[:7], description=line[7], invoice=line[8])
        for i, line in enumerate(LINES, start=1)]))


@pytest.fixture(scope="module")
def stg(spark, raw):
    return staging.stage_lines(raw, spark.createDataFrame([], CHART_SCHEMA), keep_trace=True)


def test_customer_aging(stg):
    # S1 is 123.50 less 20, 90 days before S2, the latest invoice; S2 is paid.
    assert [tuple(r) for r in payables.customer_aging(stg).collect()] == [
        ("200-KLIENT-1", "61-90", D("103.5"), 1)]


def test_payment_exceptions(raw):
    rows = payables.payment_exceptions(raw).orderBy("line_no").collect()
    assert [(r.document_number, r.supplier_account, r.posting_date, r.amount_pln) for r in rows] == [
        ("B2", "210-A", None, None), ("B3", "210-C", dt.date(2023, 1, 3), D(1))]


def test_duplicate_purchase_invoices(stg):
    assert [tuple(r) for r in payables.duplicate_purchase_invoices(stg).collect()] == [
        ("210-A", "FV122023", 2, ["P1", "P2"], D(20), True)]


def test_vat_return_rounds_each_side(stg):
    rows = marts.vat_return_by_year_month(marts.mart_vat_by_year_month(stg)).collect()
    assert [tuple(r) for r in rows] == [(2023, 1, D(24), D(7), D(17))]


def test_fx_rate_deviations(spark, raw):
    def found(*rates):
        rows = spark.createDataFrame(
            [(i, "EUR", dt.date(2022, 12, day), D(rate)) for i, (day, rate) in enumerate(rates)],
            "rate_id long, currency string, rate_date date, mid_rate decimal(18,6)")
        return {(r.document_number, r.reference_rate) for r in quality.fx_rate_deviations(raw, rows).collect()}

    assert found((30, "4.5"), (30, "1.01")) == set()  # the correction is within 2 percent of 1
    assert found((30, "1.01"), (31, "4.5")) == {("P1", D("4.5")), ("S2", D("4.5"))}
    assert found() == {("P1", None), ("S2", None)}
