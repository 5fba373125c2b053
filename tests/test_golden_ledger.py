"""The 17-line golden ledger with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ksiega.plans import checks, loading, marts, staging
from ksiega.schemas import CHART_SCHEMA
from tests.ledger_rows import frame, golden_rows

CHART = [
    ("401", "Materials", "cost", "operating_expense"),
    ("402", "Services", "cost", "operating_expense"),
    ("403", "Travel", "cost", "operating_expense"),
    ("405", "Rent", "cost", "operating_expense"),
    ("431", "Salaries", "cost", "payroll"),
    ("700", "Sales", "revenue", "operating_revenue"),
    ("222-1", "Output VAT", "vat", "output_vat"),
    ("222-0", "Output VAT export", "vat", "output_vat_export"),
    ("223-1", "Input VAT", "vat", "input_vat"),
    ("131", "Bank", "balance_sheet", "cash"),
    ("210", "Suppliers", "balance_sheet", "payables"),
    ("200", "Customers", "balance_sheet", "receivables"),
    ("231", "Employees", "balance_sheet", "payroll_clearing"),
    ("220", "Public", "balance_sheet", "tax_clearing"),
]


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(CHART, CHART_SCHEMA)


@pytest.fixture(scope="module")
def export(spark):
    return frame(spark, golden_rows())


def staged(export, chart, day_first=True):
    return staging.stg_ledger(loading.load_ledger(export, day_first), chart)


def test_row_counts(export, chart):
    raw = loading.load_ledger(export)
    assert raw.count() == 17
    assert staged(export, chart).count() == 16
    assert raw.where(F.col("amount_pln_raw").isNull()).count() == 1
    assert raw.where(F.col("posting_date_raw").isNull()).count() == 1


def test_load_report_counts(export):
    report = loading.load_report(loading.load_ledger(export)).first()
    assert report.null_amount_pln == 1
    assert report.null_dates == {"document_date_raw": 1, "posting_date_raw": 1, "entered_at_raw": 1}
    assert report.lines_per_type == {"FV": 6, "WB": 2, "FS": 4, "NK": 1, "PK": 3, "ZZ": 1}
    assert all([report.file_loaded, report.table_written, report.numbers_converted])


def test_pl_day_first(export, chart):
    rows = [tuple(r) for r in marts.mart_pl_by_period(staged(export, chart)).collect()]
    assert rows == [(1, D("6000.00"), D("1300.00"), D("4700.00")),
                    (2, D("-200.00"), D("500.50"), D("-700.50"))]


def test_pl_month_first(export, chart):
    rows = [tuple(r) for r in marts.mart_pl_by_period(staged(export, chart, False)).collect()]
    assert rows == [(1, D("6000.00"), D("1300.00"), D("4700.00")),
                    (2, D("-200.00"), D("0.00"), D("-200.00")),
                    (3, D("0.00"), D("500.50"), D("-500.50"))]


def test_pl_by_year_month_keeps_years_apart(export, chart):
    rows = [tuple(r) for r in marts.mart_pl_by_year_month(staged(export, chart)).collect()]
    assert rows == [(2021, 1, D("2000.00"), D("1300.00"), D("700.00")),
                    (2021, 2, D("-200.00"), D("500.50"), D("-700.50")),
                    (2022, 1, D("4000.00"), D("0.00"), D("4000.00"))]


def test_vat_summary(export, chart):
    rows = {tuple(r) for r in marts.mart_vat_summary(staged(export, chart)).collect()}
    assert rows == {(1, "input", D("230.0000"), 1), (1, "output", D("460.0000"), 1),
                    (3, "output_exp_0_pct", D("25000.0000"), 1)}


def test_accounts_payable(export, chart):
    ap = marts.mart_accounts_payable(staged(export, chart)).collect()
    assert len(ap) == 7
    days = sorted((r.document_number, r.payment_status, r.days_outstanding) for r in ap)
    assert days == [("A1", "paid", 10), ("A1", "paid", 10), ("A1", "paid", 42), ("A1", "paid", 42),
                    ("A2", "paid", -9), ("A2", "paid", 23), ("A3", "outstanding", 14)]


def test_fanout_matches_mart(export, chart):
    stg = staged(export, chart)
    fan = marts.payables_fanout_by_supplier(stg).agg(F.sum("mart_rows")).first()[0]
    assert fan == marts.mart_accounts_payable(stg).count()


def test_check_suite_failures(export, chart):
    stg = staged(export, chart)
    suite = checks.check_suite(stg, marts.mart_pl_by_period(stg), marts.mart_accounts_payable(stg),
                               marts.mart_vat_summary(stg)).collect()
    assert len(suite) == 23
    failed = sorted((r.table_name, r.check_name, r.column_name, r.failures)
                    for r in suite if not r.passed)
    assert failed == [("mart_vat_summary", "vat_bounds", "", 1),
                      ("stg_ledger", "accepted_values", "currency", 1),
                      ("stg_ledger", "double_entry", "", 1),
                      ("stg_ledger", "not_null", "posting_date", 1)]
    gaps = checks.check_double_entry(stg).collect()
    assert [(g.document_number, g.total_debit, g.total_credit) for g in gaps] == [
        ("X2", D("50.0000"), D("0.0000"))]


def test_clean_ledger_passes_all_checks(spark, chart):
    rows = [r for r in golden_rows() if not r[3].startswith("X")]
    stg = staged(frame(spark, rows), chart)
    suite = checks.check_suite(stg, marts.mart_pl_by_period(stg), marts.mart_accounts_payable(stg),
                               marts.mart_vat_summary(stg)).collect()
    assert len(suite) == 23 and all(r.passed for r in suite)


def test_staging_columns(export, chart):
    stg = staged(export, chart)
    assert stg.columns == staging.STG_COLUMNS
    s2 = stg.where(F.col("document_number") == "S2").first()
    assert (s2.is_in_pln, s2.account_category, s2.posting_date) == (False, "revenue",
                                                                   dt.date(2022, 1, 18))
    x2 = stg.where(F.col("document_number") == "X2").first()
    assert x2.debit_account_parent is None and x2.credit_group == ""
    n1 = stg.where(F.col("document_number") == "N1").first()
    assert n1.is_correction is True


def test_payables_checks_without_pairs_match_the_mart(spark, chart):
    # Made-up variant: one invoice line without a document number, paid twice.
    rows = golden_rows(False)
    blank_doc = list(rows[0])
    blank_doc[3] = None
    stg = staged(frame(spark, rows + [tuple(blank_doc[:1]) + (99,) + tuple(blank_doc[2:])]), chart)
    stg = stg.withColumn("document_number", F.when(F.col("document_number") == "",
                                                    F.lit(None)).otherwise(F.col("document_number")))
    from_pairs = checks.mart_checks(marts.mart_pl_by_period(stg), marts.mart_accounts_payable(stg),
                                    marts.mart_vat_summary(stg)).collect()
    from_lines = checks.mart_checks(marts.mart_pl_by_period(stg), None,
                                    marts.mart_vat_summary(stg), stg=stg).collect()
    assert sorted(map(tuple, from_pairs)) == sorted(map(tuple, from_lines))
    payables = [r for r in from_lines if r.table_name == "mart_accounts_payable"]
    assert [(r.check_name, r.failures) for r in sorted(payables)] == [
        ("accepted_values", 0), ("not_null", 2)]


def test_single_checks(export, chart):
    stg = staged(export, chart)
    assert [r.document_number for r in checks.check_not_null(stg, "posting_date").collect()] == ["X4"]
    bad = checks.check_accepted_values(stg, "currency", ["PLN", "EUR", "USD", "GBP", "CHF"]).collect()
    assert [(r.value, r.rows) for r in bad] == [("JPY", 1)]


def test_chart_from_csv(spark, tmp_path):
    from ksiega.sources.tables import read_chart_csv

    path = tmp_path / "chart.csv"
    path.write_text("account_code,account_name,account_category,account_type\n"
                    "222-1,Output VAT,vat,output_vat\n401,Materials,cost,operating_expense\n",
                    encoding="utf-8")
    rows = [tuple(r) for r in read_chart_csv(spark, str(path)).collect()]
    assert rows == [("222-1", "Output VAT", "vat", "output_vat"),
                    ("401", "Materials", "cost", "operating_expense")]
