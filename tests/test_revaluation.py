"""Year-end revaluation over two year ends, worked out by hand. All invoices and rates are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ksiega.plans.loading import load_ledger
from ksiega.plans.revaluation import fx_year_end_revaluation
from ksiega.plans.staging import stage_lines
from ksiega.schemas import CHART_SCHEMA
from tests.ledger_rows import export_row, frame
from tests.test_golden_ledger import CHART

CUSTOMER, SUPPLIER = "200-KLIENT-00000001", "210-DOSTAWCA-00000002"


def _line(n, doc, typ, posted, debit, credit, pln, original, currency="EUR", text="", number=""):
    row = list(export_row("gl_b001_202201_1.csv", n, doc, typ, posted, debit, credit, pln, currency,
                          description=text, invoice=number))
    row[9] = original  # the amount in the line's currency
    return tuple(row)


def revalued(spark, rows, rates):
    raw = load_ledger(frame(spark, rows))
    stg = stage_lines(raw, spark.createDataFrame(CHART, CHART_SCHEMA), keep_trace=True)
    table = spark.createDataFrame(rates, "rate_id long, currency string, rate_date date, mid_rate decimal(18,6)")
    return sorted(tuple(r) for r in fx_year_end_revaluation(stg, table).collect())


def test_two_year_ends(spark):
    rows = [
        _line(1, "FS/1", "FS", "10.05.2022", CUSTOMER, "700", "450", "100", "eur ", number="N/1"),
        _line(2, "WB/1", "WB", "20.12.2022", "131", CUSTOMER, "150", "150", "PLN", "Zaplata N/1"),
        _line(3, "WB/2", "WB", "05.01.2023", "131", CUSTOMER, "300", "300", "PLN", "N/1 reszta"),
        _line(4, "FV/1", "FV", "01.02.2023", "401", SUPPLIER, "1000", "300", "USD", number="Z9"),
        _line(5, "WB/3", "WB", "02.02.2023", SUPPLIER, "131", "333", "333", "PLN", "za Z9"),
        _line(6, "WB/4", "WB", "02.02.2024", SUPPLIER, "131", "10", "10", "PLN", "za Z9"),
        _line(7, "FV/2", "FV", "01.02.2023", "401", SUPPLIER, "50", "7", "XYZ"),
        _line(8, "FV/3", "FV", "01.02.2023", "401", SUPPLIER, "50", "50", "PLN"),
        _line(9, "FV/4", "FV", "31.02.2023", "401", SUPPLIER, "50", "50", "EUR"),
        _line(10, "NK/1", "FV", "01.03.2022", "401", SUPPLIER, "-50", "-50", "EUR"),
    ]
    rates = [(1, "EUR", dt.date(2022, 12, 30), D("4.70")), (2, "EUR", dt.date(2022, 12, 30), D("4.60")),
             (3, "EUR", dt.date(2023, 1, 2), D("9")), (4, "USD", dt.date(2023, 6, 1), D("4"))]
    end = {year: dt.date(year, 12, 31) for year in (2022, 2023, 2024)}
    assert revalued(spark, rows, rates) == [
        # 300 of 450 PLN are open, so 66.67 of 100 EUR, at the corrected rate.
        (end[2022], "receivable", "FS/1", CUSTOMER, "EUR", D("66.67"), D("300"), D("4.6"), D("306.68"), D("6.68")),
        # 667 of 1000 PLN, so 200.10 of 300 USD; a year later 657, so 197.10.
        (end[2023], "payable", "FV/1", SUPPLIER, "USD", D("200.10"), D("667"), D("4"), D("800.40"), D("133.40")),
        (end[2023], "payable", "FV/2", SUPPLIER, "XYZ", D("7"), D("50"), None, None, None),
        (end[2024], "payable", "FV/1", SUPPLIER, "USD", D("197.10"), D("657"), D("4"), D("788.40"), D("131.40")),
        (end[2024], "payable", "FV/2", SUPPLIER, "XYZ", D("7"), D("50"), None, None, None),
    ]


def test_halves_are_rounded_up_exactly(spark):
    # 0.03 x 1.50 / 9 = 0.005; a nearby quotient just below the half is not.
    rows = [_line(1, "FV/1", "FV", "01.02.2023", "401", SUPPLIER, "9", "0,03", number="A"),
            _line(2, "WB/1", "WB", "02.02.2023", SUPPLIER, "131", "7,50", "7,50", "PLN", "A"),
            _line(3, "FV/2", "FV", "01.02.2023", "401", SUPPLIER, "9000000,01", "30000", number="B"),
            _line(4, "WB/2", "WB", "02.02.2023", SUPPLIER, "131", "8999998,51", "8999998,51", "PLN", "B")]
    assert [r[5] for r in revalued(spark, rows, [])] == [D("0.01"), D("0.00")]


def test_empty_ledger(spark):
    assert revalued(spark, [], []) == []
