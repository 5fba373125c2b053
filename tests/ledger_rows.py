"""Small ledger_export tables built by the tests.

All rows are made up for the tests: invented documents, accounts and amounts
chosen so the expected reports can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from ksiega.schemas import LEDGER_EXPORT_SCHEMA

EXPORTED_AT = dt.datetime(2021, 4, 2, 8, 0)

# document, type, posting date, debit, credit, PLN amount text, currency
GOLDEN = [
    ("A1", "FV", "15.01.2021", "401", "210-DOSTAWCA-1", "1.000,00", "PLN"),
    ("A1", "FV", "15.01.2021", "223-1", "210-DOSTAWCA-1", "230", "PLN"),
    ("A2", "FV", "03.02.2021", "402", "210-DOSTAWCA-1", "500,50", "PLN"),
    ("A3", "FV", "20.01.2021", "405", "210-DOSTAWCA-2", "300", "PLN"),
    ("A4", "FV", "17.03.2021", "403", "131", "70", "PLN"),
    ("B1", "WB", "25.01.2021", "210-DOSTAWCA-1", "131", "1.230", "PLN"),
    ("B2", "WB", "26.02.2021", "210-DOSTAWCA-1", "131", "100", "PLN"),
    ("S1", "FS", "18.01.2021", "200-KLIENT-1", "700", "2000", "PLN"),
    ("S1", "FS", "18.01.2021", "700", "222-1", "2000", "PLN"),
    ("S1", "FS", "18.01.2021", "222-1", "220-KLIENT-1", "460", "PLN"),
    ("S2", "FS", "18.01.2022", "700", "222-0", "4000", "EUR"),
    ("N1", "NK", "22.02.2021", "700", "222-1", "-200", "PLN"),
    ("P1", "PK", "28.01.2021", "431", "231", "900", "PLN"),
    ("X1", "ZZ", "14.03.2021", "222-1", "222-0", "25.000", "PLN"),
    ("X2", "PK", "14.03.2021", "401-07", "", "50", "PLN"),
    ("X3", "FV", "16.03.2021", "401", "210-DOSTAWCA-2", "1 234,56", "PLN"),
    ("X4", "PK", "31.02.2021", "431", "231", "-10", "JPY"),
]
GOLDEN_FILE = "gl_b001_202101_1.csv"


def export_row(export_file, line_no, doc, typ, posted, debit, credit, amount, currency,
               exported_at=EXPORTED_AT, description="", invoice="", party="", nip=""):
    """One ledger_export row; dates and entry time follow the posting date."""
    return (export_file, line_no, exported_at, doc, typ, posted, posted, debit, credit, amount,
            currency, amount, "1", description, party, nip, invoice, "2021-01", "tester",
            f"{posted} 10:00")


def golden_rows(with_copies: bool = True) -> list[tuple]:
    rows = [export_row(GOLDEN_FILE, i, *g) for i, g in enumerate(GOLDEN, start=1)]
    if with_copies:
        # A second delivery of the first three lines: exact copies, same keys.
        rows += rows[:3]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, LEDGER_EXPORT_SCHEMA)
