"""Column names and schemas of the ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 export header names, in file order, as the ERP writes them.
EXPORT_HEADERS = [
    "Nr_dok", "Typ_dok", "Data_dok", "Data_ks", "Konto_Wn", "Konto_Ma", "Kwota", "Waluta",
    "Kwota_PLN", "Kurs", "Opis", "Podmiot", "NIP", "Nr_faktury", "Okres_ks", "Użytkownik",
    "Data_wpisu",
]

# The same 17 fields as columns of the ledger_export table, in the same order.
EXPORT_FIELDS = [
    "nr_dok", "typ_dok", "data_dok", "data_ks", "konto_wn", "konto_ma", "kwota", "waluta",
    "kwota_pln", "kurs", "opis", "podmiot", "nip", "nr_faktury", "okres_ks", "uzytkownik",
    "data_wpisu",
]

# Raw-ledger names of the 17 fields, in the same order.
RAW_FIELDS = [
    "document_number", "document_type", "document_date_raw", "posting_date_raw",
    "debit_account", "credit_account", "amount_original_raw", "currency", "amount_pln_raw",
    "exchange_rate_raw", "description", "counterparty_name", "counterparty_nip",
    "invoice_number", "accounting_period", "entered_by", "entered_at_raw",
]

DATE_FIELDS = ["document_date_raw", "posting_date_raw", "entered_at_raw"]
AMOUNT_FIELDS = ["amount_original_raw", "amount_pln_raw"]
RATE_FIELD = "exchange_rate_raw"

MONEY = T.DecimalType(20, 4)
RATE = T.DecimalType(18, 6)
PL_MONEY = T.DecimalType(28, 2)

_RAW_TYPES = {
    "document_date_raw": T.TimestampNTZType(),
    "posting_date_raw": T.TimestampNTZType(),
    "entered_at_raw": T.TimestampNTZType(),
    "amount_original_raw": MONEY,
    "amount_pln_raw": MONEY,
    "exchange_rate_raw": RATE,
}

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, _RAW_TYPES.get(n, T.StringType())) for n in RAW_FIELDS]
)

# The 17 fields as text, named as in the raw ledger: the shape of a scanned CSV file.
EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_FIELDS])

CHART_SCHEMA = T.StructType([
    T.StructField("account_code", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("account_category", T.StringType()),
    T.StructField("account_type", T.StringType()),
])

LEDGER_EXPORT_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("exported_at", T.TimestampNTZType())]
    + [T.StructField(n, T.StringType()) for n in EXPORT_FIELDS]
)

# Document types and their categories, as the reports name them.
DOCUMENT_CATEGORIES = {
    "FV": "purchase_invoice",
    "FS": "sales_invoice",
    "WB": "bank_statement",
    "PK": "journal_entry",
    "NK": "credit_note",
}
OTHER_CATEGORY = "other"
KNOWN_CURRENCIES = ["PLN", "EUR", "USD", "GBP", "CHF"]
VAT_CATEGORIES = ["output_exp_0_pct", "output", "input"]
