"""Staging: journal lines with categories, calendar, parent accounts and chart columns.

Lines whose PLN amount did not parse are dropped here (lines with unparsed
dates stay). The chart of accounts is looked up by the debit account's parent
only, so the category of a line is the category of the account it debits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.functions.accounts import account_group, account_parent, document_category
from ksiega.operators.joins import broadcast_if_small
from ksiega.plans.loading import export_as_raw_text, load_ledger, type_raw_text
from ksiega.session import ensure_checkpoint_dir
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_account_chart, read_ledger_export

STG_COLUMNS = [
    "document_number", "document_category", "is_correction", "document_date", "posting_date",
    "posting_year", "posting_month_num", "debit_account", "credit_account",
    "debit_account_parent", "credit_account_parent", "debit_group", "credit_group",
    "amount_original", "currency", "is_in_pln", "amount_pln", "exchange_rate", "description",
    "counterparty_name", "counterparty_nip", "invoice_number", "accounting_period", "entered_by",
    "entered_at", "account_code", "account_name", "account_category", "account_type",
]


def stage_lines(raw: DataFrame, chart: DataFrame, keep_trace: bool = False,
                keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Staged lines; ``keep_trace`` keeps export_file and line_no in front, ``keep`` further raw columns."""
    posting = F.col("posting_date_raw").cast("date")
    lines = raw.where(F.col("amount_pln_raw").isNotNull()).select(
        *(["export_file", "line_no"] if keep_trace else []), *keep,
        "document_number",
        document_category("document_type").alias("document_category"),
        ((F.col("document_type") == "NK") | (F.col("amount_pln_raw") < 0)).alias("is_correction"),
        F.col("document_date_raw").cast("date").alias("document_date"),
        posting.alias("posting_date"),
        F.year(posting).alias("posting_year"),
        F.month(posting).alias("posting_month_num"),
        "debit_account",
        "credit_account",
        account_parent("debit_account").alias("debit_account_parent"),
        account_parent("credit_account").alias("credit_account_parent"),
        account_group("debit_account").alias("debit_group"),
        account_group("credit_account").alias("credit_group"),
        F.col("amount_original_raw").alias("amount_original"),
        "currency",
        F.col("currency").eqNullSafe("PLN").alias("is_in_pln"),
        F.col("amount_pln_raw").alias("amount_pln"),
        F.col("exchange_rate_raw").alias("exchange_rate"),
        "description", "counterparty_name", "counterparty_nip", "invoice_number",
        "accounting_period", "entered_by",
        F.col("entered_at_raw").alias("entered_at"),
    )
    dim = broadcast_if_small(chart.select("account_code", "account_name", "account_category",
                                          "account_type"))
    return lines.join(dim, lines["debit_account_parent"] == dim["account_code"], "left")


def stg_ledger(raw: DataFrame, chart: DataFrame) -> DataFrame:
    """The staging view's 29 columns."""
    return stage_lines(raw, chart).select(*STG_COLUMNS)


def staged_from_tables(spark: SparkSession, source_dir: str, keep_trace: bool = False,
                       day_first: bool = True) -> DataFrame:
    """Stage ledger_export against account_chart without storing anything."""
    raw = load_ledger(read_ledger_export(spark, source_dir), day_first)
    staged = stage_lines(raw, read_account_chart(spark, source_dir), keep_trace)
    return staged if keep_trace else staged.select(*STG_COLUMNS)


def staged_once_from_tables(spark: SparkSession, source_dir: str, keep_trace: bool = False,
                            categories: tuple[str, ...] = (), columns: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines kept in the checkpoint folder, for jobs that read them several times.

    A job that uses only some document categories or columns names them; nothing
    else is then parsed or stored.
    """
    ensure_checkpoint_dir(spark)
    staged = staged_from_tables(spark, source_dir, keep_trace)
    if categories:
        staged = staged.where(F.col("document_category").isin(*categories))
    return (staged.select(*columns) if columns else staged).checkpoint()


def staged_copies_from_tables(spark: SparkSession, source_dir: str,
                              day_first: bool = True) -> DataFrame:
    """Staged lines with redelivered copies still in: a plain scan, no shuffle.

    Only for results that copies cannot change, such as a maximum date.
    """
    raw = type_raw_text(export_as_raw_text(read_ledger_export(spark, source_dir)), day_first)
    return stage_lines(raw, read_account_chart(spark, source_dir)).select(*STG_COLUMNS)


def seed_chart(chart: DataFrame, store: TableStore) -> DataFrame:
    """Store the chart of accounts as the enrichment dimension, replacing all rows."""
    return store.replace("chart_of_accounts", chart.select(
        "account_code", "account_name", "account_category", "account_type"))


def stage_view(store: TableStore, view_name: str = "stg_ledger") -> DataFrame:
    """Expose staging as a temporary view over the stored raw ledger and chart."""
    staged = stg_ledger(store.read("raw_ledger"), store.read("chart_of_accounts"))
    staged.createOrReplaceTempView(view_name)
    return staged


# -- jobs over a folder of delivered tables -----------------------------------

def run_stg_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw ledger and chart, then return the staging view over them."""
    from ksiega.plans.loading import store_raw_ledger
    from ksiega.sources.audit import LoadAudit

    store = TableStore(spark)
    store_raw_ledger(read_ledger_export(spark, source_dir), store, LoadAudit(spark))
    seed_chart(read_account_chart(spark, source_dir), store)
    return stage_view(store)


def run_seed_chart_of_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store account_chart as chart_of_accounts; returns the stored rows."""
    return seed_chart(read_account_chart(spark, source_dir), TableStore(spark))
