"""Data-quality checks on staging and the marts.

Each single check returns its violations (no rows means it passes).
``check_suite`` evaluates all 23 checks with one aggregation pass per table:
staging is first reduced to counts per (category, currency, correction flag),
a few hundred rows at most, and every not-null and accepted-values check is
read off that summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.plans.marts import (
    ap_invoice_lines, ap_payment_lines, mart_pl_by_period, mart_vat_summary, payment_status,
)
from ksiega.plans.staging import staged_from_tables, staged_once_from_tables
from ksiega.schemas import DOCUMENT_CATEGORIES, KNOWN_CURRENCIES, OTHER_CATEGORY, VAT_CATEGORIES

# Largest document imbalance (PLN) the double-entry check tolerates.
BALANCE_TOLERANCE = 0.01
# Largest monthly gap between input and output VAT (PLN) the bound check tolerates.
VAT_BOUND = 20000

STAGING_NOT_NULL = ["document_number", "document_category", "posting_date", "amount_pln",
                    "currency", "is_correction", "debit_account", "credit_account"]
STAGING_ACCEPTED = {
    "document_category": list(DOCUMENT_CATEGORIES.values()) + [OTHER_CATEGORY],
    "currency": KNOWN_CURRENCIES,
    "is_correction": ["true", "false"],
}
PL_NOT_NULL = ["posting_month_num", "total_revenue", "total_cost", "revenue_minus_cost"]
AP_NOT_NULL = ["document_number"]
AP_ACCEPTED = {"payment_status": ["paid", "outstanding"]}
VAT_NOT_NULL = ["posting_month_num", "total_vat", "document_count"]
VAT_ACCEPTED = {"vat_category": VAT_CATEGORIES}

RESULT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "passed"]


# -- single checks ------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL ('' passes)."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact text), with row counts."""
    text = F.col(column).cast("string")
    return (df.where(text.isNotNull() & ~text.isin(values))
            .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def check_double_entry(stg: DataFrame, tolerance: float = BALANCE_TOLERANCE) -> DataFrame:
    """Documents whose debit-side and credit-side PLN totals differ by more than ``tolerance``.

    A line adds its amount to the debit side when it has a debit account and
    to the credit side when it has a credit account, so only one-sided lines
    open a gap.
    """
    amount = F.col("amount_pln")
    sums = stg.groupBy("document_number").agg(
        F.sum(F.when(F.col("debit_account") != "", amount).otherwise(0))
        .cast("decimal(30,4)").alias("total_debit"),
        F.sum(F.when(F.col("credit_account") != "", amount).otherwise(0))
        .cast("decimal(30,4)").alias("total_credit"),
    )
    return sums.where(F.abs(F.col("total_debit") - F.col("total_credit")) > F.lit(tolerance))


def vat_gaps(vat_mart: DataFrame) -> DataFrame:
    """Per month: |input VAT - output VAT| from the VAT summary."""
    cat, total = F.col("vat_category"), F.col("total_vat")
    per_month = vat_mart.groupBy("posting_month_num").agg(
        F.sum(F.when(cat == "input", total).otherwise(0)).alias("input_vat"),
        F.sum(F.when(cat.startswith("output"), total).otherwise(0)).alias("output_vat"),
    )
    return per_month.select(
        "posting_month_num",
        F.abs(F.col("input_vat") - F.col("output_vat")).cast("decimal(38,4)").alias("gap"))


def check_vat_bounds(vat_mart: DataFrame, bound: float = VAT_BOUND) -> DataFrame:
    """Monthly input/output VAT gaps above ``bound``; only the gap is returned."""
    return (vat_gaps(vat_mart).where(F.col("gap") > F.lit(bound))
            .select(F.col("gap").alias("out_of_bounds")))


# -- the suite ------------------------------------------------------------------

def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _table_checks(table_name: str, df: DataFrame, not_null: list[str],
                  accepted: dict[str, list[str]]) -> DataFrame:
    """Not-null and accepted-values failure counts of one table, one row per check.

    The table is first grouped by the accepted-values columns (few distinct
    values), counting rows and NULLs; the checks then read that summary.
    """
    keys = list(accepted)
    grouped = df.groupBy(*[_text(k).alias(k) for k in keys]) if keys else df.groupBy()
    summary = grouped.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in not_null if c not in keys],
    )
    measures = []
    for c in not_null:
        nulls = (F.sum(F.when(F.col(c).isNull(), F.col("__rows")).otherwise(0)) if c in keys
                 else F.sum(f"__null_{c}"))
        measures.append(F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                                 F.coalesce(nulls, F.lit(0)).cast("bigint").alias("failures")))
    for c, values in accepted.items():
        outside = F.count_distinct(F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), F.col(c)))
        measures.append(F.struct(F.lit("accepted_values").alias("check_name"),
                                 F.lit(c).alias("column_name"),
                                 outside.cast("bigint").alias("failures")))
    one_row = summary.agg(F.array(*measures).alias("checks"))
    return one_row.select(F.explode("checks").alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.check_name", "c.column_name", "c.failures")


def _count_check(table_name: str, check_name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit("").alias("column_name"), F.col("failures").cast("bigint"))


def _finish(parts: list[DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, parts)
    return rows.withColumn("passed", F.col("failures") == 0).select(*RESULT_COLUMNS)


def staging_checks(stg: DataFrame, tolerance: float = BALANCE_TOLERANCE) -> DataFrame:
    """The 12 checks on staging."""
    return _finish([
        _table_checks("stg_ledger", stg, STAGING_NOT_NULL, STAGING_ACCEPTED),
        _count_check("stg_ledger", "double_entry", check_double_entry(stg, tolerance)),
    ])


def payables_checks_from_lines(stg: DataFrame) -> DataFrame:
    """The payables mart's two checks without building its invoice x payment pairs.

    A mart row has a NULL document number exactly when its invoice line has
    one, and each invoice line yields max(1, payments on its account) rows, so
    the not-null count comes from invoice lines and per-account payment
    counts. The statuses an account's rows can have follow from its latest
    payment date and from whether a date is missing. Cost grows with lines, not
    with pairs.
    """
    lines = ap_invoice_lines(stg).groupBy("credit_account").agg(
        F.count_if(F.col("document_number").isNull()).alias("lines"))
    pays = ap_payment_lines(stg).groupBy(F.col("debit_account").alias("credit_account")).agg(
        F.count(F.lit(1)).alias("payments"), F.max("posting_date").alias("latest"),
        F.count_if(F.col("posting_date").isNull()).alias("undated"))
    rows = F.col("lines") * F.greatest(F.coalesce(F.col("payments"), F.lit(0)), F.lit(1))
    least_known = F.when(F.col("undated") == 0, F.col("latest"))
    statuses = F.array_union(F.collect_set(payment_status(F.col("latest"))), F.collect_set(payment_status(least_known)))
    counted = lines.join(pays, "credit_account", "left").agg(
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("failures"),
        F.size(F.array_except(statuses, F.array(*map(F.lit, AP_ACCEPTED["payment_status"]))))
        .cast("bigint").alias("unknown_statuses"))
    return counted.select(
        F.explode(F.array(
            F.struct(F.lit("not_null").alias("check_name"), F.lit("document_number").alias(
                "column_name"), F.col("failures")),
            F.struct(F.lit("accepted_values").alias("check_name"), F.lit("payment_status").alias(
                "column_name"), F.col("unknown_statuses").alias("failures")),
        )).alias("c")
    ).select(F.lit("mart_accounts_payable").alias("table_name"), "c.check_name",
             "c.column_name", "c.failures")


def mart_checks(pl: DataFrame, ap: DataFrame | None, vat: DataFrame,
                bound: float = VAT_BOUND, stg: DataFrame | None = None) -> DataFrame:
    """The 11 checks on the three marts.

    Without a stored payables mart (``ap`` None) its checks are computed from
    ``stg`` by ``payables_checks_from_lines``.
    """
    payables = (_table_checks("mart_accounts_payable", ap, AP_NOT_NULL, AP_ACCEPTED)
                if ap is not None else payables_checks_from_lines(stg))
    return _finish([
        _table_checks("mart_pl_by_period", pl, PL_NOT_NULL, {}),
        payables,
        _table_checks("mart_vat_summary", vat, VAT_NOT_NULL, VAT_ACCEPTED),
        _count_check("mart_vat_summary", "vat_bounds", check_vat_bounds(vat, bound)),
    ])


def check_suite(stg: DataFrame, pl: DataFrame, ap: DataFrame | None, vat: DataFrame,
                tolerance: float = BALANCE_TOLERANCE, bound: float = VAT_BOUND) -> DataFrame:
    """All 23 checks: table, check, column, failures and whether it passed.

    Pass ``ap=None`` to check the payables mart without materialising it.
    """
    return staging_checks(stg, tolerance).unionByName(mart_checks(pl, ap, vat, bound, stg))


# -- jobs over a folder of delivered tables -----------------------------------

def run_check_double_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose debit-side and credit-side PLN totals differ by more than ``tolerance``."""
    return check_double_entry(staged_from_tables(spark, source_dir))


def run_check_vat_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly input/output VAT gaps above ``bound``; only the gap is returned."""
    return check_vat_bounds(mart_vat_summary(staged_from_tables(spark, source_dir)))


def run_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 23 checks over the delivered tables; the payables pairs are never built."""
    stg = staged_once_from_tables(spark, source_dir)
    return check_suite(stg, mart_pl_by_period(stg), None, mart_vat_summary(stg))
