"""Stratified random sample of journal lines for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.operators.ranking import top_k_per_group
from ksiega.plans.loading import raw_from_tables

SAMPLE_PER_STRATUM = 100
DEFAULT_SEED = 20240101


def sample_lines_for_audit(raw: DataFrame, n: int = SAMPLE_PER_STRATUM,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw min(n, stratum size) lines from every (document type, posting year) stratum.

    Each line gets a pseudo-random key, a 64-bit hash of the seed and the line
    key, and every stratum keeps its ``n`` smallest keys: a uniformly random
    subset, the same for the same seed and input, whatever the partitioning.
    The per-stratum limit is applied before the shuffle, so a stratum holding
    most of the lines still ships only ``n`` rows per task.
    """
    keyed = raw.select(
        "export_file", "line_no", "document_type",
        F.year("posting_date_raw").alias("posting_year"),
        "document_number", F.col("amount_pln_raw").alias("amount_pln"),
        F.xxhash64(F.lit(seed), "export_file", "line_no").alias("draw"),
    )
    picked = top_k_per_group(keyed, ["document_type", "posting_year"],
                             [F.col("draw"), F.col("export_file"), F.col("line_no")], n)
    return picked.select("export_file", "line_no", "document_type", "posting_year",
                         "document_number", "amount_pln")


def run_sample_lines_for_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw min(n, stratum size) lines from every (document type, posting year) stratum."""
    return sample_lines_for_audit(raw_from_tables(spark, source_dir))
