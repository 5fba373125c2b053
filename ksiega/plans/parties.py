"""Counterparties: tax-ID validation, the counterparty dimension and entity resolution.

Tax IDs are compared in a normalised form (ASCII letters and digits, upper
case, no 'PL' prefix). One retail customer can carry a large share of all
lines; every aggregation here combines map-side first, so that hot tax ID
costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.functions.parties import fold_name, nip_checksum_ok, tax_id, tax_id_kind, tidy_name
from ksiega.operators.components import connected_components
from ksiega.plans.loading import lines_once, raw_from_tables
from ksiega.session import ensure_checkpoint_dir
from ksiega.sources.store import TableStore
from ksiega.sources.tables import read_ledger_export

# Share of all export lines from which a counterparty counts as heavy.
HEAVY_SHARE = 0.01
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def tax_id_validation(export: DataFrame) -> DataFrame:
    """Every distinct normalised tax ID: kind, NIP checksum, lines and distinct names."""
    lines = lines_once(export).select(tax_id("nip").alias("tax_id"), "podmiot")
    per_id = lines.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("podmiot").alias("name_count"))
    return per_id.select(
        "tax_id", tax_id_kind("tax_id").alias("kind"),
        nip_checksum_ok("tax_id").alias("is_valid"), "line_count", "name_count")


def counterparty_master(raw: DataFrame) -> DataFrame:
    """One row per non-blank tax ID: most used tidy name, posting span, lines, documents.

    The name is chosen by aggregation (most lines, then smallest text) over
    per-(tax ID, name) counts, not by a window over all of a tax ID's lines.
    """
    lines = raw.select(
        tax_id("counterparty_nip").alias("tax_id"),
        tidy_name("counterparty_name").alias("name"),
        F.col("posting_date_raw").cast("date").alias("posting_date"),
        "document_number",
    ).where(F.col("tax_id") != "")
    stats = lines.groupBy("tax_id").agg(
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("document_number").alias("document_count"))
    name_counts = lines.where(F.col("name") != "").groupBy("tax_id", "name").agg(
        F.count(F.lit(1)).alias("n"))
    best = name_counts.groupBy("tax_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name").alias("name")))
        .getField("name").alias("name"))
    return stats.join(best, "tax_id", "left").select(
        "tax_id", tax_id_kind("tax_id").alias("kind"), "name", "first_posting", "last_posting",
        "line_count", "document_count")


def counterparty_name_variants(export: DataFrame) -> DataFrame:
    """Tax IDs written with two or more distinct names, with the sorted variants."""
    pairs = (lines_once(export)
             .select(tax_id("nip").alias("tax_id"), F.col("podmiot").alias("name"))
             .where((F.col("tax_id") != "") & F.col("name").isNotNull()
                    & (tidy_name("name") != ""))
             .distinct())
    per_id = pairs.groupBy("tax_id").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.count_distinct(fold_name("name")).alias("folded_count"),
        F.sort_array(F.collect_list("name")).alias("variants"))
    return per_id.where(F.col("variant_count") >= 2).select(
        "tax_id", "variant_count", "folded_count", "variants")


def counterparty_entity_resolution(export: DataFrame) -> DataFrame:
    """Group tax IDs into entities linked through shared (folded) names.

    Entities are connected components of the graph tax ID - folded name. Only
    the distinct links are kept, so the graph is as large as the variety of
    names, not the number of lines.
    """
    # Cleaned once per distinct spelling; every later step reads the kept pairs.
    ensure_checkpoint_dir(export.sparkSession)
    lines = (export.select("nip", "podmiot").distinct()
             .select(tax_id("nip").alias("tax_id"), fold_name(F.col("podmiot")).alias("fname"))
             .distinct().checkpoint())
    ids = lines.where(F.col("tax_id") != "").select("tax_id").distinct()
    links = lines.where((F.col("tax_id") != "") & F.col("fname").isNotNull()
                        & (F.col("fname") != "")).distinct()
    labels = connected_components(ids, links, "tax_id", "fname")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    names = (links.join(labels, "tax_id").select("component", "fname").distinct()
             .groupBy("component").agg(F.count(F.lit(1)).alias("names")))
    return (labels.join(sizes, "component").join(names, "component", "left")
            .select("tax_id", F.col("component").alias("entity_id"), "entity_size",
                    F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names")))


def approx_distinct_counterparties_by_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tax IDs active per posting year and month (HyperLogLog++)."""
    lines = raw.where(F.col("posting_date_raw").isNotNull()).select(
        F.year("posting_date_raw").alias("posting_year"),
        F.month("posting_date_raw").alias("posting_month_num"),
        tax_id("counterparty_nip").alias("tax_id")).where(F.col("tax_id") != "")
    return lines.groupBy("posting_year", "posting_month_num").agg(
        F.approx_count_distinct("tax_id", rsd).alias("approx_counterparties"))


def approx_heavy_counterparties(export: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Tax IDs (blank included) on at least ``share`` of all export lines, with line counts.

    Counts per tax ID are combined map-side, so the shuffle carries one row
    per tax ID and task; the total is a scalar over those counts. The counts
    are exact, which meets any approximation bound.
    """
    counts = lines_once(export).groupBy(tax_id("nip").alias("tax_id")).agg(
        F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(share) * total)


# -- jobs over a folder of delivered tables -----------------------------------

def run_tax_id_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalised tax ID: kind, NIP checksum, lines and distinct names."""
    return tax_id_validation(read_ledger_export(spark, source_dir))


def run_counterparty_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the counterparty dimension, replacing all rows."""
    return TableStore(spark).replace("counterparty_master",
                                     counterparty_master(raw_from_tables(spark, source_dir)))


def run_counterparty_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax IDs written with two or more distinct names, with the sorted variants."""
    return counterparty_name_variants(read_ledger_export(spark, source_dir))


def run_counterparty_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group tax IDs into entities linked through shared (folded) names."""
    return counterparty_entity_resolution(read_ledger_export(spark, source_dir))


def run_approx_distinct_counterparties_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct tax IDs active per posting year and month (HyperLogLog++)."""
    return approx_distinct_counterparties_by_month(raw_from_tables(spark, source_dir))


def run_approx_heavy_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax IDs (blank included) on at least ``share`` of all export lines, with line counts."""
    return approx_heavy_counterparties(read_ledger_export(spark, source_dir))
