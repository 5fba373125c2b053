"""Readers of the delivered tables, with declared schemas (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ksiega.schemas import CHART_SCHEMA, LEDGER_EXPORT_SCHEMA
from pyspark.sql import types as T

EXPORT_TEXT_TABLE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def with_parallelism_floor(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Spread rows over at least the session's default parallelism.

    ``source`` is the scan ``df`` derives from without a shuffle (``df``
    itself by default); its partition count is read without running
    anything. A large input already splits into many partitions and is
    returned as is; a scan of a few big row groups is spread round-robin so
    that parsing, the expensive per-row work, uses every core.
    """
    floor = df.sparkSession.sparkContext.defaultParallelism
    narrow = (source if source is not None else df).rdd.getNumPartitions() < floor
    return df.repartition(floor) if narrow else df


def read_ledger_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal lines as exported: one row per line of a delivered export file."""
    return spark.read.schema(LEDGER_EXPORT_SCHEMA).parquet(table_path(source_dir, "ledger_export"))


def read_account_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chart of accounts: one row per account code."""
    return spark.read.schema(CHART_SCHEMA).parquet(table_path(source_dir, "account_chart"))


def read_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published reference exchange rates; a higher rate_id corrects an earlier one."""
    return spark.read.parquet(table_path(source_dir, "fx_rates"))


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """A chart of accounts kept as a comma-separated UTF-8 file with a header; codes stay text."""
    return (spark.read.schema(CHART_SCHEMA).option("header", "true").option("encoding", "UTF-8")
            .option("mode", "FAILFAST").csv(path))


def read_export_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered export files as whole text bodies, one row per file."""
    return spark.read.schema(EXPORT_TEXT_TABLE_SCHEMA).parquet(table_path(source_dir, "export_text"))
