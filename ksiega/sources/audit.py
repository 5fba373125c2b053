"""Append-only load audit kept as JSON Lines datasets next to the stored tables.

Two datasets: ``load_reports`` (one summary per ledger load) and
``file_loads`` (one record per attempted file, success or error). Records are
only ever appended, each as one JSON object per line, so the audit stays a
plain queryable dataset. Every append writes a folder of its own within the
dataset, so jobs that run at the same time never touch each other's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ksiega.session import warehouse_root

FILE_LOAD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("message", T.StringType()),
])

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("run_time", T.TimestampType()),
    T.StructField("file_loaded", T.BooleanType()),
    T.StructField("columns_stripped", T.BooleanType()),
    T.StructField("dates_converted", T.BooleanType()),
    T.StructField("nip_cleaned", T.BooleanType()),
    T.StructField("numbers_converted", T.BooleanType()),
    T.StructField("table_written", T.BooleanType()),
    T.StructField("null_amount_pln", T.LongType()),
    T.StructField("null_dates", T.MapType(T.StringType(), T.LongType())),
    T.StructField("lines_per_type", T.MapType(T.StringType(), T.LongType())),
])


class LoadAudit:
    """Appends and reads the load audit under a root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark) + "/_audit").rstrip("/")

    def _append(self, dataset: str, records: DataFrame, one_file: bool = False) -> None:
        # Single-row reports go to one file; per-file records keep their partitions.
        records = records.coalesce(1) if one_file else records
        records.write.mode("errorifexists").json(f"{self.root}/{dataset}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def _read(self, dataset: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{dataset}"
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
        except AnalysisException:  # no record yet: an empty dataset of the right shape
            return self.spark.createDataFrame([], schema)

    def append_reports(self, reports: DataFrame) -> None:
        self._append("load_reports", reports.select(*LOAD_REPORT_SCHEMA.fieldNames()), one_file=True)

    def append_file_records(self, records: DataFrame) -> None:
        """Append file records; ``time`` is stamped when they are written."""
        stamped = records.withColumn("time", F.current_timestamp())
        self._append("file_loads", stamped.select(*FILE_LOAD_SCHEMA.fieldNames()))

    def record_error(self, file_name: str, error: BaseException) -> None:
        row = [(file_name, "error", type(error).__name__, str(error))]
        schema = "file_name string, status string, error_type string, message string"
        self.append_file_records(self.spark.createDataFrame(row, schema))

    def reports(self) -> DataFrame:
        return self._read("load_reports", LOAD_REPORT_SCHEMA)

    def file_records(self) -> DataFrame:
        return self._read("file_loads", FILE_LOAD_SCHEMA)
