"""Stored tables with atomic replacement and idempotent batch appends.

No transactional table format is assumed. Each write goes to a fresh Parquet
folder that nothing reads yet; only then is a one-line commit record added to
the table's log. A reader resolves the table from the log, so it sees either
the previous or the new complete contents, never a partial write. A replayed
append of the same batch key supersedes that batch instead of doubling it.
Older folders are kept: nothing here deletes files.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from ksiega.session import warehouse_root

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("schema", T.StringType()),
])


class StoredFolder(NamedTuple):
    """Where a table's contents are, and their schema."""

    path: str
    schema: T.StructType


def _new_seq() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of named tables, each a log of committed Parquet folders."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        # Commit logs read by this instance, extended by its own commits.
        self._logs: dict[str, list] = {}

    # -- log ---------------------------------------------------------------
    def _log(self, name: str) -> list:
        if name in self._logs:
            return self._logs[name]
        path = f"{self.root}/{name}/_log"
        try:
            rows = (self.spark.read.schema(_LOG_SCHEMA)
                    .option("recursiveFileLookup", "true").json(path).collect())
        except AnalysisException:
            rows = []
        self._logs[name] = sorted(rows, key=lambda r: r.seq)
        return self._logs[name]

    def refresh(self) -> None:
        """Forget cached logs, to see commits made by other writers."""
        self._logs.clear()

    def _commit(self, name: str, op: str, batch: str, path: str, schema: T.StructType) -> None:
        seq = _new_seq()
        record = Row(seq=seq, op=op, batch=batch, path=path, schema=schema.json())
        frame = self.spark.createDataFrame([record], _LOG_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{name}/_log/{seq}")
        if name in self._logs:
            self._logs[name] = self._logs[name] + [record]

    def _live(self, name: str) -> list:
        """Commits that make up the current contents, oldest first."""
        live: dict[str, object] = {}
        for entry in self._log(name):
            if entry.op == "replace":
                live = {"": entry}
            else:
                live[entry.batch] = entry
        return list(live.values())

    def _write_folder(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/{_new_seq()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    # -- public ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._live(name))

    def version(self, name: str) -> str | None:
        """Identifier of the table's latest commit, or None if never written."""
        live = self._live(name)
        return max(e.seq for e in live) if live else None

    def latest_folder(self, name: str) -> StoredFolder:
        """The one folder that holds a table; fails for tables that are appended to."""
        live = self._live(name)
        if len(live) != 1:
            raise ValueError(f"table {name!r} consists of {len(live)} folders")
        return StoredFolder(live[0].path, T.StructType.fromJson(json.loads(live[0].schema)))

    def batches(self, name: str) -> set[str]:
        """Keys of the batches appended since the last replace."""
        return {e.batch for e in self._live(name) if e.op == "append"}

    def read(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        """Current contents of a table; raises FileNotFoundError if never written.

        ``exclude_batch`` leaves out one appended batch, as a replay of that
        batch must see the table as it was before the batch.
        """
        live = [e for e in self._live(name) if exclude_batch is None or e.batch != exclude_batch]
        if not live:
            raise FileNotFoundError(f"table {name!r} has no committed contents under {self.root}")
        schema = T.StructType.fromJson(json.loads(live[-1].schema))
        return self.spark.read.schema(schema).parquet(*[e.path for e in live])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows atomically; returns the stored table."""
        path = self._write_folder(name, df)
        self._commit(name, "replace", "", path, df.schema)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame, batch: str) -> DataFrame:
        """Add a batch of rows; writing the same batch key again supersedes it. Returns the stored batch."""
        path = self._write_folder(name, df)
        self._commit(name, "append", batch, path, df.schema)
        return self.spark.read.schema(df.schema).parquet(path)
