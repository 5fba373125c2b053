"""Reading corpus tables and splitting texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than space and the ASCII controls tab to
# carriage return. Python's bytes.split() and bytes.lower() follow exactly this
# ASCII rule, unlike their str versions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a whole text as UTF-8 bytes; none for NULL."""
    if text is None:
        return []
    data = text.encode("utf-8", "replace")
    return (data.lower() if lower else data).split()


def per_text(df: DataFrame, row_of: Callable[[str | None], tuple], schema: str,
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Apply a function to each whole text; returns ``keep`` plus its columns.

    Runs map-side over Arrow batches, without a shuffle. ``schema`` names the
    columns of the tuple that ``row_of`` returns.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [row_of(text) for text in frame["text"]]
            made = pd.DataFrame(rows, columns=names, index=frame.index)
            yield pd.concat([frame[list(keep)], made], axis=1)

    kept = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    return df.select(*keep, "text").mapInPandas(run, f"{kept}, {schema}")
