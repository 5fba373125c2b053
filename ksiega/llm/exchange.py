"""Corpus-wide counts of hashed keys, handed back to the batches that asked.

Documents are dealt into batches by a hash of doc_id. A batch sends each of its
distinct keys once, packed with its count, to the slice of the key range that
owns it; the slice adds up all batches' counts and answers each batch in the
order it asked. However frequent a key is, a slice sees it once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_PER_BATCH = 4_096
ANSWERS = "batch long, slice int, totals binary, distinct_keys long, total long, top array<struct<key:long,n:long>>"
# The batch number of rows that describe a whole slice.
SLICE_ROW = -1


def in_batches(docs: DataFrame, *columns: str, docs_per_batch: int = DOCS_PER_BATCH) -> tuple[DataFrame, int]:
    """Select ``columns`` with a column ``batch``; returns it with the number of batches."""
    n = max(1, -(-docs.count() // docs_per_batch))
    return docs.select(*columns, F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("batch")), n


def slice_bounds(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice's part of the sorted keys begins, and the end."""
    owners = (keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
    return np.searchsorted(owners, np.arange(slices + 1, dtype=np.uint64))


def corpus_counts(batches: DataFrame, slices: int, count: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]],
                  n_top: int = 0) -> DataFrame:
    """Add up counts of keys over all batches.

    ``count`` returns a batch's distinct keys (uint64, sorted) and their counts.
    The result has, per batch and slice, the corpus totals of the batch's keys
    in order (int64), and per slice one row with the number of
    distinct keys counted, their total and the ``n_top`` most frequent.
    """
    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        keys, counts = count(frame)
        bounds = slice_bounds(keys, slices)
        used = np.flatnonzero(np.diff(bounds))
        return pd.DataFrame({
            "slice": used, "batch": frame["batch"].iloc[0],
            "keys": [keys[bounds[s]:bounds[s + 1]].tobytes() for s in used],
            "counts": [counts[bounds[s]:bounds[s + 1]].astype(np.int64).tobytes() for s in used]})

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = [len(k) // 8 for k in frame["keys"]]
        keys = np.frombuffer(b"".join(frame["keys"]), np.uint64)
        counts = np.frombuffer(b"".join(frame["counts"]), np.int64)
        distinct, places = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, places, counts)
        answers = np.split(totals[places], np.cumsum(lengths)[:-1])
        rows = pd.DataFrame({"batch": frame["batch"], "slice": frame["slice"],
                             "totals": [a.tobytes() for a in answers]})
        top = np.argsort(-totals, kind="stable")[:n_top]
        about = pd.DataFrame({"batch": [SLICE_ROW], "slice": [frame["slice"].iloc[0]], "totals": [b""],
                              "distinct_keys": [int((totals > 0).sum())], "total": [int(totals.sum())],
                              "top": [[{"key": int(k), "n": int(n)} for k, n in
                                       zip(distinct[top].view(np.int64), totals[top]) if n]]})
        return pd.concat([rows.assign(distinct_keys=0, total=0, top=[[]] * len(rows)), about])

    return (batches.groupBy("batch").applyInPandas(ask, "slice int, batch long, keys binary, counts binary")
            .groupBy("slice").applyInPandas(answer, ANSWERS))


def joined_answers(answers: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    """One batch's answers from all slices, in the order of its sorted keys."""
    return np.frombuffer(b"".join(answers.sort_values("slice")[column]), kind)
