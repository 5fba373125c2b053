"""Remove passages that repeat across documents, down to the exact byte.

A passage is removed where a 50-byte string also starts in an earlier document.
Equal strings are brought together through anchors: of each 50-byte window the
24-byte piece with the smallest hash, which equal windows share. Anchors found
in one document only are set aside; windows of the others, joined into short
contexts, go to the task that owns their anchor. There a Burrows-Wheeler
transform of the contexts is searched breadth first: intervals of suffixes with
a common prefix are extended backward one byte at a time, so prefixes are found
by increasing length, and the search stops at the minimum length. What is left
undivided are the repeated strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from ksiega.llm.corpus import read_documents
from ksiega.llm.exchange import in_batches, joined_answers, slice_bounds

MIN_BYTES = 50
ANCHOR_BYTES = 24
CHUNK = 1 << 20
# UTF-8 texts never hold this byte.
SEPARATOR = 0xFF
# Contexts take many times their size while they are searched, so slices are small. A batch sends
# a context once however many of its documents have it, so batches are larger.
SLICES_PER_BATCH = 8
DOCS_PER_BATCH = 4_096
NO_DOCUMENT = 2**63 - 1
REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _bytes_of(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if text else b""


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: first window, number, anchor hash."""
    windows = len(data) - MIN_BYTES + 1
    if windows < 1:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    found = []
    for low in range(0, windows, CHUNK):
        part = data[low:min(low + CHUNK, windows) + MIN_BYTES - 1]
        pieces = len(part) - ANCHOR_BYTES + 1
        hashes = np.zeros(pieces, np.uint64)
        for at in range(0, ANCHOR_BYTES, 8):
            hashes ^= np.ndarray((pieces,), "<u8", part, at, (1,))
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        # The position in the low bits makes the first of equal hashes the smallest.
        least = hashes & ~np.uint64((1 << 21) - 1) | np.arange(pieces, dtype=np.uint64)
        width, wanted = 1, MIN_BYTES - ANCHOR_BYTES + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if wanted > width:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        at = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        # Anchors have small hashes; mixed anew, they spread evenly over the slices.
        keys = hashes[at[first]] * np.uint64(0xC2B2AE3D27D4EB4F)
        found.append((first + low, np.diff(first, append=len(at)), keys ^ keys << np.uint64(32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_anchors(batches: DataFrame, slices: int) -> DataFrame:
    """Which anchors of each batch are in two documents or more: batch, slice, shared.

    Every batch sends its distinct anchors once to the slices that own them, as the
    lower half of their hashes, and whether several of its documents have them.
    ``shared`` holds one byte for each, in order. Two anchors that agree in their
    slice and half a hash may count as shared; that costs a comparison, no more.
    """
    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        each = [np.unique(anchors(_bytes_of(text))[2]) for text in frame["text"]]
        keys, documents = np.unique(np.concatenate([*each, np.empty(0, np.uint64)]), return_counts=True)
        bounds = slice_bounds(keys, slices)
        used = np.flatnonzero(np.diff(bounds))
        halves, several = keys.astype(np.uint32), documents > 1
        return pd.DataFrame({"slice": used, "batch": frame["batch"].iloc[0],
                             "keys": [halves[bounds[s]:bounds[s + 1]].tobytes() for s in used],
                             "several": [several[bounds[s]:bounds[s + 1]].tobytes() for s in used]})

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = [len(several) for several in frame["several"]]
        _, places = np.unique(np.frombuffer(b"".join(frame["keys"]), np.uint32), return_inverse=True)
        found = np.bincount(places, weights=np.frombuffer(b"".join(frame["several"]), np.bool_) + 1.0)
        answers = np.split((found > 1)[places], np.cumsum(lengths)[:-1])
        return pd.DataFrame({"batch": frame["batch"], "slice": frame["slice"], "shared": [a.tobytes() for a in answers]})

    return (batches.groupBy("batch").applyInPandas(ask, "slice int, batch long, keys binary, several binary")
            .groupBy("slice").applyInPandas(answer, "batch long, slice int, shared binary"))


class Contexts:
    """The distinct contexts of a batch's shared anchors, in order of anchor."""

    def __init__(self, frame: pd.DataFrame, is_shared: np.ndarray):
        frame = frame.sort_values("doc_id", kind="stable")
        self.data = [_bytes_of(text) for text in frame["text"]]
        self.doc_ids = frame["doc_id"].to_numpy()
        runs = [anchors(data) for data in self.data]
        keys = np.unique(np.concatenate([*[r[2] for r in runs], np.empty(0, np.uint64)]))
        shared = keys[is_shared]
        numbers: dict[tuple[int, bytes], int] = {}
        self.firsts: list[int] = []
        self.runs = []  # per document: first windows, and numbers of their contexts
        for doc_id, data, (start, count, key) in zip(self.doc_ids.tolist(), self.data, runs):
            place = np.searchsorted(shared, key)
            use = np.flatnonzero(shared[np.minimum(place, len(shared) - 1)] == key) if len(shared) else []
            start, count, key = start[use], count[use], key[use]
            mine = []
            for k, a, b in zip(key.tolist(), start.tolist(), (start + count + MIN_BYTES - 1).tolist()):
                n = numbers.setdefault((k, data[a:b]), len(numbers))
                if n == len(self.firsts):
                    self.firsts.append(doc_id)  # documents come in order, so the first is the smallest
                mine.append(n)
            self.runs.append((start, np.array(mine, np.int64)))
        anchor = np.fromiter((k for k, _ in numbers), np.uint64, len(numbers))
        self.order = np.argsort(anchor, kind="stable")
        self.anchor = anchor[self.order]
        self.texts = [c for _, c in numbers]

    def packed(self, batch: int, slices: int) -> pd.DataFrame:
        """One row for each slice that owns anchors of this batch."""
        bounds = slice_bounds(self.anchor, slices)
        rows = []
        for s in np.flatnonzero(np.diff(bounds)):
            part = self.order[bounds[s]:bounds[s + 1]].tolist()
            rows.append((s, batch, bytes([SEPARATOR]).join([self.texts[i] for i in part]),
                         np.array([self.firsts[i] for i in part], np.int64).tobytes()))
        return pd.DataFrame(rows, columns=["slice", "batch", "contexts", "firsts"])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in order of their first ``depth`` bytes at least."""
    n = len(text)
    padded = np.concatenate((text, np.full(8, SEPARATOR, np.uint8)))
    rank = np.zeros(n, np.uint64)
    for k in range(5):
        rank = rank << np.uint64(8) | padded[k:k + n]
    known, bits = 5, np.uint64(max(1, int(n).bit_length()))
    index = np.arange(n, dtype=np.uint64)
    pairs = rank
    while True:
        if int(pairs.max()).bit_length() + int(bits) <= 64:
            packed = np.sort(pairs << bits | index)  # sorting plain numbers is much faster than an argsort
            order = (packed & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        else:
            order = np.argsort(pairs, kind="stable")
        if known >= depth:
            return order
        ordered = pairs[order]
        rank = np.empty(n + known, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1]))).astype(np.uint64)
        rank[n:] = 0
        pairs = rank[:n] << bits | rank[known:]
        known *= 2


def repeated_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct strings of ``length`` bytes: (suffix order, number of each in that order).

    Breadth-first interval expansion on the Burrows-Wheeler transform. After
    step l, intervals hold the suffixes that share l bytes. Extending them
    backward by the preceding byte gives the intervals of l + 1: neighbours
    part where the bytes differ or where the suffixes after them had parted.
    Only neighbours still together are looked at again.
    """
    order = suffix_order(text, length)
    transform = text[order - 1]
    following = np.argsort(transform, kind="stable")  # from a suffix to the one a byte later
    first = transform[following]
    parted = np.concatenate(([True], first[1:] != first[:-1]))
    together = np.flatnonzero(~parted)
    for _ in range(length - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        apart = interval[following[together]] != interval[following[together - 1]]
        if not apart.any():
            break  # the intervals stay as they are from here on
        parted[together[apart]] = True
        together = together[~apart]
    return order, np.cumsum(parted) - 1


def _first_documents(frame: pd.DataFrame) -> pd.DataFrame:
    """For every window of every context of one slice, the first document that has it."""
    texts: dict[bytes, int] = {}
    places, firsts = [], []
    for joined, packed in zip(frame["contexts"], frame["firsts"]):
        mine = []
        for context, doc_id in zip(joined.split(bytes([SEPARATOR])), np.frombuffer(packed, np.int64).tolist()):
            n = texts.setdefault(context, len(texts))
            if n == len(firsts):
                firsts.append(doc_id)
            elif doc_id < firsts[n]:
                firsts[n] = doc_id
            mine.append(n)
        places.append(mine)
    text = np.frombuffer(bytes([SEPARATOR]).join(texts) + bytes([SEPARATOR]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    # The document of each whole window; strings that run over a context's end count for nothing.
    owner = np.full(len(text), NO_DOCUMENT)
    windows = sizes - MIN_BYTES + 1
    starts = np.repeat(begins - np.concatenate(([0], np.cumsum(windows)[:-1])), windows) + np.arange(windows.sum())
    owner[starts] = np.repeat(np.array(firsts, np.int64), windows)
    order, string = repeated_strings(text, MIN_BYTES)
    least = np.minimum.reduceat(owner[order], np.flatnonzero(np.diff(string, prepend=-1)))
    owner[order] = least[string]
    answers = [np.concatenate([owner[begins[n]:begins[n] + windows[n]] for n in mine]).tobytes() for mine in places]
    return pd.DataFrame({"batch": frame["batch"], "slice": frame["slice"], "answers": answers})


def _report(contexts: Contexts, answers: np.ndarray, with_text: bool) -> pd.DataFrame:
    """Cut each document of a batch: the report's columns and, if asked for, the text that is left."""
    sizes = np.fromiter(map(len, contexts.texts), np.int64, len(contexts.texts)) - MIN_BYTES + 1
    begins = np.empty(len(sizes), np.int64)
    begins[contexts.order] = np.cumsum(sizes[contexts.order]) - sizes[contexts.order]
    rows = []
    for doc_id, data, (starts, numbers) in zip(contexts.doc_ids.tolist(), contexts.data, contexts.runs):
        removed, spans, kept = 0, 0, data
        if len(numbers):
            counts = sizes[numbers]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            earlier = answers[np.repeat(begins[numbers], counts) + within] < doc_id
            hit = (np.repeat(starts, counts) + within)[earlier]
            if len(hit):
                # Every string starts once, so its edges are set, not counted.
                edges = np.zeros(len(data) + 1, np.int8)
                edges[hit] = 1
                edges[hit + MIN_BYTES] -= 1
                gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
                removed = int(gone.sum())
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        row = (doc_id, len(data), removed, spans, hashlib.sha256(kept).hexdigest())
        rows.append((*row, kept.decode("utf-8", "ignore")) if with_text else row)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return pd.DataFrame(rows, columns=names + (["kept_text"] if with_text else []))


def _with_answers(batches: DataFrame, n: int) -> PandasCogroupedOps:
    """Each batch with what its cut needs: which anchors are shared, and the first document of each window."""
    # All steps are one plan, in which Spark deals the documents into batches once.
    shared = shared_anchors(batches, n * SLICES_PER_BATCH)

    def ask(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(frame):
            return pd.DataFrame({"slice": [], "batch": [], "contexts": [], "firsts": []})
        return Contexts(frame, joined_answers(answers, "shared", np.bool_)).packed(
            int(frame["batch"].iloc[0]), n * SLICES_PER_BATCH)

    firsts = (batches.groupBy("batch").cogroup(shared.groupBy("batch"))
              .applyInPandas(ask, "slice int, batch long, contexts binary, firsts binary")
              .groupBy("slice").applyInPandas(_first_documents, "batch long, slice int, answers binary"))
    both = firsts.withColumn("shared", F.lit(b"")).unionByName(shared.withColumn("answers", F.lit(b"")))
    return batches.groupBy("batch").cogroup(both.groupBy("batch"))


def _cut(frame: pd.DataFrame, answers: pd.DataFrame, with_text: bool) -> pd.DataFrame:
    """The report on a batch, in order of doc_id."""
    packed = answers[answers["answers"].map(len) > 0]
    is_shared = joined_answers(answers[answers["answers"].map(len) == 0], "shared", np.bool_)
    return _report(Contexts(frame, is_shared), joined_answers(packed, "answers", np.int64), with_text)


def _doc_key() -> Column:
    return F.coalesce("doc_id", F.lit(NO_DOCUMENT)).alias("doc_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every string of 50 bytes or more that an earlier document also has.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes joined up. Earlier means a smaller doc_id,
    so rows of equal doc_id don't cut each other; rows without a doc_id come after
    all others. Strings are judged on the input and never span two documents. NULL
    texts count as empty; an empty table gives no rows; only doc_id and text are read.
    """
    batches, n = in_batches(docs.select(_doc_key(), "text"), "doc_id", "text", docs_per_batch=DOCS_PER_BATCH)
    return (_with_answers(batches, n).applyInPandas(lambda frame, answers: _cut(frame, answers, False), REPORT)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_DOCUMENT))))


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, n_chars brought up to date.

    Characters of which a part was cut go too. Documents of which nothing but white
    space is left after a cut are dropped. Rows that share a doc_id are cut each by
    its own text. All columns travel with the text, so nothing is joined back.
    """
    others = {f"_{i}": c for i, c in enumerate(docs.columns) if c != "text"}
    carried = docs.select(_doc_key(), "text", *[docs[c].alias(name) for name, c in others.items()])
    batches, n = in_batches(carried, *carried.columns, docs_per_batch=DOCS_PER_BATCH)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        frame = table.select(["doc_id", "text", "batch"]).to_pandas()
        in_order = table.take(np.argsort(frame["doc_id"].to_numpy(), kind="stable"))
        report = _cut(frame, answers.to_pandas(), True)
        was_cut = report["n_removed"].to_numpy() > 0
        text = pc.if_else(pa.array(was_cut), pa.array(report["kept_text"], pa.string()), in_order["text"])
        return pa.table({"text": text, "was_cut": pa.array(was_cut), **{name: in_order[name] for name in others}})

    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("was_cut", T.BooleanType()),
                           *[T.StructField(name, docs.schema[c].dataType) for name, c in others.items()]])
    left = _with_answers(batches, n).applyInArrow(cut, schema).where(~F.col("was_cut") | F.col("text").rlike(r"\S"))
    columns = {c: F.col(name) for name, c in others.items()} | {"text": F.col("text")}
    columns["n_chars"] = F.when(F.col("was_cut"), F.length("text").cast("long")).otherwise(columns["n_chars"])
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return remove_repeats(read_documents(spark, tables_dir))
