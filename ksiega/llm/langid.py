"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. The model is trained
with the follow-the-regularised-leader update under an elastic-net penalty,
which keeps most weights at exactly zero, and its probabilities are calibrated
by one temperature on rows that training has not seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.llm.corpus import read_documents
from ksiega.operators.joins import broadcast_if_small
from ksiega.operators.ranking import top_k_per_group

N_FEATURES = 1 << 15
NGRAM_FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
SAMPLE_PER_LANGUAGE = 1_500
EPOCHS = 3
UNDETERMINED = "und"
# Below this calibrated probability no language is credible enough to keep a document.
MIN_SCORE = 0.35


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_ids(text: str | None) -> np.ndarray:
    """Hashed 1- to 3-grams of a whole text's letters; empty without a letter.

    Runs of other characters count as one space.
    """
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of a run of non-letters, the first one stays
    codes = np.concatenate(([32], codes[keep], [32])).astype(np.uint32)
    one = codes * np.uint32(NGRAM_FACTORS[0])
    two = one[:-1] ^ codes[1:] * np.uint32(NGRAM_FACTORS[1])
    three = two[:-1] ^ codes[2:] * np.uint32(NGRAM_FACTORS[2])
    mixed = np.concatenate((one, two * np.uint32(3), three * np.uint32(5)))
    return ((mixed ^ mixed >> np.uint32(15)) >> np.uint32(2) & np.uint32(N_FEATURES - 1)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per n-gram over all rows, and their number. Bounded by N_FEATURES values."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(N_FEATURES + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                there = np.zeros(N_FEATURES, bool)
                there[ngram_ids(text)] = True
                seen[:-1] += there
            seen[-1] += len(frame)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": used, "docs": seen[used]})

    rows = (docs.select("text").mapInPandas(count, "feature long, docs long")
            .groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas())
    found = np.zeros(N_FEATURES + 1, np.int64)
    found[rows["feature"]] = rows["docs"]
    return found[:-1], int(found[-1])


def tfidf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's features and their unit-length TF-IDF weights."""
    counts = np.bincount(ngram_ids(text), minlength=N_FEATURES)
    used = np.flatnonzero(counts)
    values = (1 + np.log(counts[used])) * idf[used]
    return used, values / (np.sqrt(values @ values) or 1.0)


@dataclass
class LanguageModel:
    """Learned languages with their weights (features x languages)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability; ``und``, 0 without letters."""
        used, values = tfidf(text, self.idf)
        if not len(used) or not self.languages:
            return UNDETERMINED, 0.0
        shares = softmax(values @ self.weights[used] / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = EPOCHS,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Weights by per-coordinate follow-the-regularised-leader steps with elastic-net penalties."""
    z = np.zeros((N_FEATURES, n_classes))
    n = np.zeros((N_FEATURES, n_classes))

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0,
                        (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            used, values, label = rows[i]
            zi, ni = z[used], n[used]
            w = weights(zi, ni)
            miss = softmax(values @ w)
            miss[label] -= 1
            gradient = values[:, None] * miss
            grown = ni + gradient ** 2
            z[used] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[used] = grown
    return weights(z, n)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are most likely."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in ``lang`` of the given documents.

    N-gram statistics cover every row. Weights are fitted on at most
    ``sample_per_language`` labelled rows of each language, those with the
    smallest hash of doc_id; a fifth of them is held back for calibration. Rows
    with a NULL lang or without letters teach nothing. With no labelled row the
    model knows no language and predicts ``und``.
    """
    frequencies, total = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    labelled = docs.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("doc_id").alias("order"), "doc_id")
    # Hashes are spread evenly, so those of the sample lie among the lowest twice its share; few rows are sorted.
    sizes = broadcast_if_small(labelled.groupBy("lang").agg(F.count("*").alias("n")))
    place = F.col("order").cast("double") / 2.0 ** 64 + 0.5
    lowest = labelled.join(sizes, "lang").where(place * F.col("n") <= 2 * sample_per_language + 50)
    sample = (top_k_per_group(lowest, ["lang"], [F.col("order"), F.col("doc_id")], sample_per_language)
              .select("lang", "text", "order", "doc_id"))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [tfidf(text, idf) for text in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "order": frame["order"], "doc_id": frame["doc_id"],
                                "used": [u.astype(np.uint16).tobytes() for u, _ in made],
                                "value": [v.astype(np.float32).tobytes() for _, v in made]})

    frame = (sample.mapInPandas(features, "lang string, order long, doc_id long, used binary, value binary")
             .toPandas().sort_values(["order", "doc_id", "lang"]))
    frame = frame[frame["used"].map(len) > 0]
    languages = sorted(frame["lang"].unique())
    rows = [(np.frombuffer(u, np.uint16).astype(np.int64), np.frombuffer(v, np.float32).astype(float),
             languages.index(lang)) for u, v, lang in zip(frame["used"], frame["value"], frame["lang"])]
    held = rows[::5] if len(rows) >= 50 else []
    fitted = [row for i, row in enumerate(rows) if not held or i % 5]
    weights = train_ftrl(fitted, len(languages))
    scores = np.array([v @ weights[u] for u, v, _ in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, idf, weights, calibrate(scores, np.array([r[2] for r in held], int)))


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the documents kept from training: those in fold 2 of ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 2


def identify(docs: DataFrame, folds: int = 4) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score.

    Documents of one fold are never learned from. Predictions read the whole
    text and nothing else. NULL texts and texts without a letter get ``und``
    and score 0. Repeated rows are kept; an empty table gives no rows; columns
    other than doc_id, text and lang are not read.
    """
    fold = F.coalesce(held_out(F.col("doc_id"), folds), F.lit(False))
    model = train(docs.where(~fold))
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [spread.value.predict(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"],
                                "lang_pred": [m[0] for m in made], "score": [m[1] for m in made]})

    return docs.select("doc_id", fold.alias("held_out"), "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Drop documents without letters or without a credible language."""
    known = identify(docs).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(read_documents(spark, tables_dir))
