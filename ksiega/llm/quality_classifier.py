"""Text quality learned from labels: naive Bayes features under a linear support vector machine.

A text becomes indicators of the word and word-shape n-grams in it. Each
indicator is scaled by how much more often good texts have the n-gram than bad
ones, and a hinge-loss model is fitted on them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.llm.corpus import read_documents
from ksiega.operators.joins import broadcast_if_small
from ksiega.operators.ranking import top_k_per_group

N_FEATURES = 1 << 18
SAMPLE_PER_LABEL = 2_000
EPOCHS = 12
MIN_SCORE = 0.3
LOWER, UPPER, DIGIT, REPEATED = 1, 2, 3, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash each value anew; another salt gives unrelated hashes."""
    values = (values ^ np.uint64(salt)) * _ODD
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ values >> np.uint64(32)


def _character_classes() -> np.ndarray:
    """Letters by case and digits as one class each; other characters stand for themselves."""
    classes = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x3000):  # scripts with upper and lower case lie below
        character = chr(code)
        if character.isalpha():
            classes[code] = UPPER if character.isupper() else LOWER
        elif character.isdigit():
            classes[code] = DIGIT
    return classes


_CLASSES = _character_classes()


def ngram_features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text, sorted.

    They are hashes of its words and word pairs, and of up to three neighbouring
    word shapes. A shape names the kinds of characters in a word in order, so
    'Then,' and 'Apple,' share one; a word equal to the one before it has a shape
    of its own.
    """
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    blank = (codes == 32) | (codes >= 9) & (codes <= 13)
    begins = ~blank
    begins[1:] &= blank[:-1]
    codes, begins = codes[~blank], begins[~blank]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int64)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    words = np.add.reduceat(_mixed(codes + (place.astype(np.uint64) << np.uint64(32)), 1), starts)
    kinds = _CLASSES[codes].astype(np.uint64)
    turns = begins.copy()
    turns[1:] |= kinds[1:] != kinds[:-1]  # a run of one kind counts once
    rank = np.cumsum(turns)
    rank -= np.repeat(rank[starts], np.diff(starts, append=len(codes)))
    shapes = np.add.reduceat(np.where(turns, _mixed(kinds + (rank.astype(np.uint64) << np.uint64(32)), 2),
                                      np.uint64(0)), starts)
    shapes[1:][words[1:] == words[:-1]] = REPEATED
    two = _mixed(shapes[:-1], 3) + shapes[1:]
    grams = [_mixed(words, 4), _mixed(_mixed(words[:-1], 5) + words[1:], 6), _mixed(shapes, 7), _mixed(two, 8),
             _mixed(_mixed(two[:-1], 9) + shapes[2:], 10)]
    return np.unique(np.concatenate(grams) & np.uint64(N_FEATURES - 1)).astype(np.int64)


def log_count_ratios(labelled: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Per feature, the log of its share among texts of label 1 over that among label 0.

    Counts cover all rows of ``labelled`` (text, label). The result is bounded by N_FEATURES values.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, N_FEATURES), np.int64)
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                seen[label, ngram_features(text)] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"feature": used, "bad": seen[0, used], "good": seen[1, used]})

    rows = (labelled.select("text", "label").mapInPandas(count, "feature long, bad long, good long")
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    texts = np.full((2, N_FEATURES), smoothing)
    texts[0, rows["feature"]] += rows["bad"]
    texts[1, rows["feature"]] += rows["good"]
    shares = texts / texts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def scaled(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The values of a text's indicators: log-count ratios, scaled to length 1."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1.0)


def train_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, penalty: float = 4.0,
                epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias of the least hinge loss, by dual coordinate descent.

    One dual variable per row, between 0 and ``penalty``, is moved at a time to
    where the dual is highest; the weights follow at once.
    """
    weights, bias = np.zeros(N_FEATURES), 0.0
    dual = np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            used, values = rows[i]
            slope = signs[i] * (values @ weights[used] + bias) - 1
            moved = min(max(dual[i] - slope / (values @ values + 1), 0.0), penalty)
            step = (moved - dual[i]) * signs[i]
            if step:
                dual[i] = moved
                weights[used] += step * values
                bias += step
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset under which the logistic curve of the margins fits the labels best (Newton steps).

    Labels are drawn in by one row of each kind, so that separable rows keep the slope finite.
    """
    n_good, n_bad = int(good.sum()), int((~good).sum())
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.stack((margins, np.ones(len(margins))), axis=1)
    fitted = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        change = np.linalg.solve(bend, inputs.T @ (target - chance))
        fitted += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-8:
            break
    return float(fitted[0]), float(fitted[1])


@dataclass
class QualityModel:
    """Weights with the log-count ratios folded in before scaling, and the curve that makes them a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(scaled(features, self.ratios) @ self.weights[features]) + self.bias

    def score(self, text: str | None) -> float:
        """Probability that a text is good; an empty text has only the bias to go by."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_features(text)) + self.offset, -30, 30))))


def train(labelled: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from rows of doc_id, text and label (1 good, 0 bad).

    Log-count ratios cover every row. The hinge-loss model is fitted on at most
    ``sample_per_label`` rows of each label, those with the smallest hash of
    doc_id; a fifth of them is held back to fit the score's curve. Without rows of
    both labels every text gets the score 0.5.
    """
    ratios = log_count_ratios(labelled)
    keyed = labelled.select("label", "text", "doc_id", F.xxhash64("doc_id").alias("order"))
    sizes = broadcast_if_small(keyed.groupBy("label").agg(F.count("*").alias("n")))
    # Hashes are spread evenly: the sample lies among the lowest twice its share, so few texts are shuffled.
    place = F.col("order").cast("double") / 2.0 ** 64 + 0.5
    lowest = keyed.join(sizes, "label").where(place * F.col("n") <= 2 * sample_per_label + 50)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["label", "order", "doc_id"]].assign(
                used=[ngram_features(text).astype(np.uint32).tobytes() for text in frame["text"]])

    sample = (top_k_per_group(lowest, ["label"], [F.col("order"), F.col("doc_id")], sample_per_label)
              .select("label", "order", "doc_id", "text")
              .mapInPandas(features, "label int, order long, doc_id long, used binary")
              .toPandas().sort_values(["order", "doc_id", "label", "used"]))
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(ratios, np.zeros(N_FEATURES), 0.0)
    used = [np.frombuffer(u, np.uint32).astype(np.int64) for u in sample["used"]]
    held = np.arange(len(used)) % 5 == 0 if len(used) >= 50 else np.zeros(len(used), bool)
    rows = [(u, scaled(u, ratios)) for u, h in zip(used, held) if not h]
    weights, bias = train_hinge(rows, np.where(good[~held], 1.0, -1.0))
    model = QualityModel(ratios, weights, bias)
    judged = held if held.any() else ~held
    margins = np.array([model.margin(u) for u, j in zip(used, judged) if j])
    model.slope, model.offset = fit_sigmoid(margins, good[judged])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document's text: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 up).

    ``labels`` has doc_id and quality (1 good, 0 bad; other values teach nothing).
    Documents whose crc32 of doc_id is a multiple of ``folds`` are never learned
    from. Scores depend on the text alone; NULL texts count as empty. Repeated
    rows are kept, an empty table gives no rows, other columns are not read.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    texts = docs.select("doc_id", "text", fold.alias("held_out"))
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = train(texts.where("not held_out").join(broadcast_if_small(known), "doc_id"))
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = np.array([spread.value.score(text) for text in frame["text"]], float)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"], "score": scores,
                                "predicted": (scores >= MIN_SCORE).astype(np.int32)})

    return texts.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return score_quality(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
