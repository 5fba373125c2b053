"""The quality classifier on texts made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np

from ksiega.llm.quality_classifier import log_count_ratios, ngram_features, score_quality, train_hinge


def made_documents(n: int = 400) -> tuple[list, list]:
    """Prose, and every fifth text shouted or stuttered, with their labels."""
    draw = random.Random(2)
    documents, labels = [], []
    for i in range(n):
        words = ["".join(draw.choice("aeioubdlmnrst") for _ in range(draw.randrange(2, 8)))
                 for _ in range(draw.randrange(20, 80))]
        if i % 10 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 10 == 5:
            words = [w for w in words[:8] for _ in range(9)]
        documents.append((i, " ".join(words), "en", 0.5))
        labels.append((i, int(i % 5 != 0)))
    return documents, labels


DOCUMENTS = "doc_id long, text string, lang string, score double"


def test_held_out_documents_are_told_apart(spark):
    documents, labels = made_documents()
    rows = score_quality(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(
        labels, "doc_id long, quality int")).collect()
    assert [r["held_out"] for r in rows] == [zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows]
    unseen = [r for r in rows if r["held_out"]]
    right = sum(r["predicted"] == dict(labels)[r["doc_id"]] for r in unseen)
    assert len(unseen) > 50 and right >= 0.95 * len(unseen)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_held_out_labels_teach_nothing(spark):
    documents, labels = made_documents(120)
    turned = [(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, q in labels]
    scores = [score_quality(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(
        known, "doc_id long, quality int")).toPandas()["score"] for known in (labels, turned)]
    assert np.allclose(*scores)


def test_odd_rows(spark):
    documents, labels = made_documents(100)
    odd = [(None, None, None, None), (1000, "", "en", 1.0), (1000, "", "en", 1.0), (1001, "word " * 100_000, None, None)]
    labels += [(1000, None), (None, 1), (1001, 7)]
    rows = score_quality(spark.createDataFrame(documents + odd, DOCUMENTS), spark.createDataFrame(
        labels, "doc_id long, quality int")).collect()
    assert len(rows) == 104
    assert len({r["score"] for r in rows if r["doc_id"] in (None, 1000)}) == 1
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert score_quality(nothing, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    unlabelled = score_quality(spark.createDataFrame(documents, DOCUMENTS),
                               spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r["score"] for r in unlabelled} == {0.5}


def test_ratios_count_each_text_once(spark):
    texts = [("good good good", 1), ("good", 1), ("bad", 0), ("good", 0)]
    ratios = log_count_ratios(spark.createDataFrame(texts, "text string, label int"))
    sizes = [sum(len(ngram_features(t)) for t, label in texts if label == kind) + len(ratios) for kind in (0, 1)]
    word = set(ngram_features("good")) & set(ngram_features("good good good")) - set(ngram_features("evil"))
    assert len(word) == 1
    assert np.isclose(ratios[word.pop()], np.log(3 / sizes[1]) - np.log(2 / sizes[0]))


def test_descent_reaches_the_largest_margin():
    points = np.array([[2.0, 0.0], [3.0, 1.0], [-2.0, 0.0], [-4.0, 1.0]])
    weights, bias = train_hinge([(np.array([0, 1]), p) for p in points], np.array([1, 1, -1, -1]), 100.0, 500)
    assert np.allclose([*weights[:2], bias], [0.5, 0, 0], atol=1e-3)
