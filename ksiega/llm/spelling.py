"""Group spelling variants: words one edit apart, led by their most frequent form.

Close pairs are found through pivotal grams. The bigrams of a word are put in one
order for all words, rare ones first. Its first three make the prefix, and two of
them that don't overlap are the pivots. An edit can touch only one pivot, so of two
words one edit apart, the one whose prefix ends earlier in that order has a pivot
that the other has in its prefix. The position limit is strict: either both words
are the same up to the first pivot's end, or from the second pivot's start. Where
letters fall into three classes, the edit also leaves the letters of one class as
they are. Only pairs that agree in all this are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ksiega.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
# A form is at least this many times as frequent as its variant.
FORM_FACTOR = 2
GRAM = 2
PIVOTS = 2  # one more than the edits allowed
PREFIX = GRAM * (PIVOTS - 1) + 1
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000
LETTER_CLASSES = 3


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters occurs in the whole texts, A-Z lower-cased: word, n."""
    run_of_letters = re.compile(f"[{LETTERS}]+")

    def handed_on(found: Counter[str]) -> Iterator[pd.DataFrame]:
        counted = iter(found.items())
        while some := list(islice(counted, 10_000)):
            yield pd.DataFrame(some, columns=["word", "n"])
        found.clear()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                found.update(run_of_letters.findall(text.encode("utf-8", "replace").lower().decode()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield from handed_on(found)
        yield from handed_on(found)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_disjoint(grams: list[tuple[int, int]], wanted: int = PIVOTS) -> list[int]:
    """Starts of ``wanted`` grams that don't overlap and whose costs add up to the least.

    ``grams`` are (start, cost) in order of start. Dynamic programming: the best
    choice of k grams up to a place either leaves the last gram out, or takes it
    and the best k - 1 that end before it.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * wanted]
    for i, (start, cost) in enumerate(grams):
        before = next((j for j in range(i, 0, -1) if grams[j - 1][0] + GRAM <= start), 0)
        row = list(best[i])
        for k in range(1, wanted + 1):
            rest = best[before][k - 1]
            if rest and (row[k] is None or rest[0] + cost < row[k][0]):
                row[k] = (rest[0] + cost, [*rest[1], start])
        best.append(row)
    return best[-1][wanted][1]


def signatures(words: DataFrame) -> DataFrame:
    """Keys under which words one edit apart meet: word, key, last, pivot.

    A key stands for a prefix gram with all that lies on one side of it, and the
    letters of one class on the other side. ``pivot`` marks the keys to search by;
    ``last`` is the place of the prefix's last gram in the common order. Further
    occurrences of that gram belong to the prefix too.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(GRAM)))
    # At most the square of the number of letters in LETTERS, less than 10,000 rows.
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    places = {row["gram"]: place for place, row in enumerate(counted)}
    costs = [row["count"] for row in counted]
    letters: Counter[str] = Counter()
    for row in counted:
        letters[row["gram"][0]] += row["count"]
        letters[row["gram"][1]] += row["count"]
    by_use = [ord(letter) for letter, _ in letters.most_common()]
    # Neighbours in frequency go to different classes, so that each holds about as much of a word.
    only = [{code: None for i, code in enumerate(by_use) if i % LETTER_CLASSES != c} for c in range(LETTER_CLASSES)]

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for word in frame["word"]:
                ranked = sorted((places[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))
                last = ranked[PREFIX - 1][0]
                first, second = cheapest_disjoint(sorted((i, costs[place]) for place, i in ranked[:PREFIX]))
                for n, (place, i) in enumerate(ranked):
                    if n >= PREFIX and place != last:
                        break
                    for c, others in enumerate(only):
                        upto, rest = word[:i + GRAM], word[i + GRAM:].translate(others)
                        rows.append((word, xxh64_intdigest(f"{c}<{upto}|{rest}") - 2**63, last, i == first))
                        rest, onward = word[:i].translate(others), word[i:]
                        rows.append((word, xxh64_intdigest(f"{c}>{onward}|{rest}") - 2**63, last, i == second))
            yield pd.DataFrame(rows, columns=["word", "key", "last", "pivot"])

    return words.select("word").mapInPandas(sign, "word string, key long, last int, pivot boolean")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that are one letter's insertion, deletion or change apart: word, near.

    Each pair comes in both directions. Words need MIN_LETTERS letters at least.
    """
    ensure_checkpoint_dir(words.sparkSession)
    signed = signatures(words).checkpoint()
    asked = signed.where("pivot").select("key", F.col("word").alias("one"), F.col("last").alias("one_last"))
    pairs = (asked.join(signed, "key")
             .where((F.col("last") >= F.col("one_last")) & (F.col("word") != F.col("one"))
                    & (F.abs(F.length("word") - F.length("one")) <= 1) & (F.levenshtein("word", "one", 1) == 1))
             .select(F.least("one", "word").alias("a"), F.greatest("one", "word").alias("b")).distinct())
    return pairs.select("a", "b").union(pairs.select("b", "a")).toDF("word", "near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last one reached from form to form: word, root.

    Each round doubles the steps taken. Frequencies at least double from word to
    form, so chains are short and never closed.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def group_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the texts with its more usual spelling.

    Words have at least MIN_LETTERS letters and occur MIN_COUNT times. ``form`` is the
    most frequent word one edit away (of equals the first in code-point order), if
    at least FORM_FACTOR times as frequent, else NULL, as is its frequency
    ``form_n``; ``root`` is the last word reached from form to form, or the word
    itself; ``n_near`` counts all words one edit away. NULL texts have no words,
    repeated rows count again, an empty table gives no rows; only text is read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)).checkpoint()
    sizes = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    leading = near_pairs(words).join(sizes, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    led = words.join(leading, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("top.less") >= FORM_FACTOR * F.col("n"), F.col("top")).alias("top")).select(
        "word", F.col("top.near").alias("form"), "n", "n_near", (-F.col("top.less")).alias("form_n")).checkpoint()
    roots = follow_forms(led.where("form is not null"))
    return led.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
