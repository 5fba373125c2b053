"""Find benchmark items that leaked into training documents.

The test items form a BM25 inverted index small enough to ship. Every passage
of every document is a query against it: block-max WAND skips items whose best
possible score stays under the threshold, and what it retrieves is confirmed by
the overlap of both the item's question and its answer. Scores are divided by
the item's score against itself, so one threshold serves short and long items.

Common words alone never lift an item to the threshold. Bounds for all passages
of a text are therefore added up at once from the postings of rarer words, and
only passages that can reach the threshold are searched.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.llm.corpus import read_documents
from ksiega.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_SCORE = 0.6
K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 16
# The most that an item's common words may add to its score.
COMMON_SHARE = 0.35
# Items are indexed, shipped and searched in parts of at most this many characters.
INDEX_CHARS = 20_000_000

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")


def split_item(text: str) -> tuple[list[str], list[str]]:
    """An item's question and answer words: the last sentence is the answer."""
    sentences = [s for s in SENTENCE_END.split(text.strip()) if WORD.search(s)]
    question, answer = " ".join(sentences[:-1]), " ".join(sentences[-1:])
    return WORD.findall(question.lower()), WORD.findall(answer.lower())


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's 5-word shingles (or its whole, if shorter) found in the passage."""
    if not part:
        return 1.0
    n = min(SHINGLE_WORDS, len(part))
    there = set(zip(*[passage[i:] for i in range(n)]))
    wanted = set(zip(*[part[i:] for i in range(n)]))
    return len(wanted & there) / len(wanted)


def answer_follows(question: list[str], answer: list[str], passage: list[str]) -> bool:
    """Whether an answer stands at most 5 words after where the question ends in the passage.

    The end is taken from the last of the question's shingles that the passage has,
    so that a question with its last words changed still leads to its answer.
    """
    n, size = min(SHINGLE_WORDS, len(question)), len(answer)
    for missing in range(len(question) - n + 1):
        last = question[len(question) - missing - n:len(question) - missing]
        ends = [i + n for i in range(len(passage) - n + 1) if passage[i] == last[0] and passage[i:i + n] == last]
        if ends:
            return any(passage[i:i + size] == answer for end in ends for i in range(end, end + missing + SHINGLE_WORDS + 1))
    return False


@dataclass
class ItemStatistics:
    """What word weights need to know of all items: their number, mean length and in how many each word is."""

    n_items: int
    mean_length: float
    frequency: dict[str, int]

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> ItemStatistics:
        """Statistics of a list that holds all items."""
        words = [question + answer for question, answer in (split_item(text) for _, text in items) if answer]
        return cls(len(words), sum(map(len, words)) / max(1, len(words)), Counter(w for item in words for w in set(item)))


class ItemIndex:
    """BM25 inverted index of test items with the highest impact of each posting block.

    Items of a larger benchmark come with the statistics of the whole of it.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        known = statistics or ItemStatistics.of(items)
        parts = [split_item(text) for _, text in items]
        self.items = [(item_id, *part) for (item_id, _), part in zip(items, parts) if part[1]]
        counts = [Counter(question + answer) for _, question, answer in self.items]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=0)
        found: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (count, length) in enumerate(zip(counts, lengths)):
            scale = K1 * (1 - B + B * length / known.mean_length)
            impact = {w: math.log(1 + (known.n_items - known.frequency[w] + .5) / (known.frequency[w] + .5)) * n / (n + scale)
                      for w, n in count.items()}
            own = sum(impact.values())
            for word, score in impact.items():
                found[word].append((i, score / own))
        # Words in many items come last; those from n_rare on are the common ones.
        common = self._common_words(found)
        found = {w: found[w] for w in sorted(found, key=lambda w: w in common)}
        self.n_rare = len(found) - len(common)
        self.terms = {word: t for t, word in enumerate(found)}
        self.ids = [[i for i, _ in postings] for postings in found.values()]
        self.scores = [[s for _, s in postings] for postings in found.values()]
        self.block_tops = [[max(s[k:k + POSTINGS_PER_BLOCK]) for k in range(0, len(s), POSTINGS_PER_BLOCK)]
                           for s in self.scores]
        self.tops = [max(s) for s in self.scores]
        rare = range(self.n_rare)
        self.rare_ends = np.cumsum([0] + [len(self.ids[t]) for t in rare])
        self.rare_ids = np.array([i for t in rare for i in self.ids[t]], np.int64)
        self.rare_scores = np.array([s for t in rare for s in self.scores[t]], float)

    @staticmethod
    def _common_words(found: dict[str, list[tuple[int, float]]]) -> set[str]:
        """The most frequent words that together stay within COMMON_SHARE of every item."""
        common, used = set(), Counter()
        for word in sorted(found, key=lambda w: -len(found[w])):
            if all(used[i] + score <= COMMON_SHARE for i, score in found[word]):
                common.add(word)
                used.update(dict(found[word]))
        return common

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items scoring at least ``least`` for the distinct query terms, by block-max WAND."""
        at = {t: 0 for t in terms}
        found = []
        while True:
            order = sorted((self.ids[t][p], t) for t, p in at.items() if p < len(self.ids[t]))
            reach, pivot = 0.0, None
            for item, t in order:
                reach += self.tops[t]
                if reach >= least:
                    pivot = item
                    break
            if pivot is None:
                return found
            inside = [t for item, t in order if item <= pivot]
            for t in inside:
                at[t] = bisect_left(self.ids[t], pivot, at[t])
            tops = [(t, at[t] // POSTINGS_PER_BLOCK) for t in inside if at[t] < len(self.ids[t])]
            if sum(self.block_tops[t][b] for t, b in tops) >= least:
                score = sum(self.scores[t][at[t]] for t, _ in tops if self.ids[t][at[t]] == pivot)
                if score >= least:
                    found.append((pivot, score))
                after = pivot + 1
            else:
                # No item before the end of the nearest block, or before the next list, can reach it.
                after = min([self.ids[t][min((b + 1) * POSTINGS_PER_BLOCK, len(self.ids[t])) - 1] + 1
                             for t, b in tops] + [item for item, _ in order if item > pivot])
            for t in inside:
                at[t] = bisect_left(self.ids[t], after, at[t])

    def _promising(self, terms: np.ndarray, step: int, least: float) -> list[int]:
        """Numbers of the passages, two steps long each, in which an item can score ``least``."""
        at = np.flatnonzero(terms < self.n_rare)
        begin = self.rare_ends[terms[at]]
        sizes = self.rare_ends[terms[at] + 1] - begin
        posting = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        last = max(0, -(-len(terms) // step) - 2)
        # A word is in the passage that begins with its step and in the one before.
        passage = np.concatenate((np.repeat(at // step, sizes), np.repeat(at // step - 1, sizes)))
        real = (passage >= 0) & (passage <= last)
        posting = np.tile(posting, 2)[real]
        pairs, place = np.unique(passage[real] * len(self.items) + self.rare_ids[posting], return_inverse=True)
        bounds = np.bincount(place, self.rare_scores[posting], len(pairs))
        return np.unique(pairs[bounds >= least - COMMON_SHARE - 1e-9] // len(self.items)).tolist()

    def leaks(self, text: str | None, least: float = MIN_SCORE) -> list[tuple[int, float, float, float]]:
        """Confirmed items in a whole text: item_id, score, question and answer overlap.

        Passages overlap by half and are twice as long as the longest item and the
        gap before its answer, so each occurrence lies whole inside one of them. An
        answer too short for a shingle of its own must follow its question.
        """
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.items:
            return []
        outside = len(self.terms)
        terms = np.fromiter(map(self.terms.get, words, repeat(outside)), np.int64, len(words))
        step = max(32, self.longest + SHINGLE_WORDS)
        best: dict[int, tuple[int, float, float, float]] = {}
        for k in self._promising(terms, step, least):
            start, stop = k * step, (k + 2) * step
            query = np.unique(terms[start:stop])
            passage = words[start:stop]
            for i, score in self.search(query[query < outside].tolist(), least):
                item_id, question, answer = self.items[i]
                row = (item_id, float(score), overlap(question, passage), overlap(answer, passage))
                if min(row[2:]) < MIN_OVERLAP or row <= best.get(i, ()):
                    continue
                if not question or len(answer) >= SHINGLE_WORDS or answer_follows(question, answer, passage):
                    best[i] = row
        return list(best.values())


def item_words(benchmark: DataFrame) -> DataFrame:
    """In how many items each word is: word, n_items, n_words; an empty word stands for the items themselves."""
    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            items = [q + a for q, a in map(split_item, frame["text"]) if a]
            found = Counter(w for item in items for w in item)
            within = Counter(w for item in items for w in set(item))
            yield pd.DataFrame([("", len(items), sum(map(len, items))), *[(w, within[w], n) for w, n in found.items()]],
                               columns=["word", "n_items", "n_words"])

    return (benchmark.where("text is not null").select("text").mapInPandas(words, "word string, n_items long, n_words long")
            .groupBy("word").agg(F.sum("n_items").alias("n_items"), F.sum("n_words").alias("n_words")))


def _statistics(words: DataFrame, part: list[tuple[int, str]]) -> ItemStatistics:
    """Statistics over all items, for the words of one part."""
    used = {w for _, text in part for side in split_item(text) for w in side} | {""}
    wanted = words.sparkSession.createDataFrame([(w,) for w in used], "word string")
    rows = {r.word: r for r in words.join(wanted, "word").collect()}
    every = rows.pop("")
    return ItemStatistics(every.n_items, every.n_words / max(1, every.n_items), {w: r.n_items for w, r in rows.items()})


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of bounded size, streamed to the driver one partition at a time."""
    part, chars = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if part and chars + len(row.text) > INDEX_CHARS:
            yield part
            part, chars = [], 0
        part.append((row.item_id, row.text))
        chars += len(row.text)
    if part:
        yield part


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """Pairs of documents and the test items they contain.

    Returns doc_id, item_id, score (1: all of the item's terms), question_overlap
    and answer_overlap. NULL or empty texts on either side match nothing, and
    neither do items without a word; items with equal texts all match; repeated
    documents repeat their pairs. Word weights come from all items together. Only doc_id, item_id and text are read.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    pairs = docs.sparkSession.createDataFrame([], schema)
    ensure_checkpoint_dir(docs.sparkSession)
    words = item_words(benchmark).checkpoint()
    for part in _parts(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part, _statistics(words, part)))

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame([(doc_id, *leak) for doc_id, text in zip(frame["doc_id"], frame["text"])
                                    for leak in index.value.leaks(text, least)],
                                   columns=[c.split()[0] for c in schema.split(", ")])

        pairs = pairs.union(docs.select("doc_id", "text").mapInPandas(search, schema))
    return pairs


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that contain a test item."""
    leaking = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaked benchmark items over all documents."""
    return leaked_items(read_documents(spark, tables_dir),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
