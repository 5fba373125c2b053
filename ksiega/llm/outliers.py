"""Document quality rules: fixed limits, then robust multivariate outliers.

Documents that pass the fixed limits are compared with their own language and
source. The minimum-covariance-determinant estimate finds the half of a group's
statistic vectors with the tightest spread; a document far from its centre, in
units of that spread, is an outlier however many others are odd too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.llm.corpus import per_text, read_documents, words_of
from ksiega.operators.joins import broadcast_if_small
from ksiega.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 30
STEPS = 4
# Squared distance beyond which a vector is rejected: far in the tail of the
# chi-squared law with four degrees of freedom (probability about 1e-12).
CUT = 60.0
# Least standard deviation of a transformed statistic, so that statistics
# which hardly vary in a group don't turn small differences into outliers.
FLOOR = 0.15

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    words = words_of(text)
    if not words:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        inside = np.zeros(len(words), bool)
        at = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
        for shift in range(3):
            inside[at + shift] = True
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def _statistics() -> dict[str, Column]:
    """Statistics per word on a log scale; the offsets damp small counts alike at any length."""
    words = F.col("n_words")
    return {"word_length": F.log(F.col("word_chars") / words),
            "symbols": F.log(F.col("n_symbols") / words + 0.1),
            "dup_lines": F.log(F.col("n_dup_lines") / words + 0.03),
            "repeats": F.log(F.col("n_repeat_words") / words + 0.2)}


def _distance(stats: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    return sum((1 if a == b else 2) * F.col(f"{a}_by_{b}") * (F.col(a) - F.col(f"{a}_mid"))
               * (F.col(b) - F.col(f"{b}_mid")) for a, b in combinations_with_replacement(stats, 2))


def _estimates(rows: DataFrame, keys: list[str], stats: list[str]) -> DataFrame:
    """Centre and inverse covariance per group, from moments summed before the shuffle."""
    couples = list(combinations_with_replacement(stats, 2))
    moments = rows.groupBy(*keys).agg(*[F.avg(a).alias(f"{a}_mid") for a in stats], *[
        F.covar_pop(a, b).alias(f"{a}_by_{b}") for a, b in couples])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spread = np.zeros((len(frame), len(stats), len(stats)))
            for a, b in couples:
                i, j = stats.index(a), stats.index(b)
                spread[:, i, j] = spread[:, j, i] = frame[f"{a}_by_{b}"]
            inverse = np.linalg.inv(spread + FLOOR ** 2 * np.eye(len(stats)))
            yield frame.assign(**{f"{a}_by_{b}": inverse[:, stats.index(a), stats.index(b)] for a, b in couples})

    return moments.mapInPandas(invert, moments.schema)


def robust_distances(rows: DataFrame, members: DataFrame, keys: list[str], stats: list[str],
                     steps: int = STEPS) -> DataFrame:
    """Add each row's robust ``distance`` from its group of ``members``, by concentration steps.

    Starting at the group's medians, each step keeps the half of the members
    closest to the current estimate and estimates anew, which never increases
    the covariance determinant. All groups take a step in one aggregation.
    """
    couples = combinations_with_replacement(stats, 2)
    found = (members.groupBy(*keys)
             .agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"{a}_mid") for a in stats])
             .withColumns({f"{a}_by_{b}": F.lit(float(a == b)) for a, b in couples}))
    for _ in range(steps):
        near = members.join(broadcast_if_small(found.checkpoint()), keys).select(
            *keys, *stats, _distance(stats).alias("distance"))
        half = near.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        found = _estimates(near.join(broadcast_if_small(half.checkpoint()), keys).where("distance <= half"),
                           keys, stats)
    return (rows.join(broadcast_if_small(found.checkpoint()), keys, "left")
            .select(*rows.columns, _distance(stats).alias("distance")))


def judge(docs: DataFrame, min_group: int = MIN_GROUP, cut: float = CUT) -> DataFrame:
    """Decide which documents to keep.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance. ``base_failed``: fewer than 50
    words, or over half of the words in repeated 3-word windows. Others are
    kept unless their distance from their language and source exceeds ``cut``.
    Sources with fewer than ``min_group`` such documents in a language are compared
    with the whole language, and languages with fewer with all documents. NULL texts have no words; NULL languages and sources are
    groups of their own; repeated rows are judged alike; an empty table gives
    no rows; only doc_id, text, lang and source are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    named = docs.select("doc_id", "text", *[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c)
                                            for c in ("lang", "source")])
    counted = (per_text(named, text_counts, COUNTS, ("doc_id", "lang", "source"))
               .withColumn("base_failed", failed).checkpoint())
    stats = _statistics()
    passed = counted.where(~F.col("base_failed")).withColumns(stats)
    keys = ["lang", "source"]
    # The group that judges a source: itself, its language or, as "*", everything.
    sizes = (passed.groupBy(*keys).count()
             .withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang")))
             .select(*keys, F.when(F.col("lang_count") >= min_group, F.col("lang")).otherwise("*").alias("by_lang"),
                     F.when(F.col("count") >= min_group, F.col("source")).otherwise("*").alias("by_source"))
             .checkpoint())
    passed = passed.join(broadcast_if_small(sizes), keys).drop(*keys).withColumnsRenamed(
        {"by_lang": "lang", "by_source": "source"})
    columns = ["doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "base_failed"]
    passed = passed.select(*columns, *keys, *stats).checkpoint()
    wide = sizes.where("by_source = '*'").select(F.col("by_lang").alias("lang"), F.lit("*").alias("source")).distinct()
    # Groups that judge others hold all documents of the language, or of all languages.
    members = passed.where("source != '*'").select(*keys, *stats).union(
        passed.select(F.explode(F.array_distinct(F.array("lang", F.lit("*")))).alias("lang"), F.lit("*").alias("source"), *stats)
        .join(F.broadcast(wide), keys, "left_semi"))
    compared = robust_distances(passed, members, keys, list(stats))
    return (compared.select(*columns, (F.col("distance") <= cut).alias("kept"), "distance")
            .union(counted.where("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double"))))


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict for every document."""
    return judge(read_documents(spark, tables_dir))
