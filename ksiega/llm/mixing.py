"""Mix document sources to target token weights by entropy balancing.

Every document gets a rate, the number of copies it should have. Among all
rates that give each source its target number of words, entropy balancing takes
those closest to one in relative entropy: rates that are an exponential tilt of
document length, ``min(max_copies, exp(lambda * size / mean size))``. The
multiplier of each source solves a convex problem, found by Newton steps over
counts per source and length, and rates are then rounded into whole copies.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.llm.corpus import WORD_PATTERN, read_documents
from ksiega.session import ensure_checkpoint_dir

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
TOLERANCE = 1e-4
MAX_STEPS = 40
ROWS_PER_PART = 1_000_000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's target words to ``totals`` (src, source_size).

    Sources in order of name take the weights in turn and share the total by
    weight. A target above ``max_copies`` times its source stops there, and the
    excess is shared again by weight until no target is above.
    """
    turn = (F.row_number().over(Window.orderBy("src")) - 1) % len(weights)
    weighted = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).checkpoint()
    limit = F.col("source_size") * max_copies
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, stopped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(share) >= limit
        row = weighted.agg(F.count_if(over), F.sum(F.when(over, limit)),
                           F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == stopped or not row[2]:
            break
        stopped, share = row[0], (total - (row[1] or 0)) / row[2]
    return weighted.select("src", "source_size", F.least(
        F.col("weight") * F.lit(share), limit.cast("double")).alias("target"))


def balance(classes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Find each source's multiplier: (src, mean_size, tilt), NULL tilt for all at the limit.

    ``classes`` counts documents per source and size. Newton steps on the
    logarithm of the words taken run for all sources at once, each one
    aggregation over the classes; a step that leaves the interval known to
    hold the solution is replaced by its middle.
    """
    top = math.log(max_copies)
    state = (classes.where("size > 0").groupBy("src")
             .agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean_size"),
                  F.min("size").alias("least_size"))
             .join(targets, "src")
             .withColumn("tilt", F.when(F.col("target") < F.col("source_size") * max_copies * (1 - 1e-9), 0.0))
             .withColumn("low", F.when(F.col("target") >= F.col("source_size"), 0.0).otherwise(-1e6))
             .withColumn("high", F.when(F.col("target") < F.col("source_size"), 0.0)
                         .otherwise(top * F.col("mean_size") / F.col("least_size")))
             .drop("least_size").checkpoint())
    for _ in range(MAX_STEPS):
        length = F.col("size") / F.col("mean_size")
        words = F.col("size") * F.col("docs") * F.exp(F.least(F.col("tilt") * length, F.lit(top)))
        sums = (classes.join(state.where("tilt is not null"), "src").groupBy("src")
                .agg(F.sum(words).alias("taken"),
                     F.sum(F.when(F.col("tilt") * length < top, words * length)).alias("slope")))
        off = F.log(F.col("taken") / F.col("target"))
        step = F.col("tilt") - off * F.col("taken") / F.col("slope")
        stepped = (state.join(sums, "src", "left")
                   .withColumn("off", F.coalesce(F.abs(off), F.lit(0.0)))
                   .withColumn("low", F.when(off < 0, F.col("tilt")).otherwise(F.col("low")))
                   .withColumn("high", F.when(off > 0, F.col("tilt")).otherwise(F.col("high")))
                   .withColumn("next", F.when(step.between(F.col("low"), F.col("high")), step)
                               .otherwise((F.col("low") + F.col("high")) / 2))
                   .withColumn("tilt", F.when(F.col("off") > TOLERANCE, F.col("next"))
                               .otherwise(F.col("tilt"))).checkpoint())
        state = stepped.select(*state.columns)
        if not stepped.where(F.col("off") > TOLERANCE).limit(1).count():
            break
    return state


def _round_classes(frame: pd.DataFrame) -> pd.DataFrame:
    """Whole copies per class of one source, longest documents first.

    Each class also makes up for the words that rounding the classes before it
    has left over, so a source ends within half of its short documents' size.
    """
    frame = frame.sort_values(["size", "part"], ascending=[False, True])
    due, copies = 0.0, []
    for size, docs, rate, most in zip(frame["size"], frame["docs"], frame["rate"], frame["most"]):
        due += size * docs * rate
        n = min(max(round(due / size), 0), docs * most)
        due -= n * size
        copies.append(n)
    return frame.assign(copies=copies)[["src", "size", "part", "docs", "copies"]]


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each document: doc_id, size, source_size, target, taken, copies.

    ``size`` counts the words of the whole text, ``taken`` those of all copies.
    NULL or empty texts have size 0 and no copies. NULL is a source of its own,
    last in order. Documents of equal size share their class's copies in order
    of a hash of doc_id and doc_id, so reruns agree; repeated doc_ids are
    separate documents. An empty table gives no rows. Columns other than
    doc_id, source and text are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    src = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    sizes = docs.select("doc_id", src.alias("src"), F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")).checkpoint()
    # Classes are cut into parts, so equal sizes never meet in one task.
    parts = 16 + sizes.count() // ROWS_PER_PART
    sizes = sizes.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    classes = sizes.groupBy("src", "size", "part").agg(F.count("*").alias("docs")).checkpoint()
    totals = classes.groupBy("src").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(totals, weights, max_copies).checkpoint()
    tilts = balance(classes.groupBy("src", "size").agg(F.sum("docs").alias("docs")).checkpoint(),
                    targets, max_copies)
    rate = F.coalesce(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean_size"),
                                    F.lit(math.log(max_copies)))), F.lit(float(max_copies)))
    # One source has at most sqrt(2 * words) distinct sizes, so its classes fit a task.
    rounded = (classes.where("size > 0").join(tilts, "src")
               .select("src", "size", "part", "docs", rate.alias("rate"), F.lit(max_copies).alias("most"))
               .groupBy("src").applyInPandas(
                   _round_classes, "src string, size long, part long, docs long, copies long"))
    order = Window.partitionBy("src", "size", "part").orderBy("doc_id")
    share = F.expr("nth * copies div docs - (nth - 1) * copies div docs")
    return (sizes.withColumn("nth", F.row_number().over(order).cast("long"))
            .join(rounded, ["src", "size", "part"], "left").join(targets, "src")
            .withColumn("copies", F.coalesce(share, F.lit(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its copies say, numbered by ``copy``.

    A column ``copy`` that the documents have already gives way to it.
    """
    copies = mix(docs).where("copies > 0").select("doc_id", F.explode(
        F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    kept = [docs[c] for c in docs.columns if c.lower() != "copy"]
    return docs.join(copies, "doc_id").select(*kept, F.col("_copy").alias("copy"))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies that mix all documents' sources to weights 1, 2, 3 in turn."""
    return mix(read_documents(spark, tables_dir))
