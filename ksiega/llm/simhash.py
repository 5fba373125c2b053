"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints are linked when they differ in few bits. Cut a
fingerprint into segments arranged in a ring: if the whole ring has at most d
differing bits, some starting segment exists from which every chain of l
consecutive segments has at most l * d / segments of them. The first segments
of that chain must therefore be equal, which gives a join key, and the longer
chains prune the joined candidates before the full comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ksiega.llm.corpus import per_text, read_documents, words_of
from ksiega.operators.components import components_of_links
from ksiega.operators.joins import broadcast_if_small
from ksiega.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 8
# A block with more fingerprints than this is linked by single-bit variants
# instead of by pairs.
BLOCK_LIMIT = 200
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Every word shingle votes, repeats included; a bit is set when more than
    half of the shingle hashes have it.
    """
    words = words_of(text, lower=True)
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], stops[:-1]))
    span = min(shingle_words, len(words)) - 1
    shingles = [joined[a:b] for a, b in
                zip(starts[:len(words) - span].tolist(), (stops[span:] - 1).tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         np.uint64, len(shingles))
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                          bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(shingles), bitorder="little")
    return int(bits.view(np.int64)[0])


def _rotated(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                       block_limit: int = BLOCK_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` within ``max_bits`` bits.

    ``prints`` has distinct values. Blocks of up to ``block_limit`` values are
    compared in pairs. Larger blocks would make too many pairs: there each
    value lists itself and its 64 one-bit variants. Values two bits apart share
    a variant, and sharers are linked to the smallest one, so the connected
    groups stay exact at linear cost.
    """
    width = 64 // segments
    equal = -(-segments // max_bits) - 1  # chains this long have no bit to spare
    starts = F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), _rotated(F.col("fp"), i * width).alias("ring"))
        for i in range(segments)]))
    keyed = (prints.select("fp", starts.alias("s")).select("fp", "s.start", "s.ring")
             .withColumn("key", F.shiftrightunsigned("ring", 64 - equal * width)))
    full = broadcast_if_small(keyed.groupBy("start", "key").count()
                              .where(F.col("count") > block_limit).select("start", "key")
                              .checkpoint())
    usual = keyed.join(full, ["start", "key"], "left_anti")
    differing = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    chains = F.lit(True)
    for length in range(equal + 1, segments + 1):
        chain = F.shiftrightunsigned(differing, 64 - length * width) if length < segments else differing
        chains = chains & (F.bit_count(chain) <= length * max_bits // segments)
    pairs = (usual.alias("l").join(usual.alias("r"), ["start", "key"])
             .where((F.col("l.fp") < F.col("r.fp")) & chains)
             .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))
    crowded = keyed.join(full, ["start", "key"], "left_semi").select("fp").distinct()
    return pairs.union(_links_by_variant(crowded, max_bits)).distinct()


def _links_by_variant(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between values at most two bits apart: they share a one-bit variant."""
    if max_bits != 2:
        raise ValueError("crowded blocks are linked for a distance of 2 bits only")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(v).cast("long") for v in
                                             [1 << i for i in range(63)] + [-(1 << 63)]])
    # A variant is shared by at most 65 values: itself and its 64 neighbours.
    return (prints.select("fp", F.explode(flips).alias("flip"))
            .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
            .agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)
            .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
            .where("a < b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link up: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id reachable over links. NULL, empty
    and blank texts have fingerprint 0 and are linked like any other; repeated
    doc_ids keep their rows; an empty table gives no rows. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = per_text(docs, lambda text: (fingerprint(text, shingle_words),), "fp long").checkpoint()
    # Exact copies collapse before anything is compared.
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    labels = components_of_links(close_fingerprints(classes.select("fp"), max_bits))
    grouped = (classes.join(labels, classes.fp == labels.node, "left")
               .select("fp", "first_doc", F.coalesce("component", "fp").alias("label")))
    smallest = grouped.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(grouped.join(smallest, "label").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """Drop every document that is a near copy of one with a smaller doc_id."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
