"""A trie of the turns that conversations begin with, rolled up over its subtrees.

Conversations that start alike share the nodes of their first turns. A node is
known by a hash that adds up over its turns, so it is found by a running sum
along each conversation, however long. Totals over subtrees come from a centroid
decomposition of the parent edges. The centroid of a component is its deepest
node with more than half of the weight at or below it. What is below is added up
once and goes to every node from the centroid up to the component's top, which
are the other nodes with more than half of the weight. Then the centroid is taken
out, and the parts, each at most half as heavy, are treated alike. Components too
large for a task are split by joins, the others within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ksiega.llm.corpus import WORD_PATTERN
from ksiega.operators.joins import broadcast_if_small
from ksiega.operators.running import running_sums
from ksiega.session import ensure_checkpoint_dir

# Heaviest component, in turns of its conversations, that one task splits further.
TASK_WEIGHT = 500_000
IDS_PER_CHUNK_BITS = 12


def _wide_hash(*columns: str) -> Column:
    """A hash of 96 bits as a whole number, of which a billion can be added up."""
    high = F.xxhash64(*columns).cast("decimal(20,0)") + F.lit(Decimal(2**63))
    low = F.pmod(F.xxhash64(*reversed(columns)), F.lit(2**32))
    return (high * F.lit(Decimal(2**32)) + low.cast("decimal(10,0)")).cast("decimal(29,0)")


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node that each conversation reaches after each turn: conv_id, depth, node, parent, words.

    Depth 0 is the root, which every conversation of ``conversations`` starts from.
    ``words`` counts the words of the last turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"))
    numbered = running_sums(told, "conv_id", ["turn", "role", "opening", "one", "two"], {"depth": F.lit(1)})
    steps = numbered.select("conv_id", "depth", "words", _wide_hash("depth", "one", "two").alias("step"))
    nodes = running_sums(steps, "conv_id", ["depth"], {"node": F.col("step")})
    starts = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"),
                                  F.lit(0).cast("decimal(38,0)").alias("node"),
                                  F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("long").alias("words"))
    return starts.unionByName(nodes.select(
        "conv_id", "depth", F.col("node").cast("decimal(38,0)").alias("node"),
        (F.col("node") - F.col("step")).cast("decimal(38,0)").alias("parent"), "words"))


def hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids that end at each node: node, ends_sha256.

    Ids are first joined in chunks of a bounded range; a node's chunks then pass
    through its hash one by one, so no task holds them all.
    """
    chunk = F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk")
    chunks = ends.groupBy("node", chunk).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            done = []
            for at, ids in zip(frame["node"], frame["ids"]):
                if at != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return (chunks.select(F.col("node").cast("string").alias("node"), "chunk", "ids")
            .repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInPandas(digest, "node string, ends_sha256 string")
            .select(F.col("node").cast("decimal(38,0)").alias("node"), "ends_sha256"))


def split_large(nodes: DataFrame, paths: DataFrame, limit: int) -> DataFrame:
    """Take centroids out of the components heavier than ``limit`` until none is left.

    ``nodes`` has a node's key (conv_id, depth), its component's ``top``, the
    ``weight`` at or below it in that component, its own ``leaves`` and ``saved``, and
    ``more_leaves`` and ``more_saved``, to which centroids below have added.
    ``paths`` names the nodes on each conversation's path by their keys. A centroid
    taken out is a component of its own with nothing left to add.
    """
    while True:
        large = nodes.groupBy("top").agg(F.max("weight").alias("total")).where(F.col("total") > limit)
        if large.isEmpty():
            return nodes
        # At most the weight of all nodes over the limit.
        of_large = nodes.join(broadcast_if_small(large), "top")
        heavy = 2 * F.col("weight") > F.col("total")
        centroids = of_large.where(heavy).groupBy("top").agg(
            F.min(F.struct("weight", "conv_id", "depth")).alias("centre"))
        ahead = paths.select(F.col("conv_id").alias("via"), F.col("depth").alias("next_depth"), "owner", "parent_owner")
        placed = of_large.join(broadcast_if_small(centroids), "top").join(
            ahead, (F.col("conv_id") == F.col("via")) & (F.col("next_depth") == F.col("centre.depth") + 1), "left")
        is_centre = (F.col("conv_id") == F.col("centre.conv_id")) & (F.col("depth") == F.col("centre.depth"))
        below = (F.col("depth") > F.col("centre.depth")) & F.col("parent_owner").eqNullSafe(F.col("centre.conv_id"))
        placed = placed.withColumns({"is_centre": is_centre, "below": below, "heavy": heavy}).checkpoint()
        sums = placed.where("below or is_centre").groupBy("top").agg(
            F.sum("leaves").alias("sum_leaves"), F.sum("saved").alias("sum_saved"))
        own = F.struct("conv_id", "depth")
        child = F.struct(F.col("owner").alias("conv_id"), F.col("next_depth").alias("depth"))

        def unless_centre(value: Column) -> Column:
            return F.when(F.col("is_centre"), 0).otherwise(value).cast("long")

        def with_sum(name: str) -> Column:
            return F.col(f"more_{name}") + F.when(F.col("heavy"), F.col(f"sum_{name}")).otherwise(0)

        split = placed.join(broadcast_if_small(sums), "top").select(
            F.when(F.col("is_centre"), own).when(F.col("below"), child).otherwise(F.col("top")).alias("top"),
            "conv_id", "depth", "parent_conv_id",
            unless_centre(F.col("weight") - F.when(F.col("heavy"), F.col("centre.weight")).otherwise(0)).alias("weight"),
            unless_centre(F.col("leaves")).alias("leaves"), unless_centre(F.col("saved")).alias("saved"),
            with_sum("leaves").alias("more_leaves"), with_sum("saved").alias("more_saved"))
        nodes = nodes.join(broadcast_if_small(large), "top", "left_anti").select(*split.columns).union(split).checkpoint()


def centroid_sums(component: list[int], parent: list[int], values: np.ndarray, sums: np.ndarray) -> None:
    """Add the subtree sums of ``values`` to ``sums`` for a component's nodes, parents listed before children."""
    waiting = [component]
    size = dict.fromkeys(component, 0)
    while waiting:
        part = waiting.pop()
        top = part[0]
        if len(part) == 1:
            sums[top] += values[top]
            continue
        for node in part:
            size[node] = 1
        for node in reversed(part[1:]):
            size[parent[node]] += size[node]
        centre = next(node for node in reversed(part) if 2 * size[node] > len(part))
        upper, under = [], {}
        for node in part:
            if node == centre:
                continue
            above = parent[node] if node != top else None
            if above == centre:
                under[node] = [node]
            elif above in under:
                under[node] = under[above]
                under[node].append(node)
            else:
                upper.append(node)
        total = values[[centre, *under]].sum(axis=0)
        step = centre
        while step != top:
            sums[step] += total
            step = parent[step]
        sums[top] += total
        # The centroid's own sum is complete; what is above it goes on without its subtree.
        waiting += [below for node, below in under.items() if below[0] == node]
        if upper:
            waiting.append(upper)


def _sums_in_task(frame: pd.DataFrame) -> pd.DataFrame:
    """Subtree sums of whole components."""
    frame = frame.sort_values("depth", kind="stable")
    keys = list(zip(frame["conv_id"].tolist(), frame["depth"].tolist()))
    place = {key: i for i, key in enumerate(keys)}
    parent, components = [], {}
    tops = zip(frame["top_conv_id"].tolist(), frame["top_depth"].tolist())
    for i, (key, top, above) in enumerate(zip(keys, tops, frame["parent_conv_id"].tolist())):
        parent.append(-1 if key == top else place[int(above), key[1] - 1])
        components.setdefault(top, []).append(i)
    values = frame[["leaves", "saved"]].to_numpy(np.int64)
    sums = frame[["more_leaves", "more_saved"]].to_numpy(np.int64).copy()
    for component in components.values():
        centroid_sums(component, parent, values, sums)
    return frame[["conv_id", "depth"]].assign(n_leaves=sums[:, 0], saved_tokens=sums[:, 1])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """One row per distinct beginning of conversations, with what its subtree holds.

    ``turns`` has conv_id, turn, role and text; turns of a conversation are taken in
    order of turn (NULL first), then role and text. NULL roles and texts count as
    empty, repeated rows as further turns; rows without a conv_id are left out, other
    columns are not read. ``conversations`` (conv_id) may name some without turns.
    An empty table gives no rows.

    A node is known by conv_id, the smallest of its ``n_convs`` conversations, and depth,
    its number of turns; the root has depth 0 and a NULL parent_conv_id. n_leaves counts
    the nodes without children in its subtree, itself included; saved_tokens the words
    that need no second look when each shared turn is read once; ends_sha256 hashes
    the conv_ids that end at the node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    steps = conversation_paths(turns, listed.where("conv_id is not null").distinct()).checkpoint()
    ends = steps.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
    known = steps.join(ends.select("conv_id", "length"), "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).checkpoint()
    children = known.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (known.join(children, "node", "left").join(parents, "parent", "left").join(hashed_ends(ends), "node", "left")
             .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "weight", "words",
                     F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                     F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")).checkpoint())

    owners = nodes.select("node", F.col("conv_id").alias("owner"), F.col("parent_conv_id").alias("parent_owner"))
    paths = steps.join(owners, "node").select("conv_id", "depth", "owner", "parent_owner")
    root = F.struct(F.min("conv_id").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    whole = nodes.withColumn("top", nodes.agg(root).scalar())
    zero = F.lit(0).cast("long")
    parts = split_large(whole.select(
        "top", "conv_id", "depth", "parent_conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), zero.alias("more_leaves"), zero.alias("more_saved")),
        paths, task_weight)
    tasks = nodes.count() // task_weight + 1
    sums = (parts.select(F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task"), F.col("top.conv_id").alias("top_conv_id"),
                         F.col("top.depth").alias("top_depth"), "conv_id", "depth",
                         F.coalesce("parent_conv_id", F.lit(-1)).alias("parent_conv_id"),
                         "leaves", "saved", "more_leaves", "more_saved")
            .groupBy("task").applyInPandas(_sums_in_task, "conv_id long, depth long, n_leaves long, saved_tokens long"))
    return nodes.join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
