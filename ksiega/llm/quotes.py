"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` quote the message answered, deeper marks what that
one quoted. A quoted passage or paragraph, white space and case aside, has the
hash that it has in the message it came from, which links the reply to it. Links
make threads, ordered by replies and free of quotes.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ksiega.llm.corpus import per_text
from ksiega.session import ensure_checkpoint_dir

MARKS = re.compile(r"^((?:\s{0,3}>)+) ?")
ATTRIBUTION = re.compile(r"(wrote|schrieb|escribió|a écrit|napisał|napisała)\s*:\s*$")


def _keys(passages: list[str]) -> list[str]:
    """Hashes of the newest passage, the newest two and so on; none if the newest is blank."""
    plain = [" ".join(p.lower().split()) for p in passages]
    while plain and not plain[-1]:
        plain.pop()
    if not plain or not plain[0]:
        return []
    hasher, keys = xxhash.xxh3_128(), []
    for passage in plain:
        hasher.update(passage.encode("utf-8", "replace") + b"\0")
        keys.append(hasher.hexdigest())
    return keys


def _all_keys(passages: list[str], paragraphs: list[str]) -> list[str]:
    """Hashes of the newest passage and of each paragraph of it, alone and with the quotes below them."""
    return list(dict.fromkeys(key for newest in (passages[0], *paragraphs) for key in _keys([newest, *passages[1:]])))


def parse_quotes(text: str | None) -> tuple[str | None, list[str], list[str]]:
    """Split a message: own text, the hashes it can be known by, the same of the message it quotes.

    A paragraph ends at a blank line, or where a line of another quote depth comes between.
    """
    if text is None:
        return None, [], []
    levels: list[list[str]] = [[]]
    paragraphs: tuple[list[str], list[str]] = ([], [])  # of the own text and of the quoted message
    before = None
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        while len(levels) <= level:
            levels.append([])
        if level and levels[level - 1] and ATTRIBUTION.search(levels[level - 1][-1]):
            gone = levels[level - 1].pop()  # "... wrote:" belongs to the quote below it
            if level <= 2 and paragraphs[level - 1]:
                paragraphs[level - 1][-1] = paragraphs[level - 1][-1].removesuffix(gone)
        plain = line[marks.end():] if marks else line
        levels[level].append(plain)
        if level < 2:
            if level == before and plain.strip():
                paragraphs[level][-1] += "\n" + plain
            else:
                paragraphs[level].append(plain)
            before = level if plain.strip() else None
        else:
            before = None
    passages = ["\n".join(lines).strip() for lines in levels]
    return (passages[0], _all_keys(passages, paragraphs[0]),
            _all_keys(passages[1:], paragraphs[1]) if len(passages) > 1 else [])


def _latest_before(rows: DataFrame) -> DataFrame:
    """Add ``latest``: for rows that ask, the last earlier message with the same key that doesn't.

    Rows are sorted by key and message and cut into slices of like size, so a
    common key spreads over many; each slice takes over where the last one ended.
    """
    placed = (rows.repartitionByRange("key", "message_id").withColumn("slice", F.spark_partition_id()).checkpoint())
    ends = placed.where("not asks").groupBy("slice").agg(F.max(F.struct("key", "message_id")).alias("end"))
    ends = placed.select("slice").distinct().join(ends, "slice", "left").select("slice", F.max("end").over(
        Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("end"))
    # A message's own text comes after its quotes, so that it never answers itself.
    until = (Window.partitionBy("slice", "key").orderBy("message_id", F.desc("asks"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = F.max(F.when(~F.col("asks"), F.col("message_id"))).over(until)
    return (placed.withColumn("inside", inside).where("asks").join(F.broadcast(ends), "slice")
            .withColumn("latest", F.coalesce("inside", F.when(F.col("end.key") == F.col("key"), F.col("end.message_id")))))


def link_replies(messages: DataFrame) -> DataFrame:
    """Add each message's parent: message_id, text (without quotes), parent_id.

    For each passage and paragraph quoted, alone and with the quotes below it, the
    latest earlier message that has the same is a candidate. The parent is the one
    that shares most of them, the latest of equals. Earlier means a smaller
    message_id, so links never form a circle.
    """
    parsed = per_text(messages, parse_quotes, "own string, whole array<string>, quoted array<string>",
                      ("message_id",)).checkpoint()
    rows = parsed.select("message_id", F.explode("whole").alias("key"), F.lit(False).alias("asks")).union(
        parsed.select("message_id", F.explode("quoted").alias("key"), F.lit(True).alias("asks")))
    candidates = _latest_before(rows).where("latest is not null").select("message_id", "latest").distinct()
    known = parsed.select(F.col("message_id").alias("latest"), "whole")
    parents = (candidates.join(parsed.select("message_id", "quoted"), "message_id").join(known, "latest")
               .withColumn("shared", F.size(F.array_intersect("quoted", "whole"))).groupBy("message_id")
               .agg(F.max(F.struct("shared", "latest"))["latest"].alias("parent_id")))
    return parsed.join(parents, "message_id", "left").select("message_id", F.col("own").alias("text"), "parent_id")


def build_threads(messages: DataFrame) -> DataFrame:
    """Conversations in order of reply: thread_id, depth, message_id, parent_id, text.

    ``thread_id`` is the first message, ``depth`` the number of replies down to
    a message. Messages that quote nothing known start a thread. NULL and empty
    texts do too, and nobody replies to them; rows must have distinct
    message_ids; an empty table gives no rows; only message_id and text are
    read. Rows come sorted by thread, depth and message.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    linked = link_replies(messages).checkpoint()
    # Each round doubles the distance that a message has looked up its thread; those at the top of it are finished.
    paths = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("up"),
                          F.col("parent_id").isNotNull().cast("long").alias("depth"),
                          F.col("parent_id").isNull().alias("finished"))
    finished, climbing = paths.where("finished"), paths.where("not finished")
    while climbing.limit(1).count():
        above = finished.union(climbing).toDF("above_id", "next_up", "more", "finished")
        step = climbing.drop("finished").join(above, F.col("up") == F.col("above_id")).select(
            "message_id", F.col("next_up").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            "finished").checkpoint()
        finished, climbing = finished.union(step.where("finished")), step.where("not finished")
    paths = finished.drop("finished")
    return (linked.join(paths, "message_id")
            .select(F.col("up").alias("thread_id"), "depth", "message_id", "parent_id", "text")
            .repartitionByRange("thread_id", "depth", "message_id")
            .sortWithinPartitions("thread_id", "depth", "message_id"))
