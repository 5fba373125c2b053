"""The conversation trie against a plain recount. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ksiega.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"
EMPTY = hashlib.sha256(b"").hexdigest()


def recount(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Every node's row, from all beginnings of all conversations."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    rows = {}
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [b for b in below if not any(len(o) == len(b) + 1 and o[:-1] == b for o in members)]
        ended = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        rows[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids),
            sum(len(o) == len(node) + 1 and o[:-1] == node for o in members), len(leaves),
            sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b),
            hashlib.sha256(ended.encode()).hexdigest())
    return rows


def rows_of(df) -> dict:
    rows = df.collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("task_weight", [1, 12, 500_000])
def test_equals_recount_however_it_is_split(spark, task_weight):
    draw = random.Random(3)
    conversations = {i: [("user", draw.choice(["a", "b b", "c c c"])) for _ in range(draw.randrange(5))]
                     for i in range(0, 60, 2)}
    conversations[7] = [("user", "a")] * 40  # one long chain that others branch off from
    conversations[8] = [("user", "a")] * 25 + [("bot", "z")]
    turns = [(i, n, role, text, "x", "y") for i, told in conversations.items() for n, (role, text) in enumerate(told)]
    draw.shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    result = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, task_weight)
    assert rows_of(result) == recount(conversations)


def test_nulls_ties_and_repeats(spark):
    long_text = "word " * 50_000
    turns = [(1, None, None, None, "", ""), (1, 0, "user", long_text, "", ""), (1, 0, "user", long_text, "", ""),
             (2, 5, "", "", "", ""), (2, 7, "user", long_text, "", ""), (None, 1, "user", "nobody's", "", "")]
    told = ("user", long_text)
    assert rows_of(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == recount(
        {1: [("", ""), told, told], 2: [("", ""), told]})


def test_conversations_without_turns_and_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    found = rows_of(prefix_trie(nothing, spark.createDataFrame([(4,), (-3,)], "conv_id long")))
    assert found == {(-3, 0): (None, 2, 0, 1, 0, hashlib.sha256(b"-3,4").hexdigest())}
