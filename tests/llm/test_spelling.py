"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from ksiega.llm.spelling import cheapest_disjoint, group_variants


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or changed letter makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def compared(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return rows


def grouped(spark, texts) -> dict[str, tuple]:
    rows = group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    found = {r["word"]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_comparison_of_all_words(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(250)}
    words |= {"a" * n for n in range(5, 12)}
    counts = {word: draw.choice([3, 4, 6, 9, 20]) for word in words}
    texts = [" ".join([word] * n) for word, n in counts.items()]
    assert grouped(spark, texts) == compared(counts)


def test_chain_of_forms_reaches_the_last(spark):
    counts = {"colour": 40, "colur": 12, "colurs": 6, "xcolurs": 3}
    found = grouped(spark, [f"{w}-{w}! " * (n // 2) + w * (n % 2) for w, n in counts.items()])
    assert found == compared(counts)
    assert found["xcolurs"][:2] == ("colurs", "colour")


def test_odd_texts(spark):
    assert grouped(spark, [None, "", "ab ab ab", "Größe GRößE größe", "123 456"]) == {"größe": (None, "größe", 3, 0, None)}
    assert grouped(spark, ["Ärger ärger ÄRGER"] * 3) == {
        "ärger": ("Ärger", "Ärger", 3, 1, 6), "Ärger": (None, "Ärger", 6, 1, None)}
    assert grouped(spark, ["letters " * 200_000])["letters"][2] == 200_000
    assert grouped(spark, []) == {}


def test_pivots_are_the_cheapest_that_do_not_overlap():
    draw = random.Random(1)
    for _ in range(200):
        grams = sorted((i, draw.randrange(1, 9)) for i in draw.sample(range(9), 5))
        apart = [(x[1] + y[1]) for x, y in combinations(grams, 2) if y[0] >= x[0] + 2]
        chosen = cheapest_disjoint(grams)
        assert chosen[1] >= chosen[0] + 2 and sum(dict(grams)[i] for i in chosen) == min(apart)
