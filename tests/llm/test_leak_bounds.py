"""Passages ruled out before the search never hold an item that the search would find."""

from __future__ import annotations

import random

from ksiega.llm.decontaminate import ItemIndex


def test_ruled_out_passages_hold_no_item(monkeypatch):
    # Words, items and texts are made up for the test; low word numbers are common.
    rng = random.Random(3)

    def prose(n):
        return " ".join(f"w{int(400 * rng.random() ** 3)}" for _ in range(n))

    items = [(i, f"{prose(rng.randint(5, 30))}. {prose(rng.randint(3, 12))}.") for i in range(60)]
    texts = ["", "w1", None]
    for _ in range(150):
        parts = [prose(rng.randint(0, 200)), rng.choice(items)[1], prose(rng.randint(0, 200))]
        texts.append(" ".join(parts[:rng.randint(1, 3)]))
    index = ItemIndex(items)
    quick = [sorted(index.leaks(text)) for text in texts]
    monkeypatch.setattr(ItemIndex, "_promising",
                        lambda self, terms, step, least: range(max(1, -(-len(terms) // step) - 1)))
    assert quick == [sorted(index.leaks(text)) for text in texts]
    assert sum(map(len, quick)) > 80
