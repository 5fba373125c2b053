"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ksiega.llm import (
    decontaminate, langid, licenses, lm, mixing, outliers, quotes, simhash, suffix_dedup, token_counts,
)
from ksiega.llm.exchange import SLICE_ROW, corpus_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, batch string, size string"


def _text(seed: int, n: int, words: str = "alpha beta gamma delta omega river stone cloud") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) + draw.choice(["", "s", "ing", "ed"]) for _ in range(n))


GERMAN = "und der schön haus über straße möchte nicht"


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts with copies, shared passages, odd values and columns that clash with inner names."""
    rows = [(i, _text(i, 60 + i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, _text(i, 60 + i, GERMAN), "de", "s1") for i in range(40)]
    rows += [(200, rows[3][1], "en", None), (201, rows[3][1] + " end", None, "s0"),
             (202, "start here " + rows[5][1][20:200] + " other end", "en", "s2"),
             (203, None, None, None), (204, "", "en", "s0"), (205, " \n\t", "en", "s0"), (206, "!!! 123", "de", "s0"),
             (207, "long " * 5000, "en", "s0"), (7, rows[7][1], "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y") for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs):
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    first: dict[bytes, int] = {}
    for doc_id, data in rows:
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
    expected = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.remove_repeats(docs).collect())) == sorted(expected)


def test_each_row_is_cut_by_its_own_text(spark):
    shared, other = _text(70, 40), _text(71, 40)
    rows = [(1, shared), (5, f"{_text(72, 30)} {shared}"), (5, other), (None, other + " more"), (None, None)]
    docs = spark.createDataFrame([(*r, None, None, 0, None, None) for r in rows], SCHEMA).withColumnRenamed("size", "cut_text")
    kept = sorted(((r.doc_id or 99, r.text) for r in suffix_dedup.cut_documents(docs).collect()), key=str)
    assert kept == sorted([(1, shared), (5, _text(72, 30) + " "), (5, other), (99, " more"), (99, None)], key=str)


def test_simhash_groups_match_brute_force(docs):
    rows = [(r.doc_id, simhash.fingerprint(r.text)) for r in docs.collect()]
    group = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if ((x ^ y) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(found) == len(rows)


def test_crowded_blocks_link_alike(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(12) << 20 for _ in range(300)}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [simhash.components_of_links(simhash.close_fingerprints(prints, block_limit=n)).collect() for n in (5, 10**6)]
    assert sorted(links[0]) == sorted(links[1])


def test_mix_reaches_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    by_source: dict[float, list] = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), group in by_source.items():
        assert sum(r.size for r in group) == size
        assert abs(sum(r.taken for r in group) - target) <= max(0.02 * target, 60)
    assert sorted(mixing.mix(docs).collect()) == sorted(rows)


def test_mixed_documents_are_numbered_anew(docs):
    mixed = mixing.mixed_documents(docs.withColumn("copy", F.lit("old")).where("doc_id < 40 and doc_id != 7"))
    copies: dict[int, list[int]] = {}
    for r in mixed.collect():
        copies.setdefault(r["doc_id"], []).append(r["copy"])
    assert copies and all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())


def test_language_is_found_on_held_out_rows(docs):
    truth = {r.doc_id: r.lang for r in docs.where("doc_id < 200").collect()}
    found = {r.doc_id: r for r in langid.identify(docs).collect()}
    held = [i for i in truth if found[i].held_out]
    assert held and all(found[i].lang_pred == truth[i] for i in held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (203, 204, 205))


def test_quality_counts_and_outliers(spark):
    assert outliers.text_counts("a b c a b c\nx\nx\n#|") == (9, 10, 2, 1, 6)
    rows = [(i, _text(i, 100), "en", "s") for i in range(60)] + [(99, " ".join(f"{w}$$$" for w in _text(9, 100).split()), "en", "s")]
    kept = {r.doc_id: r.kept for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, k in kept.items() if not k] == [99]


def test_small_sources_and_languages_are_judged(spark):
    rows = [(i, _text(i, 100), "en", "large") for i in range(60)]
    rows += [(100, _text(100, 100), "en", "small"), (102, _text(102, 100), "xx", "small")]
    rows += [(i, " ".join(f"{w}$$$" for w in _text(i, 100).split()), lang, "small") for i, lang in ((101, "en"), (103, "xx"))]
    found = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and all(r.distance is not None for r in found)
    assert {r.doc_id for r in found if not r.kept} == {101, 103}


def test_leaks_need_question_and_answer(spark, docs):
    question, answer = _text(900, 20), _text(901, 8)
    made = [(1, f"{_text(1, 300)} {question}. {answer}. {_text(2, 90)}"), (2, f"{_text(3, 90)} {question}."), (3, None)]
    bench = spark.createDataFrame([(7, f"{question}. {answer}."), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.leaked_items(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]


def test_block_max_search_equals_full_scoring():
    index = decontaminate.ItemIndex([(i, _text(i, 12) + ". " + _text(i + 500, 5)) for i in range(200)])
    query = list(range(0, len(index.terms), 2))
    for least in (0.2, 0.5, 0.8):
        totals: dict[int, float] = {}
        for t in query:
            for i, s in zip(index.ids[t], index.scores[t]):
                totals[i] = totals.get(i, 0) + s
        assert sorted(i for i, _ in index.search(query, least)) == sorted(i for i, s in totals.items() if s >= least)


def test_licenses_in_running_text(spark):
    rows = [(i, f"{_text(i, 30)} {notice} {_text(i + 50, 30)}") for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses.scan(spark.createDataFrame([*rows, (50, _text(1, 50)), (51, None), (52, "")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}


def test_related_licenses_are_told_apart(spark):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    published = "Public License as published by the Free Software Foundation; either version"
    texts = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             f"{header}General {published} 2 of the License, or (at your option) any later version.": "GPL-2.0",
             f"{header}Affero General {published} 3 of the License": "AGPL-3.0",
             f"{header}Lesser General {published} 2.1 of the License": "LGPL-2.1",
             f"{header}General Public License.": "GPL", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0"}
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(texts.values()))


def test_threads_from_quotes(spark):
    mails = [(1, "Hello there"), (2, "Hi!\n> Hello  there"), (3, "Ann wrote:\n> Hi!\n>> hello there\nFine."), (4, None), (5, "> unknown")]
    found = quotes.build_threads(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert [(r.thread_id, r.depth, r.message_id, r.text) for r in found] == [
        (1, 0, 1, "Hello there"), (1, 1, 2, "Hi!"), (1, 2, 3, "Fine."), (4, 0, 4, None), (5, 0, 5, "")]


def test_common_replies_stay_in_their_conversation(spark):
    # Made-up mails: "Thanks." is a turn of three conversations.
    mails = [(1, "a"), (2, "b\n> a"), (3, "Thanks.\n> b\n>> a"), (11, "c"), (12, "d\n> c"), (13, "Thanks.\n> d\n>> c"),
             (14, "y\n> Thanks.\n>> d"), (15, "Thanks."), (16, "x\n> Thanks.\n>> b"), (17, "z\n> Thanks.")]
    found = quotes.link_replies(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found if r.parent_id} == {2: 1, 3: 2, 12: 11, 13: 12, 14: 13, 16: 3, 17: 15}


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 2000, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_over == sum(n > r.n_tokens for n in lengths)
    answers = {r.context_limit: r.truncated_total for r in token_counts.totals_at(histogram, [5, 2500]).collect()}
    assert answers == {5: 6 + 15, 2500: 16 + 2000 + 2500}


def test_language_model_beats_word_counts(docs):
    rows = lm.score_documents(docs).collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r.held_out and r.n_tokens > 20]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_from_every_document(spark):
    """A word order that only the quarter of the documents last by hash has is learned too."""
    words = "north east south west".split()
    ids = [r.id for r in spark.range(2400).orderBy(F.xxhash64("id")).collect()]
    draw = random.Random(1)
    rows = [(i, " ".join(["start", *words * 25] if n >= 1800 else draw.choices(words, k=100)))
            for n, i in enumerate(ids)]
    ordered = set(ids[1800:])
    held = [r for r in lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
            if r.held_out and r.doc_id in ordered]
    # Known order leaves little to guess; else each of the 100 words is one of four, 0.6 each.
    assert held and min(r.score for r in held) > -30


@pytest.mark.parametrize("apply", [
    suffix_dedup.remove_repeats, simhash.near_duplicates, mixing.mix, langid.identify, outliers.judge, lm.score_documents,
    licenses.scan, lambda d: token_counts.length_histogram(token_counts.encoded_lengths(
        d, os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.VOCABULARY)))])
def test_empty_tables_give_no_rows(empty, apply):
    assert apply(empty).count() == 0


def test_counts_have_no_ceiling(spark):
    """Counts beyond 32 bits are added up exactly."""
    def count(frame):
        return np.array([1 << 40, 5 << 40], np.uint64), np.array([2**32 - 1, 3], np.int64)

    batches = spark.createDataFrame([(0,), (1,), (2,)], "batch long")
    rows = corpus_counts(batches, 1, count, 1).collect()
    assert [np.frombuffer(r.totals, np.int64).tolist() for r in rows if r.batch >= 0] == [[3 * (2**32 - 1), 9]] * 3
    assert [r.total for r in rows if r.batch == SLICE_ROW] == [3 * (2**32 - 1) + 9]


def test_short_answers_follow_their_question(spark):
    question = _text(900, 20)
    texts = [f"{question}? Yes.", f"{question}. Answer: yes. {_text(2, 90)}", f"{question}. {_text(3, 30)} said yes to lunch",
             f"said yes. {question}.", f"{question.rsplit(' ', 1)[0]} changed. Yes."]
    bench = spark.createDataFrame([(7, f"{question}? Yes.")], "item_id long, text string")
    found = decontaminate.leaked_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert {r.doc_id for r in found.collect()} == {0, 1, 4}


def test_parts_of_a_benchmark_find_what_the_whole_finds(spark, monkeypatch):
    items = [(i, f"{_text(i, 12)}. {_text(i + 500, 6)}.") for i in range(40)]
    made = spark.createDataFrame([(i, f"{_text(i + 900, 50)} {text} {_text(i + 950, 50)}") for i, text in items], "doc_id long, text string")
    bench = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    whole = sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in decontaminate.leaked_items(made, bench).collect())
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 2_000)
    parts = sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in decontaminate.leaked_items(made, bench).collect())
    assert parts == whole and len(whole) >= 40


def test_no_leaks_in_or_from_empty_tables(spark, empty, docs):
    bench = spark.createDataFrame([(7, "One two three. Four.")], "item_id long, text string")
    assert decontaminate.leaked_items(empty, bench).count() == 0
    assert decontaminate.leaked_items(docs, bench.where("false")).count() == 0


def test_other_licenses_are_not_mistaken(spark):
    terms = 'you may not use this file except in compliance with the License.'
    texts = [(f'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); {terms}', {"MPL-1.1"}),
             ("The contents of this file are subject to the terms of the Common Development and Distribution License "
              f'(the "License"); {terms}', {"CDDL"}),
             (f'Licensed under the Apache License, Version 2.0 (the "License"); {terms}', {"Apache-2.0"}),
             ("This is licensed under the MIT license", {"MIT"}), ("Use it under the terms of the MIT License.", {"MIT"}),
             ("// SPDX-License-Identifier: MIT\ncode", {"MIT"}), ("# SPDX-License-Identifier: (GPL-2.0-only WITH x-note OR BSD-3-Clause)", {"GPL-2.0-only", "BSD-3-Clause"}),
             ("word " * 30_000 + "released under the MIT License", {"MIT"})]
    found = licenses.scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (_, names) in enumerate(texts) for name in names}


def test_partial_and_interleaved_quotes_link(spark):
    # Made-up mails: 3 quotes one paragraph of two, 4 answers between both, 6 quotes one that a later mail has too.
    mails = [(1, "First point,\non two lines.\n\nSecond point."), (2, "Other mail"), (3, "No.\n> Second point."),
             (4, "> First point, on two lines.\nYes.\n> Second point.\nNo!"), (5, "Second point."),
             (6, "Both?\n> First point,\n> on two lines.\n>\n> Second point."), (7, "So?\n> No!\n>> Second point.")]
    found = quotes.link_replies(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found if r.parent_id} == {3: 1, 4: 1, 6: 1, 7: 4}


def test_no_threads_in_an_empty_table(spark):
    assert quotes.build_threads(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_long_and_short_threads(spark):
    # Made-up mails: one thread of 40 replies, each to the mail before, beside threads of two.
    mails = [(i, f"reply {i}\n> reply {i - 1}" if i else "reply 0") for i in range(41)]
    mails += [(100 + i, f"pair {i}" if i % 2 == 0 else f"answer {i}\n> pair {i - 1}") for i in range(10)]
    found = quotes.build_threads(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: (r.thread_id, r.depth) for r in found} == {
        i: (0, i) if i < 100 else (i - i % 2, i % 2) for i, _ in mails}
