"""Find license notices in documents, with DataFrame functions only.

Each text is read through overlapping windows of two neighbouring 5-word
shingles. A window's signature has one minimum hash for each of eight bands,
and a band that equals one of a template's retrieves the template. A template
shingle lies in two windows, and misses a band only if both of its neighbours
hash lower (one chance in three), so it is found with probability
1 - 3^-8 > 0.9998 even if the template has no other. Retrieved templates are
then verified by exact containment of their shingles, and by the words that
tell a license from its relatives and other versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.llm.corpus import read_documents

SHINGLE_WORDS = 5
BANDS = 8
MIN_CONTAINMENT = 0.8

GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of the "

# License notices as their publishers recommend them. Words in brackets tell a
# license from similar ones and must all be there, in this order.
NOTICES = [
    *[("MIT", f"{how} under the [MIT License].") for how in ("Released", "Licensed", "Distributed", "Available")],
    ("MIT", "under the terms of the [MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", "under the terms of the [Apache License, Version 2.0]"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("CDDL", "The contents of this file are subject to the terms of the [Common Development and Distribution License]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    ("EPL-1.0", "made available under the terms of the [Eclipse Public License v1.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License 2.0]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License v. 2.0]"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, [provided that the above copyright notice and this permission notice appear] in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    # A header that names no version.
    ("GPL", GNU_HEADER + "[GNU General Public License]"),
    ("LGPL", GNU_HEADER + "[GNU Lesser General Public License]"),
    ("AGPL", GNU_HEADER + "[GNU Affero General Public License]"),
    *[(name, f"This work is licensed under the [GNU {kind} Public License, version {version}].")
      for name, kind, version in GNU],
    *[(name, f"{GNU_HEADER}[GNU {kind} Public License as published by the Free Software Foundation, either "
             f"version {version}] of the License") for name, kind, version in GNU],
    *[(f"CC-{code}-{version}", f"Licensed under [CC {code} {version}].")
      for code in CREATIVE_COMMONS for version in ("3.0", "4.0")],
    *[(f"CC-{code}-{version}", f"This work is licensed under a [Creative Commons {name} {version}] {scope} License.")
      for code, name in CREATIVE_COMMONS.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))],
]


# A tag that names a license by its identifier; it is shorter than a shingle.
TAG = r"SPDX-License-Identifier:[ \t(]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"


def tagged(docs: DataFrame) -> DataFrame:
    """Licenses that SPDX tags name, in the columns of ``scan``; an expression of several gives a row for each."""
    return (docs.where(F.col("text").contains("SPDX-License-Identifier:"))
            .select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(TAG), F.lit(1))).alias("expression"))
            .select("doc_id", F.explode(F.split(F.regexp_replace("expression", r"\s+WITH\s+\S+", ""), r"\s+(?:AND|OR)\s+"))
                    .alias("license"), F.lit("SPDX-License-Identifier").alias("notice"), F.lit(1.0).alias("containment"))
            .distinct())


def _words(text: Column) -> Column:
    """Lower-case words; whatever is neither letter nor digit separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """All 5-word shingles as texts."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))


def _shingle_hash(codes: Column, start: Column) -> Column:
    """Hash of the shingle that starts at a place, from the hashes of its words."""
    return F.xxhash64(*[F.get(codes, start + k) for k in range(SHINGLE_WORDS)])


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licenses that documents name: doc_id, license, notice, containment.

    One row per document and notice of which at least four fifths of the
    shingles stand together in the text, with all words that the notice has in
    brackets. A license without a version is left out where a version of it is
    named. Notices need five words or more; SPDX tags, which have fewer, are read
    by their form. NULL,
    empty and shorter texts match nothing; repeated doc_ids count as one
    document; only doc_id and text are read.
    """
    spark = docs.sparkSession
    templates = (spark.createDataFrame(notices, "license string, notice string")
                 .withColumn("template_words", _words(F.col("notice")))
                 .withColumn("codes", F.transform("template_words", lambda w: F.xxhash64(w)))
                 .withColumn("template", _shingles(F.col("template_words")))
                 .withColumn("telling", F.array_join(_words(F.regexp_extract("notice", r"\[(.*)\]", 1)), " ")))
    bands = templates.select("license", "notice", "template", "telling", F.size("template_words").alias("length"), F.explode(
        F.transform(F.sequence(F.lit(0), F.size("template_words") - SHINGLE_WORDS),
                    lambda i: _shingle_hash(F.col("codes"), i))).alias("shingle"))
    rows = bands.select("length", *[F.xxhash64("shingle", F.lit(b)).alias(f"band{b}") for b in range(BANDS)]).collect()
    reach = max(row.length for row in rows)

    start, words = F.col("start"), F.col("words")
    # Exploding a list of one makes its value a column; else each use would compute it again.
    read = (docs.select("doc_id", F.explode(F.array(_words(F.col("text")))).alias("words"))
            .where(F.size("words") >= SHINGLE_WORDS)
            .select("doc_id", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("codes")))
    pair = (read.select("doc_id", "words", "codes", F.explode(
                F.sequence(F.lit(0), F.size("codes") - SHINGLE_WORDS)).alias("start"))
            .select("doc_id", "words", "start", F.explode(F.array(F.struct(
                _shingle_hash(F.col("codes"), start).alias("left"),
                _shingle_hash(F.col("codes"), F.least(start + 1, F.size("codes") - SHINGLE_WORDS)).alias("right"))))
                .alias("pair"))
            .select("doc_id", "words", "start", "pair.left", "pair.right"))
    lowest = [F.least(F.xxhash64("left", F.lit(b)), F.xxhash64("right", F.lit(b))) for b in range(BANDS)]
    hit = F.lit(False)
    for b, low in enumerate(lowest):
        hit = hit | low.isin([row[f"band{b}"] for row in rows])
    near = F.slice(words, F.greatest(start - reach + 1, F.lit(1)), 2 * reach + SHINGLE_WORDS)
    windows = (pair.select("doc_id", "words", "start", F.explode(F.when(hit, F.array(*[
        F.struct(F.lit(b).alias("band"), low.alias("key")) for b, low in enumerate(lowest)]))).alias("b"))
        .select("doc_id", near.alias("near"), "b"))
    keys = bands.select("license", "notice", "template", "telling", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64("shingle", F.lit(b)).alias("key"))
        for b in range(BANDS)])).alias("b")).distinct()
    shared = F.size(F.array_intersect("template", _shingles(F.col("near")))) / F.size("template")
    told = F.concat(F.lit(" "), F.array_join("near", " "), F.lit(" ")).contains(F.concat(F.lit(" "), "telling", F.lit(" ")))
    found = (windows.join(F.broadcast(keys), "b").select("doc_id", "license", "notice", "template", "telling", "near")
             .distinct().where((F.col("telling") == "") | told)
             .withColumn("containment", shared).where(F.col("containment") >= MIN_CONTAINMENT))
    beside = F.collect_set("license").over(Window.partitionBy("doc_id", "near"))
    return (found.withColumn("beside", beside)
            .where(~F.exists("beside", lambda other: other.startswith(F.concat("license", F.lit("-")))))
            .groupBy("doc_id", "license", "notice").agg(F.max("containment").alias("containment"))
            .union(tagged(docs)))


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan(read_documents(spark, tables_dir))
