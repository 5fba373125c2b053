"""Prepare a training corpus: filter, de-duplicate, decontaminate and mix documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ksiega.llm import decontaminate, langid, mixing, simhash, suffix_dedup
from ksiega.llm.corpus import read_documents
from ksiega.session import new_scratch_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return langid.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has."""
    return suffix_dedup.cut_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language_identification", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored, so a later failure never repeats it.

    Documents need a doc_id: the first stage drops rows without one.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
