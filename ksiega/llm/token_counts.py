"""Exact token totals for every context limit from one histogram of lengths."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.llm.corpus import per_text, read_documents
from ksiega.session import ensure_checkpoint_dir

# How byte-pair vocabularies in rank files expect texts to be split.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
# Lengths per block of the two-level suffix sums.
BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of each whole text: doc_id, n_tokens; 0 for NULL and empty texts."""
    def length(text: str | None) -> tuple[int]:
        return (len(_encoding(vocabulary_path).encode_ordinary(text)) if text else 0,)
    return per_text(docs, length, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length, answering every question a context limit raises.

    Columns: n_tokens, docs (of that length), docs_up_to, docs_over,
    tokens_up_to, tokens_over, truncated_total (tokens kept when each document
    is cut at n_tokens) and quantile (share of documents up to n_tokens). Each
    is exact. An empty table gives no rows.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    tokens = F.col("n_tokens") * F.col("docs")
    histogram = (lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"))
                 .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).checkpoint())
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    # Suffix sums in two levels: whole blocks first, then within each block.
    blocks = (histogram.groupBy("block").agg(F.sum("docs").alias("n"), F.sum(tokens).alias("t"))
              .select("block", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("n_later"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later")))
    n_all, t_all = histogram.agg(F.sum("docs"), F.sum(tokens)).first()
    within = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (histogram.join(blocks, "block")
            .withColumn("docs_over", F.col("n_later") + F.coalesce(F.sum("docs").over(within), F.lit(0)))
            .withColumn("tokens_over", F.col("t_later") + F.coalesce(F.sum(tokens).over(within), F.lit(0)))
            .withColumn("docs_up_to", F.lit(n_all) - F.col("docs_over"))
            .withColumn("tokens_up_to", F.lit(t_all) - F.col("tokens_over"))
            .select("n_tokens", "docs", "docs_up_to", "docs_over", "tokens_up_to", "tokens_over",
                    (F.col("tokens_up_to") + F.col("docs_over") * F.col("n_tokens")).alias("truncated_total"),
                    (F.col("docs_up_to") / F.lit(n_all)).alias("quantile")))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Answers for the given context limits, read off the histogram alone.

    Returns context_limit, docs_over (documents cut at the limit) and
    truncated_total. No row comes back from an empty histogram.
    """
    answers = None
    for limit in limits:
        fits = F.col("n_tokens") <= limit
        row = histogram.agg(
            F.lit(limit).cast("long").alias("context_limit"),
            F.coalesce(F.sum(F.when(~fits, F.col("docs"))), F.lit(0)).alias("docs_over"),
            F.sum(F.least("n_tokens", F.lit(limit)) * F.col("docs")).alias("truncated_total"))
        answers = row if answers is None else answers.union(row)
    return answers.where("truncated_total is not null")


def run_token_length_histogram(spark: SparkSession, tables_dir: str,
                               tokenizer_dir: str | None = None) -> DataFrame:
    """Length histogram of all documents; the vocabulary folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(encoded_lengths(read_documents(spark, tables_dir), path))
