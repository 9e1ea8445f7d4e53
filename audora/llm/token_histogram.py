"""Exact histogram of documents by encoded length, and what it answers for every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audora.llm.common import bound_batches, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Lengths are summed in buckets of this many, so that no task holds the whole histogram.
BUCKET = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a byte-level BPE vocabulary: lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, ranks: str | None = None, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the exact number of tokens of each whole text in ``out``; null and empty texts have 0.

    ``ranks`` is the vocabulary's file, ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``
    by default. The driver reads it, so executors need no copy. Special tokens'
    strings count as ordinary text.
    """
    bound_batches(docs.sparkSession)
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for texts in batches:
            yield texts.map(lambda t: len(encoding.encode_ordinary(t)) if t else 0).astype("int64")

    return docs.withColumn(out, lengths(F.col(text)))


def length_histogram(docs: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, with suffix sums over all longer documents.

    ``n_tokens``, ``n_docs`` (documents of this length), ``docs_longer`` and
    ``tokens_longer`` (documents with more tokens, and their tokens),
    ``truncated_total`` (tokens kept if every document is cut to ``n_tokens``) and
    ``share_within`` (share of documents that fit ``n_tokens`` whole). Rows without a
    length are left out; an empty input gives no rows.
    """
    counts = docs.where(F.col(n_tokens).isNotNull()).groupBy(F.col(n_tokens).alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    # Read twice below; texts are encoded once.
    counts = stored(counts, "token-lengths")
    counts = counts.withColumn("bucket", F.floor(F.col("n_tokens") / BUCKET)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    # One row for each bucket of lengths: few enough for one task, even with texts of 100 million tokens.
    totals = counts.groupBy("bucket").agg(F.sum("n_docs").alias("bucket_docs"), F.sum("tokens").alias("bucket_tokens"))
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    totals = totals.select(
        "bucket",
        F.coalesce(F.sum("bucket_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("bucket_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("bucket_docs").over(every).alias("all_docs"),
        F.sum("bucket_tokens").over(every).alias("all_tokens"),
    )
    longer = Window.partitionBy("bucket").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    found = counts.join(totals, "bucket").select(
        "n_tokens",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return found.select(
        "n_tokens", "n_docs", "docs_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("truncated_total"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
    )


def quantile(histogram: DataFrame, share: float) -> DataFrame:
    """``n_tokens``: the shortest length within which at least ``share`` of the documents lie; null if there are none."""
    return histogram.where(F.col("share_within") >= share - 1e-12).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """``n_tokens``: tokens kept if every document is cut to ``limit`` tokens; null for an empty histogram."""
    kept = F.when(F.col("n_tokens") <= limit, F.col("n_tokens")).otherwise(limit) * F.col("n_docs")
    return histogram.agg(F.sum(kept).alias("n_tokens"))
