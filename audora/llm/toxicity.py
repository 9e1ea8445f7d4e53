"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Every n-gram's log-count ratio compares how often toxic and other labelled texts
hold it; ratios are counted over all labelled texts. A linear classifier is then
fitted on the n-grams whose counts differ beyond chance, each valued at its ratio
where present and zero elsewhere, so length doesn't change a text's score by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audora.llm import ftrl
from audora.llm.common import bound_batches, broadcast_if_small, hash_share
from audora.llm.hashing import DistinctBins

SIZES = (3, 4, 5)
BITS = 19


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bin's presence, and the intercept."""

    weights: np.ndarray
    intercept: float


def fit(texts: DataFrame, max_rows: int = 16_384, min_chi2: float = 20.0) -> ToxicityModel:
    """Learn from ``texts(text, label)``; null texts and labels other than 0 and 1 are left out.

    Log-count ratios use every row. The linear weights are fitted in one task on
    at most about ``max_rows`` distinct texts, chosen by a hash, with only the
    selected n-grams. Without rows of both labels every text scores the toxic share (0.5 if
    there are no rows).
    """
    bound_batches(texts.sparkSession)
    rows = texts.where("text is not null and label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    counts = rows.mapInArrow(_class_counts, "bin int, toxic long, other long")
    counts = counts.groupBy("bin").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).persist()
    head = counts.where("bin = -1").collect()
    toxic, other = (head[0].toxic, head[0].other) if head else (0, 0)
    total, weights = toxic + other, np.zeros(1 << BITS, np.float32)
    if not toxic or not other:
        counts.unpersist()
        share = (toxic + 1) / (total + 2)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    n = F.col("toxic") + F.col("other")
    expected = n * (toxic / total)
    differs = (F.col("toxic") - expected) ** 2 / (expected * (other / total)) >= min_chi2
    # At most one row for each of the 2**BITS bins.
    found = counts.where((F.col("bin") >= 0) & differs).toPandas()
    counts.unpersist()
    ratios = np.zeros(1 << BITS, np.float32)
    ratios[found.bin] = np.log((found.toxic + 1) / (toxic + 2)) - np.log((found.other + 1) / (other + 2))
    shared = texts.sparkSession.sparkContext.broadcast(ratios)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = DistinctBins(SIZES, BITS)
        for batch in batches:
            bins = [distinct(t) for t in batch["text"].to_pylist()]
            kept = [b[shared.value[b] != 0].astype(np.int32) for b in bins]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(kept, pa.list_(pa.int32()))], ["label", "bins"])

    def trained(examples: pd.DataFrame) -> pd.DataFrame:
        rows = [(b, shared.value[b], y) for y, b in zip(examples["label"], examples["bins"], strict=True)]
        found = ftrl.train(rows, 1 << BITS, 2, alpha=0.1, l1=1.0, l2=1.0, epochs=5)
        found = found[:, 1] - found[:, 0]
        used = np.flatnonzero(found)
        return pd.DataFrame({"bins": [used.astype(np.int32)], "weights": [found[used]]})

    # Copies share a hash, so each text is taken once: a group of any size adds one row.
    sample = rows.where(hash_share(F.col("text"), total, max_rows)).distinct().mapInArrow(selected, "label int, bins array<int>")
    # One task for all: the sample is bounded.
    fitted = sample.groupBy().applyInPandas(trained, "bins array<int>, weights array<double>").first()
    used = np.zeros((1 << BITS) + 1)
    used[fitted.bins] = fitted.weights
    return ToxicityModel((used[:-1] * ratios).astype(np.float32), float(used[-1]))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each bin; bin -1 counts the texts."""
    distinct, counts = DistinctBins(SIZES, BITS), np.zeros((2, (1 << BITS) + 1), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            counts[1 - label, distinct(text)] += 1
            counts[1 - label, -1] += 1
    bins = np.flatnonzero(counts.any(0))
    named = np.where(bins == 1 << BITS, -1, bins).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (named, *counts[:, bins])], ["bin", "toxic", "other"])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with column ``out``: the probability that each whole text is toxic.

    Null and empty texts score as a text without any n-gram that counts. A column
    named ``out`` is replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distinct, (weights, intercept) = DistinctBins(SIZES, BITS), shared.value
        for texts in batches:
            logits = texts.map(lambda t: intercept + float(weights[distinct(t)].sum(dtype=np.float64)) if t else intercept)
            yield 1 / (1 + np.exp(-logits.astype(float).clip(-500, 500)))

    return docs.withColumn(out, probability(F.col(text)))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(text, label)`` of the documents that ``labels(doc_id, <label>)`` covers; repeated labels count once."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id").select("text", "label")
