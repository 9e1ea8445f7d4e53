"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies cover every text that may be learned from. The weights are
trained by follow-the-regularised-leader with elastic-net penalties, and a
temperature fitted on rows kept out of training makes the probabilities honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audora.llm import ftrl
from audora.llm.common import bound_batches, hash_share
from audora.llm.hashing import DistinctBins, ngram_bins

SIZES = (1, 2, 3)
BITS = 16
UNDETERMINED = "und"
_LETTERLIKE = re.compile(r"[^\W\d_]")  # also finds characters such as ² and ½

#: Training rows that each of the most frequent languages has at least, if there are as many.
LEAST_ROWS, LANGUAGES = 64, 256


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script."""
    return any(found[0].isalpha() for found in _LETTERLIKE.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, inverse document frequencies, and weights with the intercepts last."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bins of a text and their TF-IDF values, at unit length."""
    counts = np.bincount(ngram_bins(text, SIZES, BITS), minlength=1 << BITS)
    bins = np.flatnonzero(counts)
    values = (1 + np.log(counts[bins])) * idf[bins]
    return bins.astype(np.int32), (values / max(np.sqrt((values**2).sum()), 1e-12)).astype(np.float32)


def fit(texts: DataFrame, max_rows: int = 4_096) -> LanguageModel:
    """Learn from ``texts(text, lang)``; rows with a null in either, or without a letter, are left out.

    Document frequencies use every row. At most about ``max_rows`` distinct texts, chosen by
    a hash, train the weights in one task, besides some of each rare language; a fifth of
    them sets the temperature.
    Without any row the model knows no language and every text is undetermined.
    """
    spark = texts.sparkSession
    bound_batches(spark)
    rows = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = rows.mapInArrow(_document_counts, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros((1 << BITS) + 1)
    frequency[counts.bin] = counts.n
    total = int(frequency[-1])
    idf = (np.log((1 + total) / (1 + frequency[:-1])) + 1).astype(np.float32)
    shared = spark.sparkContext.broadcast(idf)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_vector(t, shared.value) for t in batch["text"].to_pylist()]
            columns = [batch["lang"], pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bins", "tfidf"])

    def trained(examples: pd.DataFrame) -> pd.DataFrame:
        languages = sorted(set(examples["lang"]))
        known = {x: i for i, x in enumerate(languages)}
        data = [(b, v, known[x]) for x, b, v in zip(examples["lang"], examples["bins"], examples["tfidf"], strict=True)]
        data = [data[i] for i in np.random.default_rng(7).permutation(len(data))]
        held = len(data) // 5
        weights = ftrl.train(data[held:], 1 << BITS, len(languages), alpha=1.0, l1=0.02, l2=0.02, epochs=4).astype(np.float32)
        return pd.DataFrame({"languages": [languages], "weights": [weights.ravel()], "temperature": [_temperature(data[:held], weights)]})

    # Copies share a hash, so each text is taken once: a group of any size adds one row.
    rare = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).where(F.col("count") * max_rows < LEAST_ROWS * total).collect()
    chosen = hash_share(F.col("text"), total, max_rows)
    for r in rare:
        chosen |= (F.col("lang") == r["lang"]) & hash_share(F.col("text"), r["count"], LEAST_ROWS)
    sample = rows.where(chosen).distinct().mapInArrow(vectors, "lang string, bins array<int>, tfidf array<float>")
    # One task for all: the sample is bounded.
    fitted = sample.groupBy().applyInPandas(trained, "languages array<string>, weights array<float>, temperature double").first()
    if fitted is None:
        return LanguageModel([], idf, np.zeros(((1 << BITS) + 1, 0), np.float32), 1.0)
    weights = np.array(fitted.weights, np.float32).reshape(-1, len(fitted.languages))
    return LanguageModel(fitted.languages, idf, weights, fitted.temperature)


def _temperature(rows: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The divisor of the logits under which the rows' languages are likeliest."""
    if not rows:
        return 1.0
    logits = np.array([v @ weights[b] + weights[-1] for b, v, _ in rows], dtype=float)
    truth = [y for _, _, y in rows]
    loss = lambda t: -np.log(np.maximum(ftrl.softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each bin; the bin after the last counts the texts."""
    distinct, counts = DistinctBins(SIZES, BITS), np.zeros((1 << BITS) + 1, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts[distinct(text)] += 1
            counts[-1] += 1
    bins = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), pa.array(counts[bins])], ["bin", "n"])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with struct column ``out(lang, score)``: the likeliest language and its probability.

    A null text, or one without a letter, is ``und`` with score 1. A column named
    ``out`` is replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.idf, model.weights, model.temperature))

    @F.pandas_udf("lang string, score double")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, idf, weights, temperature = shared.value
        for texts in batches:
            found = []
            for t in texts:
                if not t or not languages or not has_letter(t):
                    found.append((UNDETERMINED, 1.0))
                    continue
                bins, values = _vector(t, idf)
                p = ftrl.softmax((values @ weights[bins] + weights[-1]).astype(float) / temperature)
                found.append((languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return docs.withColumn(out, likeliest(F.col(text)))
