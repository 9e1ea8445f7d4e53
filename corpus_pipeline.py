"""Prepares a corpus for language-model training, stage by stage.

``run`` reads ``documents`` and takes it through ``STAGES``. Each stage's result is
written before the next one starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.llm import bpe, decontamination, language, near_duplicates, toxicity
from audora.llm.common import stored
from audora.llm.queries import TOXIC, language_model, toxicity_model

#: Documents whose language is less certain than this are dropped.
CERTAIN = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model, out="__toxicity").where(F.col("__toxicity") < TOXIC).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without letters or of no certain language go."""
    found = language.identify(docs, language_model(docs), out="__language")
    known = (F.col("__language.lang") != language.UNDETERMINED) & (F.col("__language.score") >= CERTAIN)
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so one is kept also if they repeat
    a ``doc_id`` or have none.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.group(rows, key="__row").join(rows.select("__row", "doc_id"), "__row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row")
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), out="__passages")
    return found.where(~decontamination.is_contaminated("__passages")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are left with their tokens, ready for training."""
    found = bpe.encode(docs, out="__encoded")
    return found.select("doc_id", "lang", "source", F.size("__encoded.ids").cast("long").alias("n_tokens"), F.col("__encoded.ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
