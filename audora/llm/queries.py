"""The text operators applied to a folder of tables, each over its whole table.

Every function takes ``(spark, folder)``. Models learn only from documents outside of
the fold that is held out, so results on that fold are honest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.llm import bpe, decontamination, html_text, language, license_scan, near_duplicates, pivot_search, quality_rules, token_histogram, toxicity
from audora.llm.common import fold, stored

HELD_OUT = 1

#: Documents from this score on are toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    return (fold(F.col("doc_id")) == HELD_OUT).alias("held_out")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn what ``labels.toxic`` marks from the documents that aren't held out."""
    return toxicity.fit(toxicity.labelled(documents.where(fold(F.col("doc_id")) != HELD_OUT), labels, "toxic"))


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Learn languages from the documents that aren't held out."""
    return language.fit(documents.where(fold(F.col("doc_id")) != HELD_OUT).select("text", "lang"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(documents, _table(spark, folder, "labels")), out="score")
    return scored.select("doc_id", _held_out(), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by encoded length, with the totals that any context limit keeps."""
    counted = token_histogram.count_tokens(_table(spark, folder, "documents").select("text"))
    return token_histogram.length_histogram(counted.select("n_tokens"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(documents.drop("lang"), language_model(documents))
    return found.select("doc_id", _held_out(), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned rules keep it."""
    found = stored(quality_rules.statistics(_table(spark, folder, "documents")), "text-statistics")
    labels = _table(spark, folder, "labels").where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 0).alias("poor"))
    rules = quality_rules.learn(found.where(~quality_rules.base_failed()).join(labels, "doc_id").drop("doc_id"))
    failed = quality_rules.base_failed()
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of the tokens and of what they decode to."""
    found = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("encoded.ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("encoded.text", 256).alias("decoded_sha256"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names; ``score`` is the share of its words that do so."""
    found = license_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    base, spans = F.col("licenses.phrases"), F.col("licenses.licenses")
    named = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        labels(base["label"]).alias("base_labels"),
        labels(base["label"], spans["label"]).alias("labels"),
        F.least(F.lit(1.0), named / F.greatest("licenses.n_words", F.lit(1))).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates that every document belongs to."""
    return near_duplicates.group(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark's questions and answers."""
    found = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows most similar to every fiftieth embedding, among all others."""
    embeddings = _table(spark, folder, "embeddings")
    return pivot_search.search(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)
