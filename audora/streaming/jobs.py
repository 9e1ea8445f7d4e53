"""Structured Streaming versions of the enrichment, tagging and profiling jobs.

Each job reads arriving files with a declared schema and keeps its progress
in a checkpoint folder, so it can be stopped and restarted at any point:

* profile ingest is stateless and writes through the file sink, whose commit
  log makes every row land exactly once;
* interest statistics are a stateful aggregation with no watermark, so late
  rows are always counted; each micro-batch rewrites its own output folder;
* enrichment and tagging use ``foreachBatch`` writing a folder named by the
  batch id, so a batch replayed after a restart overwrites its own output
  instead of appending twice. Enrichment keeps the emails it has stored in state;
  tagging goes on from its last snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from audora.operators import enrich as E
from audora.operators import interests as I
from audora.operators import profiles as PR
from audora.operators import tagging as G
from audora.operators.scopes import SCOPE_COLS
from audora.sources.buckets import read_buckets, write_buckets
from audora.sources.tables import LOOKUP_SCHEMA, MATCH_SCHEMA, PROFILE_SCHEMA, ROSTER_TEXT_SCHEMA

ROSTER_SCHEMA = T.StructType([T.StructField("row_no", T.LongType()), *ROSTER_TEXT_SCHEMA.fields])
STREAM_PROFILE_COLUMNS = [
    "record_id", "email", "store_id", "gender", "state", "city", "income", "wealth_mid", "home_owner", "marital",
]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def read_match_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match rows arriving as parquet files: ``record_id, email, payload, external_store_id``."""
    reader = spark.readStream.schema(MATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    return raw.select("record_id", "email", F.col("response_json").alias("payload"), "external_store_id")


def read_roster_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster rows arriving as parquet files with their file positions."""
    reader = spark.readStream.schema(ROSTER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# --------------------------------------------------------------------------- profile ingest


def start_profile_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse arriving vendor A match rows into the typed profile table, exactly once.

    Broken payloads give rows with NULL fields, never a failed batch.
    """
    profiles = PR.profile_a(read_match_stream(spark, source_dir, max_files_per_trigger)).select(*STREAM_PROFILE_COLUMNS)
    writer = profiles.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


# --------------------------------------------------------------------------- interest statistics


def _stats_from_store_totals(totals: DataFrame) -> DataFrame:
    """Scoped interest statistics from per-(store, interest) running totals.

    The totals are additive, so the overall scope is their sum over stores
    (NULL store included) and each non-null store is its own scope.
    """
    keys = ["interest"]
    sums = [F.sum(c).alias(c) for c in ("users", "score_sum", "high", "moderate", "low")]
    overall = totals.groupBy(*keys).agg(*sums).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("store_id"), *keys, "users", "score_sum", "high", "moderate", "low")
    stores = totals.filter(F.col("store_id").isNotNull()).select(F.lit("store").alias("scope"), "store_id", *keys, "users", "score_sum", "high", "moderate", "low")
    both = overall.unionByName(stores)
    mean = F.col("score_sum") / F.col("users")
    return both.select(
        *SCOPE_COLS, "interest", F.col("users").cast("bigint").alias("users"), mean.alias("mean_score"),
        F.col("high").cast("bigint").alias("high"), F.col("moderate").cast("bigint").alias("moderate"),
        F.col("low").cast("bigint").alias("low"), (F.col("users") * mean).alias("weighted_score"),
    )


def start_interest_stats(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per-store interest totals in state and publish scoped statistics each batch.

    No watermark is set: a row that arrives late is still counted. The state
    holds one row per (store, interest), not per match row.
    """
    scores = I.interest_scores(read_match_stream(spark, source_dir, max_files_per_trigger))
    s = F.col("score")
    totals = scores.groupBy("store_id", "interest").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(s).alias("score_sum"),
        F.count_if(s >= I.HIGH_SCORE).alias("high"),
        F.count_if((s >= I.MODERATE_SCORE) & (s < I.HIGH_SCORE)).alias("moderate"),
        F.count_if(s < I.MODERATE_SCORE).alias("low"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _stats_from_store_totals(batch).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def latest_batch(spark: SparkSession, output_dir: str) -> DataFrame:
    """The output folder of the highest batch id written under ``output_dir``."""
    listing = spark.read.parquet(output_dir)
    last = listing.agg(F.max("batch")).first()[0]
    return listing.filter(F.col("batch") == last).drop("batch")


# --------------------------------------------------------------------------- enrichment


def start_enrichment(
    spark: SparkSession,
    roster_dir: str,
    profiles_path: str,
    lookups_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich roster rows as they arrive; each new profile is stored exactly once.

    Spark's state holds the emails enriched so far, so no batch reads what earlier
    ones wrote. An email enters it with its first successful answer only: one whose
    lookups failed is tried again when the roster names it again. A batch's rows go
    to the folder of its batch id, so a replay after a restart rewrites the same rows.
    """
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path)
    lookups = spark.read.schema(LOOKUP_SCHEMA).parquet(lookups_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        E.new_profiles(batch, lookups, F.current_timestamp()).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    roster = read_roster_stream(spark, roster_dir, max_files_per_trigger)
    new = E.answered_emails(roster, profiles, lookups).dropDuplicates(["email"])
    writer = new.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    return _trigger(writer, available_now, interval).start()


# --------------------------------------------------------------------------- tagging


def start_tagging(
    spark: SparkSession,
    roster_dir: str,
    profiles_path: str,
    snapshots_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Tag profiles from roster rows as they arrive; each batch writes a new snapshot.

    A batch tags the snapshot that the one before it left, so nothing is kept in
    state. Roster rows arrive in order: a later non-blank value replaces an earlier
    one, and every snapshot equals one run over all rows seen so far. A batch that
    is repeated after a restart reads the same snapshot again.

    Snapshots lie in buckets by email, so only the first batch shuffles the profiles.
    """
    cleaned = G.clean_roster(read_roster_stream(spark, roster_dir, max_files_per_trigger))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A query keeps its first number of shuffle partitions for good, restarts included.
        buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
        if batch_id:
            profiles = read_buckets(session, f"{snapshots_dir}/batch={batch_id - 1}", PROFILE_SCHEMA, "email", buckets)
        else:
            profiles = session.read.schema(PROFILE_SCHEMA).parquet(profiles_path)
        out = G.apply_store_info(profiles, G.latest_store_info(batch), F.current_timestamp())
        write_buckets(out, f"{snapshots_dir}/batch={batch_id}", "email", buckets)

    writer = cleaned.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(snapshot)
    return _trigger(writer, available_now, interval).start()
