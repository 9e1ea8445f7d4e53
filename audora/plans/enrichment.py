"""Enrichment and store-tagging jobs over a folder of tables.

Query functions return DataFrames. ``run_enrichment`` and ``run_store_tagging``
are the write paths: they append new profiles to a profile table, or write a
tagged profile snapshot, and are safe to run again after a failure.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.operators import enrich as E
from audora.operators import tagging as G
from audora.session import checkpoint_root, path_exists
from audora.sources import inputs, sinks
from audora.sources.tables import read_lookups, read_profiles, read_roster, read_roster_csv


def _run_ts(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()


def pending_enrichment(spark: SparkSession, base: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Roster emails in a position range without a profile yet, with their first position."""
    return E.pending_emails(inputs.roster(spark, base), inputs.profiles(spark, base), start, end).select("email", "row_no")


def enrich_new_emails(
    spark: SparkSession,
    base: str,
    start: int | None = None,
    end: int | None = None,
    run_ts: dt.datetime | None = None,
    additions: str | None = None,
) -> DataFrame:
    """Append profiles for pending roster emails whose vendor lookup succeeded; return the new ones.

    The given profiles stay as they are. What is new goes to the folder
    ``additions`` (by default a fresh one under the session's checkpoint
    folder), which continues them: an email in either is no longer pending, so
    another run with the same folder appends nothing twice.
    """
    additions = additions or f"{checkpoint_root(spark)}/profile_additions/{uuid.uuid4().hex}"
    known = inputs.profiles(spark, base).select("email")
    if path_exists(spark, additions):
        known = known.unionByName(spark.read.schema("email string").parquet(additions).select("email"))
    pending = E.pending_emails(inputs.roster(spark, base), known, start, end)
    new = E.new_profiles(pending, inputs.lookups(spark, base), _run_ts(run_ts))
    run = f"{additions}/run={uuid.uuid4().hex}"
    new.write.parquet(run)
    return spark.read.schema(new.schema).parquet(run)


def enrich_lookup_status(spark: SparkSession, base: str) -> DataFrame:
    """Per pending roster email: lookup attempts, last status and outcome."""
    pending = E.pending_emails(inputs.roster(spark, base), inputs.profiles(spark, base))
    return E.lookup_status(pending, inputs.lookups(spark, base))


def lookup_retry_queue(spark: SparkSession, base: str) -> DataFrame:
    """Pending roster emails whose every vendor lookup failed, for the next run to retry."""
    pending = E.pending_emails(inputs.roster(spark, base), inputs.profiles(spark, base))
    return E.retry_queue(pending, inputs.lookups(spark, base))


def duplicate_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Emails with more than one profile document after lower-casing and stripping."""
    return G.duplicates(inputs.profiles(spark, base))


def run_enrichment(
    spark: SparkSession,
    roster_path: str,
    profiles_path: str,
    lookups_path: str,
    start: int | None = None,
    end: int | None = None,
    run_ts: dt.datetime | None = None,
    roster_format: str = "csv",
) -> int:
    """Append newly enriched profiles to the profile table at ``profiles_path``; return how many.

    The roster is read with a fixed all-text schema and file-order positions.
    Pending emails are computed against the table as it is now, so a rerun
    (or a restart after a failed run, whose files were never committed)
    appends no email twice; failed lookups store nothing and are retried.
    """
    roster = read_roster_csv(spark, roster_path) if roster_format == "csv" else read_roster(spark, roster_path)
    profiles = read_profiles(spark, profiles_path)
    new = E.new_profiles(E.pending_emails(roster, profiles, start, end), read_lookups(spark, lookups_path), _run_ts(run_ts))
    staged = new.withColumn("external_store_id", F.lit(None).cast("string")).withColumn(
        "store_name", F.lit(None).cast("string")
    ).withColumn("store_info_updated_at", F.lit(None).cast("timestamp"))
    # Pending rows are computed against the table about to be appended to, so
    # they are written from a checkpoint rather than recomputed during the write.
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    frozen = staged.checkpoint(eager=True)
    n = frozen.count()
    if n:
        sinks.append_rows(frozen.select(*G.PROFILE_COLUMNS), profiles_path)
    return n


def slice_roster(spark: SparkSession, base: str, start: int = 1, end: int = 400) -> DataFrame:
    """Roster rows between two 1-based file positions, inclusive, before de-duplication."""
    r = E.roster_slice(inputs.roster(spark, base), start, end)
    return r.select(F.col("row_no").alias("position"), "row_no", "customer_email", "external_store_id", "name")


def clean_roster(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows cleaned for tagging, with rows lacking an email flagged."""
    return G.clean_roster(inputs.roster(spark, base))


def tagged_profiles(roster: DataFrame, profiles: DataFrame, run_ts: Column) -> DataFrame:
    """The profile table after update-only tagging from ``roster``."""
    return G.apply_store_info(profiles, G.latest_store_info(G.clean_roster(roster)), run_ts)


def run_store_tagging(
    spark: SparkSession, roster: DataFrame, profiles_path: str, snapshots_root: str, run_ts: dt.datetime
) -> str:
    """Tag the profile table at ``profiles_path`` and write the result as a new snapshot.

    The snapshot being read is never overwritten; the new folder's path is returned.
    """
    out = tagged_profiles(roster, read_profiles(spark, profiles_path), F.lit(run_ts).cast("timestamp"))
    return sinks.write_snapshot(out, snapshots_root, run_ts, source_path=profiles_path)


def tag_store_info(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Tag the profiles from the roster and return the new snapshot as written.

    The snapshot goes to a fresh folder under the session's checkpoint root.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    root = f"{checkpoint_root(spark)}/profile_snapshots"
    path = run_store_tagging(spark, inputs.roster(spark, base), f"{base.rstrip('/')}/profiles.parquet", root, run_ts)
    return read_profiles(spark, path)


def run_publication(
    spark: SparkSession, roster: DataFrame, lookups: DataFrame, profiles: DataFrame, root: str, run_ts: dt.datetime
) -> tuple[str, str]:
    """Enrich new customers, tag stores, and publish all profiles as match rows.

    Returns the folders of the new profile snapshot and of the match table, both
    new under ``root``. A run that stops leaves ``profiles`` as they were, so
    running it again adds no email twice; emails whose lookups failed stay pending.
    """
    stamp = F.lit(run_ts).cast("timestamp")
    new = E.new_profiles(E.pending_emails(roster, profiles), lookups, stamp)
    everyone = profiles.unionByName(new, allowMissingColumns=True)
    snapshot = sinks.write_snapshot(tagged_profiles(roster, everyone, stamp), f"{root}/profiles", run_ts)
    rows = read_profiles(spark, snapshot).select(
        F.monotonically_increasing_id().alias("record_id"),
        "email",
        F.col("data").alias("response_json"),
        "external_store_id",
        F.col("processed_at").alias("created_at"),
    )
    return snapshot, sinks.write_snapshot(rows, f"{root}/matches", run_ts)


def publish_matches(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Bring vendor A's match table up to date from the roster and return its rows.

    The given tables stay as they are; the results go under the session's checkpoint folder.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    tables = [read(spark, base) for read in (inputs.roster, inputs.lookups, inputs.profiles)]
    _, matches = run_publication(spark, *tables, f"{checkpoint_root(spark)}/published", run_ts)
    return spark.read.parquet(matches).select("email", "response_json", "external_store_id")


def tag_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every roster row classed by tagging outcome: updated, not_found or error."""
    return G.audit_rows(G.clean_roster(inputs.roster(spark, base)), inputs.profiles(spark, base))


def tag_store_audit(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows per tagging outcome and the success rate."""
    return G.audit_totals(tag_audit_rows(spark, base))


def store_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many profiles carry a store id, a store name, both, or lack either."""
    return G.coverage(inputs.profiles(spark, base))


def top_stores(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The stores with the most tagged profiles, by store name and store id."""
    return G.top_tagged_stores(inputs.profiles(spark, base), k)


def audit_samples(spark: SparkSession, base: str) -> DataFrame:
    """Small ordered samples of updated, complete and incomplete profiles."""
    return G.samples(inputs.profiles(spark, base))
