"""Incremental enrichment: which roster emails still need a vendor lookup, and what to store.

The lookup service is represented by a table of answered attempts, so a run is
a join rather than one network call per email: roster rows in a position
range are reduced to their first occurrence per email, anti-joined with the
emails already stored, and joined with the successful answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.functions import text as T

HTTP_OK = 200


def roster_slice(roster: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Roster rows whose 1-based file position lies in ``start..end`` (inclusive).

    ``row_no`` is the line position in the export, so the slice is a range
    filter that parquet min/max statistics can prune.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_no") >= start)
    if end is not None:
        cond = cond & (F.col("row_no") <= end)
    return roster.filter(cond)


def pending_emails(roster: DataFrame, profiles: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """First occurrence (``row_no``) of each lower-cased roster email that has no profile yet.

    Emails are lower-cased only; surrounding white space stays part of the
    email. Null and empty emails are skipped.
    """
    rows = roster_slice(roster, start, end).select("row_no", T.email_for_enrichment(F.col("customer_email")).alias("email"))
    first = rows.filter(F.col("email").isNotNull() & (F.col("email") != "")).groupBy("email").agg(F.min("row_no").alias("row_no"))
    stored = profiles.select("email").filter(F.col("email").isNotNull()).distinct()
    return first.join(stored, "email", "left_anti")


def answered_emails(roster: DataFrame, profiles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Email of each roster row that has no profile yet but a successful answer, repeats included.

    It keeps nothing from row to row, so the roster may be a stream.
    """
    email = roster.select(T.email_for_enrichment(F.col("customer_email")).alias("email")).filter(F.col("email") != "")
    answered = lookups.filter(F.col("http_status") == HTTP_OK).select("email")
    return email.join(profiles.select("email"), "email", "left_anti").join(answered, "email", "left_semi")


def latest_answers(lookups: DataFrame) -> DataFrame:
    """Per email, the answer of its latest successful lookup.

    Ties on ``answered_at`` go to the smallest payload, with a NULL payload last.
    """
    ok = lookups.filter(F.col("http_status") == HTTP_OK)
    order = F.struct(
        (-F.unix_micros(F.col("answered_at"))).alias("newest_first"),
        F.col("response_json").isNull().alias("null_last"),
        F.col("response_json").alias("payload"),
    )
    return ok.groupBy("email").agg(F.min_by("response_json", order).alias("data"))


def new_profiles(pending: DataFrame, lookups: DataFrame, run_ts: Column) -> DataFrame:
    """Profiles to append: pending emails with a successful answer, stamped ``run_ts``."""
    asked = lookups.join(pending.select("email"), "email", "left_semi")
    return latest_answers(asked).select("email", "data", run_ts.cast("timestamp").alias("processed_at"))


def lookup_status(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per pending email: attempts, last HTTP status and stored / failed / no_answer."""
    attempts = lookups.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("answered_at", "http_status")).alias("last_status"),
        F.bool_or(F.col("http_status") == HTTP_OK).alias("_ok"),
    )
    joined = pending.join(attempts, "email", "left")
    n = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    return joined.select(
        "email",
        F.col("row_no").alias("first_row_no"),
        n.alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
        F.when(F.col("_ok"), "stored").when(n > 0, "failed").otherwise("no_answer").alias("status"),
    )


def retry_queue(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Pending emails whose every lookup failed: attempts, last status and last attempt time.

    These are the emails the next enrichment run will look up again.
    """
    attempts = lookups.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("answered_at", "http_status")).alias("last_status"),
        F.max("answered_at").alias("last_attempt_at"),
        F.bool_or(F.col("http_status") == HTTP_OK).alias("_ok"),
    )
    failed = pending.join(attempts.filter(~F.col("_ok")), "email")
    return failed.select(
        "email", F.col("row_no").alias("first_row_no"), "attempts",
        F.col("last_status").cast("int").alias("last_status"), "last_attempt_at",
    )
