"""Store tagging: copy store id and name from the roster onto profiles, and audit it.

Tagging is update-only. Per email and field the last non-blank roster value
(by file position) wins; every matched profile is stamped, nothing is inserted.
The roster is first reduced to one row per email, so the join with the
profile table is keyed by email and no profile meets more than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audora.functions import text as T

PROFILE_COLUMNS = ["email", "data", "processed_at", "external_store_id", "store_name", "store_info_updated_at"]


def clean_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with a tagging email, stripped store id and name, and an error flag."""
    email = T.email_for_tagging(F.col("customer_email"))
    return roster.select(
        "row_no",
        email.alias("email"),
        T.stripped_or_null(F.col("external_store_id")).alias("store_id"),
        T.stripped_or_null(F.col("name")).alias("store_name"),
        email.isNull().alias("email_error"),
    )


def latest_store_info(cleaned: DataFrame) -> DataFrame:
    """Per email: the last non-null store id and store name by roster position.

    ``last_row_no`` is the position of the email's last row, which lets
    incremental runs merge per-batch results in order.
    """
    rows = cleaned.filter(F.col("email").isNotNull())
    return rows.groupBy("email").agg(
        F.max_by("store_id", F.when(F.col("store_id").isNotNull(), F.col("row_no"))).alias("new_store_id"),
        F.max(F.when(F.col("store_id").isNotNull(), F.col("row_no"))).alias("store_id_row"),
        F.max_by("store_name", F.when(F.col("store_name").isNotNull(), F.col("row_no"))).alias("new_store_name"),
        F.max(F.when(F.col("store_name").isNotNull(), F.col("row_no"))).alias("store_name_row"),
        F.max("row_no").alias("last_row_no"),
    )


def name_history(cleaned: DataFrame) -> DataFrame:
    """Every name given to each store id, with its first and last roster position and its rows.

    Names are compared exactly, so a change of case is a name of its own.
    """
    named = cleaned.filter(F.col("store_id").isNotNull() & F.col("store_name").isNotNull())
    return named.groupBy("store_id", "store_name").agg(
        F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no"), F.count(F.lit(1)).alias("roster_rows")
    )


def apply_store_info(profiles: DataFrame, updates: DataFrame, run_ts: Column) -> DataFrame:
    """New profile rows: matched profiles take the new values where present and are stamped.

    ``updates`` has one row per email (``new_store_id``, ``new_store_name``);
    every profile row of a matched email is updated, unmatched rows pass
    through unchanged. The row count never changes.
    """
    u = updates.select("email", "new_store_id", "new_store_name", F.lit(True).alias("_matched"))
    joined = profiles.join(u, "email", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        "email",
        "data",
        "processed_at",
        F.when(matched, F.coalesce("new_store_id", "external_store_id")).otherwise(F.col("external_store_id")).alias("external_store_id"),
        F.when(matched, F.coalesce("new_store_name", "store_name")).otherwise(F.col("store_name")).alias("store_name"),
        F.when(matched, run_ts.cast("timestamp")).otherwise(F.col("store_info_updated_at")).alias("store_info_updated_at"),
    )


def audit_rows(cleaned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every roster row classed as updated, not_found or error."""
    known = profiles.select("email").filter(F.col("email").isNotNull()).distinct().withColumn("_found", F.lit(True))
    joined = cleaned.join(known, "email", "left")
    outcome = F.when(F.col("email").isNull(), "error").when(F.col("_found"), "updated").otherwise("not_found")
    return joined.select("row_no", "email", outcome.alias("outcome"))


def audit_totals(rows: DataFrame) -> DataFrame:
    """Roster rows per outcome and the success rate (updated / all rows)."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "not_found").alias("not_found"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
    )
    return agg.withColumn(
        "success_pct", F.coalesce(F.try_divide(F.lit(100.0) * F.col("updated"), F.col("rows")), F.lit(0.0))
    )


def coverage(profiles: DataFrame) -> DataFrame:
    """Profiles with store id, store name, both, or lacking either, and percent with both."""
    sid = F.col("external_store_id").isNotNull()
    name = F.col("store_name").isNotNull()
    agg = profiles.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(sid).alias("with_store_id"),
        F.count_if(name).alias("with_store_name"),
        F.count_if(sid & name).alias("with_both"),
    )
    return agg.select(
        "profiles", "with_store_id", "with_store_name", "with_both",
        (F.col("profiles") - F.col("with_both")).alias("lacking_either"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("with_both"), F.col("profiles")), F.lit(0.0)).alias("pct_with_both"),
    )


def top_tagged_stores(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k (store name, store id) pairs with the most tagged profiles."""
    counts = profiles.filter(F.col("store_name").isNotNull()).groupBy("store_name", "external_store_id").agg(
        F.count(F.lit(1)).alias("profiles")
    )
    top = counts.orderBy(F.col("profiles").desc(), F.col("store_name").asc(), F.col("external_store_id").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("profiles").desc(), F.col("store_name").asc(), F.col("external_store_id").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_name", "external_store_id", "profiles")


SAMPLE_ORDER = ["email", "processed_at", "external_store_id", "store_name"]


def samples(profiles: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """Small ordered samples of updated, complete and incomplete profiles for inspection.

    Each sample is a distributed top-n (each task keeps only its first n rows),
    so no step sorts the whole table.
    """
    sizes = sizes or {"updated": 5, "complete": 5, "incomplete": 3}
    sid = F.col("external_store_id").isNotNull()
    name = F.col("store_name").isNotNull()
    conds = {
        "updated": sid & F.col("store_info_updated_at").isNotNull(),
        "complete": sid & name,
        "incomplete": ~(sid & name),
    }
    order = [F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]
    parts = []
    for sample, n in sizes.items():
        top = profiles.filter(conds[sample]).orderBy(*order).limit(n).withColumn("sample", F.lit(sample))
        parts.append(top)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("sample").orderBy(*order)
    return out.select(
        "sample", F.row_number().over(w).cast("int").alias("rank"), "email", "external_store_id", "store_name",
        sid.alias("has_store_id"), name.alias("has_store_name"),
    )


def duplicates(profiles: DataFrame) -> DataFrame:
    """Emails stored under more than one profile document once lower-cased and stripped.

    For each: documents, distinct raw spellings and distinct store ids tagged,
    to audit repeated documents that tagging updates together.
    """
    keyed = profiles.select(T.email_for_tagging(F.col("email")).alias("email_key"), "email", "external_store_id")
    agg = keyed.filter(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("email").alias("spellings"),
        F.count_distinct("external_store_id").alias("store_ids"),
    )
    return agg.filter(F.col("documents") > 1).select(F.col("email_key").alias("email"), "documents", "spellings", "store_ids")
