"""Vendor reconciliation: compare vendor A and vendor B store by store.

All comparisons run for every store in one job. Each side is aggregated per
(store, value) first; only those small per-store tables are aligned with full
outer joins, so no join ever pairs raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.functions.numbers import pct
from audora.operators.scopes import top_k
from audora.operators.stats import quantiles_from_ranks, ranked_values, store_counts

RECORD_GAP_HIGH = 0.10
GENDER_GAP_FLAG = 5.0
GENDER_GAP_HIGH = 10.0


def tagged_rows(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of both vendors with a ``vendor`` tag, restricted to rows with a store."""
    both = a.select(F.lit("A").alias("vendor"), *cols).unionByName(b.select(F.lit("B").alias("vendor"), *cols))
    return both.filter(F.col("store_id").isNotNull())


COMPARED_KINDS = ("gender", "state", "city")


def comparison_counts(profiles: DataFrame) -> DataFrame:
    """Everything the store comparison counts, from one pass over both vendors' rows.

    ``profiles`` holds ``vendor, store_id, gender, state, city`` for every
    match row (gender normalised, state the comparison state). Each row is
    unpivoted into (kind, value) rows: ``row`` (NULL value) for record counts
    and one per compared field. A single aggregate per (store, vendor, kind,
    value) then serves every section; it holds one row per distinct value per
    store, so it stays small however many rows the tables have.
    """
    kinds = F.array(
        F.struct(F.lit("row").alias("kind"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in COMPARED_KINDS],
    )
    long = profiles.filter(F.col("store_id").isNotNull()).select("vendor", "store_id", F.inline(kinds))
    return long.groupBy("store_id", "vendor", "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def counts_per_store(cc: DataFrame) -> DataFrame:
    """Record counts per store (as :func:`record_counts`) from :func:`comparison_counts`."""
    rows = cc.filter(F.col("kind") == "row")
    agg = rows.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(F.col("vendor") == "A", F.col("n"))), F.lit(0)).cast("bigint").alias("a_rows"),
        F.coalesce(F.sum(F.when(F.col("vendor") == "B", F.col("n"))), F.lit(0)).cast("bigint").alias("b_rows"),
    )
    return agg.withColumn("diff", F.abs(F.col("a_rows") - F.col("b_rows")))


def compared_values(cc: DataFrame) -> DataFrame:
    """Non-blank gender, state and city counts per store and vendor."""
    return cc.filter(F.col("kind").isin(*COMPARED_KINDS) & T.has_text(F.col("value")))


def _top(counts: DataFrame, kinds: list[str], k: int) -> DataFrame:
    kept = counts.filter(F.col("kind").isin(*kinds))
    return top_k(kept, ["store_id", "vendor", "kind"], [F.col("n").desc(), F.col("value").asc()], k)


def record_counts(rows: DataFrame) -> DataFrame:
    """Rows per vendor per store and their absolute difference."""
    agg = rows.groupBy("store_id").agg(
        F.count_if(F.col("vendor") == "A").alias("a_rows"),
        F.count_if(F.col("vendor") == "B").alias("b_rows"),
    )
    return agg.withColumn("diff", F.abs(F.col("a_rows") - F.col("b_rows")))


def email_membership(rows: DataFrame) -> DataFrame:
    """One row per store and comparison email with the vendors that have it.

    Emails are stripped, case kept, blanks dropped. The grouping is by
    (store, email), so a store holding a third of all rows still spreads over
    many tasks. Stores whose rows have no usable email keep one row with a
    NULL email so that they still appear in the summary.
    """
    keyed = rows.select("store_id", "vendor", T.email_for_comparison(F.col("email")).alias("email"))
    return keyed.groupBy("store_id", "email").agg(
        F.bool_or(F.col("vendor") == "A").alias("in_a"),
        F.bool_or(F.col("vendor") == "B").alias("in_b"),
    )


def overlap_summary(membership: DataFrame) -> DataFrame:
    """Per store: emails per vendor, shared, only in one, and the union."""
    e = F.col("email").isNotNull()
    a, b = F.col("in_a"), F.col("in_b")
    return membership.groupBy("store_id").agg(
        F.count_if(e & a).alias("a_emails"),
        F.count_if(e & b).alias("b_emails"),
        F.count_if(e & a & b).alias("both"),
        F.count_if(e & a & ~b).alias("only_a"),
        F.count_if(e & b & ~a).alias("only_b"),
        F.count_if(e).alias("union_emails"),
    )


def _align(top: DataFrame, value_col: str, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    return top.groupBy("store_id", *extra, value_col).agg(
        F.coalesce(F.sum(F.when(F.col("vendor") == "A", F.col("n"))), F.lit(0)).cast("bigint").alias("a_n"),
        F.coalesce(F.sum(F.when(F.col("vendor") == "B", F.col("n"))), F.lit(0)).cast("bigint").alias("b_n"),
    )


def gender_comparison(values: DataFrame, counts: DataFrame, k: int = 15) -> DataFrame:
    """Top-k normalised genders per vendor and store, aligned, as shares of all rows.

    ``values`` is the result of :func:`compared_values`; ``counts`` the
    per-store row counts of :func:`record_counts`.
    """
    aligned = _align(_top(values, ["gender"], k).withColumnRenamed("value", "gender"), "gender")
    joined = aligned.join(counts.select("store_id", "a_rows", "b_rows"), "store_id")
    a_pct = pct(F.col("a_n"), F.col("a_rows"))
    b_pct = pct(F.col("b_n"), F.col("b_rows"))
    return joined.select(
        "store_id", "gender", F.col("a_n").alias("a_users"), F.col("b_n").alias("b_users"),
        a_pct.alias("a_pct"), b_pct.alias("b_pct"), (F.abs(a_pct - b_pct) >= GENDER_GAP_FLAG).alias("flagged"),
    )


def place_comparison(values: DataFrame, k: int = 10) -> DataFrame:
    """Top-k states and cities per vendor and store, aligned; the cut comes before the join.

    ``values`` is the result of :func:`compared_values`.
    """
    aligned = _align(_top(values, ["state", "city"], k), "value", ["kind"])
    return aligned.select(
        "store_id", "kind", "value", F.col("a_n").alias("a_count"), F.col("b_n").alias("b_count"),
        (F.col("a_n") != F.col("b_n")).alias("differs"),
    )


def top_state_per_vendor(values: DataFrame) -> DataFrame:
    """Each vendor's most frequent state per store (ties by value)."""
    top = _top(values, ["state"], 1)
    return top.groupBy("store_id").agg(
        F.max(F.when(F.col("vendor") == "A", F.col("value"))).alias("a_top"),
        F.max(F.when(F.col("vendor") == "B", F.col("value"))).alias("b_top"),
    )


def income_comparison(a_income: DataFrame, b_bands: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    """Vendor A income count, mean and median beside vendor B's k most common bands.

    ``a_income``: ``store_id, income``; ``b_bands``: ``store_id, band``;
    ``stores``: one row per store to report.
    """
    counts = store_counts(a_income, ["income"]).filter(F.col("income").isNotNull())
    means = counts.groupBy("store_id").agg(F.sum("c").alias("a_n"), (F.sum(F.col("income") * F.col("c")) / F.sum("c")).alias("a_mean"))
    medians = quantiles_from_ranks(ranked_values(counts, ["store_id"], "income"), ["store_id"], "income", [0.5], ["a_median"])
    a_side = means.join(medians.select("store_id", "a_median"), "store_id")
    band_counts = b_bands.groupBy("store_id", "band").agg(F.count(F.lit(1)).alias("rows")).filter(T.has_text(F.col("band")))
    top = top_k(band_counts, ["store_id"], [F.col("rows").desc(), F.col("band").asc()], k)
    b_side = top.groupBy("store_id").agg(F.sort_array(F.collect_list(F.struct("rank", "band", "rows"))).alias("_top"))
    out = stores.join(a_side, "store_id", "left").join(b_side, "store_id", "left")
    return out.select(
        "store_id",
        F.coalesce(F.col("a_n"), F.lit(0)).cast("bigint").alias("a_n"),
        "a_mean",
        "a_median",
        F.coalesce(F.transform("_top", lambda x: x["band"]), F.array().cast("array<string>")).alias("b_bands"),
        F.coalesce(F.transform("_top", lambda x: x["rows"]), F.array().cast("array<bigint>")).alias("b_band_rows"),
    )


def anomalies(counts: DataFrame, overlap: DataFrame, gender: DataFrame, top_states: DataFrame) -> DataFrame:
    """Graded disagreements per store by five fixed rules.

    record_count (high above a 10% gap of the larger count), only_in_b,
    only_in_a, gender (per flagged value, high at 10 points), top_state.
    """
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    rec = counts.filter(F.col("a_rows") != F.col("b_rows")).select(
        "store_id", F.lit("record_count").alias("metric"), null_s.alias("label"), null_s.alias("a_label"), null_s.alias("b_label"),
        F.col("diff").cast("double").alias("gap"),
        F.when(F.col("diff") > RECORD_GAP_HIGH * F.greatest("a_rows", "b_rows"), "high").otherwise("medium").alias("severity"),
    )
    only_b = overlap.filter(F.col("only_b") > 0).select(
        "store_id", F.lit("only_in_b").alias("metric"), null_s.alias("label"), null_s.alias("a_label"), null_s.alias("b_label"),
        F.col("only_b").cast("double").alias("gap"), F.lit("medium").alias("severity"),
    )
    only_a = overlap.filter(F.col("only_a") > 0).select(
        "store_id", F.lit("only_in_a").alias("metric"), null_s.alias("label"), null_s.alias("a_label"), null_s.alias("b_label"),
        F.col("only_a").cast("double").alias("gap"), F.lit("medium").alias("severity"),
    )
    w = Window.partitionBy("store_id")
    g = gender.withColumn("_a_any", F.sum("a_users").over(w) > 0).withColumn("_b_any", F.sum("b_users").over(w) > 0)
    gap = F.abs(F.col("a_pct") - F.col("b_pct"))
    gen = g.filter(F.col("flagged") & F.col("_a_any") & F.col("_b_any")).select(
        "store_id", F.lit("gender").alias("metric"), F.col("gender").alias("label"), null_s.alias("a_label"), null_s.alias("b_label"),
        gap.alias("gap"), F.when(gap >= GENDER_GAP_HIGH, "high").otherwise("medium").alias("severity"),
    )
    st = top_states.filter(F.col("a_top").isNotNull() & F.col("b_top").isNotNull() & (F.col("a_top") != F.col("b_top"))).select(
        "store_id", F.lit("top_state").alias("metric"), null_s.alias("label"), F.col("a_top").alias("a_label"),
        F.col("b_top").alias("b_label"), null_d.alias("gap"), F.lit("medium").alias("severity"),
    )
    return rec.unionByName(only_b).unionByName(only_a).unionByName(gen).unionByName(st)
