"""Audience profile sections computed from the typed profile tables.

Each function takes profile rows (``store_id`` plus the canonical fields) and
returns a scoped result: overall and per store, in one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.functions.numbers import pct_or_null
from audora.operators import interests as I
from audora.operators import stats as S
from audora.operators.scopes import join_scopes, scoped_agg, top_k

# Income brackets, right-closed: (0, 30K], (30K, 60K], (60K, 100K], (100K, 150K], above 150K.
INCOME_EDGES = [0, 30000, 60000, 100000, 150000]
INCOME_LABELS = ["<$30K", "$30K-$60K", "$60K-$100K", "$100K-$150K", ">$150K"]
# Wealth brackets by range midpoint: (0, 50K], ..., (500K, 1M], above 1M.
WEALTH_EDGES = [0, 50000, 100000, 250000, 500000, 1000000]
WEALTH_LABELS = ["<$50K", "$50K-$100K", "$100K-$250K", "$250K-$500K", "$500K-$1M", ">$1M"]
# Income brackets used for wealth when the wealth bounds are absent from the table.
WEALTH_FALLBACK_EDGES = [0, 25000, 50000, 75000, 100000, 150000]
WEALTH_FALLBACK_LABELS = ["<$25K", "$25K-$50K", "$50K-$75K", "$75K-$100K", "$100K-$150K", ">$150K"]

AFFLUENT_INCOME = 75000


def distribution(profile: DataFrame, value_col: str, out_col: str | None = None, keep: Column | None = None) -> DataFrame:
    """Rows per scope and non-null value of ``value_col`` (``users``).

    ``keep`` is a predicate on the value applied after aggregation, so row
    level data is never filtered on a payload-derived column.
    """
    counts = S.scoped_value_counts(profile.select("store_id", value_col), value_col)
    if keep is not None:
        counts = counts.filter(keep)
    return counts.select("scope", "store_id", F.col(value_col).alias(out_col or value_col), "users")


def value_shares(profile: DataFrame, value_col: str) -> DataFrame:
    """Rows per non-null value with shares of known rows and of all rows."""
    counts = S.scoped_value_counts(
        profile.select("store_id", value_col), value_col, total_name="_total", known_name="_known"
    )
    return counts.select(
        "scope", "store_id", value_col, "users",
        pct_or_null(F.col("users"), F.col("_known")).alias("pct_of_known"),
        pct_or_null(F.col("users"), F.col("_total")).alias("pct_of_total"),
    )


def top_shares(profile: DataFrame, value_col: str, k: int) -> DataFrame:
    """The k most frequent non-null values per scope with their share of all rows."""
    counts = S.scoped_value_counts(profile.select("store_id", value_col), value_col, total_name="_total")
    ranked = S.top_values(counts, value_col, k)
    return ranked.select(
        "scope", "store_id", F.col("rank").cast("int").alias("rank"), value_col, "users",
        pct_or_null(F.col("users"), F.col("_total")).alias("pct_of_total"),
    )


def top_lifestyle(profile: DataFrame, k: int = 10) -> DataFrame:
    """Top k lifestyle segment codes per scope with shares of the k kept."""
    counts = S.scoped_value_counts(profile.select("store_id", "lifestyle"), "lifestyle")
    ranked = S.top_values(counts, "lifestyle", k)
    kept_total = F.sum("users").over(Window.partitionBy("scope", "store_id"))
    return ranked.select(
        "scope", "store_id", F.col("rank").cast("int").alias("rank"), F.col("lifestyle").alias("segment"), "users",
        pct_or_null(F.col("users"), kept_total).alias("pct_of_top"),
    )


def affluence(profile: DataFrame, income_over: float = AFFLUENT_INCOME) -> DataFrame:
    """Percent home owners and percent with income strictly above ``income_over``, of all rows."""
    agg = scoped_agg(
        profile,
        [],
        [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("home_owner")).alias("_owners"),
            F.count_if(F.col("income") > income_over).alias("_rich"),
        ],
    )
    return agg.select(
        "scope", "store_id", "rows",
        pct_or_null(F.col("_owners"), F.col("rows")).alias("pct_home_owner"),
        pct_or_null(F.col("_rich"), F.col("rows")).alias("pct_income_over_75k"),
    )


def money_long(profile: DataFrame) -> DataFrame:
    """Income and wealth midpoint as ``store_id, measure, value`` rows."""
    measures = F.array(
        F.struct(F.lit("income").alias("measure"), F.col("income").alias("value")),
        F.struct(F.lit("wealth_mid").alias("measure"), F.col("wealth_mid").alias("value")),
    )
    return profile.select("store_id", F.inline(measures))


def money_statistics(profile: DataFrame) -> DataFrame:
    """n, mean and exact quartiles of income and wealth midpoint per scope."""
    counted = S.store_counts(money_long(profile), ["measure", "value"])
    q = S.quantiles_from_counts(counted, "value", group_cols=["measure"])
    known = counted.filter(F.col("value").isNotNull())
    means = scoped_agg(known, ["measure"], [(F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean")])
    cond = (q["scope"] == means["scope"]) & q["store_id"].eqNullSafe(means["store_id"]) & (q["measure"] == means["measure"])
    return q.join(means, cond).select(q["scope"], q["store_id"], q["measure"], "n", "mean", "q1", "median", "q3")


def age_bins(lo: Column, hi: Column) -> Column:
    """Bins for an age span: its whole-year width, 10 when 0, kept within 5..30."""
    span = F.floor(hi - lo)
    return F.least(F.greatest(F.when(span == 0, F.lit(10)).otherwise(span), F.lit(5)), F.lit(30))


def tenure_distribution(profile_b: DataFrame) -> DataFrame:
    """Vendor B owner/renter codes per scope, non-blank, ``H`` shown as ``Owner (H)``."""
    counts = S.scoped_value_counts(profile_b.select("store_id", "owner_or_renter"), "owner_or_renter")
    kept = counts.filter(T.has_text(F.col("owner_or_renter")))
    labelled = kept.select("scope", "store_id", T.tenure_label(F.col("owner_or_renter")).alias("tenure"), "users")
    return labelled.groupBy("scope", "store_id", "tenure").agg(F.sum("users").cast("bigint").alias("users"))


def names(profile_b: DataFrame) -> DataFrame:
    """Rows with and without a usable person name per scope."""
    agg = scoped_agg(
        profile_b,
        [],
        [F.count(F.lit(1)).alias("_rows"), F.count_if(T.has_text(F.col("name"))).alias("with_name")],
    )
    return agg.select("scope", "store_id", "with_name", (F.col("_rows") - F.col("with_name")).alias("without_name"))


def bands(profile_b: DataFrame, k: int = 12) -> DataFrame:
    """Top k non-blank income bands and net-worth bands per scope."""
    kinds = F.array(
        F.struct(F.lit("income").alias("kind"), F.col("income").alias("band")),
        F.struct(F.lit("net_worth").alias("kind"), F.col("net_worth").alias("band")),
    )
    long = profile_b.select("store_id", F.inline(kinds))
    counts = scoped_agg(long, ["kind", "band"], [F.count(F.lit(1)).alias("users")]).filter(T.has_text(F.col("band")))
    ranked = top_k(counts, ["scope", "store_id", "kind"], [F.col("users").desc(), F.col("band").asc()], k)
    return ranked.select("scope", "store_id", "kind", F.col("rank").cast("int").alias("rank"), "band", "users")


def income_by_owner(profile: DataFrame) -> DataFrame:
    """Mean income of home owners and of renters per scope."""
    known = F.col("home_owner").isNotNull() & F.col("income").isNotNull()
    rows = profile.select("store_id", F.when(known, F.col("home_owner")).alias("home_owner"), F.when(known, F.col("income")).alias("income"))
    agg = scoped_agg(rows, ["home_owner"], [F.count("income").alias("users"), F.avg("income").alias("mean_income")])
    return agg.filter(F.col("home_owner").isNotNull()).select("scope", "store_id", "home_owner", "users", "mean_income")


def headline_counts(profile: DataFrame) -> DataFrame:
    """What the headline figures need, in one pass: ``store_id, kind, value, score, n, known, income``.

    ``n`` rows per store and ``state`` or ``city``, per ``interest`` and score if profiles
    have ``scores``, and per ``row``, with how many incomes are ``known`` and their sum.
    Distinct values are counted per store first, so rows are never copied per scope.
    """
    def fact(kind: str, value: Column = None, score: Column = None, income: Column = None) -> Column:
        typed = [(value, "string", "value"), (score, "double", "score"), (income, "double", "income")]
        return F.struct(F.lit(kind).alias("kind"), *((F.lit(None) if v is None else v).cast(t).alias(n) for v, t, n in typed))

    money = F.col("income") if "scores" in profile.columns else None
    facts = F.array(fact("row", income=money), fact("state", F.col("state")), fact("city", F.col("city")))
    if "scores" in profile.columns:
        facts = F.concat(facts, F.coalesce(F.transform("scores", lambda s: fact("interest", s["interest"], s["score"])), F.array().cast("array<struct<kind: string, value: string, score: double, income: double>>")))
    rows = profile.select("store_id", F.inline(facts))
    return rows.groupBy("store_id", "kind", "value", "score").agg(F.count(F.lit(1)).alias("n"), F.count("income").alias("known"), F.sum("income").alias("income"))


def summary(counts: DataFrame, vendor: str) -> DataFrame:
    """Users, distinct states and cities, mean income and interests with data, per scope, from :func:`headline_counts`."""
    of = lambda kind: F.when(F.col("kind") == kind, F.col("value"))
    agg = scoped_agg(
        counts,
        [],
        [
            F.sum(F.when(F.col("kind") == "row", F.col("n"))).alias("users"),
            F.count_distinct(of("state")).alias("states"),
            F.count_distinct(of("city")).alias("cities"),
            F.try_divide(F.sum("income"), F.sum("known")).alias("mean_income"),
            (F.count_distinct(of("interest")) if vendor == "A" else F.lit(None).cast("bigint")).alias("interests"),
        ],
    )
    return agg.select(F.lit(vendor).alias("vendor"), "scope", "store_id", "users", "states", "cities", "mean_income", "interests")


def targeting_facts(counts: DataFrame) -> DataFrame:
    """The facts behind targeting recommendations, one row per scope, from stored :func:`headline_counts`."""
    kind = F.col("kind")
    known = counts.filter((kind == "state") & F.col("value").isNotNull())
    states = S.top_values(scoped_agg(known, ["value"], [F.sum("n").alias("users")]), "value", 3).select("scope", "store_id", "rank", F.col("value").alias("v"), F.lit("state").alias("kind"))
    stats = I.interest_statistics(counts.filter(kind == "interest").select("store_id", F.col("value").alias("interest"), "score", "n"))
    high = I.high_value(stats, 2).select("scope", "store_id", "rank", F.col("interest").alias("v"), F.lit("high_value").alias("kind"))
    emerging = I.emerging(stats, min_users=50, k=1).select("scope", "store_id", "rank", F.col("interest").alias("v"), F.lit("emerging").alias("kind"))
    pick = lambda name, rank: F.max(F.when((kind == name) & (F.col("rank") == rank), F.col("v"))).alias(f"{name}_{rank}")
    wide = states.unionByName(high).unionByName(emerging).groupBy("scope", "store_id").agg(
        *(pick("state", i) for i in (1, 2, 3)), *(pick("high_value", i) for i in (1, 2)), pick("emerging", 1)
    )
    mean = F.try_divide(F.sum("income"), F.sum("known"))
    scopes = scoped_agg(counts, [], [F.when(mean > 0, mean).alias("mean_income")])
    return join_scopes(scopes, wide, "left").select(
        "scope", "store_id", "state_1", "state_2", "state_3", "high_value_1", "high_value_2", "emerging_1", "mean_income"
    )
