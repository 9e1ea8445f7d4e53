"""Sketches that are stored once per load and merged later, so old rows are never read again.

Each load adds one small row per month, store and vendor. Email overlaps come from theta
sketches, which can be intersected; income quantiles from KLL sketches. Both merge in any
order, and late rows simply arrive as another load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.operators.scopes import scoped_agg

#: Base-2 logarithm of the hashes that a theta sketch keeps: errors of about 0.8%.
THETA_SIZE = 14
#: Size of a KLL sketch: ranks are off by less than 0.5%.
KLL_SIZE = 800


def email_sketches(matches: DataFrame, vendor: str) -> DataFrame:
    """``month, store_id, vendor, emails``: a sketch of the distinct emails of a load's match rows."""
    rows = matches.select(F.trunc("created_at", "month").alias("month"), F.col("external_store_id").alias("store_id"), T.email_for_comparison(F.col("email")).alias("email"))
    found = rows.filter("store_id is not null and email is not null").groupBy("month", "store_id").agg(F.theta_sketch_agg("email", THETA_SIZE).alias("emails"))
    return found.select("month", "store_id", F.lit(vendor).alias("vendor"), "emails")


def overlap_estimates(sketches: DataFrame) -> DataFrame:
    """Per store: estimated emails of each vendor, of both, of only one, and of the union.

    ``sketches`` are those of all loads, from :func:`email_sketches`.
    """
    of = lambda vendor: F.theta_union_agg(F.when(F.col("vendor") == vendor, F.col("emails")), THETA_SIZE)
    a, b = F.col("a"), F.col("b")
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return sketches.groupBy("store_id").agg(of("A").alias("a"), of("B").alias("b")).select(
        "store_id", count(a).alias("a_emails"), count(b).alias("b_emails"), count(F.theta_intersection(a, b)).alias("both"),
        count(F.theta_difference(a, b)).alias("only_a"), count(F.theta_difference(b, a)).alias("only_b"), count(F.theta_union(a, b)).alias("union_emails"),
    )


def income_sketches(profile: DataFrame) -> DataFrame:
    """``month, store_id, incomes``: a sketch of the incomes of a load's profiles, which keep ``created_at``."""
    rows = profile.select(F.trunc("created_at", "month").alias("month"), "store_id", "income")
    return rows.groupBy("month", "store_id").agg(F.kll_sketch_agg_double("income", KLL_SIZE).alias("incomes"))


def income_quantiles(sketches: DataFrame) -> DataFrame:
    """Per scope: number of incomes and their estimated quartiles, from the sketches of all loads."""
    merged = scoped_agg(sketches, [], [F.kll_merge_agg_double("incomes", KLL_SIZE).alias("all")])
    n = F.kll_sketch_get_n_double("all")

    def at(rank: float) -> Column:
        return F.when(n > 0, F.kll_sketch_get_quantile_double("all", F.lit(rank)))

    return merged.select("scope", "store_id", n.alias("n"), at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3")).filter("n > 0")
