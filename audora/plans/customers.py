"""Customer jobs over a folder of tables: one record per customer, vendor coverage, segments for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.operators import customers as C
from audora.operators import interests as I
from audora.operators import profiles as PR
from audora.operators import tagging as G
from audora.plans.catalogue import profile_b
from audora.session import materialize
from audora.sources import inputs


def unified_customers(spark: SparkSession, base: str) -> DataFrame:
    """Both vendors' answers merged into one record per email, across all stores."""
    a = PR.profile_a(inputs.matches(spark, base, "A", timed=True), keep=["created_at"])
    return C.unify(a, profile_b(spark, base, keep=["created_at"], timed=True))


def vendor_field_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per store, the share of shared emails on which both vendors give the same gender, state or city."""
    a = PR.profile_a(inputs.matches(spark, base, "A"))
    b = profile_b(spark, base).withColumn("state", F.col("state_compare"))
    return C.field_agreement(PR.with_normal_gender(a), PR.with_normal_gender(b))


def vendor_match_rates(spark: SparkSession, base: str) -> DataFrame:
    """What share of each store's roster customers each vendor can describe, alone and together."""
    described = [C.described_emails(inputs.matches(spark, base, v), v) for v in ("A", "B")]
    return C.match_rates(G.clean_roster(inputs.roster(spark, base)), *described)


def intensity_segments(spark: SparkSession, base: str) -> DataFrame:
    """Each store's customers with their interests of high, moderate and low strength."""
    return C.intensity_segments(I.interest_scores(inputs.matches(spark, base, "A"), keep=["email"]))


def related_interests(spark: SparkSession, base: str) -> DataFrame:
    """Interests that the same customers hold strongly, overall and per store, for cross-selling."""
    m = inputs.matches(spark, base, "A")
    return C.related_interests(I.interest_scores(m), I.match_rows(m))


def lookalike_audience(spark: SparkSession, base: str, interest: str | None = None) -> DataFrame:
    """Customers who resemble those with a strong interest; by default the most valuable one overall."""
    scores = I.interest_scores(inputs.matches(spark, base, "A"))
    people = materialize(scores.groupBy("record_id", "store_id").agg(F.collect_list(F.struct("interest", "score")).alias("scores")))
    if interest is None:
        best = I.high_value(I.interest_statistics(people.select("store_id", F.inline("scores"))), 1).filter("scope = 'all'").first()
        interest = best.interest if best else None
    return C.lookalikes(people, interest)


def store_name_history(spark: SparkSession, base: str) -> DataFrame:
    """Every name the roster gives each store id, with its first and last position."""
    return G.name_history(G.clean_roster(inputs.roster(spark, base)))
