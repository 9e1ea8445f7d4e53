"""Audience profile jobs over a folder of tables: geography, demographics, finances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions import text as T
from audora.operators import demographics as D
from audora.operators import payload as PL
from audora.operators import profiles as PR
from audora.operators import stats as S
from audora.operators.scopes import scoped_agg
from audora.plans.catalogue import profile_b
from audora.session import materialize
from audora.sources import inputs


def _profile_a(spark: SparkSession, base: str) -> DataFrame:
    return PR.profile_a(inputs.matches(spark, base, "A"))


def _per_vendor(spark: SparkSession, base: str, build) -> DataFrame:
    a = build(_profile_a(spark, base)).withColumn("vendor", F.lit("A"))
    b = build(profile_b(spark, base)).withColumn("vendor", F.lit("B"))
    out = a.unionByName(b)
    return out.select("vendor", *[c for c in out.columns if c != "vendor"])


def audience_summary(spark: SparkSession, base: str) -> DataFrame:
    """Users, states, cities, mean income and interests with data, per vendor and scope."""
    a = D.headline_counts(PR.profile_a(inputs.matches(spark, base, "A"), scores=True))
    return D.summary(a, "A").unionByName(D.summary(D.headline_counts(profile_b(spark, base)), "B"))


def geo_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A's three most frequent states per scope with their share of all rows."""
    return D.top_shares(_profile_a(spark, base), "state", 3)


def gender_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw gender value with shares of known and of all rows, per vendor and scope."""
    return _per_vendor(spark, base, lambda p: D.value_shares(p, "gender"))


def marital_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Marital status counts: labelled for vendor A, raw non-blank values for vendor B."""
    a = D.distribution(_profile_a(spark, base), "marital").withColumn("vendor", F.lit("A"))
    b = D.distribution(profile_b(spark, base), "marital", keep=T.has_text(F.col("marital"))).withColumn("vendor", F.lit("B"))
    return a.unionByName(b).select("vendor", "scope", "store_id", "marital", "users")


def education_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A rows per education level and scope."""
    return D.distribution(_profile_a(spark, base), "education")


def family_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A rows per household member count and scope."""
    return D.distribution(_profile_a(spark, base), "members")


def party_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A rows per political party affiliation and scope."""
    return D.distribution(_profile_a(spark, base), "party")


def home_tenure_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Vendor B rows per owner/renter code and scope."""
    return D.tenure_distribution(profile_b(spark, base))


def name_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Vendor B rows with and without a usable name per scope."""
    return D.names(profile_b(spark, base))


def affluence_rates(spark: SparkSession, base: str) -> DataFrame:
    """Percent of vendor A rows owning their home and with income above 75,000."""
    return D.affluence(_profile_a(spark, base))


def money_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and exact quartiles of vendor A income and wealth midpoint per scope."""
    return D.money_statistics(_profile_a(spark, base))


def approx_money_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of vendor A income per scope, for very large inputs."""
    return S.approx_quantiles(_profile_a(spark, base).select("store_id", "income"), "income", accuracy=accuracy)


def money_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of vendor A income and wealth midpoint over each scope's range."""
    long = D.money_long(_profile_a(spark, base))
    hist = S.equal_width_histogram(long, "value", bins, group_cols=["measure"])
    return hist.select("scope", "store_id", "measure", "bin", "bin_lo", "bin_hi", "users")


def age_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Vendor B ages per scope in bins whose number follows the age span."""
    hist = S.equal_width_histogram(profile_b(spark, base).select("store_id", "age"), "age", D.age_bins)
    return hist.select("scope", "store_id", "bin", "bin_lo", "bin_hi", "users")


def income_brackets(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A users in five right-closed income brackets per scope."""
    return S.bracket_counts(_profile_a(spark, base).select("store_id", "income"), "income", D.INCOME_EDGES, D.INCOME_LABELS)


def wealth_brackets(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A users by wealth midpoint bracket, or by income when wealth bounds are absent.

    Which basis applies is decided once for the table: both wealth bound paths
    must occur as leaves somewhere in it.
    """
    m = inputs.matches(spark, base, "A")
    return wealth_counts(PR.profile_a(m), has_wealth_bounds(m))


def has_wealth_bounds(matches: DataFrame, profile: DataFrame | None = None) -> bool:
    """Whether both wealth bounds occur as leaves anywhere in vendor A's table.

    A stored ``profile`` of the table that has numbers for both settles it without parsing the payloads.
    """
    if profile is not None:
        known = profile.agg(F.count("wealth_lo").alias("lo"), F.count("wealth_hi").alias("hi")).first()
        if known["lo"] and known["hi"]:
            return True
    attrs = PL.with_attributes(matches.select("payload"))
    bounds = [J.get(F.col("attrs"), ["family", "estimated_wealth", i]) for i in (0, 1)]
    row = attrs.agg(*[F.max(F.when(b.isNotNull() & ~J.is_container(b), 1)).alias(f"w{i}") for i, b in enumerate(bounds)]).first()
    return bool(row["w0"]) and bool(row["w1"])


def wealth_counts(profile: DataFrame, has_wealth: bool) -> DataFrame:
    """Users per bracket of the wealth midpoint, or of income if the table ``has_wealth`` bounds nowhere."""
    if has_wealth:
        out = S.bracket_counts(profile.select("store_id", "wealth_mid"), "wealth_mid", D.WEALTH_EDGES, D.WEALTH_LABELS)
    else:
        out = S.bracket_counts(profile.select("store_id", "income"), "income", D.WEALTH_FALLBACK_EDGES, D.WEALTH_FALLBACK_LABELS)
    basis = F.lit("wealth" if has_wealth else "income").alias("basis")
    return out.select("scope", "store_id", basis, "bracket_no", "bracket", "users")


def financial_bands(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Top vendor B income and net-worth bands per scope."""
    return D.bands(profile_b(spark, base), k)


def income_by_tenure(spark: SparkSession, base: str) -> DataFrame:
    """Mean vendor A income of home owners and of renters per scope."""
    return D.income_by_owner(_profile_a(spark, base))


def top_states(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Most frequent states per vendor and scope with their share of all rows."""
    return _per_vendor(spark, base, lambda p: D.top_shares(p, "state", k))


def top_cities(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Most frequent city names per vendor and scope with their share of all rows."""
    return _per_vendor(spark, base, lambda p: D.top_shares(p, "city", k))


def top_lifestyle_segments(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top vendor A lifestyle segment codes per scope with shares of those kept."""
    return D.top_lifestyle(_profile_a(spark, base), k)


def approx_distinct_emails(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct matched emails per vendor and scope (HyperLogLog++)."""
    parts = []
    for v in ("A", "B"):
        m = inputs.matches(spark, base, v)
        rows = m.select(F.col("external_store_id").alias("store_id"), T.email_for_comparison(F.col("email")).alias("email"))
        agg = scoped_agg(rows, [], [F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("email", rsd).alias("emails")])
        parts.append(agg.withColumn("vendor", F.lit(v)))
    return parts[0].unionByName(parts[1]).select("vendor", "scope", "store_id", "rows", "emails")


def targeting_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per scope with the facts behind the targeting recommendations.

    Top three states, the two highest-value interests, the first emerging
    interest (at least 50 users) and the mean income when it is positive.
    """
    counts = D.headline_counts(PR.profile_a(inputs.matches(spark, base, "A"), scores=True))
    # Several facts read these counts, which are far fewer than the rows.
    return D.targeting_facts(materialize(counts))
