"""Vendor comparison jobs over a folder of tables, for every store at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.operators import profiles as PR
from audora.operators import reconcile as R
from audora.plans.catalogue import profile_b
from audora.session import materialize
from audora.sources import inputs

# The comparison falls back to any income path when the usual one is absent.
COMPARE_FALLBACKS = {"net_worth": "netWorth", "income": "household.finance.income"}


def _match_rows(spark: SparkSession, base: str) -> DataFrame:
    a = inputs.matches(spark, base, "A").select("email", F.col("external_store_id").alias("store_id"))
    b = inputs.matches(spark, base, "B").select("email", F.col("external_store_id").alias("store_id"))
    return R.tagged_rows(a, b, ["store_id", "email"])


def _profiles(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    a = PR.profile_a(inputs.matches(spark, base, "A"))
    return a, profile_b(spark, base, fallbacks=COMPARE_FALLBACKS)


def compare_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per vendor in each store and their absolute difference."""
    return R.record_counts(_match_rows(spark, base)).select("store_id", "a_rows", "b_rows", "diff")


def _membership(spark: SparkSession, base: str) -> DataFrame:
    return R.email_membership(_match_rows(spark, base))


def email_overlap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store: emails per vendor, shared, only in one vendor, and the union."""
    return R.overlap_summary(_membership(spark, base))


def emails_in_both(spark: SparkSession, base: str) -> DataFrame:
    """Per store, the emails both vendors matched."""
    m = _membership(spark, base)
    return m.filter(F.col("email").isNotNull() & F.col("in_a") & F.col("in_b")).select("store_id", "email")


def emails_only_one_vendor(spark: SparkSession, base: str) -> DataFrame:
    """Per store, the emails only one vendor matched, with that vendor."""
    m = _membership(spark, base)
    one = m.filter(F.col("email").isNotNull() & (F.col("in_a") != F.col("in_b")))
    return one.select("store_id", "email", F.when(F.col("in_a"), "A").otherwise("B").alias("vendor"))


def emails_union(spark: SparkSession, base: str) -> DataFrame:
    """Per store, every email either vendor matched."""
    return _membership(spark, base).filter(F.col("email").isNotNull()).select("store_id", "email")


def _comparison(a: DataFrame, b: DataFrame) -> DataFrame:
    """Counts per store, kind and value of both vendors' profiles, from one parse of each table.

    The aggregate is small (one row per distinct value per store) and every
    comparison section reads it, so it is checkpointed once rather than
    recomputed, with its payload parsing, by each section.
    """
    cols = ["store_id", "gender", "state", "city"]
    rows = R.tagged_rows(a.select(*cols), b.select("store_id", "gender", F.col("state_compare").alias("state"), "city"), cols)
    return materialize(R.comparison_counts(rows.withColumn("gender", T.normalize_gender(F.col("gender")))))


def compare_gender(spark: SparkSession, base: str) -> DataFrame:
    """Normalised gender counts per store for both vendors, as shares of all rows, flagged at 5 points."""
    cc = _comparison(*_profiles(spark, base))
    return R.gender_comparison(R.compared_values(cc), R.counts_per_store(cc))


def compare_top_places(spark: SparkSession, base: str) -> DataFrame:
    """Each vendor's top ten states and cities per store, aligned, with unequal counts flagged."""
    return R.place_comparison(R.compared_values(_comparison(*_profiles(spark, base))))


def compare_income(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A income count, mean and median beside vendor B's five most common bands, per store."""
    a, b = _profiles(spark, base)
    stores = R.record_counts(_match_rows(spark, base)).select("store_id")
    return R.income_comparison(
        a.filter(F.col("store_id").isNotNull()).select("store_id", "income"),
        b.filter(F.col("store_id").isNotNull()).select("store_id", F.col("income").alias("band")),
        stores,
    )


def vendor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Disagreements between the vendors per store, graded by five fixed rules."""
    cc = _comparison(*_profiles(spark, base))
    counts = R.counts_per_store(cc)
    overlap = R.overlap_summary(_membership(spark, base))
    values = R.compared_values(cc)
    return R.anomalies(counts, overlap, R.gender_comparison(values, counts), R.top_state_per_vendor(values))


def vendor_comparison_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole comparison for every store as one long table of report lines.

    Columns: ``store_id, section, item, a_value, b_value, flag``; sections are
    records, emails, gender, state, city, income and anomaly.
    """
    a, b = _profiles(spark, base)
    cc = _comparison(a, b)
    counts = R.counts_per_store(cc)
    overlap = R.overlap_summary(_membership(spark, base))
    values = R.compared_values(cc)
    gender = R.gender_comparison(values, counts)
    places = R.place_comparison(values)
    income = R.income_comparison(
        a.filter(F.col("store_id").isNotNull()).select("store_id", "income"),
        b.filter(F.col("store_id").isNotNull()).select("store_id", F.col("income").alias("band")),
        counts.select("store_id"),
    )
    anomalies = R.anomalies(counts, overlap, gender, R.top_state_per_vendor(values))

    def line(df, section, item, a_val, b_val, flag):
        return df.select(
            "store_id", F.lit(section).alias("section"), item.cast("string").alias("item"),
            a_val.cast("string").alias("a_value"), b_val.cast("string").alias("b_value"), flag.cast("string").alias("flag"),
        )

    parts = [
        line(counts, "records", F.lit("rows"), F.col("a_rows"), F.col("b_rows"), F.col("diff")),
        line(overlap, "emails", F.lit("emails"), F.col("a_emails"), F.col("b_emails"),
             F.concat_ws(" ", F.lit("both"), F.col("both"), F.lit("union"), F.col("union_emails"))),
        line(overlap, "emails", F.lit("only_one_vendor"), F.col("only_a"), F.col("only_b"), F.lit(None)),
        line(gender, "gender", F.col("gender"),
             F.concat_ws(" ", F.col("a_users"), F.format_number(F.col("a_pct"), 1)),
             F.concat_ws(" ", F.col("b_users"), F.format_number(F.col("b_pct"), 1)), F.col("flagged")),
        places.select(
            "store_id", F.col("kind").alias("section"), F.col("value").alias("item"),
            F.col("a_count").cast("string").alias("a_value"), F.col("b_count").cast("string").alias("b_value"),
            F.col("differs").cast("string").alias("flag"),
        ),
        line(income, "income", F.lit("a_n mean median | b top bands"),
             F.concat_ws(" ", F.col("a_n"), F.format_number(F.col("a_mean"), 1), F.format_number(F.col("a_median"), 1)),
             F.array_join(F.col("b_bands"), "; "), F.array_join(F.col("b_band_rows").cast("array<string>"), "; ")),
        line(anomalies, "anomaly", F.col("metric"),
             F.coalesce(F.col("label"), F.col("a_label")), F.col("b_label"),
             F.concat_ws(" ", F.col("severity"), F.format_number(F.col("gap"), 1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
