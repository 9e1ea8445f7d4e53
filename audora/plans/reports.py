"""Whole audience reports and the per-store report folders.

A report is one long table of ``section, scope, store_id, item, rank,
metric, value, text`` lines, so every section (whatever its own columns) can
be written, read back and filtered the same way. The shared profile is
stored once by column and every section reads the columns it needs, instead of
each section parsing the payloads again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.operators import demographics as D
from audora.operators import interests as I
from audora.operators import profiles as PR
from audora.operators import stats as S
from audora.plans.catalogue import profile_b
from audora.plans.demographics import has_wealth_bounds, wealth_counts
from audora.operators.scopes import scope_rows
from audora.session import checkpoint_root, materialize, materialize_columns
from audora.sources import inputs, sinks

REPORT_COLUMNS = ["section", "scope", "store_id", "item", "rank", "metric", "value", "text"]


def _lines(df: DataFrame, section: str, item: Column, metrics: dict[str, Column], rank: Column | None = None, text: Column | None = None) -> DataFrame:
    """Turn one section into report lines, one per metric."""
    pairs = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics.items()])
    return df.select(
        F.lit(section).alias("section"), "scope", "store_id", item.cast("string").alias("item"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        F.inline(pairs), (text if text is not None else F.lit(None)).cast("string").alias("text"),
    ).select(*REPORT_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audience_report_a(spark: SparkSession, base: str) -> DataFrame:
    """The whole vendor A audience report, overall and per store, as report lines.

    Sections: summary, geography (top states and cities, concentration),
    demographics (gender, marital, education, family size, lifestyle,
    political party), finances (income and wealth statistics, brackets, histograms,
    affluence, income by tenure) and interests (overview, statistics, top lists,
    high-value, emerging, mass-market, score histogram) plus the targeting facts.
    """
    m = inputs.matches(spark, base, "A")
    prof = materialize_columns(PR.profile_a(m, scores=True))
    counts = materialize(D.headline_counts(prof))
    scores = counts.filter("kind = 'interest'").select("store_id", F.col("value").alias("interest"), "score", "n")
    stats = materialize(I.interest_statistics(scores))
    rows = scope_rows(prof)
    c = F.col
    parts = [
        _lines(D.summary(counts, "A"), "summary", F.lit("audience"),
               {"users": c("users"), "states": c("states"), "cities": c("cities"), "mean_income": c("mean_income"), "interests": c("interests")}),
        _lines(D.top_shares(prof, "state", 15), "top_states", c("state"), {"users": c("users"), "pct_of_total": c("pct_of_total")}, c("rank")),
        _lines(D.top_shares(prof, "city", 15), "top_cities", c("city"), {"users": c("users"), "pct_of_total": c("pct_of_total")}, c("rank")),
        _lines(D.value_shares(prof, "gender"), "gender", c("gender"), {"users": c("users"), "pct_of_known": c("pct_of_known"), "pct_of_total": c("pct_of_total")}),
        _lines(D.distribution(prof, "marital"), "marital", c("marital"), {"users": c("users")}),
        _lines(D.distribution(prof, "education"), "education", c("education"), {"users": c("users")}),
        _lines(D.distribution(prof, "members"), "family_size", c("members"), {"users": c("users")}),
        _lines(D.top_lifestyle(prof), "lifestyle", c("segment"), {"users": c("users"), "pct_of_top": c("pct_of_top")}, c("rank")),
        _lines(D.distribution(prof, "party"), "party", c("party"), {"users": c("users")}),
        _lines(D.income_by_owner(prof), "income_by_tenure", F.when(c("home_owner"), "owner").otherwise("renter"), {"users": c("users"), "mean_income": c("mean_income")}),
        _lines(D.affluence(prof), "affluence", F.lit("rows"), {"rows": c("rows"), "pct_home_owner": c("pct_home_owner"), "pct_income_over_75k": c("pct_income_over_75k")}),
        _lines(D.money_statistics(prof), "money_stats", c("measure"), {"n": c("n"), "mean": c("mean"), "q1": c("q1"), "median": c("median"), "q3": c("q3")}),
        _lines(S.bracket_counts(prof.select("store_id", "income"), "income", D.INCOME_EDGES, D.INCOME_LABELS),
               "income_brackets", c("bracket"), {"users": c("users")}, c("bracket_no")),
        _lines(wealth_counts(prof, has_wealth_bounds(m, prof)), "wealth_brackets", c("bracket"), {"users": c("users")}, c("bracket_no"), c("basis")),
        _lines(S.equal_width_histogram(D.money_long(prof), "value", 30, group_cols=["measure"]), "money_histogram", c("measure"),
               {"bin_lo": c("bin_lo"), "bin_hi": c("bin_hi"), "users": c("users")}, c("bin")),
        _lines(stats, "interest_stats", c("interest"),
               {"users": c("users"), "mean_score": c("mean_score"), "high": c("high"), "moderate": c("moderate"), "low": c("low"), "weighted_score": c("weighted_score")}),
        _lines(I.overview(stats, rows), "interest_overview", F.lit("most_engaging"),
               {"interests": c("interests"), "mean_of_means": c("mean_of_means"), "mean_score": c("most_engaging_mean")}, text=c("most_engaging")),
        _lines(I.overview(stats, rows), "interest_overview", F.lit("most_popular"), {"users": c("most_popular_users")}, text=c("most_popular")),
        _lines(I.top_interest_lists(stats, rows), "top_interests", c("interest"), {"value": c("value"), "pct_of_rows": c("pct_of_rows")}, c("rank"), c("metric")),
        _lines(I.high_value(stats, 5), "high_value_interests", c("interest"),
               {"value_score": c("value_score"), "engagement_pct": c("engagement_pct"), "users": c("users")}, c("rank")),
        _lines(I.emerging(stats, min_users=50), "emerging_interests", c("interest"), {"users": c("users"), "mean_score": c("mean_score")}, c("rank")),
        _lines(I.mass_market(stats, 5), "mass_market_interests", c("interest"), {"users": c("users"), "mean_score": c("mean_score")}, c("rank")),
        _lines(I.score_histogram(scores), "interest_score_histogram", c("bin"), {"scores": c("scores"), "pooled_mean": c("pooled_mean")}, c("bin")),
    ]
    facts = D.targeting_facts(counts)
    names = [n for n in facts.columns if n not in ("scope", "store_id", "mean_income")]
    parts += [_lines(facts.filter(c(n).isNotNull()), "targeting", F.lit(n), {"mean_income": c("mean_income")}, text=c(n)) for n in names]
    return _union(parts)


def audience_report_b(spark: SparkSession, base: str) -> DataFrame:
    """The whole vendor B audience report, overall and per store, as report lines.

    Sections: summary, geography, gender, age histogram, names, marital,
    home tenure, income and net-worth bands, and interest signals.
    """
    prof = materialize_columns(profile_b(spark, base))
    signals = materialize(I.mention_counts(I.interest_signals(inputs.matches(spark, base, "B"))))
    c = F.col
    parts = [
        _lines(D.summary(D.headline_counts(prof), "B"), "summary", F.lit("audience"), {"users": c("users"), "states": c("states"), "cities": c("cities")}),
        _lines(D.top_shares(prof, "state", 15), "top_states", c("state"), {"users": c("users"), "pct_of_total": c("pct_of_total")}, c("rank")),
        _lines(D.top_shares(prof, "city", 15), "top_cities", c("city"), {"users": c("users"), "pct_of_total": c("pct_of_total")}, c("rank")),
        _lines(D.value_shares(prof, "gender"), "gender", c("gender"), {"users": c("users"), "pct_of_known": c("pct_of_known"), "pct_of_total": c("pct_of_total")}),
        _lines(S.equal_width_histogram(prof.select("store_id", "age"), "age", D.age_bins), "age_histogram", c("bin"),
               {"bin_lo": c("bin_lo"), "bin_hi": c("bin_hi"), "users": c("users")}, c("bin")),
        _lines(D.names(prof), "names", F.lit("name"), {"with_name": c("with_name"), "without_name": c("without_name")}),
        _lines(D.distribution(prof, "marital", keep=T.has_text(F.col("marital"))), "marital", c("marital"), {"users": c("users")}),
        _lines(D.tenure_distribution(prof), "home_tenure", c("tenure"), {"users": c("users")}),
        _lines(D.bands(prof, 12), "financial_bands", c("band"), {"users": c("users")}, c("rank"), c("kind")),
        _lines(I.signal_counts(signals), "interest_signals", c("label"), {"mentions": c("mentions")}),
        _lines(I.top_signal_lists(signals, 15), "top_interest_signals", c("label"), {"mentions": c("mentions")}, c("rank"), c("list")),
    ]
    return _union(parts)


def write_reports(report: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write report lines as one folder per store slug (plus ``all``) under a run-stamped folder.

    Stores keep their raw id in the rows; the slug only names the folder, so
    two ids sharing a slug are still told apart.
    """
    path = f"{root.rstrip('/')}/run_{sinks.run_stamp(run_ts)}_{uuid.uuid4().hex[:8]}"
    folder = F.when(F.col("scope") == "all", F.lit("all")).otherwise(T.store_slug(F.col("store_id")))
    report.withColumn("store_slug", folder).repartition("store_slug").write.mode("errorifexists").partitionBy(
        "store_slug"
    ).parquet(path)
    return path


def write_scope_reports(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Write both vendors' reports once overall and once per store, and list what was written.

    Returns one row per vendor and folder with the number of report lines in it.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    root = f"{checkpoint_root(spark)}/scope_reports"
    written = []
    for vendor, build in (("A", audience_report_a), ("B", audience_report_b)):
        path = write_reports(build(spark, base), f"{root}/vendor={vendor}", run_ts)
        written.append(spark.read.parquet(path).groupBy("store_slug").agg(F.count(F.lit(1)).alias("lines")).withColumn("vendor", F.lit(vendor)).withColumn("path", F.lit(path)))
    return written[0].unionByName(written[1]).select("vendor", "store_slug", "lines", "path")
