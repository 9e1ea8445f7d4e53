"""Interest scores (vendor A) and interest signals (vendor B), and their rankings.

Vendor A scores every person 1-9 on open-ended interest keys; vendor B flags
interests through surveys, market trends, listed interests and enthusiast
niches. Both are pulled out of the flattened payload as long tables and then
aggregated per scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions import text as T
from audora.functions.numbers import pct_or_null
from audora.operators.payload import VENDOR_A_PREFIX, with_attributes, with_leaf_nodes, with_parsed
from audora.operators.scopes import join_scopes, scope_rows, scoped_agg, top_k

# Paths under interests that are bookkeeping, not interests.
INTEREST_SKIP = (f"{VENDOR_A_PREFIX}.interests.id", f"{VENDOR_A_PREFIX}.interests.created_at")

def is_interest_path(path: Column) -> Column:
    """Whether a flattened vendor A path holds an interest score."""
    return path.contains("interests.") & ~path.isin(*INTEREST_SKIP)


HIGH_SCORE = 7
MODERATE_SCORE = 4


def interest_scores(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every numeric vendor A interest score: ``record_id, store_id, interest_key, interest, score``.

    Leaves whose path contains ``interests.`` (except the id and creation
    date) with a value that reads as a number. No range check. Columns of ``matches``
    named in ``keep`` come last.
    """
    base = with_attributes(matches.select("record_id", "external_store_id", "payload", *keep), flat=True)
    leaves = with_leaf_nodes(base, "attrs", VENDOR_A_PREFIX, keep_leaf=is_interest_path).select(
        "record_id",
        F.col("external_store_id").alias("store_id"),
        *keep,
        F.explode_outer("_nodes").alias("n"),
    ).filter(F.col("n").isNotNull())
    path = F.col("n.path")
    hits = leaves.filter(is_interest_path(path))
    scored = hits.select(
        "record_id",
        "store_id",
        T.last_segment(path).alias("interest_key"),
        J.json_number(F.col("n.node")).alias("score"),
        *keep,
    ).filter(F.col("score").isNotNull())
    return scored.select("record_id", "store_id", "interest_key", T.interest_label(F.col("interest_key")).alias("interest"), "score", *keep)


def person_scores(nodes: str = "_nodes") -> Column:
    """``array<struct<interest, score>>``: what :func:`interest_scores` gives for one row, from its flattened interests."""
    scored = F.transform(nodes, lambda n: F.struct(T.interest_label(T.last_segment(n["path"])).alias("interest"), J.json_number(n["node"]).alias("score")))
    return F.filter(scored, lambda s: s["score"].isNotNull())


def score_counts(scores: DataFrame) -> DataFrame:
    """``n`` scores for each store, interest and score: all that statistics need, in far fewer rows."""
    return scores.groupBy("store_id", "interest", "score").agg(F.count(F.lit(1)).alias("n"))


def _total(n: Column, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, n)), F.lit(0)).cast("bigint")


def interest_statistics(scores: DataFrame) -> DataFrame:
    """Per scope and interest label: users, mean, high/moderate/low counts, weighted score.

    ``scores`` are single scores or the result of :func:`score_counts`.
    """
    s = F.col("score")
    if "n" in scores.columns:
        n = F.col("n")
        aggs = [
            F.sum(n).alias("users"),
            (F.sum(s * n) / F.sum(n)).alias("mean_score"),
            _total(n, s >= HIGH_SCORE).alias("high"),
            _total(n, (s >= MODERATE_SCORE) & (s < HIGH_SCORE)).alias("moderate"),
            _total(n, s < MODERATE_SCORE).alias("low"),
        ]
    else:
        aggs = [
            F.count(F.lit(1)).alias("users"),
            F.avg(s).alias("mean_score"),
            F.count_if(s >= HIGH_SCORE).alias("high"),
            F.count_if((s >= MODERATE_SCORE) & (s < HIGH_SCORE)).alias("moderate"),
            F.count_if(s < MODERATE_SCORE).alias("low"),
        ]
    agg = scoped_agg(scores, ["interest"], aggs)
    return agg.select(
        "scope", "store_id", "interest", "users", "mean_score", "high", "moderate", "low",
        (F.col("users") * F.col("mean_score")).alias("weighted_score"),
    )


def _order(metric: str, key: str = "interest") -> list[Column]:
    return [F.col(metric).desc(), F.col(key).asc()]


def high_value(stats: DataFrame, k: int = 5) -> DataFrame:
    """Interests ranked by high-score users x mean score, with engagement rate."""
    scored = stats.withColumn("value_score", F.col("high") * F.col("mean_score")).withColumn(
        "engagement_pct", pct_or_null(F.col("high"), F.col("users"))
    )
    ranked = top_k(scored, ["scope", "store_id"], _order("value_score"), k)
    return ranked.select(
        "scope", "store_id", F.col("rank").cast("int").alias("rank"), "interest", "users", "mean_score", "high",
        "value_score", "engagement_pct",
    )


def emerging(stats: DataFrame, min_mean: float = 6.0, min_users: int = 100, k: int = 3) -> DataFrame:
    """Interests with a high mean and enough users, top k by mean."""
    kept = stats.filter((F.col("mean_score") >= min_mean) & (F.col("users") >= min_users))
    ranked = top_k(kept, ["scope", "store_id"], _order("mean_score"), k)
    return ranked.select("scope", "store_id", F.col("rank").cast("int").alias("rank"), "interest", "users", "mean_score")


def mass_market(stats: DataFrame, k: int = 5) -> DataFrame:
    """Interests with the most users, with their mean score."""
    ranked = top_k(stats, ["scope", "store_id"], _order("users"), k)
    return ranked.select("scope", "store_id", F.col("rank").cast("int").alias("rank"), "interest", "users", "mean_score")


def top_interest_lists(stats: DataFrame, rows: DataFrame, k: int = 15) -> DataFrame:
    """Three top-k lists per scope: by users, by mean score and by high-score users.

    ``rows`` holds the match rows per scope (``scope, store_id, rows``).
    """
    metrics = F.array(
        F.struct(F.lit("users").alias("metric"), F.col("users").cast("double").alias("value")),
        F.struct(F.lit("mean_score").alias("metric"), F.col("mean_score").cast("double").alias("value")),
        F.struct(F.lit("high").alias("metric"), F.col("high").cast("double").alias("value")),
    )
    long = stats.select("scope", "store_id", "interest", F.inline(metrics))
    ranked = top_k(long, ["scope", "store_id", "metric"], _order("value"), k)
    joined = join_scopes(ranked, rows, "left")
    return joined.select(
        "scope", "store_id", "metric", F.col("rank").cast("int").alias("rank"), "interest", "value",
        F.when(F.col("metric") != "mean_score", pct_or_null(F.col("value"), F.col("rows"))).alias("pct_of_rows"),
    )


def overview(stats: DataFrame, rows: DataFrame) -> DataFrame:
    """Per scope: interests, mean of means, most engaging and most popular interest."""
    by_mean = F.min_by(F.struct("interest", "mean_score"), F.struct(-F.col("mean_score"), F.col("interest")))
    by_users = F.min_by(F.struct("interest", "users"), F.struct(-F.col("users"), F.col("interest")))
    agg = stats.groupBy("scope", "store_id").agg(
        F.count(F.lit(1)).alias("interests"),
        F.avg("mean_score").alias("mean_of_means"),
        by_mean.alias("_eng"),
        by_users.alias("_pop"),
    )
    joined = join_scopes(agg, rows, "left")
    return joined.select(
        "scope", "store_id", F.col("rows").cast("bigint").alias("rows"), "interests", "mean_of_means",
        F.col("_eng.interest").alias("most_engaging"), F.col("_eng.mean_score").alias("most_engaging_mean"),
        F.col("_pop.interest").alias("most_popular"), F.col("_pop.users").alias("most_popular_users"),
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    """Pooled scores per scope in unit bins 1..9 (bin 9 also holds 10), with the pooled mean.

    ``scores`` are single scores or the result of :func:`score_counts`.
    """
    s = F.col("score")
    n = F.col("n") if "n" in scores.columns else F.lit(1)
    bin_no = F.when((s >= 1) & (s < 10), F.floor(s)).when(s == 10, F.lit(9))
    agg = scoped_agg(
        scores,
        [],
        [(F.sum(s * n) / F.sum(n)).alias("pooled_mean"), *[_total(n, bin_no == b).alias(f"b{b}") for b in range(1, 10)]],
    )
    bins = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"b{b}").alias("scores")) for b in range(1, 10)])
    return agg.select("scope", "store_id", F.inline(bins), "pooled_mean").select(
        "scope", "store_id", F.col("bin").cast("int").alias("bin"), F.col("scores").cast("bigint").alias("scores"), "pooled_mean"
    )


# --------------------------------------------------------------------------- vendor B signals

SURVEY_ROOT = "fullcontact.details.surveys"
TREND_ROOT = "fullcontact.details.marketTrends"
LISTED_ROOT = "fullcontact.details.interests"
NICHE_MARKERS = ("demographics.enthusiasts", "enthusiasts.niches")
# Market-trend answers that count as interest, compared exactly after trimming.
TREND_HITS = ("Likely", "Highly Likely")


def _is_signal_path(path: Column) -> Column:
    markers = (SURVEY_ROOT, TREND_ROOT, LISTED_ROOT, *NICHE_MARKERS)
    cond = path.contains(markers[0])
    for m in markers[1:]:
        cond = cond | path.contains(m)
    return cond


def interest_signals(matches: DataFrame) -> DataFrame:
    """Vendor B interest signals, one row per leaf and matching rule.

    survey: ``Y`` after trim and upper-case, labelled by key; trend: exactly
    ``Likely`` or ``Highly Likely`` after trim, labelled by key; listed: any
    non-blank item of the interests list, labelled by its trimmed text; niche:
    any non-blank leaf under enthusiast niches, labelled by its trimmed text.
    """
    base = with_parsed(matches.select("record_id", "external_store_id", "payload"), "B", flat=True, spelled=True)
    leaves = with_leaf_nodes(base, "doc", "", keep_leaf=_is_signal_path).select(
        "record_id",
        F.col("external_store_id").alias("store_id"),
        F.explode_outer("_nodes").alias("n"),
    ).filter(F.col("n").isNotNull()).select(
        "record_id", "store_id", F.col("n.path").alias("path"),
        J.leaf_text(F.col("n.node")).alias("value"),
    )
    v = F.col("value")
    path = F.col("path")
    trimmed = T.strip(v)
    key = T.last_segment(path)
    rules = F.array(
        F.when(path.contains(SURVEY_ROOT) & (F.upper(trimmed) == "Y"), F.struct(F.lit("survey").alias("source"), key.alias("label"))),
        F.when(path.contains(TREND_ROOT) & trimmed.isin(*TREND_HITS), F.struct(F.lit("trend").alias("source"), key.alias("label"))),
        F.when(
            path.contains(LISTED_ROOT) & path.contains("[") & path.contains("]") & (trimmed != ""),
            F.struct(F.lit("listed").alias("source"), trimmed.alias("label")),
        ),
        F.when(
            (path.contains(NICHE_MARKERS[0]) | path.contains(NICHE_MARKERS[1])) & (trimmed != ""),
            F.struct(F.lit("niche").alias("source"), trimmed.alias("label")),
        ),
    )
    hits = leaves.filter(v.isNotNull()).select("record_id", "store_id", "path", F.explode(F.array_compact(rules)).alias("hit"))
    return hits.select("record_id", "store_id", F.col("hit.source").alias("source"), "path", F.col("hit.label").alias("label"))


def mention_counts(signals: DataFrame) -> DataFrame:
    """``n`` signals for each store, source and label."""
    return signals.groupBy("store_id", "source", "label").agg(F.count(F.lit(1)).alias("n"))


def _mentions(signals: DataFrame) -> Column:
    return (F.sum("n") if "n" in signals.columns else F.count(F.lit(1))).alias("mentions")


def signal_counts(signals: DataFrame) -> DataFrame:
    """Mentions per scope and label across all rules; ``signals`` are single ones or :func:`mention_counts`."""
    return scoped_agg(signals, ["label"], [_mentions(signals)]).select(
        "scope", "store_id", "label", "mentions"
    )


def top_signal_lists(signals: DataFrame, k: int = 15) -> DataFrame:
    """Top-k labels per scope for all signals, trends only and surveys only; takes what :func:`signal_counts` takes."""
    lists = F.filter(
        F.array(F.lit("all"), F.when(F.col("source") == "trend", "trend"), F.when(F.col("source") == "survey", "survey")),
        lambda x: x.isNotNull(),
    )
    tagged = signals.withColumn("list", F.explode(lists))
    counts = scoped_agg(tagged, ["list", "label"], [_mentions(signals)])
    ranked = top_k(counts, ["scope", "store_id", "list"], _order("mentions", "label"), k)
    return ranked.select("scope", "store_id", "list", F.col("rank").cast("int").alias("rank"), "label", "mentions")


def match_rows(matches: DataFrame) -> DataFrame:
    """Match rows per scope, the denominator of interest shares."""
    return scope_rows(matches.select(F.col("external_store_id").alias("store_id")))
