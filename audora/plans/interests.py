"""Interest jobs over a folder of tables: scores, signals, statistics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audora.operators import interests as I
from audora.sources import inputs


def interest_scores_long(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric vendor A interest score, one row per match row and interest."""
    return I.interest_scores(inputs.matches(spark, base, "A"))


def interest_signals_long(spark: SparkSession, base: str) -> DataFrame:
    """Vendor B interest signals from the four rules, one row per hit."""
    return I.interest_signals(inputs.matches(spark, base, "B"))


def _stats(spark: SparkSession, base: str) -> DataFrame:
    return I.interest_statistics(I.interest_scores(inputs.matches(spark, base, "A")))


def interest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per interest and scope: users, mean, high/moderate/low counts, weighted score."""
    return _stats(spark, base)


def interest_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per scope: number of interests, mean of means, most engaging and most popular."""
    m = inputs.matches(spark, base, "A")
    return I.overview(I.interest_statistics(I.interest_scores(m)), I.match_rows(m))


def interest_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Pooled vendor A interest scores per scope in unit bins 1..9, with the pooled mean."""
    return I.score_histogram(I.interest_scores(inputs.matches(spark, base, "A")))


def interest_signal_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vendor B mentions per label and scope across all four rules."""
    return I.signal_counts(I.interest_signals(inputs.matches(spark, base, "B")))


def top_interests(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Top interests per scope by users, by mean score and by high-score users."""
    m = inputs.matches(spark, base, "A")
    return I.top_interest_lists(I.interest_statistics(I.interest_scores(m)), I.match_rows(m), k)


def high_value_interests(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Interests per scope ranked by high-score users times mean score."""
    return I.high_value(_stats(spark, base), k)


def emerging_interests(spark: SparkSession, base: str, min_mean: float = 6.0, min_users: int = 100) -> DataFrame:
    """Interests per scope with a high mean and enough users, top three by mean."""
    return I.emerging(_stats(spark, base), min_mean, min_users)


def mass_market_interests(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Interests per scope with the most users, with their mean score."""
    return I.mass_market(_stats(spark, base), k)


def top_interest_signals(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Top vendor B interest labels per scope: all signals, trends only, surveys only."""
    return I.top_signal_lists(I.interest_signals(inputs.matches(spark, base, "B")), k)
