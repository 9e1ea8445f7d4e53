"""Figures kept current from stored sketches: each load of match rows is read once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from audora.operators import profiles as PR
from audora.operators import sketches as K
from audora.session import checkpoint_root
from audora.sources import inputs


def add_load(sketches: DataFrame, store: str) -> DataFrame:
    """Append a load's sketches to the table at ``store``, and return those of all loads."""
    sketches.write.mode("append").parquet(store)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(store)


def approx_email_overlap(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Estimated email overlap of the vendors per store, after adding both match tables to the stored sketches."""
    store = store or f"{checkpoint_root(spark)}/email-sketches-{uuid.uuid4().hex}"
    for vendor in ("A", "B"):
        found = add_load(K.email_sketches(inputs.matches(spark, base, vendor, timed=True), vendor), store)
    return K.overlap_estimates(found)


def approx_income_quantiles(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Estimated income quartiles per scope, after adding vendor A's match table to the stored sketches."""
    store = store or f"{checkpoint_root(spark)}/income-sketches-{uuid.uuid4().hex}"
    profile = PR.profile_a(inputs.matches(spark, base, "A", timed=True), keep=["created_at"])
    return K.income_quantiles(add_load(K.income_sketches(profile), store))
