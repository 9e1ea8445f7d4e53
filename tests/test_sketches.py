"""Merged sketches of several loads against exact figures, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from audora.operators import sketches
from audora.plans import reconcile as reconcile_jobs
from audora.plans import sketches as jobs

MATCHES = "external_store_id string, email string, created_at timestamp"


def load(spark, first, last, store="s", day=1):
    made = spark.range(first, last).select(F.lit(store).alias("external_store_id"), F.format_string("p%d@example.com", "id").alias("email"), F.lit(dt.datetime(2025, 1, day)).alias("created_at"))
    return made.unionByName(made.limit(10)).unionByName(spark.createDataFrame([(store, None, None), (None, "x", None)], MATCHES))


def test_overlap_of_several_loads(spark, tmp_path):
    store = str(tmp_path / "emails")
    jobs.add_load(sketches.email_sketches(load(spark, 0, 40_000), "A"), store)
    jobs.add_load(sketches.email_sketches(load(spark, 30_000, 60_000, day=2), "A"), store)
    jobs.add_load(sketches.email_sketches(load(spark, 0, 5, store="only a"), "A"), store)
    found = jobs.add_load(sketches.email_sketches(load(spark, 50_000, 100_000), "B"), store)
    got = {r.store_id: r for r in sketches.overlap_estimates(found).collect()}
    assert tuple(got["only a"]) == ("only a", 5, 0, 0, 5, 0, 5)
    exact = {"a_emails": 60_000, "b_emails": 50_000, "both": 10_000, "only_a": 50_000, "only_b": 40_000, "union_emails": 100_000}
    # Parts are estimated from the sketch of the whole, so errors are shares of the union.
    assert all(abs(got["s"][c] - n) < 0.03 * 100_000 for c, n in exact.items())


def test_small_stores_are_exact(spark, sf001):
    got = sorted(map(tuple, jobs.approx_email_overlap(spark, sf001).collect()))
    assert got == sorted(tuple(r) for r in reconcile_jobs.email_overlap_summary(spark, sf001).filter("store_id is not null and union_emails > 0").collect())
    assert len(got) > 5


def test_income_ranks_after_several_loads(spark, tmp_path):
    store = str(tmp_path / "incomes")
    for month in range(1, 6):
        rows = spark.range((month - 1) * 20_000, month * 20_000).select(F.lit(dt.datetime(2025, month, 1)).alias("created_at"), F.when(F.col("id") % 2 == 0, "s").alias("store_id"), F.col("id").cast("double").alias("income"))
        found = jobs.add_load(sketches.income_sketches(rows.unionByName(rows.limit(5).withColumn("income", F.lit(None).cast("double")))), store)
    got = {r.scope: r for r in sketches.income_quantiles(found).collect()}
    assert (got["all"].n, got["store"].n) == (100_000, 50_000)
    for r in got.values():
        assert all(abs(r[c] / 100_000 - rank) < 0.01 for c, rank in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
