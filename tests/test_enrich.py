"""Which vendor answer a pending email gets. Emails and answers are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from audora.operators import enrich
from audora.plans import enrichment


def test_latest_successful_answer_wins(spark):
    at = lambda minute: dt.datetime(2025, 1, 1, 0, minute)
    lookups = spark.createDataFrame([
        ("a@x.com", 200, "old", at(1)), ("a@x.com", 200, "new", at(2)), ("a@x.com", 500, "failed", at(3)),
        ("b@x.com", 200, "z", at(1)), ("b@x.com", 200, "y", at(1)), ("b@x.com", 200, None, at(1)),
        ("c@x.com", 429, "failed", at(1)), ("d@x.com", 200, None, at(1)), ("known@x.com", 200, "x", at(1)),
    ], "email string, http_status int, response_json string, answered_at timestamp")
    pending = spark.createDataFrame([(e, i) for i, e in enumerate(["a@x.com", "b@x.com", "c@x.com", "d@x.com", "none@x.com"])], "email string, row_no long")
    found = enrich.new_profiles(pending, lookups, F.lit("2025-02-01"))
    assert sorted((r.email, r.data) for r in found.collect()) == [("a@x.com", "new"), ("b@x.com", "y"), ("d@x.com", None)]


def test_second_run_appends_nothing(spark, sf0001, tmp_path):
    additions = str(tmp_path / "additions")
    first = enrichment.enrich_new_emails(spark, sf0001, end=50, additions=additions)
    rest = enrichment.enrich_new_emails(spark, sf0001, additions=additions)
    assert first.count() > 0 and rest.count() > 0
    assert enrichment.enrich_new_emails(spark, sf0001, additions=additions).count() == 0
    stored = spark.read.parquet(additions)
    assert stored.count() == stored.select("email").distinct().count() == enrichment.enrich_new_emails(spark, sf0001).count()
