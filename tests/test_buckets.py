"""Profiles in buckets by email, and the streams that go on from them. Rosters, answers and profiles are made up."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from audora.operators import tagging
from audora.sources.buckets import read_buckets, write_buckets
from audora.sources.tables import LOOKUP_SCHEMA, PROFILE_SCHEMA
from audora.streaming import jobs

AT = dt.datetime(2025, 1, 1)


def profile(email, store=None):
    return {"email": email, "data": "{}", "processed_at": AT, "external_store_id": store}


def roster(spark, folder, first, *rows):
    found = [{"row_no": first + i, "customer_email": e, "external_store_id": s} for i, (e, s) in enumerate(rows)]
    spark.createDataFrame(found, jobs.ROSTER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_joins_on_the_key_leave_buckets_in_place(spark, tmp_path):
    rows = [profile(f"p{i % 70}@x.com", str(i)) for i in range(100)] + [profile(None), profile("")]
    profiles = spark.createDataFrame(rows, PROFILE_SCHEMA)
    path = str(tmp_path / "it's here")
    write_buckets(profiles, path, "email", 8)
    stored = read_buckets(spark, path, PROFILE_SCHEMA, "email", 8)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, profiles.collect()))
    updates = spark.createDataFrame([("p1@x.com", "new", None)], "email string, new_store_id string, new_store_name string")
    tagged = tagging.apply_store_info(stored, updates.hint("merge"), F.lit(AT))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert tagged.filter("external_store_id = 'new'").count() == 2 and tagged.count() == 102
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]


def test_enrichment_remembers_emails_and_retries_failed_ones(spark, tmp_path):
    source, out, profiles, lookups = (str(tmp_path / n) for n in ("roster", "out", "profiles", "lookups"))
    spark.createDataFrame([profile("known@x.com"), profile(None)], PROFILE_SCHEMA).write.parquet(profiles)
    answer = lambda email, status, data: {"email": email, "http_status": status, "response_json": data, "answered_at": AT}
    spark.createDataFrame([answer("a@x.com", 200, "1"), answer("known@x.com", 200, "2"), answer("late@x.com", 500, None)], LOOKUP_SCHEMA).write.parquet(lookups)
    run = lambda: jobs.start_enrichment(spark, source, profiles, lookups, out, str(tmp_path / "progress")).awaitTermination()
    stored = lambda: sorted((r.email, r.data) for r in spark.read.parquet(out).collect())
    roster(spark, source, 1, ("A@x.com", None), ("a@x.com", None), ("known@x.com", None), ("late@x.com", None), (None, None), ("", None))
    run()
    assert stored() == [("a@x.com", "1")]
    spark.createDataFrame([answer("late@x.com", 200, "3")], LOOKUP_SCHEMA).write.mode("append").parquet(lookups)
    roster(spark, source, 7, ("a@x.com", None), ("Late@x.com", None))
    run()
    run()
    assert stored() == [("a@x.com", "1"), ("late@x.com", "3")]


def test_tagging_goes_on_from_its_last_snapshot(spark, tmp_path):
    source, out, profiles = (str(tmp_path / n) for n in ("roster", "out", "profiles"))
    spark.createDataFrame([profile("a@x.com", "0"), profile("a@x.com"), profile("b@x.com", "0"), profile(None)], PROFILE_SCHEMA).write.parquet(profiles)
    run = lambda: jobs.start_tagging(spark, source, profiles, out, str(tmp_path / "progress")).awaitTermination()
    roster(spark, source, 1, ("a@x.com", "1"), ("b@x.com", "2"))
    run()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")  # a restarted session may have another setting
    try:
        roster(spark, source, 3, ("b@x.com", "3"), ("a@x.com", " "), ("new@x.com", "4"))
        run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = jobs.latest_batch(spark, out).collect()
    assert sorted((r.email or "", r.external_store_id or "") for r in found) == [("", ""), ("a@x.com", "1"), ("a@x.com", "1"), ("b@x.com", "3")]
