"""Laws the jobs must keep on the real tables: totals add up, reruns add nothing."""

from __future__ import annotations


from pyspark.sql import functions as F

from audora.plans import demographics, enrichment, interests, profiles, reconcile
from audora.sources.tables import table_path


def test_store_rows_plus_null_store_equal_all(spark, sf001):
    rows = profiles.scope_record_counts(spark, sf001).collect()
    for v in ("A", "B"):
        total = next(r.rows for r in rows if r.vendor == v and r.scope == "all")
        per_store = sum(r.rows for r in rows if r.vendor == v and r.scope == "store")
        nulls = spark.read.parquet(table_path(sf001, "matches_a" if v == "A" else "matches_b")).filter("external_store_id IS NULL").count()
        assert per_store + nulls == total


def test_tiers_sum_to_users(spark, sf001):
    bad = interests.interest_stats(spark, sf001).filter("high + moderate + low <> users").count()
    assert bad == 0


def test_overlap_parts_sum(spark, sf001):
    bad = reconcile.email_overlap_summary(spark, sf001).filter(
        "both + only_a <> a_emails OR both + only_b <> b_emails OR both + only_a + only_b <> union_emails"
    ).count()
    assert bad == 0


def test_histogram_bins_sum_to_values(spark, sf001):
    hist = demographics.money_histogram(spark, sf001).groupBy("scope", "store_id", "measure").agg(F.sum("users").alias("s"))
    stats = demographics.money_stats(spark, sf001).select("scope", "store_id", "measure", "n")
    joined = hist.join(stats, [hist.scope == stats.scope, hist.store_id.eqNullSafe(stats.store_id), hist.measure == stats.measure])
    assert joined.filter("s <> n").count() == 0
    assert joined.count() == stats.count()


def test_audit_rows_match_totals(spark, sf001):
    rows = {r.outcome: r["count"] for r in enrichment.tag_audit_rows(spark, sf001).groupBy("outcome").count().collect()}
    t = enrichment.tag_store_audit(spark, sf001).first()
    assert (rows.get("updated", 0), rows.get("not_found", 0), rows.get("error", 0)) == (t.updated, t.not_found, t.errors)
    assert t.updated + t.not_found + t.errors == t.rows


def test_stored_status_equals_new_profiles(spark, sf001):
    stored = {r.email for r in enrichment.enrich_lookup_status(spark, sf001).filter("status = 'stored'").collect()}
    new = {r.email for r in enrichment.enrich_new_emails(spark, sf001).collect()}
    assert stored == new


def test_second_enrichment_run_appends_nothing(spark, sf001, tmp_path):
    profiles_copy = str(tmp_path / "profiles")
    spark.read.parquet(table_path(sf001, "profiles")).write.parquet(profiles_copy)
    roster = table_path(sf001, "roster")
    lookups = table_path(sf001, "lookups")
    first = enrichment.run_enrichment(spark, roster, profiles_copy, lookups, roster_format="parquet")
    assert first == enrichment.enrich_new_emails(spark, sf001).count()
    second = enrichment.run_enrichment(spark, roster, profiles_copy, lookups, roster_format="parquet")
    assert second == 0
    stored = spark.read.parquet(profiles_copy)
    assert stored.count() == spark.read.parquet(table_path(sf001, "profiles")).count() + first


def test_tagging_keeps_row_count(spark, sf001):
    snap = enrichment.tag_store_info(spark, sf001)
    assert snap.count() == spark.read.parquet(table_path(sf001, "profiles")).count()


def test_same_result_after_repartition(spark, sf001):
    a = sorted(interests.high_value_interests(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(interests.high_value_interests(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
