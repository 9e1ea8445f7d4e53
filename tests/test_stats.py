"""Scoped statistics on small rows built here, checked against hand-worked answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from audora.operators import demographics as D
from audora.operators import interests as I
from audora.operators import reconcile as R
from audora.operators import stats as S
from audora.operators.scopes import scoped_agg


def values(spark, pairs, name="v"):
    return spark.createDataFrame(pairs, f"store_id string, {name} double")


def by_scope(rows):
    return {(r.scope, r.store_id): r for r in rows}


def test_null_store_counts_only_overall(spark):
    df = values(spark, [("s1", 1.0), (None, 2.0), ("", 3.0)])
    got = {(r.scope, r.store_id): r.n for r in scoped_agg(df, [], [F.count(F.lit(1)).alias("n")]).collect()}
    assert got == {("all", None): 3, ("store", "s1"): 1, ("store", ""): 1}


def test_exact_quantiles(spark):
    q = by_scope(S.exact_quantiles(values(spark, [("s", 1.0), ("s", 2.0), ("s", 3.0), ("s", 10.0), ("s", None)]), "v").collect())
    r = q[("all", None)]
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 2.5, 4.75)


def test_histogram_single_value_and_max(spark):
    h = S.equal_width_histogram(values(spark, [("s", 5.0), ("s", 5.0)]), "v", 30).filter("scope = 'all'").collect()
    assert len(h) == 30
    hit = [r for r in h if r.users > 0]
    assert [(r.bin, r.users) for r in hit] == [(15, 2)]
    assert abs(min(r.bin_lo for r in h) - 4.5) < 1e-9 and abs(max(r.bin_hi for r in h) - 5.5) < 1e-9
    h2 = S.equal_width_histogram(values(spark, [("s", 0.0), ("s", 3.0), ("s", 30.0)]), "v", 30).filter("scope = 'all'")
    counts = {r.bin: r.users for r in h2.collect()}
    assert counts[0] == 1 and counts[3] == 1 and counts[29] == 1 and sum(counts.values()) == 3


def test_age_bins(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 3.0), (0.0, 12.0), (0.0, 60.0)], "lo double, hi double")
    assert [r[0] for r in df.select(D.age_bins(F.col("lo"), F.col("hi"))).collect()] == [10, 5, 12, 30]


def test_brackets_are_right_closed(spark):
    df = values(spark, [("s", -1.0), ("s", 0.0), ("s", 30000.0), ("s", 30001.0), ("s", 200000.0)], "income")
    got = {r.bracket_no: r.users for r in S.bracket_counts(df, "income", D.INCOME_EDGES, D.INCOME_LABELS).filter("scope = 'all'").collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1}


def test_interest_tiers(spark):
    scores = spark.createDataFrame([("s", "Golf", float(x)) for x in (3, 4, 6, 7)], "store_id string, interest string, score double")
    r = I.interest_statistics(scores).filter("scope = 'all'").first()
    assert (r.users, r.low, r.moderate, r.high, r.mean_score, r.weighted_score) == (4, 1, 2, 1, 5.0, 20.0)
    assert r.low + r.moderate + r.high == r.users


def test_record_count_severity(spark):
    rows = spark.createDataFrame(
        [("A", "x")] * 100 + [("B", "x")] * 90 + [("A", "y")] * 100 + [("B", "y")] * 89, "vendor string, store_id string"
    )
    counts = R.record_counts(rows)
    empty = spark.createDataFrame([], "store_id string, only_a bigint, only_b bigint")
    gender = spark.createDataFrame([], "store_id string, gender string, a_users bigint, b_users bigint, a_pct double, b_pct double, flagged boolean")
    tops = spark.createDataFrame([], "store_id string, a_top string, b_top string")
    got = {r.store_id: r.severity for r in R.anomalies(counts, empty, gender, tops).collect()}
    assert got == {"x": "medium", "y": "high"}


def test_golden_comparison(spark):
    # Synthetic rows for one store: 177 against 380 rows, 175 shared emails;
    # female 96 / 179, male 65 / 96; top state CA on both sides.
    a_rows = [("A", "st", f"e{i}@x", "F" if i < 96 else ("M" if i < 161 else None), "CA" if i < 34 else f"S{i % 10}") for i in range(177)]
    b_emails = [f"e{i}@x" for i in range(175)] + [f"b{i}@x" for i in range(205)]
    b_rows = [("B", "st", e, "Female" if i < 179 else ("Male" if i < 275 else None), "CA" if i < 32 else f"T{i % 20}") for i, e in enumerate(b_emails)]
    rows = spark.createDataFrame(a_rows + b_rows, "vendor string, store_id string, email string, gender string, state string")
    counts = R.record_counts(rows)
    overlap = R.overlap_summary(R.email_membership(rows))
    o = overlap.first()
    assert (o.a_emails, o.b_emails, o.both, o.only_a, o.only_b, o.union_emails) == (177, 380, 175, 2, 205, 382)
    cc = R.comparison_counts(
        rows.select("vendor", "store_id", R.T.normalize_gender(F.col("gender")).alias("gender"), "state", F.lit(None).cast("string").alias("city"))
    )
    assert sorted(map(tuple, R.counts_per_store(cc).collect())) == sorted(map(tuple, counts.collect()))
    values = R.compared_values(cc)
    found = R.anomalies(counts, overlap, R.gender_comparison(values, counts), R.top_state_per_vendor(values)).collect()
    got = sorted((r.metric, r.label, r.severity, None if r.gap is None else round(r.gap, 1)) for r in found)
    assert got == [
        ("gender", "Female", "medium", 7.1),
        ("gender", "Male", "high", 11.5),
        ("only_in_a", None, "medium", 2.0),
        ("only_in_b", None, "medium", 205.0),
        ("record_count", None, "high", 203.0),
    ]


def test_exact_quantiles_across_many_buckets(spark):
    import numpy as np

    # Thousands of values with heavy ties, in two stores and a NULL store, so
    # the ranks cross many of the sketch's buckets.
    vals = [((i * 7919) % 1009) / 7.0 for i in range(6000)] + [3.0] * 500
    stores = ["a" if i % 3 else ("b" if i % 2 else None) for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(stores, vals)), "store_id string, v double")
    got = by_scope(S.exact_quantiles(df, "v").collect())
    for (scope, store), sel in [(("all", None), lambda s: True), (("store", "a"), lambda s: s == "a"), (("store", "b"), lambda s: s == "b")]:
        xs = np.array([v for s, v in zip(stores, vals) if sel(s)])
        r = got[(scope, store)]
        assert r.n == len(xs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(getattr(r, name) - np.quantile(xs, p)) < 1e-9
