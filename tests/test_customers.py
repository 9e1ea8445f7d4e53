"""Customer views on hand-built rows. All people, emails and answers are made up for the test."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from audora.operators import customers as C
from audora.operators import interests as I
from audora.operators.scopes import scope_rows

DAY = lambda n: dt.datetime(2025, 1, n)


def test_best_known_values_make_one_customer(spark):
    a = spark.createDataFrame([
        (1, " Ann@x.com", "s1", DAY(1), "f", "OH", "Old Town", "College", 10.0),
        (2, "ann@x.com", "s2", DAY(2), " ", None, "New Town", None, None),
        (3, "ann@x.com", "s2", None, "m", "TX", "Nowhere", "School", 99.0),
        (4, " ", "s1", DAY(3), "m", "TX", "Nowhere", "School", 99.0),
    ], "record_id long, email string, store_id string, created_at timestamp, gender string, state string, city string, education string, income double")
    b = spark.createDataFrame([
        (1, "ANN@x.com", None, DAY(9), "male", "CA", "Elsewhere", "Ann Lee", 40.0, "band"),
        (2, "bob@x.com", "", DAY(9), None, "CA", "", None, None, None),
    ], "record_id long, email string, store_id string, created_at timestamp, gender string, state_compare string, city string, name string, age double, income string")
    found = {r.email: r for r in C.unify(a, b).collect()}
    assert set(found) == {"ann@x.com", "bob@x.com"}
    assert tuple(found["ann@x.com"])[1:] == ("Female", "OH", "New Town", "College", 10.0, "Ann Lee", 40.0, "band", True, True, ["s1", "s2"])
    assert tuple(found["bob@x.com"])[1:] == (None, "CA", None, None, None, None, None, None, False, True, [""])


def test_vendors_agree_on_a_common_value(spark):
    columns = "store_id string, email string, gender string, state string, city string"
    a = spark.createDataFrame([("s", "a", "Male", "OH", "X"), ("s", "a ", None, "TX", "Y"), ("s", "b", "Male", None, "X"), ("s", "C", "Male", "OH", "X"), (None, "a", "Male", "OH", "X")], columns)
    b = spark.createDataFrame([("s", "a", "male ", "tx", "Z"), ("s", "b", "Female", "OH", " "), ("s", "c", "Male", "OH", "X")], columns)
    found = {r.field: tuple(r)[2:] for r in C.field_agreement(a, b).collect()}
    assert found == {"gender": (2, 2, 1, 50.0), "state": (2, 1, 1, 50.0), "city": (2, 1, 0, 0.0)}


def test_described_customers_per_store(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "email string, payload string")
    a = rows((" A@x", json.dumps({"document": {"attributes": {"city": "X"}}})), ("b@x", json.dumps({"document": None})), ("c@x", '{"attributes": {"city": null}}'))
    b = rows(("b@x", json.dumps({"fullcontact": {"gender": "f"}})), ("c@x", '{"email": "c@x", "fullcontact": {"gender": null}}'), ("a@x", "{"))
    roster = spark.createDataFrame([("a@x", "s"), ("a@x", None), ("b@x", "s"), ("c@x", "t"), ("c@x", "t"), (None, "u")], "email string, store_id string")
    found = C.match_rates(roster, C.described_emails(a, "A"), C.described_emails(b, "B"))
    assert {r.store_id: tuple(r)[2:7] for r in found.collect()} == {None: (3, 1, 1, 0, 1), "s": (2, 1, 1, 0, 0), "t": (1, 0, 0, 0, 1)}


def _scores(spark, *rows):
    return spark.createDataFrame(list(rows), "record_id long, store_id string, interest string, score double, email string")


def test_segments_take_the_highest_score(spark):
    scores = _scores(spark, (1, "s", "Golf", 3.0, "a@x"), (2, "s", "Golf", 7.0, " A@x"), (1, "s", "Art", 6.9, "a@x"), (3, None, "Art", 1.0, "a@x"), (4, "s", "Art", 9.0, " "))
    found = sorted((tuple(r) for r in C.intensity_segments(scores).collect()), key=repr)
    assert found == [("s", "a@x", ["Golf"], ["Art"], []), (None, "a@x", [], [], ["Art"])]


def test_related_interests_count_rows_once(spark):
    scores = _scores(spark, (1, "s", "Golf", 8.0, ""), (1, "s", "Golf", 9.0, ""), (1, "s", "Art", 7.0, ""), (2, None, "Art", 7.0, ""), (2, None, "Golf", 7.0, ""), (3, "s", "Golf", 7.0, ""), (3, "s", "Art", 6.0, ""))
    rows = scope_rows(spark.createDataFrame([("s",), ("s",), (None,), (None,)], "store_id string"))
    found = {r.scope: tuple(r)[2:] for r in C.related_interests(scores, rows).collect()}
    assert found == {"all": ("Art", "Golf", 2, 3, 2, 4 * 2 / 6), "store": ("Art", "Golf", 1, 2, 1, 2 * 1 / 2)}


def test_likeness_follows_the_other_interests(spark):
    people = spark.range(1, 601).select(
        F.col("id").alias("record_id"),
        F.array_compact(F.array(
            F.when(F.col("id") % 7 != 0, F.struct(F.lit("Golf").alias("interest"), F.when(F.col("id") % 2 == 0, 9.0).otherwise(2.0).alias("score"))),
            F.struct(F.lit("Sailing").alias("interest"), F.when(F.col("id") % 2 == 0, 8.0).otherwise(3.0).alias("score")),
        )).alias("scores"),
    )
    found = C.lookalikes(people, "Golf").collect()
    assert len(found) == 600 and {r.role for r in found} == {"train", "held_out", "candidate"}
    assert all((r.likeness > 0.5) == (r.record_id % 2 == 0) for r in found)
    assert all((r.high is None) == (r.role == "candidate") == (r.record_id % 7 == 0) for r in found)
    assert {r.likeness for r in C.lookalikes(people, "Chess").collect()} == {0.5}


def test_counted_scores_give_the_same_statistics(spark):
    scores = _scores(spark, *[(i, f"s{i % 2}", "Golf" if i % 3 else "Art", float(i % 10), "") for i in range(60)])
    for build in (I.interest_statistics, I.score_histogram):
        whole, counted = (sorted(map(tuple, build(x).collect()), key=repr) for x in (scores, I.score_counts(scores)))
        assert len(whole) == len(counted)
        for left, right in zip(whole, counted, strict=True):
            assert all(math.isclose(x, y) if isinstance(x, float) else x == y for x, y in zip(left, right, strict=True))
