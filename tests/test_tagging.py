"""Store tagging and publication on hand-built rows. Emails and stores are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from audora.plans import enrichment
from audora.sources.tables import LOOKUP_SCHEMA, PROFILE_SCHEMA, read_roster_csv

NOW, OLD = dt.datetime(2025, 6, 1), dt.datetime(2025, 1, 1)
ROSTER = "row_no long, customer_email string, external_store_id string, name string"


def _tables(spark):
    roster = spark.createDataFrame([
        (1, " Ann@x.com ", "s1", "First"), (2, "ann@x.com", " ", "Second"), (3, "bob@x.com", "", None),
        (4, "new@x.com", "s4", "Fourth"), (5, None, "s5", "Fifth"), (6, "failed@x.com", "s6", "Sixth"), (7, " pad@x.com", "s7", "Seventh"),
    ], ROSTER)
    profiles = spark.createDataFrame([
        ("ann@x.com", "a", OLD, "s0", None, None), ("ann@x.com", "b", OLD, None, "Old", None),
        ("bob@x.com", None, OLD, "s3", "Third", OLD), ("cat@x.com", "{", OLD, "", "Other", OLD),
    ], PROFILE_SCHEMA)
    lookups = spark.createDataFrame([("new@x.com", 200, "n", OLD), ("failed@x.com", 500, "e", OLD), (" pad@x.com", 200, "p", OLD)], LOOKUP_SCHEMA)
    return roster, lookups, profiles


def test_last_filled_value_of_each_field_wins(spark):
    roster, _, profiles = _tables(spark)
    found = enrichment.tagged_profiles(roster, profiles, F.lit(NOW)).collect()
    assert sorted((tuple(r)[0:2] + tuple(r)[3:] for r in found), key=repr) == [
        ("ann@x.com", "a", "s1", "Second", NOW), ("ann@x.com", "b", "s1", "Second", NOW),
        ("bob@x.com", None, "s3", "Third", NOW), ("cat@x.com", "{", "", "Other", OLD),
    ]


def test_publishing_again_adds_nothing(spark, tmp_path):
    roster, lookups, profiles = _tables(spark)
    rows = lambda path: sorted((tuple(r) for r in spark.read.parquet(path).select("email", "response_json", "external_store_id").collect()), key=repr)
    snapshot, matches = enrichment.run_publication(spark, roster, lookups, profiles, str(tmp_path), NOW)
    assert rows(matches) == [
        (" pad@x.com", "p", None), ("ann@x.com", "a", "s1"), ("ann@x.com", "b", "s1"), ("bob@x.com", None, "s3"), ("cat@x.com", "{", ""), ("new@x.com", "n", "s4"),
    ]
    _, again = enrichment.run_publication(spark, roster, lookups, spark.read.parquet(snapshot), str(tmp_path), NOW)
    assert rows(again) == rows(matches)


def test_quoted_line_break_stays_in_its_row(spark, tmp_path):
    (tmp_path / "roster.csv").write_text('customer_email,external_store_id,name\na@x.com,s1,"Two\nlines, ""quoted"""\nb@x.com,s2,Plain\n')
    found = sorted(tuple(r) for r in read_roster_csv(spark, str(tmp_path / "roster.csv")).collect())
    assert found == [(1, "a@x.com", "s1", 'Two\nlines, "quoted"'), (2, "b@x.com", "s2", "Plain")]
