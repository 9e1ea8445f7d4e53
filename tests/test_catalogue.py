"""The stored catalogue of payload paths, the jobs that read it, and monthly field shares. All payloads are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from audora.plans import catalogue, profiles

A = ['{"gender": "F", "family": {"sizes": [1, 2]}}', '{"document": {"attributes": {"gender": null}}}', "[]", None]
B = ['{"fullcontact": {"details": {"gender": "Male", "age": 41}, "email": "x"}}', '{"fullcontact.fullName": "dotted"}']


@pytest.fixture()
def folder(spark, tmp_path):
    for name, payloads in (("matches_a", A), ("matches_b", B)):
        rows = [(i, "x@example.com", p, str(i % 2), dt.datetime(2025, 1 + 2 * (i % 2), 5)) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, "record_id long, email string, response_json string, external_store_id string, created_at timestamp").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_paths_are_counted_and_stored_until_the_table_changes(spark, folder):
    expected = {("data.document.attributes.gender", "$['gender']", 2), ("data.document.attributes.family.sizes[0]", "$['family']['sizes'][0]", 1), ("data.document.attributes.family.sizes[1]", "$['family']['sizes'][1]", 1)}
    first = catalogue.payload_paths(spark, folder, "A")
    assert {tuple(r) for r in first.collect()} == expected
    assert catalogue.payload_paths(spark, folder, "A").inputFiles() == first.inputFiles()
    more = spark.read.parquet(f"{folder}/matches_a.parquet").limit(1)
    more.write.mode("append").parquet(f"{folder}/matches_a.parquet")
    again = catalogue.payload_paths(spark, folder, "A")
    assert again.inputFiles() != first.inputFiles()
    assert {r.path: r.rows for r in again.collect()}["data.document.attributes.gender"] == 3


def test_jobs_read_the_catalogue(spark, folder):
    assert {tuple(r) for r in profiles.dataset_overview(spark, folder).collect()} == {("A", 4, 5, 2), ("B", 2, 6, 2)}
    fields = {r.field: r.path for r in profiles.resolve_fields(spark, folder).collect()}
    assert {f: p for f, p in fields.items() if p} == {"gender": "fullcontact.details.gender", "age": "fullcontact.details.age", "name": "fullcontact.fullName"}
    people = profiles.profile_table_b(spark, folder).orderBy("record_id").collect()
    assert [(r.gender, r.age, r.name) for r in people] == [("Male", 41.0, None), (None, None, "dotted")]
    wide = profiles.widen_paths(spark, folder)
    assert len(wide.columns) == 4 + 3 + 4 and wide.count() == 6


def test_monthly_shares_of_fields(spark, folder):
    got = {(r.vendor, r.path, r.type, r.month.month): (r.answers, r.found, r.pct, r.previous_pct) for r in profiles.payload_drift(spark, folder).collect()}
    prefix = "data.document.attributes."
    assert {k[1:]: v for k, v in got.items() if k[0] == "A"} == {
        (prefix + "gender", "string", 1): (1, 1, 100.0, None), (prefix + "gender", "string", 3): (1, 0, 0.0, 100.0),
        (prefix + "gender", "null", 1): (1, 0, 0.0, None), (prefix + "gender", "null", 3): (1, 1, 100.0, 0.0),
        (prefix + "family.sizes[]", "number", 1): (1, 1, 100.0, None), (prefix + "family.sizes[]", "number", 3): (1, 0, 0.0, 100.0),
    }
    assert got["B", "fullcontact.details.age", "number", 1][1] == 1


def test_a_store_is_read_from_its_own_files(spark, tmp_path):
    stores = ["0012", "12", "a/b=c", "", None, " 12"]
    rows = [(i, "x@example.com", '{"state": "%s"}' % "CN"[i % 2], s) for i, s in enumerate(stores * 3)]
    spark.createDataFrame(rows, "record_id long, email string, response_json string, external_store_id string").write.parquet(str(tmp_path / "matches_a.parquet"))
    folder, everyone = str(tmp_path), {(i, s) for i, _, _, s in rows}
    assert {(r.record_id, r.store_id) for r in catalogue.profiles_by_store(spark, folder).collect()} == everyone
    for store in stores[:4]:
        segment = profiles.filter_segment(spark, folder, "store_id", store)
        assert {(r.record_id, r.store_id) for r in segment.collect()} == {(i, s) for i, s in everyone if s == store}
        read = segment.select("store_id", F.input_file_name().alias("file")).groupBy("file").agg(F.count_distinct("store_id")).collect()
        assert read and all(n == 1 for _, n in read)
        plan = segment._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(store_folder" in plan and "parse_json" not in plan
    assert profiles.filter_segment(spark, folder, "state", "C").count() == 9
    assert profiles.filter_segment(spark, folder, "store_id", "13").count() == 0
