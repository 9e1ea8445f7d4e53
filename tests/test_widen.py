"""The wide export of flattened payloads, and the number texts in it."""

from pyspark.sql import functions as F

from audora.functions import json as J
from audora.operators import payload
from audora.plans import profiles


def test_columns_hold_the_flattened_values(spark, sf0001, tmp_path):
    wide = profiles.widen_paths(spark, sf0001)
    wide.write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    assert {r.vendor: r["count"] for r in wide.groupBy("vendor").count().collect()} == {
        v: profiles.scan_match_table(spark, sf0001).where(F.col("vendor") == v).count() for v in ("A", "B")
    }
    flat = {(r.vendor, r.record_id, r.path): r.value for r in profiles.flatten_paths(spark, sf0001).where("value is not null").collect()}
    keys = ("vendor", "record_id", "email", "external_store_id")
    got = {(r["vendor"], r["record_id"], c): r[c] for r in wide.collect() for c in wide.columns if c not in keys and r[c] is not None}
    assert got == {k: v for k, v in flat.items() if k[2] not in keys}


def test_names_that_differ_only_in_case_stay_apart(spark, tmp_path):
    assert payload.column_names(["Email", "Golf", "golf", "golf~2"], ["email"]) == ["Email~2", "Golf", "golf~2", "golf~2~2"]
    flat = spark.createDataFrame([(1, "Golf", "a"), (1, "golf", "b")], "id int, path string, value string")
    wide = payload.widen(flat, ["id"], ["Golf", "golf"]).toDF("id", *payload.column_names(["Golf", "golf"], ["id"]))
    wide.write.parquet(str(tmp_path / "wide"))
    assert spark.read.parquet(str(tmp_path / "wide")).first().asDict() == {"id": 1, "Golf": "a", "golf~2": "b"}


def test_number_text(spark):
    numbers = ["1.0", "1", "-3.0", "1.5", "0.0", "12345678901234567890", "85000"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    found = rows.select("n", J.leaf_text(F.try_parse_json("n")).alias("text")).collect()
    assert [r.text for r in found] == [r.n for r in found]


def test_payloads_are_widened_where_they_are(spark, tmp_path):
    """Each match row keeps its own values, and none is shuffled or sorted. The payloads are made up."""
    a = [(1, '{"golf": 7.50, "a.b": null, "a": {"b": "x \\"y\\" \\u00e9\\n"}}'), (1, '{"golf": "seven", "_corrupt_record": true}'), (2, "[1"), (3, None)]
    b = [(1, '{"a.b": "first", "a": {"b": "second"}, "email": "inner", "Golf": [[], 1e3]}')]
    for name, rows in (("matches_a", a), ("matches_b", b)):
        rows = [(i, f"{i}@example.com", p, "s") for i, p in rows]
        spark.createDataFrame(rows, "record_id long, email string, response_json string, external_store_id string").write.parquet(str(tmp_path / f"{name}.parquet"))
    wide = profiles.widen_paths(spark, str(tmp_path))
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    found = sorted((r.vendor, r.record_id, r.email, *sorted((c, v) for c, v in r.asDict().items() if c.startswith(("data.", "a.", "Golf")) and v is not None)) for r in wide.collect())
    p = f"{payload.VENDOR_A_PREFIX}."
    assert found[:4] == [
        ("A", 1, "1@example.com", (p + "_corrupt_record", "true"), (p + "golf", "seven")),
        ("A", 1, "1@example.com", (p + "a.b", 'x "y" é\n'), (p + "golf", "7.50")),
        ("A", 2, "2@example.com"), ("A", 3, "3@example.com"),
    ]
    assert found[4][:3] == ("B", 1, "1@example.com") and found[4][-1][0] == "a.b" and found[4][-1][1] in ("first", "second") and found[4][3] == ("Golf[1]", "1e3")
