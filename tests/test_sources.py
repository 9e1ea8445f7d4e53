"""Readers round-trip the tables: roster CSV with file-order positions, JSON-lines profiles, flat export typing."""

from __future__ import annotations

from pyspark.sql import functions as F

from audora.sources.tables import infer_text_types, read_profiles, read_roster_csv, table_path


def test_roster_csv_positions_follow_file_order(spark, sf001, tmp_path):
    roster = spark.read.parquet(table_path(sf001, "roster"))
    out = str(tmp_path / "roster_csv")
    # Three files, each a contiguous run of positions, written in position order.
    writer = roster.orderBy("row_no").coalesce(3).drop("row_no").write.option("header", "true")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = read_roster_csv(spark, out)
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("customer_email", "external_store_id", "name")]
    want = sorted(roster.select("row_no", *text).collect())
    got = sorted(back.collect())
    assert got == want


def test_profiles_json_lines_round_trip(spark, sf001, tmp_path):
    profiles = spark.read.parquet(table_path(sf001, "profiles"))
    out = str(tmp_path / "profiles_json")
    # Null fields are left out of the documents, as a document store export does.
    profiles.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = read_profiles(spark, out, fmt="json")
    assert back.columns == ["email", "data", "processed_at", "external_store_id", "store_name", "store_info_updated_at"]
    assert sorted(back.collect(), key=repr) == sorted(read_profiles(spark, table_path(sf001, "profiles")).collect(), key=repr)


def test_flat_export_types(spark):
    # Made-up cells in the shape of the flattened export.
    raw = spark.createDataFrame(
        [("a@x", "1", "1.5", "True", "x"), ("b@x", " 2 ", "NaN", "False", "1,000"), ("c@x", None, "", None, "7d")],
        "email string, n string, d string, b string, s string",
    )
    typed = infer_text_types(raw)
    kinds = dict(typed.dtypes)
    assert kinds == {"email": "string", "n": "bigint", "d": "double", "b": "boolean", "s": "string"}
    rows = typed.orderBy("email").collect()
    assert [r.n for r in rows] == [1, 2, None]
    assert [r.d for r in rows] == [1.5, None, None]
    assert [r.b for r in rows] == [True, False, None]


def test_whole_numbers_beyond_bigint_become_double(spark):
    from audora.sources.tables import infer_text_types

    rows = spark.createDataFrame([("12345678901234567890", "7"), ("1", " 8 "), (None, "")], "long string, short string")
    assert dict(infer_text_types(rows).dtypes) == {"long": "double", "short": "bigint"}
    assert [tuple(r) for r in infer_text_types(rows).collect()] == [(12345678901234567890.0, 7), (1.0, 8), (None, None)]
