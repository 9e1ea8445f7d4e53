"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions import text as T
from audora.functions.numbers import numeric_text_to_double


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_numeric_text(spark):
    got = one_col(spark, [" 7 ", "1e3", "1,000", "7d", "NaN", "", "-2.5", ".5", "X9", None], numeric_text_to_double)
    assert got == [7.0, 1000.0, None, None, None, None, -2.5, 0.5, None, None]


_PY_DECIMAL = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _python_number(s):
    if s is None or not _PY_DECIMAL.fullmatch(s):
        return None
    return float(s.strip())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"\s?[+-]?[0-9]{0,3}(\.[0-9]{0,2})?([eE][+-]?[0-9])?\s?", fullmatch=True), st.text(max_size=4)), min_size=1, max_size=12))
def test_numeric_text_matches_python(spark, values):
    got = one_col(spark, values, numeric_text_to_double)
    assert got == [_python_number(v) for v in values]


def test_json_number_types(spark):
    # JSON true counts as 1, the text "true" does not.
    texts = ['{"x": " 7 "}', '{"x": 1e3}', '{"x": "1,000"}', '{"x": true}', '{"x": "true"}', '{"x": null}', '{"x": {"y": 1}}', '{}']
    got = one_col(spark, texts, lambda c: J.json_number(J.get(F.try_parse_json(c), ["x"])))
    assert got == [7.0, 1000.0, None, 1.0, None, None, None, None]


def test_marital_label(spark):
    got = one_col(spark, [" MARRIED ", "divorced", None, "single", ""], T.marital_label)
    assert got == ["Married", "Not disclosed", "Not disclosed", "Single", "Not disclosed"]


def test_normalize_gender(spark):
    got = one_col(spark, [" m ", "FEMALE", " U ", "  ", None, "Male", "\tf"], T.normalize_gender)
    assert got == ["Male", "Female", " U ", None, None, "Male", "Female"]


def test_money_band(spark):
    got = one_col(spark, ["$75,000 - $99,999", "$250,000 or More", "$1.5M", "a, $5", "none", "$2,000,000 or more"], T.money_band_value)
    assert got == [87499.5, 250000.0, 3.0, None, None, 2000000.0]


def test_interest_label(spark):
    got = one_col(spark, ["credit_cards", "rvs", "sci-fi", "home_improvement"], T.interest_label)
    assert got == ["Credit Cards", "Rvs", "Sci-Fi", "Home Improvement"]


def test_store_slugs(spark):
    ids = ["North Shop", "east--outlet", "a___b", "***", " 12093348 ", "nova.cycles#12"]
    assert one_col(spark, ids, T.store_slug) == ["NorthShop", "east_outlet", "a__b", "Store", "12093348", "novacycles12"]
    assert one_col(spark, ids, T.compare_slug) == ["NorthShop", "east__outlet", "a___b", "store", "12093348", "novacycles12"]


def test_email_forms(spark):
    raw = ["  Mixed@Case.COM\t", "", None]
    assert one_col(spark, raw, T.email_for_enrichment) == ["  mixed@case.com\t", "", None]
    assert one_col(spark, raw, T.email_for_tagging) == ["mixed@case.com", None, None]
    assert one_col(spark, raw, T.email_for_comparison) == ["Mixed@Case.COM", None, None]
