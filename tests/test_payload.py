"""Parsing, unwrapping, flattening and field resolution on small payloads built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from audora.operators import interests as I
from audora.operators import payload as PL
from audora.operators import profiles as PR


def matches(spark, payloads, stores=None):
    stores = stores or [None] * len(payloads)
    rows = [(i + 1, f"user{i}@example.com", p, s) for i, (p, s) in enumerate(zip(payloads, stores))]
    return spark.createDataFrame(rows, "record_id bigint, email string, payload string, external_store_id string")


def test_parse_status_keeps_every_row(spark):
    m = matches(spark, [None, "{bad", "[1]", "{}", '{"a":1,"a":2}', "NaN", '"{\\"fullcontact\\": {}}"'])
    a = {r.record_id: r.parse_status for r in PL.with_parsed(m, "A").collect()}
    b = {r.record_id: r.parse_status for r in PL.with_parsed(m, "B").collect()}
    assert a == {1: "null", 2: "malformed", 3: "not_object", 4: "ok", 5: "malformed", 6: "malformed", 7: "not_object"}
    assert b[7] == "ok"


def test_envelopes(spark):
    payloads = [
        '{"document": {"attributes": {"state": "S1"}}}',
        '{"document": {"state": "S1", "city": "C"}}',
        '{"attributes": {"state": "S1"}}',
        '{"state": "S1"}',
        '{"document": null, "state": "S1"}',
        '{"count": 0, "document": null}',
        '{"document": {}}',
        '{"document": {"attributes": null}}',
    ]
    got = {r.record_id: (r.envelope, r.attribute_keys) for r in PL.with_attributes(matches(spark, payloads)).collect()}
    assert got == {
        1: ("document.attributes", 1), 2: ("document", 2), 3: ("attributes", 1), 4: ("bare", 1),
        5: ("none", 0), 6: ("none", 0), 7: ("none", 0), 8: ("none", 0),
    }


def test_flatten_leaves(spark):
    m = matches(spark, ['{"a":{"b":[1,{"c":null}],"e":{},"f":[]}, "t": true, "s": "x y"}'])
    rows = PL.flatten_vendor_b(m).collect()
    assert sorted((r.path, r.value) for r in rows) == [("a.b[0]", "1"), ("a.b[1].c", None), ("s", "x y"), ("t", "true")]


def test_numbers_keep_their_spelling(spark):
    numbers = ["1.50", "1e3", "-0", "1.0", "0.1234567890123456789012", "12345678901234567890", "-2.5E-07", "7"]
    text = '{"fullcontact": {"n": [' + " , ".join(numbers) + '], "text": "1.50, \\"2.50\\": 3", "5": 5, "last":1.10}}'
    for payload in (text, json.dumps(text)):
        got = {r.path: r.value for r in PL.flatten_vendor_b(matches(spark, [payload])).collect()}
        assert [got[f"fullcontact.n[{i}]"] for i in range(len(numbers))] == numbers
        assert (got["fullcontact.text"], got["fullcontact.5"], got["fullcontact.last"]) == ('1.50, "2.50": 3', "5", "1.10")


def test_quoting_numbers_repairs_no_broken_text(spark):
    bad = ["{1:2}", '{"a":01}', '{"a":1.}', '{"a":1 2}', '{"a":.5}', '{"a":1,2:3}', '{"a":NaN}', '{"a":+1}', '{"a":1e}', '{"a":-}']
    assert PL.flatten_vendor_b(matches(spark, bad)).count() == 0


def test_resolve_per_table_not_per_row(spark):
    # One row has a null top-level gender, the other only details.gender:
    # the table-wide choice is the top-level path, so both rows are null.
    payloads = [
        json.dumps({"fullcontact": {"gender": None}}),
        json.dumps({"fullcontact": {"details": {"gender": "Female"}}}),
    ]
    m = matches(spark, payloads)
    chosen = PR.resolve_vendor_b(m)
    assert chosen["gender"].path == "fullcontact.gender"
    assert [r.gender for r in PR.profile_b(m, chosen).orderBy("record_id").collect()] == [None, None]


def test_net_worth_fallback(spark):
    payloads = [json.dumps({"fullcontact": {"details": {"household": {"finance": {"netWorthRange": "$1 - $3"}}}}})]
    m = matches(spark, payloads)
    chosen = PR.resolve_vendor_b(m)
    assert chosen["net_worth"].path == "fullcontact.details.household.finance.netWorthRange"
    assert PR.profile_b(m, chosen).first().net_worth == "$1 - $3"


def test_interest_scores(spark):
    m = matches(spark, ['{"interests": {"id": "7", "created_at": "2024-01-01", "tennis": "5", "golf": "x", "sci-fi": 9, "credit_cards": true}}'])
    got = sorted((r.interest, r.score) for r in I.interest_scores(m).collect())
    assert got == [("Credit Cards", 1.0), ("Sci-Fi", 9.0), ("Tennis", 5.0)]


def test_interest_signals(spark):
    doc = {"fullcontact": {"details": {
        "surveys": {"hobby": {"baking": "Y", "chess": " y ", "golf": "N"}},
        "marketTrends": {"buyers": {"luxury": "likely", "pets": " Highly Likely "}},
        "interests": ["baking", {"name": " travel "}, "  "],
        "demographics": {"enthusiasts": {"niches": "Niche 1"}},
    }}}
    got = sorted((r.source, r.label) for r in I.interest_signals(matches(spark, [json.dumps(doc)])).collect())
    assert got == [("listed", "baking"), ("listed", "travel"), ("niche", "Niche 1"), ("survey", "baking"), ("survey", "chess"), ("trend", "pets")]


def test_profile_a_fields(spark):
    attrs = {
        "gender": "F", "state": 12, "city": "Town", "estimated_married": " MARRIED ", "lifestyle_segment": "X9",
        "family": {"estimated_income": "85000", "estimated_wealth": [100000, 200000], "home_owner": "true", "member_count": " 3 "},
    }
    m = matches(spark, [json.dumps({"document": {"attributes": attrs}}), None])
    rows = {r.record_id: r for r in PR.profile_a(m).collect()}
    r = rows[1]
    assert (r.gender, r.state, r.city, r.marital) == ("F", None, "Town", "Married")
    assert (r.income, r.wealth_mid, r.members, r.lifestyle, r.home_owner) == (85000.0, 150000.0, 3.0, None, None)
    assert rows[2].marital == "Not disclosed" and rows[2].income is None


def test_deep_values_are_kept(spark):
    score, signal = 7, "Y"
    for i in range(15):
        score, signal = {f"k{i}": score}, {f"k{i}": signal}
    a = matches(spark, [json.dumps({"interests": score}), "{" * 500, None])
    b = matches(spark, [json.dumps({"fullcontact": {"details": {"surveys": signal}}}), json.dumps(json.dumps({"fullcontact": {"details": {"surveys": signal}}}))])
    assert [(r.interest_key, r.score) for r in I.interest_scores(a).collect()] == [("k0", 7.0)]
    assert [(r.source, r.label) for r in I.interest_signals(b).collect()] == [("survey", "k0")] * 2
    path = ".".join(f"k{i}" for i in reversed(range(15)))
    assert [(r.path, r.value) for r in PL.flatten_vendor_a(a).collect()] == [(f"{PL.VENDOR_A_PREFIX}.interests.{path}", "7")]
    assert {(r.path, r.value) for r in PL.flatten_vendor_b(b).collect()} == {(f"fullcontact.details.surveys.{path}", "Y")}


def test_text_after_the_value_is_malformed(spark):
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1},{"b":2}', '{"a":1}]', "[1] 2", '"a" "b"', '{"a":1}}']
    good = ['{"a":[{"b":1}, {"c":2}]}', '{"a":"} x"}', ' {"a":{"b":[1]}} \n', '{"a":"]{","b":[{}]}']
    found = PL.with_parsed(matches(spark, bad + good), "A").orderBy("record_id").collect()
    assert [r.parse_status for r in found] == ["malformed"] * len(bad) + ["ok"] * len(good)
