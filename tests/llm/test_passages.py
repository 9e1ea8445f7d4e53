"""Benchmark passages and licenses, against plain searches."""

import random
import re

import pytest
from texts import ODD, frame, prose

from audora.llm import decontamination, license_scan


def words(text):
    return (text or "").encode().translate(decontamination.NORMAL).split()


def hits(text, items, width=13):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        test = words(passage)
        for k in range(max(1, len(test) - width + 1)) if test else ():
            window = test[k : k + width]
            for i in range(len(doc) - len(window) + 1):
                if doc[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


ITEMS = [(1, prose(70, 40)), (2, "Short. Answer, here"), (3, None), (4, "?!"), (10, prose(71, 13)), (10, prose(72, 20)), (2, prose(70, 40))]


@pytest.fixture(scope="module")
def texts():
    long = prose(70, 40)
    return [*ODD, f"{prose(1, 30)} {long.upper().replace(' ', ', ')}! {prose(2, 9)}", " ".join(long.split()[3:16]), " ".join(long.split()[3:15]),
            "a SHORT answer: here short answer here", f"é {prose(71, 13)} ñ", "shortanswer here", f"{prose(72, 20)} {prose(72, 20)}"]


@pytest.mark.parametrize("bytes_held", [decontamination.AUTOMATON_BYTES, 500])
def test_passages_equal_plain_search(spark, texts, monkeypatch, bytes_held):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", bytes_held)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_passages(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in found] == [hits(t, ITEMS) for t in texts]
    assert {r.score for r in found} == {"kept"}


def test_spans_point_into_the_original(spark):
    text = "Ünïcode: xx SHORT,  answer... here! – more"
    benchmark = spark.createDataFrame([(2, "short answer here")], "item_id long, text string")
    span = decontamination.find_passages(frame(spark, [text]), benchmark).first().passages.spans[0]
    assert text[span.start : span.end] == "SHORT,  answer... here"


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 3000")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    found = decontamination.find_passages(docs, benchmark).collect()
    hit = [r for r in found if r.passages.n_hit]
    assert hit
    for r in [*hit[:20], *found[:20]]:
        assert (r.passages.n_words, r.passages.n_hit, r.passages["items"]) == hits(r.text, items)


def test_empty_benchmark(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.passages.n_hit for r in decontamination.find_passages(frame(spark, ODD), benchmark).collect()] == [0] * len(ODD)


def test_licenses(spark):
    texts = [
        "Foo é. Licensed under the Apache License, Version 2.0. MIT-License or mit license", "GNU Lesser General Public License v3", "limit license; mitlicense", *ODD,
        "see the GNU General Public License and the Apache licence", "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ]
    found = [r.licenses for r in license_scan.scan(frame(spark, texts)).orderBy("doc_id").collect()]
    place = lambda r: [(p.label, p.word) for p in r.phrases]
    assert place(found[0]) == [("apache", 5), ("mit", 10), ("mit", 13)]
    assert [x.label for x in found[0].licenses] == ["apache", "mit", "mit"]
    assert found[0].licenses[0].matched == "licensed under the apache license version 2 0"
    assert (place(found[1]), [x.label for x in found[1].licenses]) == ([("gpl", 2)], ["lgpl"])
    assert not any(r.phrases or r.licenses for r in found[2:-2])
    assert [x.label for x in found[-2].licenses] == ["gpl", "apache"]
    assert [x.label for x in found[-1].licenses] == ["mit"]


def test_weaker_matches_inside_stronger_ones_go():
    matches = [(0, -10, 5, "a", ""), (1, -4, 6, "inside", ""), (1, -10, 8, "overlaps", ""), (2, -30, 0, "around", ""), (3, -10, 5, "equal", "")]
    assert [m[3] for m in license_scan.strongest(matches)] == ["around", "a", "overlaps"]


def test_rules_are_many_and_each_is_gated():
    assert len(license_scan.RULES) > 200
    assert all(r.keyword for r in license_scan.RULES)


# Statements made up for this test.
STATED = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by-nc",
    "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": "cc-by-nc",
    "https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc",
    "released under CC-BY-SA 3.0": "cc-by-sa",
    "under the Creative Commons Attribution-ShareAlike license": "cc-by-sa",
    "Available under CC BY-ND": "cc-by-nd",
    "Licensed under CC BY 4.0, Sandra": "cc-by",
    "published under CC BY Sandra": "cc-by",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "distributed under the GNU LGPLv3": "lgpl",
    "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "AGPLv3 license": "agpl",
    "subject to the terms of the MPL 2.0": "mpl",
    "License: EPL-2.0": "epl",
    "licensed under CDDL 1.0": "cddl",
    "licensed under ASL 2.0": "apache",
}


def test_abbreviated_names(spark):
    found = license_scan.scan(frame(spark, list(STATED))).orderBy("doc_id").collect()
    assert {r.text: ",".join(x.label for x in r.licenses.licenses) for r in found} == STATED


def sample(parsed, pick):
    """A text that a parsed pattern may match, look-arounds aside."""
    text = ""
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                text += chr(value)
            case "IN":
                kind, value = pick.choice(value)
                text += {"LITERAL": lambda v: chr(v), "RANGE": lambda v: chr(pick.randint(*v)), "CATEGORY": lambda v: pick.choice("0123456789")}[str(kind)](value)
            case "BRANCH":
                text += sample(pick.choice(value[1]), pick)
            case "SUBPATTERN":
                text += sample(value[-1], pick)
            case "MAX_REPEAT":
                text += "".join(sample(value[2], pick) for _ in range(pick.randint(value[0], min(value[1], 2))))
            case other:
                assert other in ("ASSERT", "ASSERT_NOT"), other
    return text


def test_every_match_holds_its_keyword():
    pick = random.Random(5)
    for rule in license_scan.RULES:
        parsed = re._parser.parse(rule.pattern)
        texts = [t for t in (f" {sample(parsed, pick)} " for _ in range(40)) if re.search(f"(?<= )(?:{rule.pattern})(?= )", t)]
        assert texts, rule
        for text in texts:
            assert rule.keyword in text, (rule, text)
            assert license_scan._ANY.search(text.encode()), (rule, text)


#: Made-up sentences that name no license, though they hold words of rules.
NO_LICENSE = [
    "The album was released under Boost last year.", "Classes are provided under Python 3 and later.", "The cliff is covered by Ruby falls.", "A python license plate hung on the wall.",
    "Talks are held under the MIT dome.", "The region is covered by Apache helicopters.", "The driver lost her license in Boston.", "Published under PHP in the yearbook.", "Your license key is printed below.",
]


def test_sentences_without_a_license_give_none(spark):
    found = license_scan.scan(frame(spark, NO_LICENSE)).collect()
    assert [(r.text, [x.label for x in r.licenses.licenses]) for r in found if r.licenses.licenses] == []
    named = ["Released under the Boost license.", "Licensed under Python 2.0.", "Covered by the Ruby licence", "Distributed under MIT."]
    assert [[x.label for x in r.licenses.licenses] for r in license_scan.scan(frame(spark, named)).orderBy("doc_id").collect()] == [["boost"], ["psf"], ["ruby"], ["mit"]]
