"""Groups equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
from texts import ODD, frame, prose

import corpus_pipeline
from audora.llm import near_duplicates
from audora.llm.hashing import shingle_set


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    common = prose(1, 60)
    found = [*ODD, *ODD]
    for seed in range(12):
        base = prose(seed, 40 + 30 * seed)
        found += [base, base.upper(), *(edited(base, i, 1 + i % 7) for i in range(12)), f"{common} {prose(seed + 500, 90)}"]
    random.Random(5).shuffle(found)
    return found


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 900])
def test_groups_equal_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    found = near_duplicates.group(frame(spark, texts)).collect()
    assert sorted(map(tuple, found)) == expected(texts)


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300").orderBy("doc_id")
    found = sorted(map(tuple, near_duplicates.group(docs).collect()))
    rows = docs.select("doc_id", "text").collect()
    assert [r.doc_id for r in rows] == list(range(len(rows)))
    assert found == expected([r.text for r in rows])


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates.group(frame(spark, [])).collect() == []
    twice = frame(spark, ["one two three four five six"]).union(frame(spark, ["one two three four five six"]))
    assert [tuple(r) for r in near_duplicates.group(twice).collect()] == [(0, 2, 0)] * 2


def test_links_form_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (8, 9), (7, 7), (20, 1), (20, 30)]
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 20: 1, 30: 1, 8: 8, 9: 8}


def test_hashes_tell_shingles_apart():
    text = prose(3, 3000).encode()
    assert len(shingle_set(text)) == len(shingles(text.decode()))
    assert np.array_equal(shingle_set(b"A b\tc d e f"), shingle_set(b" a  B c d e\nf"))


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(7, a), (7, a), (9, a), (None, b), (None, c), (5, c), (3, None), (3, b + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, a), (5, c), (3, None), (3, b + " end")], key=str)
    unnamed = spark.createDataFrame([(None, a), (None, b), (None, b)], docs.schema)
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, unnamed, "").collect()) == sorted([a, b])
