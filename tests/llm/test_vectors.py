"""Vector searches against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from audora.llm import hard_negatives, pivot_search, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id long"


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks of 20 rows, so that few rows already make many of them."""
    monkeypatch.setattr(vector_blocks, "FEWEST", 20)
    monkeypatch.setattr(pivot_search, "FEWEST", 20)


def vectors(seed: int, n: int, groups: int = 6) -> list[tuple]:
    """Vectors around some centres, with ties, repeated rows and columns whose names clash."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(groups, 8))
    found = [(i, (centres[i % groups] + 0.1 * pick.normal(size=8)).astype(np.float32).tolist(), int(pick.integers(3)), "kept", 1) for i in range(n)]
    same = [(n + i, found[3][1], i % 3, None, None) for i in range(40)]
    return found + same


ODD = [
    (9001, None, 1, None, None), (9002, [0.1, None] + [0.0] * 6, 1, None, None), (9003, [float("nan")] * 8, 1, None, None), (9004, [float("inf")] + [0.0] * 7, 1, None, None),
    (None, [0.5] * 8, 1, None, None), (9050, [], 0, None, None), (9051, [0.5], 2, None, None), (9052, [-3.0] * 8, None, None, None), (9100, [0.0] * 8, 1, None, None),
]


def usable(rows, labelled=False):
    kept = [(r[0], np.floor(256 * np.pad(np.array(r[1], float), (0, 8 - len(r[1])))), r[2]) for r in rows
            if r[0] is not None and r[1] is not None and None not in r[1] and np.isfinite(np.array(r[1], float)).all() and not (labelled and r[2] is None)]
    return kept


def ordered(anchor, rows):
    """(score, id, label) of all rows but the anchor's, best first."""
    return sorted(((int(anchor[1] @ v), i, label) for i, v, label in rows if i != anchor[0]), key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("rows", [vectors(1, 300) + ODD, ODD, [], [(50, [1.0] * 8, 1, None, None)]], ids=["many", "odd", "none", "one"])
def test_search_equals_brute_force(spark, small_blocks, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = pivot_search.search(df, df.where("vec_id % 50 = 0"), k=5).collect()
    kept = usable(rows)
    want = [(a[0], rank, i, score) for a in kept if a[0] % 50 == 0 for rank, (score, i, _) in enumerate(ordered(a, kept)[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repeated_queries_and_rows_are_answered_as_often(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, None, None)] * 2 + [(7, [1.0, 0.0], 1, None, None)] * 2, SCHEMA)
    got = pivot_search.search(df, df.where("vec_id = 0"), k=3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 7, 65536)] * 2 + [(0, 2, 7, 65536)] * 2


def test_large_components_stay_exact(spark):
    df = spark.createDataFrame([(0, [3000.0, 1.0], 1, None, None), (1, [3000.0, 1.0], 1, None, None), (2, [3000.0, 1.00390625], 1, None, None)], SCHEMA)
    got = pivot_search.search(df, df.where("vec_id = 0")).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got)] == [(2, 768000**2 + 256 * 257), (1, 768000**2 + 256 * 256)]


@pytest.mark.parametrize("rows", [vectors(2, 300) + ODD, ODD, []], ids=["many", "odd", "none"])
def test_mined_negatives_equal_brute_force(spark, small_blocks, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(df, df.where("vec_id % 50 = 0")).collect()
    kept, want = usable(rows, labelled=True), []
    for anchor in kept:
        if anchor[0] % 50 == 0:
            others = ordered(anchor, kept)
            for positive, i, _ in [o for o in others if o[2] == anchor[2]][:5]:
                hard = [o for o in others if o[2] != anchor[2] and 50 * positive <= 100 * o[0] <= 95 * positive][:3]
                want += [(anchor[0], i, rank, n, positive, score) for rank, (score, n, _) in enumerate(hard, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert len(rows) < 100 or len(want) > 20


def test_far_annuli_and_subtrees_are_left_out(spark, small_blocks):
    """On grouped vectors, bounds drop most blocks, and none that holds an answer."""
    rows = spark.createDataFrame(vectors(3, 900), SCHEMA).select(F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("label"), F.col("embedding").alias("vector"))
    space = vector_blocks.measure(rows, 256)
    points = vector_blocks.sample(rows, space, 256, 500)
    whole = space.lifted(np.array([v for _, v, _ in usable(vectors(3, 900))]))
    tree = hard_negatives.plant(points, space)
    ranges, leaf = hard_negatives._ranges(rows, tree, 256), tree.leaf(whole)
    query = whole[:1].copy()
    query[0, -1] = 0
    away = vector_blocks.distances(query, whole)[0]
    limit = np.sort(away)[5]
    wanted = tree.meeting(query, np.zeros(1), np.array([limit]), ranges)
    assert set(leaf[away <= limit]) <= set(wanted)
    assert len(wanted) < tree.leaves / 2
