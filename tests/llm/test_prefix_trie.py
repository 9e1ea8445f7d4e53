"""The trie of conversation beginnings against a plain calculation, on made-up chat turns."""

import random
from hashlib import sha256

import pytest

from audora.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def brute(turns, silent=()):
    """Every node with its figures, straight from the definition."""
    talks = {c: [] for c in {r[0] for r in turns if r[0] is not None} | set(silent)}
    for conv, turn, role, text, *_ in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    nodes = {}
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            nodes.setdefault(tuple(said[:d]), []).append(conv)
    own = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in nodes.items()}
    parents = {n[:-1] for n in nodes if n}
    rows = []
    for n, members in nodes.items():
        under = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(n))
        rows.append((min(members), len(n), min(nodes[n[:-1]]) if n else None, len(members), sum(bool(m) and m[:-1] == n for m in nodes),
                     sum(m not in parents for m in under), sum(own[m] for m in under), sha256(ends.encode()).hexdigest()))
    return rows


def talks(seed: int, n: int) -> list[tuple]:
    """Made-up conversations that often begin alike, some as long chains, and some copies."""
    pick = random.Random(seed)
    rows = []
    for conv in range(n):
        length = pick.choice([1, 2, 3, 5, 8, 40])
        rows += [(conv, t, pick.choice(["user", None]) if pick.random() < 0.1 else "user", "aé b c".split(" ")[pick.random() < 0.2], "kept", 1) for t in range(length)]
    rows += [(conv, t, "user", text, None, None) for conv in range(n, n + 30) for t, text in enumerate(["hello", "bye", None])]
    return rows


ODD = [(1, None, "user", "first", None, None), (1, 0, None, None, None, None), (1, 0, None, None, None, None), (None, 1, "user", "lost", None, None), (-4, 7, "user", "first", None, None)]
CASES = {"many": (talks(1, 60), [500, 501]), "odd": (ODD, []), "none": ([], []), "silent": ([], [3, 2]), "chain": ([(1, t, "user", str(t % 3), None, None) for t in range(300)], [])}


@pytest.mark.parametrize("case, component", [*((case, prefix_trie.COMPONENT) for case in CASES), ("many", 7), ("odd", 1)])
def test_trie_equals_definition(spark, case, component):
    turns, silent = CASES[case]
    got = prefix_trie.build(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long"), component)
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: r[:2])
    assert order(got.collect()) == order(brute(turns, silent))


def test_one_long_conversation_is_numbered_across_ranges(spark):
    turns = spark.createDataFrame([(c, t % 50, "user", str(t), None, None) for c in range(3) for t in range(2000 if c == 1 else 5)], SCHEMA).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_trie.number_turns(turns).where("conv_id = 1").select("place", "length", "turn", "text", "range").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r[4] for r in got}) > 3
    want = sorted((t % 50, str(t)) for t in range(2000))
    assert [(r[0], r[1], (r[2], r[3])) for r in sorted(got)] == [(i + 1, 2000, w) for i, w in enumerate(want)]


def test_subtree_totals_of_any_forest():
    pick = random.Random(5)
    parents = [-1 if i == 0 or pick.random() < 0.02 else pick.randrange(max(0, i - 5), i) for i in range(500)]
    values = [[pick.randrange(10) for _ in parents] for _ in range(2)]
    weights, want = [1] * len(parents), [list(v) for v in values]
    for node in reversed(range(len(parents))):
        if parents[node] >= 0:
            weights[parents[node]] += weights[node]
            for v in want:
                v[parents[node]] += v[node]
    assert prefix_trie.subtree_totals(parents, weights, values) == want
