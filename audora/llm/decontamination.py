"""Finds benchmark passages in documents with an Aho-Corasick automaton.

Questions and answers are normalised to lower-case words and cut into windows of
consecutive words. One automaton over all windows scans every document once, and
what it finds is mapped back to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.llm.common import bound_batches, stored

#: ASCII bytes other than letters and digits part words; A-Z become a-z; all other bytes stay.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: An automaton holds about this many bytes of windows; more windows take further passes.
AUTOMATON_BYTES = 32 * 1024 * 1024

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
RUNS = "runs array<array<long>>, items array<string>"


def windows(text: str | None, width: int) -> set[bytes]:
    """Each run of ``width`` consecutive words; a shorter text is one window, one without words has none."""
    words = _normal(text).split()
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _normal(text: str | None) -> bytes:
    return (text or "").encode().translate(NORMAL)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "passages", width: int = 13) -> DataFrame:
    """``docs`` with struct column ``out``: what each whole text shares with ``benchmark(item_id, text)``.

    ``n_words``: words of the text; ``n_hit``: words inside any shared window;
    ``items``: the items found, distinct and sorted as strings; ``spans``: the
    characters of the original text from the first to the last word of each
    run of hit words. A null text has no words; items without words find nothing;
    items with a null id count as one item named by the empty string.

    Spark cuts the benchmark into windows. If they may exceed ``AUTOMATON_BYTES``, they
    are dealt to as many automata as it takes, and each scans the documents in a pass of
    its own. The driver and each task hold one automaton's windows at a time.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    # A word lies in up to ``width`` windows.
    automata = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * width // AUTOMATON_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, t in zip(batch["item"], batch["text"], strict=True):
                yield pd.DataFrame({"item": item, "window": list(windows(t, width))})

    found = items.mapInPandas(cut, "item string, window binary").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    if automata == 1:
        return docs.withColumn(out, _scanner(found)(F.col(text)))

    found = stored(found.withColumn("automaton", F.pmod(F.xxhash64("window"), F.lit(automata))), "benchmark-windows")
    key = F.sha2(F.col(text), 256)
    passes = []
    for i in range(automata):
        runs = docs.select(key.alias("__text_key"), _scanner(found.where(F.col("automaton") == i), runs_only=True)(F.col(text)).alias("found"))
        # Copies of a text have the same runs.
        passes.append(stored(runs.where(F.size("found.runs") > 0).dropDuplicates(["__text_key"]), "benchmark-runs"))
    together = reduce(DataFrame.unionByName, passes).groupBy("__text_key").agg(
        F.flatten(F.collect_list("found.runs")).alias("__runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("__items")
    )

    @F.pandas_udf(FOUND)
    def describe(texts: pd.Series, runs: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = [_described(t, [] if r is None else r, [] if i is None else i) for t, r, i in zip(texts, runs, items, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    joined = docs.withColumn("__text_key", key).join(together, "__text_key", "left")
    return joined.withColumn(out, describe(text, "__runs", "__items")).drop("__text_key", "__runs", "__items")


def _scanner(found: DataFrame, runs_only: bool = False) -> Callable[[Column], Column]:
    """A function of a text column that looks for ``found(window, items)`` with one automaton."""
    shared = found.sparkSession.sparkContext.broadcast([(bytes(r.window), r["items"]) for r in found.select("window", "items").toLocalIterator()])

    @F.pandas_udf(RUNS if runs_only else FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(shared.value)
        for texts in batches:
            rows = [_runs(t, automaton) for t in texts]
            if runs_only:
                yield pd.DataFrame([(r.tolist(), i) for r, i in rows], columns=["runs", "items"])
            else:
                yield pd.DataFrame([_described(t, *row) for t, row in zip(texts, rows, strict=True)], columns=["n_words", "n_hit", "items", "spans"])

    return scan


def _automaton(found: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for window, items in found:
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
    automaton.make_automaton()
    return automaton if found else None


def _runs(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[np.ndarray, list[str]]:
    """First and last word (exclusive) of each run of hit words, and the items found."""
    # One character for each byte, so that places in the line are places in its bytes.
    line = f" {b' '.join(_normal(text).split()).decode('latin-1')} "
    found = list(automaton.iter(line)) if automaton else []
    if not found:
        return np.empty((0, 2), np.int64), []
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in found])
    ranges = np.c_[last - [n for _, (n, _) in found], last]
    return _united(ranges, len(gaps) - 1), sorted({i for _, (_, items) in found for i in items})


def _united(ranges: np.ndarray, n_words: int) -> np.ndarray:
    """Ranges of words without overlaps, in order."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 1], -1)
    hit = np.r_[0, np.cumsum(change[:-1]) > 0, 0]
    return np.flatnonzero(np.diff(hit)).reshape(-1, 2)


def _described(text: str | None, runs: Sequence[Sequence[int]], items: Sequence[str]) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """What ``find_passages`` tells of a text, from the runs of its hit words."""
    plain = _normal(text)
    if not len(runs):
        return len(plain.split()), 0, [], []
    inside = np.r_[False, np.frombuffer(plain, np.uint8) != 32, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    united = _united(np.array([list(r) for r in runs]), len(starts))
    # Bytes 0x80 to 0xBF continue a character.
    characters = np.r_[0, np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)]
    spans = [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in united]
    return len(starts), int((united[:, 1] - united[:, 0]).sum()), list(items), spans


def is_contaminated(passages: str = "passages", percent: int = 5) -> Column:
    """Whether at least ``percent`` per cent of a text's words, and one at least, lie in shared windows."""
    return (F.col(f"{passages}.n_hit") > 0) & (100 * F.col(f"{passages}.n_hit") >= percent * F.col(f"{passages}.n_words"))
