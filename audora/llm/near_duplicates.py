"""Groups of documents whose word shingles overlap: an exact set similarity join.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.

1. Equal sets count as one, so copies cost nothing beyond one row each.
2. A set can only have a partner if enough of its shingles occur elsewhere. The
   shingles with the smallest hashes, a fixed share of each set, already tell.
3. The remaining sets are indexed under their rarest shingles. A partner of a set is
   always on one of its index lists. Lists are read as blocks of sets; pairs of
   blocks without a common list are skipped.
4. Inside a pair of blocks, lists are ordered by set size, so the part of a list
   with sets too small or too large to link is skipped by position. A set that is
   highly similar to one already answered takes over that set's overlaps and only
   reads the lists of the shingles in which both differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audora.llm.common import bound_batches, broadcast_if_small, stored
from audora.llm.hashing import shingle_set

#: Shingles that the sets of a block hold together, about.
BLOCK_SHINGLES = 200_000


def _least_overlap(n: int | Column, percent: int) -> int | Column:
    """Shingles that a set of ``n`` shares with any partner at least: ``percent`` of it, rounded up."""
    return F.floor((n * percent + 99) / 100) if isinstance(n, Column) else (n * percent + 99) // 100


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest key among all texts that links of at least
    ``percent`` per cent similarity reach, the text's own included. Null texts and
    texts without words have no shingles and link with nothing; texts with fewer than
    ``width`` words have one. Rows that repeat a key are returned as often. Keys are
    long numbers.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marks = stored(rows.mapInArrow(_marker(percent, width), "id long, n int, mark long, sample array<long>"), "shingle-marks")
    sets = marks.where("n > 0").groupBy("mark").agg(F.min("id").alias("id"))
    chosen = stored(sets.join(_with_shared_sample(marks, percent), "mark", "left_semi"), "shingle-candidates")
    texts = rows.join(broadcast_if_small(chosen.select("id").distinct()), "id", "left_semi")
    whole = stored(texts.mapInArrow(_shingler(width), "mark long, n int, shingles array<long>"), "shingle-sets")
    found = stored(components(_links(whole, percent)).join(sets, F.col("node") == F.col("mark")).select("mark", "component", "id"), "shingle-components")
    first = found.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = found.join(first, "component").select("mark", "component_id")
    alone = sets.select("mark", F.col("id").alias("copy_id"))
    return marks.select("id", "n", "mark").join(alone, "mark", "left").join(linked, "mark", "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "copy_id", "id").alias("component_id")
    )


def _marks(sets: list[np.ndarray]) -> list[int | None]:
    """A 64-bit name of each set; equal sets have the same, and empty ones none."""
    return [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]


def _marker(percent: int, width: int):
    """Each text's set size and name, and the smallest hashes of sets that are new to the task."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            found = [shingle_set(text, width) for text in batch["text"].cast(pa.binary()).to_pylist()]
            names, samples = _marks(found), []
            for name, shingles in zip(names, found, strict=True):
                n = len(shingles)
                samples.append(None if name in seen else shingles[: n - _least_overlap(n, percent) + (n + 7) // 8])
                seen.add(name)
            columns = [batch["id"], pa.array(map(len, found), pa.int32()), pa.array(names, pa.int64()), pa.array(samples, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "mark", "sample"])

    return mark


def _with_shared_sample(marks: DataFrame, percent: int) -> DataFrame:
    """``mark`` of the sets that can have a partner.

    A partner shares at least ``a`` = ``percent`` per cent of a set's ``n`` shingles and
    is itself at least as large as ``a``. Both samples hold the ``n - a`` smallest
    hashes, which may all be private, and an eighth of the set more. So the ``a / 8``
    smallest common shingles lie in both samples.
    """
    rows = marks.where("sample is not null").select("mark", "n", F.explode("sample").alias("shingle"))
    everywhere = Window.partitionBy("shingle")
    shared = rows.withColumn("shared", F.min("mark").over(everywhere) != F.max("mark").over(everywhere)).where("shared")
    counts = shared.groupBy("mark").agg(F.first("n").alias("n"), F.count_distinct("shingle").alias("shared"))
    return counts.where(F.col("shared") >= F.ceil(_least_overlap(F.col("n"), percent) / 8)).select("mark")


def _shingler(width: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, width) for text in batch["text"].cast(pa.binary()).to_pylist()]
            columns = [pa.array(_marks(found), pa.int64()), pa.array(map(len, found), pa.int32()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "n", "shingles"])

    return shingles


def _links(whole: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` links that connect all sets of ``whole(mark, n, shingles)`` which similar pairs connect."""
    rows = whole.select("mark", "n", F.explode("shingles").alias("shingle")).repartition("shingle").distinct()
    rows = rows.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    mine = Window.partitionBy("mark")
    rows = rows.withColumn("known", F.count("*").over(mine)).withColumn("place", F.row_number().over(mine.orderBy("df", "shingle")))
    # Of the n - a + 1 rarest shingles, those found nowhere else can't lead to a partner.
    index = stored(rows.where(F.col("place") <= F.col("known") - _least_overlap(F.col("n"), percent) + 1).select("shingle", "mark", "n"), "shingle-index")
    heads = stored(index.withColumn("head", F.min("mark").over(Window.partitionBy("shingle"))).select("mark", "head", "n").distinct(), "shingle-heads")
    blocks = stored(_blocks(heads), "shingle-blocks")
    lists = index.select("shingle", "mark").join(blocks, "mark").select("shingle", "block").distinct()
    pairs = lists.alias("a").join(lists.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.block") <= F.col("b.block")))
    pairs = pairs.select(F.col("a.block").alias("left"), F.col("b.block").alias("right")).distinct()
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    sides = sides.join(blocks.join(whole, "mark"), "block").select("left", "right", (F.col("block") == F.col("left")).alias("asks"), "mark", "shingles")

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        found = similar(block["mark"].to_numpy(), list(block["shingles"]), asks, asks if asks.all() else ~asks, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sides.groupBy("left", "right").applyInPandas(linked, "a long, b long")


def _blocks(heads: DataFrame) -> DataFrame:
    """``(mark, block)``: sets that lists connect, in blocks of about ``BLOCK_SHINGLES`` shingles.

    Sets with the same smallest ``head`` of a list are mostly alike and stay together,
    unless they are too many for one block.
    """
    families = components(heads.select(F.col("mark").alias("a"), F.col("head").alias("b"))).withColumnRenamed("component", "family")
    sets = heads.groupBy("mark").agg(F.min("head").alias("head"), F.first("n").alias("n"))
    sets = sets.join(families, F.col("mark") == F.col("node"), "left").select("mark", "head", "n", F.coalesce("family", "mark").alias("family"))
    parts = lambda of: sets.groupBy(of).agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias(f"{of}_parts"))
    kin = F.xxhash64("head", F.pmod(F.xxhash64("mark"), "head_parts"))
    return sets.join(parts("family"), "family").join(parts("head"), "head").select("mark", F.struct("family", F.pmod(kin, "family_parts").alias("part")).alias("block"))


def similar(ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, answers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets that ask and those that answer, as a forest over what they connect.

    ``(a, b)`` with ``a`` the smallest number of a group and ``b`` another of its members.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets, asks, answers = ids[order], [sets[i] for i in order], asks[order], answers[order]
    sizes = np.array([len(s) for s in sets])
    shingles, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    # Index lists one after another, each in order of set size.
    holders = np.repeat(np.arange(len(sets)), sizes)
    kept = answers[holders]
    by_token = np.argsort(tokens[kept], kind="stable")
    lists, ends = holders[kept][by_token], np.cumsum(np.bincount(tokens[kept], minlength=len(shingles)))
    starts = np.r_[0, ends[:-1]]

    def overlaps(wanted: np.ndarray) -> np.ndarray:
        """How many of the wanted shingles each set holds."""
        lengths = ends[wanted] - starts[wanted]
        at = np.repeat(starts[wanted] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        return np.bincount(lists[at], minlength=len(sets))

    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    last, counts = -1, None
    for i in np.flatnonzero(asks):
        differs = np.setxor1d(own[i], own[last], assume_unique=True) if last >= 0 else own[i]
        if last >= 0 and 4 * len(differs) < sizes[i]:
            new = np.isin(differs, own[i], assume_unique=True)
            counts = counts + overlaps(differs[new]) - overlaps(differs[~new])
        else:
            counts = overlaps(own[i])
        last = i
        # Sets outside of these sizes can't link.
        low, high = np.searchsorted(sizes, (sizes[i] * percent + 99) // 100), np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        common = counts[low:high]
        for j in low + np.flatnonzero((100 * common >= percent * (sizes[i] + sizes[low:high] - common)) & (common > 0)):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    roots = np.array([root(i) for i in range(len(sets))])
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    return [(int(least[r]), int(x)) for r, x in zip(roots, ids, strict=True) if least[r] != x]


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links(a, b)``: the smallest node that links reach.

    Alternates between linking each node's larger neighbours to its smallest one, and
    its smaller neighbours to the smallest, until only stars are left. Links stay
    distributed; each pass is written to the shared checkpoint folder.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
