"""Fixity audit of WARC replicas with Merkle trees.

Each record is hashed, records of an offset range hash into a leaf, and leaves hash in
order into ever wider ranges, up to one root for each file. Replicas with equal roots
are equal. Elsewhere only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.llm.common import stored

#: Bytes of a file that one leaf covers, and children of each node above.
RANGE = 1 << 20
FANOUT = 16


@dataclass(frozen=True)
class Tree:
    """``records(file, offset, digest)``, and ``levels`` of ``(file, node, digest)`` from leaves to roots."""

    records: DataFrame
    levels: list[DataFrame]


def _digest(order: str) -> Column:
    """One hash over the digests of a group in order, with their places."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order), F.col("digest"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[order].cast("string"), x["digest"])), "\n"), 256)


def height(*replicas: DataFrame) -> int:
    """Levels above the leaves that give each file of the replicas one root."""
    last = max((r.agg(F.max("offset")).first()[0] or 0 for r in replicas), default=0) // RANGE
    levels = 0
    while last:
        last, levels = last // FANOUT, levels + 1
    return levels


def build(records: DataFrame, levels: int) -> Tree:
    """Hash ``records(file, offset, content)`` into a tree with ``levels`` levels above its leaves.

    ``content`` is text or bytes; a null content differs from an empty one. Rows with
    a null file or offset have no place and are left out.
    """
    digest = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null"))
    placed = records.where("file is not null and offset is not null")
    hashed = stored(placed.select("file", F.col("offset").cast("long").alias("offset"), digest.alias("digest")), "warc-digests")
    node = hashed.withColumn("node", F.floor(F.col("offset") / RANGE)).groupBy("file", "node").agg(_digest("offset").alias("digest"))
    found = [stored(node, "warc-leaves")]
    for _ in range(levels):
        below = found[-1].withColumnRenamed("node", "child").withColumn("node", F.floor(F.col("child") / FANOUT))
        found.append(below.groupBy("file", "node").agg(_digest("child").alias("digest")))
    return Tree(hashed, found)


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas ``(file, offset, content)`` differ.

    ``file``, ``offset``, ``status`` (``changed``, or ``missing`` in the ``left`` or
    ``right`` replica) and the digests on both sides. Records that repeat an offset are
    compared together. Equal replicas, and two empty ones, give no rows.
    """
    levels = height(left, right)
    a, b = build(left, levels), build(right, levels)
    differing = None
    for x, y in zip(reversed(a.levels), reversed(b.levels), strict=True):
        if differing is not None:
            parents = differing.select("file", F.col("node").alias("parent"))
            x, y = (t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi") for t in (x, y))
        differing = _compared(x, y, "node").select("file", "node")
    differing = stored(differing, "warc-differences")
    x, y = (
        t.records.withColumn("node", F.floor(F.col("offset") / RANGE)).join(differing, ["file", "node"], "left_semi")
        .groupBy("file", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest"))
        for t in (a, b)
    )
    status = F.when(F.col("left_digest").isNull(), "missing left").when(F.col("right_digest").isNull(), "missing right").otherwise("changed")
    return _compared(x, y, "offset").select("file", "offset", status.alias("status"), "left_digest", "right_digest")


def _compared(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ, or that one side lacks."""
    sides = left.select("file", place, F.col("digest").alias("left_digest")).join(right.select("file", place, F.col("digest").alias("right_digest")), ["file", place], "full")
    return sides.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))
