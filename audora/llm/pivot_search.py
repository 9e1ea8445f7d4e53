"""Exact search for the vectors with the highest inner products, on a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it. Sorted by that key, the
table falls into annuli around the pivots. A search starts in the annulus next to the
query and expands to others, nearest first, until the triangle inequality shows that no
vector of the annuli left can be among the best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audora.llm.vector_blocks import FEWEST, SLICE, Best, Space, answered, as_long, distances, measure, packed, sample, spread, unpacked

#: Pivots are chosen from this many vectors at most; all vectors are indexed.
SAMPLE, PIVOTS = 4096, 64

#: Queries whose bounds are compared with all annuli at once.
TOGETHER = 64


@dataclass(frozen=True)
class Annuli:
    """The pivots, and for each block of the index its number, pivot and range of distances."""

    space: Space
    pivots: np.ndarray
    blocks: np.ndarray
    cells: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def least(self, to_pivots: np.ndarray) -> np.ndarray:
        """Distance that each query, given by its distances to the pivots, has from each annulus at least."""
        away = to_pivots[:, self.cells]
        return np.maximum(np.maximum(self.near - away, away - self.far) - self.space.slack, 0)

    def most(self, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Highest inner product that queries can have with vectors at these distances at least."""
        return (np.square(vectors.astype(float)).sum(1)[:, None] + self.space.reach - np.square(least)) / 2 + self.space.slack

    def home(self, row: dict) -> int:
        """The annulus next to the middle one of a block of queries."""
        vectors = unpacked(row, self.space)[3]
        away = distances(self.space.asked(vectors[len(vectors) // 2][None]), self.pivots)
        least = self.least(away)[0]
        own = np.where(self.cells == away.argmin(), least, np.inf)
        return int(self.blocks[own.argmin() if np.isfinite(own).any() else least.argmin()])

    def needed(self, row: dict, floors: np.ndarray) -> np.ndarray:
        """Annuli that can hold a better answer to any of a block of queries than those found so far."""
        vectors, wanted = unpacked(row, self.space)[3], np.zeros(len(self.blocks), bool)
        for i in range(0, len(vectors), TOGETHER):
            part = vectors[i : i + TOGETHER]
            least = self.least(distances(self.space.asked(part), self.pivots))
            wanted |= (self.most(part, least) >= floors[i : i + TOGETHER, None]).any(0)
        return self.blocks[wanted]

    def scan(self, row: dict, best: Best) -> None:
        """Add the answers that one annulus gives to a block of queries.

        Its vectors are sorted by distance to the pivot. They are read from the part next
        to the queries outwards, each part only for queries that it can still answer better.
        """
        asking, _, _, queries = unpacked(row, self.space, "q_")
        ids, _, places, vectors = unpacked(row, self.space)
        away = distances(self.space.asked(queries), self.pivots[row["cell"]][None])
        middle = np.median(away)
        for start in sorted(range(0, len(ids), SLICE), key=lambda i: max(places[i] - middle, middle - places[i : i + SLICE][-1])):
            part = slice(start, start + SLICE)
            least = np.maximum(np.maximum(places[part][0] - away, away - places[part][-1]) - self.space.slack, 0)
            still = np.flatnonzero(self.most(queries, least)[:, 0] >= best.floor)
            for i in range(0, len(still), SLICE):
                some = still[i : i + SLICE]
                scores = queries[some] @ vectors[part].T
                scores[asking[some, None] == ids[part]] = -np.inf
                best.add(some, ids[part], scores)


def search(rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of the ``k`` rows with the highest inner products with each query.

    Components ``x`` count as ``floor(scale * x)``. Ties go to the smaller key. A row is no
    answer to a query with its own key. Rows with a null key or vector, or with a null or
    non-finite component, take no part. Repeated rows count as often as they occur, and
    repeated queries are answered as often. Without rows or queries there are no answers.
    """
    named = lambda df: df.select(F.col(key).cast("long").alias("id"), F.lit(0).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows, queries = named(rows), named(queries)
    # Queries may be vectors of any length too, so both share one space.
    space = measure(rows.unionByName(queries), scale)
    pivots = spread(sample(rows, space, scale, SAMPLE), min(PIVOTS, max(4, space.rows // FEWEST)))

    def nearest(lift):
        def place(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            away = distances(lift(vectors), pivots)
            return away.argmin(1), away.min(1)

        return place

    if len(pivots):
        index = packed(rows, space, scale, nearest(space.lifted), "vector-annuli")
        asked = packed(queries, space, scale, nearest(space.asked), "vector-queries", mixed=True)
        blocks = index.select("block", "cell", "near", "far").orderBy("block").toPandas()
        annuli = Annuli(space, pivots, *(blocks[c].to_numpy() for c in blocks))
        found = answered(asked, index, annuli.home, annuli.scan, annuli.needed, k)
    else:
        found = rows.sparkSession.createDataFrame([], "row long, at int, query_id long, id long, score double")
    best = Window.partitionBy("row", "at").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), as_long("score").alias("score"))
