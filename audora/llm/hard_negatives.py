"""Hard negatives for contrastive training, mined exactly with a multiway tree of split points.

Each node of the tree has several split points, and a vector goes to the subtree of the
nearest one. Between every split point and every sibling's subtree, the node stores the
range of distances. A search for vectors within an annulus around a query drops all
subtrees whose ranges can't meet it, and compares the leaves that are left exactly.

An anchor's positives are its most similar rows with the same label. Its hard negatives
are rows of other labels that are similar too, though less than the positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audora.llm.common import stored
from audora.llm.vector_blocks import PAIR, SLICE, Best, Space, answered, as_long, distances, gathered, integers, measure, met, packed, rows_of, sample, spaced, spread, unpacked

#: Split points are chosen from this many vectors at most; all vectors are indexed and
#: all count for the ranges. A node has ``WAYS`` split points, the tree some ``LEAVES`` leaves.
SAMPLE, WAYS, LEAVES = 1 << 14, 8, 1 << 10


@dataclass(frozen=True)
class Tree:
    """Nodes from the root on: ``points`` of each, and ``below`` each point a node, or a leaf ``-1 - number``."""

    space: Space
    points: list[np.ndarray]
    below: list[np.ndarray]
    leaves: int

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node that lifted vectors come to: its number, theirs, their distances to its points, and the nearest."""
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, here = waiting.pop()
            away = distances(vectors[here], self.points[node])
            nearest = away.argmin(1)
            yield node, here, away, nearest
            for point, child in enumerate(self.below[node]):
                if child >= 0 and (some := here[nearest == point]).size:
                    waiting.append((int(child), some))

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each lifted vector."""
        found = np.zeros(len(vectors), int)
        for node, here, _, nearest in self.descend(vectors):
            found[here] = -1 - self.below[node][nearest]
        return found

    def meeting(self, vectors: np.ndarray, near: np.ndarray, far: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Leaves that can hold vectors between ``near`` and ``far`` from any of the queries."""
        wanted, waiting = np.zeros(self.leaves, bool), [(0, np.arange(len(vectors)))]
        while waiting:
            node, here = waiting.pop()
            away = distances(vectors[here], self.points[node])
            for point, child in enumerate(self.below[node]):
                low, high = ranges[:, node, : away.shape[1], point]
                least, most = np.maximum(low - away, away - high).max(1), (away + high).min(1)
                some = here[(least <= far[here] + self.space.slack) & (most >= near[here] - self.space.slack)]
                if child < 0:
                    wanted[-1 - child] |= bool(len(some))
                elif len(some):
                    waiting.append((int(child), some))
        return np.flatnonzero(wanted)


def plant(points: np.ndarray, space: Space) -> Tree:
    """A tree whose split points come from a sample of lifted vectors, far apart from each other."""
    order = np.random.default_rng(7).permutation(len(points))
    least = max(WAYS, len(points) // min(LEAVES, max(2, space.rows // space.block)))
    found, below, leaves, waiting = [], [], 0, [order]
    while waiting:
        here = waiting.pop(0)
        some = points[here]
        split = spread(some[: 4 * WAYS], WAYS)
        nearest, children = distances(some, split).argmin(1), []
        for point in range(len(split)):
            inside = np.flatnonzero(nearest == point)
            if least < len(inside) < len(some):
                children.append(1 + len(found) + len(waiting))
                waiting.append(here[inside])
            else:
                children.append(-1 - leaves)
                leaves += 1
        found.append(split)
        below.append(np.array(children))
    return Tree(space, found, below, leaves)


def _ranges(rows: DataFrame, tree: Tree, scale: int) -> np.ndarray:
    """Least and greatest distance of each node's split points to all rows of each of its subtrees."""
    space, shape = tree.space, (len(tree.points), WAYS, WAYS)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            for node, _, away, nearest in tree.descend(space.lifted(integers(batch["vector"], scale, space.width)[1])):
                for point in np.unique(nearest):
                    inside, m = away[nearest == point], away.shape[1]
                    near[node, :m, point] = np.minimum(near[node, :m, point], inside.min(0))
                    far[node, :m, point] = np.maximum(far[node, :m, point], inside.max(0))
        place = np.flatnonzero(np.isfinite(near))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(near.flat[place]), pa.array(far.flat[place])], ["place", "near", "far"])

    found = rows.select("vector").mapInArrow(measured, "place long, near double, far double").groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    ranges = np.stack([np.full(shape, np.inf), np.full(shape, -np.inf)])
    for side, column in enumerate(("near", "far")):
        ranges[side].flat[found["place"].to_numpy(int)] = found[column]
    return ranges


@dataclass(frozen=True)
class Leaves:
    """A tree with its ranges, and the blocks that hold each leaf's rows."""

    tree: Tree
    ranges: np.ndarray
    blocks: np.ndarray
    cells: np.ndarray

    def home(self, row: dict) -> int:
        """A block of the leaf that the middle one of a block of queries belongs to."""
        vectors = unpacked(row, self.tree.space)[3]
        leaf = self.tree.leaf(self.tree.space.lifted(vectors[len(vectors) // 2][None]))[0]
        return int(self.blocks[np.argmax(self.cells == leaf)])

    def near(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Blocks that can hold inner products from ``least`` to ``most`` with any of the queries."""
        space = self.tree.space
        far, near = (np.sqrt(np.maximum(np.square(vectors.astype(float)).sum(1) + space.reach - 2 * score, 0)) for score in (least, most))
        return self.blocks[np.isin(self.cells, self.tree.meeting(space.asked(vectors), near, far, self.ranges))]


def _alike(row: dict, best: Best, space: Space) -> None:
    """Add the most similar rows with the same label that a leaf's block holds for each anchor."""
    asking, wanted, _, anchors = unpacked(row, space, "q_")
    ids, labels, _, vectors = unpacked(row, space)
    for part, some in _parts(len(ids), len(asking)):
        scores = anchors[some] @ vectors[part].T
        scores[(wanted[some, None] != labels[part]) | (asking[some, None] == ids[part])] = -np.inf
        best.add(np.arange(len(asking))[some], ids[part], scores)


def _parts(rows: int, anchors: int) -> Iterator[tuple[slice, slice]]:
    """Parts of two blocks whose matrix of scores stays small."""
    return ((slice(i, i + SLICE), slice(j, j + SLICE)) for i in range(0, rows, SLICE) for j in range(0, anchors, SLICE))


def mine(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score`` of each hard negative.

    A score is the inner product with the anchor, with components ``x`` as ``floor(scale * x)``.
    The ``positives`` highest scores of other rows with the anchor's label make pairs; for
    each, the ``negatives`` rows of other labels with the highest scores from ``least`` to
    ``most`` per cent of the positive's are returned. Ties go to the smaller key.

    Rows with a null key, label or vector, or with a null or non-finite component, take no
    part. Repeated rows count as often as they occur, and repeated anchors are answered as
    often. An anchor without positives, or a pair without such negatives, gives no rows.
    """
    named = lambda df: df.where(F.col(label).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    rows, anchors = named(rows), named(anchors)
    space = measure(rows.unionByName(anchors), scale)
    points = sample(rows, space, scale, SAMPLE)
    if not len(points):
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    tree = plant(points, space)
    place = lambda vectors: (tree.leaf(space.lifted(vectors)), np.zeros(len(vectors)))
    index = packed(rows, space, scale, place, "negative-leaves")
    asked = packed(anchors, space, scale, place, "negative-anchors", mixed=True)
    blocks = index.select("block", "cell").orderBy("block").toPandas()
    leaves = Leaves(tree, _ranges(rows, tree, scale), blocks["block"].to_numpy(), blocks["cell"].to_numpy())

    close = lambda row, floors: leaves.near(unpacked(row, space)[3], floors, np.full(len(floors), np.inf))
    similar = answered(asked, index, leaves.home, lambda row, best: _alike(row, best, space), close, positives)
    best = Window.partitionBy("row", "at").orderBy(F.desc("score"), "id")
    pairs = similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    # A block of anchors takes along the scores that its negatives may have.
    windows = pairs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "rank", F.col("id").alias("positive_id"), "score"))).alias("pairs"))
    asked = stored(asked.join(windows, F.col("block") == F.col("row")).drop("row"), "negative-windows")

    def limits(pairs: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair, its anchor's place and the least and highest score of a negative."""
        at, score = np.array([p["at"] for p in pairs]), np.array([p["score"] for p in pairs])
        return at, np.ceil(least * score / 100), np.floor(most * score / 100)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            at, low, high = limits(row["pairs"])
            found = leaves.near(unpacked(row, space)[3][at], low, high)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row["block"])), pa.array(found)], ["asks", "block"])

    def begin(row: dict) -> Best:
        low = limits(row["q_pairs"])[1]
        return Best(len(low), negatives, low)

    def scan(row: dict, best: Best) -> None:
        at, _, high = limits(row["q_pairs"])
        own, vectors = unpacked(row, space, "q_")[1::2]
        ids, labels, _, others = unpacked(row, space)
        for part, some in _parts(len(ids), len(at)):
            scores = vectors[at[some]] @ others[part].T
            scores[(own[at[some], None] == labels[part]) | (scores > high[some, None])] = -np.inf
            best.add(np.arange(len(at))[some], ids[part], scores)

    def end(row: dict, best: Best) -> pa.RecordBatch:
        ids, pair = np.frombuffer(row["q_ids"], np.int64), [row["q_pairs"][i] for i in best.row]
        columns = [np.full(len(pair), row["asks"]), best.row, [ids[p["at"]] for p in pair], [p["positive_id"] for p in pair], [p["score"] for p in pair], best.ids, best.scores]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], FOUND)

    FOUND = ["row", "pair", "anchor_id", "positive_id", "positive", "id", "negative"]
    found = met(spaced(asked.mapInArrow(expand, PAIR)), asked, index).mapInArrow(gathered(begin, scan, end), "row long, pair long, anchor_id long, positive_id long, positive double, id long, negative double")
    hardest = Window.partitionBy("row", "pair").orderBy(F.desc("negative"), "id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), as_long("positive").alias("positive_score"), as_long("negative").alias("negative_score"))
