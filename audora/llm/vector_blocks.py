"""Integer vectors in packed blocks, and exact searches between two blocks.

Vectors are compared by their inner product. To bound it by distances, every indexed
vector gets one more component that gives all of them the same length; queries get a
zero there. The nearest vector is then the one with the highest inner product, and the
triangle inequality holds. Shorter vectors count as padded with zeros.

A search reads whole blocks: one row holds the vectors of a block of queries or of
indexed rows, so that Spark moves few rows and each task multiplies matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.llm.common import bound_batches, stored

#: Rows of a block: at least the first, so that small tables still spread over tasks, and
#: at most the second. Between them, tables have about ``BLOCKS`` blocks.
FEWEST, MOST, BLOCKS = 1 << 11, 1 << 16, 1 << 9

#: Rows that one matrix product takes from a block.
SLICE = 1 << 11

#: A block of queries and the block of the index that it asks.
PAIR = "asks long, block long"

#: Packed blocks: ``cell`` is the part of the index, ``near`` and ``far`` limit ``place`` inside it.
BLOCK = "block long, cell int, near double, far double, ids binary, labels binary, places binary, vectors binary"


@dataclass(frozen=True)
class Space:
    """What is known of all vectors: rows, components, the largest component and squared length."""

    rows: int
    width: int
    largest: float
    reach: float

    @property
    def stored(self) -> str:
        """Number format of stored components."""
        return "<i2" if self.largest < 2**15 else "<f8"

    @property
    def exact(self) -> str:
        """Number format in which inner products are exact; from 2**53 on, they are rounded."""
        return "<f4" if self.reach < 2**24 else "<f8"

    @property
    def slack(self) -> float:
        """Rounding error that distances may have."""
        return 1e-6 * (1 + self.reach**0.5)

    @property
    def block(self) -> int:
        """Rows of a block."""
        return min(MOST, max(FEWEST, self.rows // BLOCKS))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with the component that gives them the length ``reach ** 0.5``."""
        vectors = vectors.astype(float)
        return np.c_[vectors, np.sqrt(np.maximum(self.reach - np.square(vectors).sum(1), 0))]

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Query vectors beside lifted ones."""
        return np.c_[vectors.astype(float), np.zeros(len(vectors))]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    return np.sqrt(np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0))


def integers(column: pa.Array, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of usable vectors, and their components as ``floor(scale * x)``.

    Null vectors and those with a null, infinite or undefined component aren't usable.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(int)
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row, ~np.isfinite(values), len(lengths)) == 0)
    dense = np.zeros((len(lengths), max(lengths.max(initial=0), 1) if width is None else width))
    dense[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(scale * values)
    return np.flatnonzero(usable), dense[usable]


def measure(rows: DataFrame, scale: int) -> Space:
    """The space of all usable vectors of ``rows(id, label, vector)``."""
    bound_batches(rows.sparkSession)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, vectors = integers(batch["vector"], scale)
            if len(found):
                figures = [len(found), vectors.shape[1], np.abs(vectors).max(), np.square(vectors).sum(1).max()]
                yield pa.RecordBatch.from_arrays([pa.array([float(x)]) for x in figures], ["rows", "width", "largest", "reach"])

    parts = rows.select("vector").mapInArrow(summary, "rows double, width double, largest double, reach double")
    n, width, largest, reach = parts.agg(F.sum("rows"), F.max("width"), F.max("largest"), F.max("reach")).first()
    return Space(int(n or 0), int(width or 1), largest or 0.0, reach or 0.0)


def sample(rows: DataFrame, space: Space, scale: int, bound: int) -> np.ndarray:
    """Up to ``bound`` distinct lifted vectors, chosen by a hash of the id."""
    chosen = rows.where("vector is not null").orderBy(F.xxhash64("id"), "id").limit(bound).select("vector").toArrow()
    vectors = [integers(part, scale, space.width)[1] for part in chosen["vector"].chunks]
    return space.lifted(np.unique(np.concatenate(vectors), axis=0)) if vectors else np.zeros((0, space.width + 1))


def spread(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each as far as possible from those chosen before."""
    if len(points) <= count:
        return points
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def packed(rows: DataFrame, space: Space, scale: int, place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], name: str, mixed: bool = False) -> DataFrame:
    """Blocks of ``rows(id, label, vector)``, stored.

    ``place`` gives each vector its cell of the index and its place there. Rows are
    sorted by both, so that a block holds neighbours; cells of any size are cut into
    blocks, also where all their rows are equal. ``mixed`` blocks, which queries use,
    may run on from one cell to the next.
    """
    size = space.block

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, vectors = integers(batch["vector"], scale, space.width)
            if len(found):
                cells, places = place(vectors)
                kept = batch.select(["id", "label"]).take(pa.array(found))
                raw = pa.array([v.tobytes() for v in vectors.astype(space.stored)], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cells, pa.int32()), pa.array(places, pa.float64()), raw], ["id", "label", "cell", "place", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = 0, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if len(waiting) >= size:
                *full, waiting = _cells(waiting, size, mixed)
                for part in full:
                    yield _block(part, number)
                    number += 1
        for part in [] if waiting is None else _cells(waiting, size, mixed):
            yield _block(part, number)
            number += 1

    order = ["cell", "place", "id"]
    flat = rows.where("id is not null").mapInArrow(placed, "id long, label long, cell int, place double, vector binary")
    blocks = flat.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, BLOCK)
    numbered = blocks.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block"))
    return stored(numbered, name)


def _cells(rows: pa.Table, size: int, mixed: bool) -> list[pa.Table]:
    """Sorted rows cut after every ``size`` rows and, unless ``mixed``, where the cell changes."""
    changes = [] if mixed else np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1
    starts = np.r_[0, changes, len(rows)].astype(int)
    return [rows.slice(i, min(size, end - i)) for start, end in zip(starts[:-1], starts[1:], strict=True) for i in range(start, end, size)]


def _block(rows: pa.Table, number: int) -> pa.RecordBatch:
    places = rows["place"].to_numpy()
    data = [rows["id"].to_numpy().tobytes(), pc.fill_null(rows["label"], 0).to_numpy().tobytes(), places.tobytes(), b"".join(rows["vector"].to_pylist())]
    columns = [pa.array([number], pa.int64()), rows["cell"].slice(0, 1).combine_chunks(), pa.array([places[0]]), pa.array([places[-1]])]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([x], pa.binary()) for x in data)], ["block", "cell", "near", "far", "ids", "labels", "places", "vectors"])


def unpacked(row: dict, space: Space, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``ids``, ``labels``, ``places`` and ``vectors`` of a block."""
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    vectors = np.frombuffer(row[prefix + "vectors"], space.stored).reshape(len(ids), space.width)
    return ids, np.frombuffer(row[prefix + "labels"], np.int64), np.frombuffer(row[prefix + "places"], np.float64), vectors.astype(space.exact)


def highest(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, ties to the smaller id, in order."""
    order = np.lexsort((ids, -scores, row))
    starts = np.r_[True, np.diff(row[order]) != 0] if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[rank < k]


class Best:
    """The ``k`` highest scores seen of each of ``n`` searches; lower scores than ``floor`` never count."""

    def __init__(self, n: int, k: int, floor: np.ndarray | None = None):
        self.k, self.floor = k, np.full(n, -np.inf) if floor is None else floor.copy()
        self.row, self.ids, self.scores = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a matrix of scores of the searches ``rows`` with ``ids``; -inf marks what doesn't count."""
        hits = (scores >= self.floor[rows, None]) & (scores > -np.inf)
        if self.k < scores.shape[1] and hits.sum() > 4 * self.k * len(rows):
            cut = scores.shape[1] - self.k
            hits &= scores >= np.partition(scores, cut, axis=1)[:, cut, None]
        at, column = np.nonzero(hits)
        if not len(at):
            return
        row, found, value = np.r_[self.row, rows[at]], np.r_[self.ids, ids[column]], np.r_[self.scores, scores[at, column]]
        kept = highest(row, found, value, self.k)
        self.row, self.ids, self.scores = row[kept], found[kept], value[kept]
        full = np.flatnonzero(np.bincount(self.row, minlength=len(self.floor)) == self.k)
        least = np.full(len(self.floor), np.inf)
        np.minimum.at(least, self.row, self.scores)
        self.floor[full] = np.maximum(self.floor[full], least[full])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of packed blocks, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def gathered(begin: Callable[[dict], Best], scan: Callable[[dict, Best], None], end: Callable[[dict, Best], pa.RecordBatch]):
    """Scans pairs of blocks, and returns what neighbouring pairs with the same queries found together."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, best = None, None
        for row in rows_of(batches):
            if last is None or row["asks"] != last["asks"]:
                if last is not None:
                    yield end(last, best)
                best = begin(row)
            scan(row, best)
            last = row
        if last is not None:
            yield end(last, best)

    return visit


def spaced(pairs: DataFrame) -> DataFrame:
    """Pairs of blocks dealt to many tasks: there are few of them, but each is much work."""
    tasks = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs.sparkSession.sparkContext.defaultParallelism)
    return pairs.repartition(tasks, "block", "asks").sortWithinPartitions("asks")


def met(pairs: DataFrame, queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """``pairs(asks, block)`` with what both blocks hold; columns of queries start with ``q_``."""
    left = queries.select(F.col("block").alias("asks"), *(F.col(c).alias(f"q_{c}") for c in queries.columns if c != "block"))
    return pairs.join(left, "asks").join(blocks, "block")


def answered(
    asked: DataFrame,
    index: DataFrame,
    home: Callable[[dict], int],
    scan: Callable[[dict, Best], None],
    needed: Callable[[dict, np.ndarray], np.ndarray],
    k: int,
) -> DataFrame:
    """Answers ``(row, at, query_id, id, score)`` of the index to blocks of queries, the best of each among them.

    ``scan`` compares a block of queries with a block of the index. The first one is the
    ``home`` of the queries' middle vector. Its answers set the scores that others must
    reach; ``needed`` then tells which blocks can reach them. Queries are named by their
    block ``row`` and their place ``at`` in it.
    """
    kept = ["ids", "labels", "places", "vectors"]
    answer = pa.struct([("at", pa.int32()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("block", pa.int64()), ("home", pa.int64()), ("floors", pa.binary()), ("answers", pa.list_(answer)), *((c, pa.binary()) for c in kept)])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield pa.RecordBatch.from_pydict({"asks": [row["block"]], "block": [home(row)]})

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids = np.frombuffer(row["q_ids"], np.int64)
            best = Best(len(ids), k)
            scan(row, best)
            answers = [{"at": int(r), "query_id": int(ids[r]), "id": int(i), "score": float(s)} for r, i, s in zip(best.row, best.ids, best.scores, strict=True)]
            yield pa.RecordBatch.from_pylist([{"block": row["asks"], "home": row["block"], "floors": best.floor.tobytes(), "answers": answers} | {c: row[f"q_{c}"] for c in kept}], schema)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = needed(row, np.frombuffer(row["floors"]))
            found = found[found != row["home"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row["block"])), pa.array(found)], ["asks", "block"])

    def begin(row: dict) -> Best:
        floors = np.frombuffer(row["q_floors"])
        return Best(len(floors), k, floors)

    def end(row: dict, best: Best) -> pa.RecordBatch:
        ids = np.frombuffer(row["q_ids"], np.int64)
        columns = [np.full(len(best.row), row["asks"]), best.row.astype(np.int32), ids[best.row], best.ids, best.scores]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "at", "query_id", "id", "score"])

    types = f"block long, home long, floors binary, answers array<struct<at: int, query_id: long, id: long, score: double>>, {', '.join(f'{c} binary' for c in kept)}"
    first = stored(met(asked.mapInArrow(choose, PAIR), asked, index).mapInArrow(start, types), "vector-first-answers")
    wider = first.drop("answers").mapInArrow(expand, PAIR)
    found = met(spaced(wider), first.drop("answers"), index).mapInArrow(gathered(begin, scan, end), "row long, at int, query_id long, id long, score double")
    early = first.select(F.col("block").alias("row"), F.explode("answers").alias("answer")).select("row", "answer.*")
    return early.unionByName(found)


def as_long(column: str) -> Column:
    """Scores as long numbers; beyond the range of a long, its limits."""
    limit = float(2**63 - 1024)
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col(column))).cast("long")
