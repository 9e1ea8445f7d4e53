"""The trie of all conversations' beginnings, with totals over its subtrees.

Conversations that begin with the same turns share nodes, so a serving or training job
can compute a shared beginning once. Totals over subtrees come from a centroid
decomposition: the node that halves a component is taken out, the total of what hangs
below it is added to every node on the path up to the component's top, and the parts that
are left are treated alike. A node is thus touched a logarithmic number of times,
whether the trie is a long chain or a wide star. Large components are split by joins,
small ones inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audora.llm.common import stored

#: Nodes of a component that one task may decompose.
COMPONENT = 100_000

#: Conversations whose ids one string lists before it is hashed.
LISTED = 100_000

#: The empty sequence, named like other nodes.
ROOT = "struct(0L as x, 0L as y)"


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with each turn's ``place`` in its conversation, from 1, and the conversation's ``length``.

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts
    become empty. Rows are sorted by ranges, so that one conversation may be longer than
    a task can hold.
    """
    kept = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    # Repeated rows are told apart, so that also a great many of them spread over ranges.
    spread = kept.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row").sortWithinPartitions(*order)
    ranged = stored(spread.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)), "sorted-turns")
    # Only conversations at the edge of a range go on in the next one.
    parts = ranged.groupBy("conv_id", "range").agg(F.count("*").alias("rows"))
    edges = ranged.groupBy("range").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    edges = edges.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("conv_id")).groupBy("conv_id").count().where("count > 1").select("conv_id")
    own = Window.partitionBy("conv_id")
    before = own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = parts.join(F.broadcast(edges), "conv_id").select("conv_id", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"), F.sum("rows").over(own).alias("all"))
    here = Window.partitionBy("conv_id", "range")
    numbered = ranged.withColumn("place", F.row_number().over(here.orderBy("row"))).withColumn("length", F.count("*").over(here))
    joined = numbered.join(F.broadcast(cut), ["conv_id", "range"], "left")
    return joined.select("conv_id", "turn", "role", "text", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), F.coalesce("all", "length").alias("length"), "range")


def build(turns: DataFrame, conversations: DataFrame | None = None, component: int = COMPONENT) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, with null ids left out;
    ``conversations`` may name further ones without turns in ``conv_id``. Returns

    * ``conv_id``, the smallest conversation that begins with the sequence, and ``depth``, its number of turns: together they name a node;
    * ``parent_conv_id`` of the node one turn shorter, null for the empty sequence;
    * ``n_convs`` that begin so, and ``n_children``, the ways in which they go on;
    * ``n_leaves``, childless nodes of the subtree, its top included;
    * ``saved_tokens``, the UTF-8 bytes of last turns that the subtree's nodes spare, as each is shared by all its conversations;
    * ``ends_sha256``, the digest of the comma-joined ids of conversations that end here.

    Without conversations there are no rows. Columns beyond those named are ignored.
    """
    turns = turns.where("conv_id is not null")
    steps = _steps(turns)
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.first("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns"),
    )
    everyone = turns.select("conv_id").unionByName(conversations.where("conv_id is not null").select("conv_id")) if conversations is not None else turns.select("conv_id")
    everyone = stored(everyone.distinct(), "conversation-ids")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, "parent", "left").withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    # The empty sequence is taken out first: what is left falls apart by first turns.
    first = steps.where("depth = 1").select("conv_id", F.col("node").alias("part"))
    nodes = stored(nodes.join(first, "conv_id"), "trie-nodes")
    totals = rolled_up(nodes, steps, component)
    zero, one, none = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("long")
    whole = everyone.select("conv_id", one.alias("convs"), zero.alias("starts"), zero.alias("leaves"), zero.alias("saved"))
    whole = whole.unionByName(nodes.select(none.alias("conv_id"), zero.alias("convs"), (F.col("depth") == 1).cast("long").alias("starts"), "leaves", "saved"))
    whole = stored(whole.agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("convs", "starts", "leaves", "saved"))).where("convs > 0"), "trie-root")
    top = whole.select(
        F.expr(ROOT).alias("node"), "conv_id", zero.alias("depth"), none.alias("parent_conv_id"), F.col("convs").alias("n_convs"), F.col("starts").alias("n_children"),
        F.greatest("leaves", one).alias("n_leaves"), F.col("saved").alias("saved_tokens"),
    )
    found = nodes.join(totals, ["conv_id", "depth"]).select(
        "node", "conv_id", "depth", F.coalesce("parent_conv_id", whole.select("conv_id").scalar()).alias("parent_conv_id"), "n_convs", "n_children",
        F.col("all_leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"),
    )
    silent = everyone.join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = _digests(steps.where("depth = length").select("node", "conv_id").unionByName(silent.select(F.expr(ROOT).alias("node"), "conv_id")))
    return found.unionByName(top).join(ends, "node", "left").fillna(sha256().hexdigest(), ["ends_sha256"]).drop("node")


def _steps(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, length, bytes, node, parent``: the nodes that each conversation passes.

    A node is named by 128 bits: the exclusive or of a hash of each turn and its place.
    """
    numbered = number_turns(turns)
    mark = lambda seed: F.xxhash64(F.lit(seed), F.col("place"), F.col("role"), F.col("text"))
    rows = numbered.select("conv_id", "range", F.col("place").cast("long").alias("depth"), F.col("length").cast("long").alias("length"), F.octet_length("text").cast("long").alias("bytes"), mark("x").alias("hx"), mark("y").alias("hy"))
    # A conversation that spans ranges takes over what earlier ranges add up to.
    parts = rows.where("length > 1").groupBy("conv_id", "range").agg(F.count("*").alias("rows"), F.first("length").alias("length"), F.bit_xor("hx").alias("hx"), F.bit_xor("hy").alias("hy")).where("rows < length")
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = parts.select("conv_id", "range", F.bit_xor("hx").over(before).alias("ex"), F.bit_xor("hy").over(before).alias("ey"))
    here = Window.partitionBy("conv_id", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda turn, earlier: F.bit_xor(turn).over(here).bitwiseXOR(F.coalesce(earlier, F.lit(0)))
    named = rows.join(F.broadcast(cut), ["conv_id", "range"], "left").withColumn("x", running("hx", "ex")).withColumn("y", running("hy", "ey"))
    parent = F.struct(F.col("x").bitwiseXOR(F.col("hx")).alias("x"), F.col("y").bitwiseXOR(F.col("hy")).alias("y"))
    return stored(named.select("conv_id", "depth", "length", "bytes", F.struct("x", "y").alias("node"), parent.alias("parent")), "trie-steps")


def rolled_up(nodes: DataFrame, steps: DataFrame, component: int = COMPONENT) -> DataFrame:
    """``conv_id``, ``depth``, ``all_leaves`` and ``all_saved``: totals of ``leaves`` and ``saved`` over each node's subtree.

    ``nodes`` also have ``node``, ``parent_conv_id``, ``turns`` (of all conversations at or
    below the node, which balances the splits) and ``part``, the top of their component.
    """
    columns = ["node", "conv_id", "depth", "parent_conv_id", "turns", "leaves", "saved", "part"]
    rest, small, added = nodes.select(columns), [], []
    while True:
        large = stored(rest.groupBy("part").agg(F.count("*").alias("nodes"), F.max("turns").alias("all"), F.min("depth").alias("top")).where(F.col("nodes") > component), "large-components")
        if large.isEmpty():
            small.append(rest)
            break
        small.append(rest.join(large, "part", "left_anti"))
        rest, more = _split(rest.join(large, "part"), steps, columns)
        added.append(more)
    within = small[0]
    for part in small[1:]:
        within = within.unionByName(part)
    flat = within.select(F.col("part.x").alias("x"), F.col("part.y").alias("y"), "conv_id", "depth", "parent_conv_id", "turns", "leaves", "saved")
    totals = flat.repartition("x", "y").sortWithinPartitions("x", "y").mapInArrow(_decomposed(component), TOTALS)
    if not added:
        return totals
    for more in added:
        totals = totals.unionByName(more)
    return totals.groupBy("conv_id", "depth").agg(F.sum("all_leaves").alias("all_leaves"), F.sum("all_saved").alias("all_saved"))


TOTALS = "conv_id long, depth long, all_leaves long, all_saved long"


def _split(nodes: DataFrame, steps: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of each component: the nodes with their new components, and what to add to totals."""
    # Nodes with more than half of a component's turns form a path down from its top.
    heavy = nodes.where(F.col("turns") * 2 > F.col("all")).groupBy("part")
    lowest = heavy.agg(F.min_by(F.struct(F.col("conv_id").alias("c_conv"), F.col("depth").alias("c_depth"), F.col("node").alias("c_node"), F.col("turns").alias("c_turns"), "top"), "turns").alias("c"))
    centroids = stored(lowest.select("part", "c.*"), "centroids")
    # The step after the centroid's depth tells whether a node's conversation went through it, and where to.
    onward = steps.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("parent").alias("via"), F.col("node").alias("to"))
    placed = nodes.drop("top").join(centroids, "part").join(onward, ["conv_id", "c_depth"], "left")
    under = (F.col("depth") > F.col("c_depth")) & F.col("via").eqNullSafe(F.col("c_node"))
    placed = stored(placed.withColumn("under", under).withColumn("is", F.col("node") == F.col("c_node")), "split-components")
    total = lambda column, where: F.sum(F.when(where, F.col(column)).otherwise(0))
    sums = placed.groupBy("part").agg(*(total(c, F.col("under") | F.col("is")).alias(f"all_{c}") for c in ("leaves", "saved")), *(total(c, F.col("under")).alias(f"below_{c}") for c in ("leaves", "saved")))
    sums = stored(sums.join(centroids, "part"), "centroid-totals")
    path = steps.select(F.col("conv_id").alias("c_conv"), "depth", F.col("node").alias("on")).join(sums, "c_conv").where(F.col("depth").between(F.col("top"), F.col("c_depth") - 1))
    path = stored(path.select("on", "c_turns", "all_leaves", "all_saved"), "centroid-paths")
    above = nodes.join(path, F.col("node") == F.col("on")).select("conv_id", "depth", "all_leaves", "all_saved")
    more = above.unionByName(sums.select(F.col("c_conv").alias("conv_id"), F.col("c_depth").alias("depth"), F.col("below_leaves").alias("all_leaves"), F.col("below_saved").alias("all_saved")))
    lighter = placed.drop("c_turns").join(path.select("on", "c_turns"), F.col("node") == F.col("on"), "left")
    part = F.when(F.col("under"), F.col("to")).when(F.col("is"), F.col("node")).otherwise(F.col("part"))
    left = lighter.withColumn("part", part).withColumn("turns", F.col("turns") - F.coalesce("c_turns", F.lit(0))).select(columns)
    return stored(left, "trie-components"), more


def _decomposed(component: int):
    """Totals of whole components, which arrive one after another."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            # Rows of the last component may go on in the next batch.
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            last = len(batch) - int(((x == x[-1]) & (y == y[-1]))[::-1].cumprod().sum()) if len(batch) else 0
            if rows >= component and last:
                yield _answer(waiting + [batch.slice(0, last)])
                waiting, rows, batch = [], 0, batch.slice(last)
            waiting.append(batch)
            rows += len(batch)
        if rows:
            yield _answer(waiting)

    return totals


def _answer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    conv, depth, above, part_x, part_y, turns, leaves, saved = (table[c].to_pylist() for c in ("conv_id", "depth", "parent_conv_id", "x", "y", "turns", "leaves", "saved"))
    number = {key: i for i, key in enumerate(zip(conv, depth, part_x, part_y, strict=True))}
    parents = [number.get(key, -1) for key in zip(above, (d - 1 for d in depth), part_x, part_y, strict=True)]
    all_leaves, all_saved = subtree_totals(parents, turns, [leaves, saved])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (conv, depth, all_leaves, all_saved)], ["conv_id", "depth", "all_leaves", "all_saved"])


def subtree_totals(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of each of ``values`` over every node's subtree, by centroid decomposition.

    ``parents`` are node numbers, -1 above the top of a tree. ``weights`` are positive
    totals over each subtree already; they find the node that halves a component.
    """
    totals, weights, out = [list(v) for v in values], list(weights), [False] * len(parents)
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)

    def split(top: int) -> list[int]:
        """Complete the totals inside one component, and return the component's own."""
        centroid, half = top, weights[top] / 2
        while (heavy := next((c for c in children[centroid] if not out[c] and weights[c] > half), None)) is not None:
            centroid = heavy
        own = [v[centroid] for v in values]
        out[centroid] = True
        for child in children[centroid]:
            if not out[child]:
                for i, below in enumerate(split(child)):
                    own[i] += below
                    totals[i][centroid] += below
        if centroid == top:
            return own
        node, weight = centroid, weights[centroid]
        while node != top:
            node = parents[node]
            weights[node] -= weight
            for i, below in enumerate(own):
                totals[i][node] += below
        return [a + b for a, b in zip(own, split(top), strict=True)]

    for node, parent in enumerate(parents):
        if parent < 0:
            split(node)
    return totals


def _digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of ``ends(node, conv_id)``; ids are hashed in order, a bounded part at a time."""
    block = F.floor(F.col("conv_id") / LISTED)
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("node", block.alias("block")).agg(listed.alias("ids")).select("node.x", "node.y", "block", "ids")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if (x, y) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (x, y), sha256(ids.encode())
            yield _named(done)
        if last:
            yield _named([(*last, digest.hexdigest())])

    def _named(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["x", "y", "ends_sha256"])

    found = parts.repartition("x", "y").sortWithinPartitions("x", "y", "block").mapInArrow(hashed, "x long, y long, ends_sha256 string")
    return found.select(F.struct("x", "y").alias("node"), "ends_sha256")
