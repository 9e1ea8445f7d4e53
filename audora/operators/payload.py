"""Tolerant parsing, envelope unwrapping and flattening of vendor payloads.

Vendor A answers carry their attributes under optional ``document`` and
``attributes`` wrappers; vendor B answers are a ``fullcontact`` object that is
sometimes encoded once more as a JSON string. Rows are never dropped: a null,
malformed or non-object payload keeps its row and simply has no attributes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audora.functions import json as J

VENDOR_A_PREFIX = "data.document.attributes"


def with_parsed(df: DataFrame, vendor: str, payload_col: str = "payload", flat: bool = False, spelled: bool = False) -> DataFrame:
    """Add ``doc`` (the parsed object, NULL unless ok) and ``parse_status``.

    parse_status is ``null`` (no payload), ``malformed`` (not strict JSON),
    ``not_object`` (valid JSON that is not an object) or ``ok``. For vendor B a
    payload that is a JSON string is decoded once more and the result judged.
    Each step is its own projection so the payload is parsed exactly once.

    With ``flat``, ``nesting`` tells how deep ``doc`` is nested at most, for :func:`with_leaf_nodes`.
    With ``spelled``, numbers become strings, so that ``1.50`` doesn't turn into ``1.5``.
    """
    payload = F.col(payload_col)
    parse = (lambda t: J.parse_strict(J.quoted_numbers(t))) if spelled else J.parse_strict
    staged = df.withColumn("_v0", parse(payload))
    text = payload
    if vendor.upper() == "B":
        staged = staged.withColumn(
            "_inner", F.when(J.first_json_char(payload) == '"', F.try_variant_get(F.col("_v0"), "$", "string"))
        ).withColumn(
            "_v0", F.when(F.col("_inner").isNotNull(), parse(F.col("_inner"))).otherwise(F.col("_v0"))
        )
        text = F.coalesce(F.col("_inner"), payload)
    status = (
        F.when(payload.isNull(), "null")
        .when(F.col("_v0").isNull(), "malformed")
        .when(J.first_json_char(text) != "{", "not_object")
        .otherwise("ok")
    )
    out = staged.withColumn("parse_status", status)
    out = out.withColumn("doc", F.when(F.col("parse_status") == "ok", F.col("_v0")))
    if flat:
        out = out.withColumn("nesting", F.when(F.col("parse_status") == "ok", J.nesting(text)))
    return out.drop("_v0", "_inner")


def with_attributes(df: DataFrame, payload_col: str = "payload", flat: bool = False, spelled: bool = False) -> DataFrame:
    """Vendor A: add ``attrs`` (the attributes object or NULL), ``envelope`` and ``attribute_keys``.

    ``document`` is entered when that key exists, then ``attributes`` when that
    key exists. A present key with a null value counts as present, so it leads
    to no attributes. envelope: ``document.attributes``, ``document``,
    ``attributes``, ``bare`` or ``none``. Every intermediate is a column of
    its own, so no sub-document is extracted or expanded twice. ``flat`` and
    ``spelled`` as in :func:`with_parsed`.
    """
    s = with_parsed(df, "A", payload_col, flat, spelled)
    s = s.withColumn("_docv", J.get(F.col("doc"), ["document"]))
    s = s.withColumn("_d", F.coalesce(F.col("_docv"), F.col("doc")))
    s = s.withColumn("_attr", J.get(F.col("_d"), ["attributes"]))
    s = s.withColumn("_a", F.coalesce(F.col("_attr"), F.when(F.size(J.as_object(F.col("_d"))) > 0, F.col("_d"))))
    s = s.withColumn("_a", F.when(J.is_object(F.col("_a")), F.col("_a")))
    has_doc = F.col("_docv").isNotNull()
    envelope = (
        F.when(F.col("_a").isNull(), "none")
        .when(has_doc & F.col("_attr").isNotNull(), "document.attributes")
        .when(has_doc, "document")
        .when(F.col("_attr").isNotNull(), "attributes")
        .otherwise("bare")
    )
    s = s.select(
        *[c for c in s.columns if not c.startswith("_") and c != "doc"],
        envelope.alias("envelope"),
        F.col("_a").alias("attrs"),
        F.coalesce(F.size(J.as_object(F.col("_a"))), F.lit(0)).cast("bigint").alias("attribute_keys"),
    )
    return s


# --------------------------------------------------------------------------- flatten

_NODES = "array<struct<path: string, jpath: string, node: variant, leaf: boolean>>"


def _expand(n: Column, with_jpath: bool, positions: bool) -> Column:
    """Children of one node, or the node itself marked as a leaf.

    Objects give ``path.key`` (just ``key`` under an empty prefix), arrays give
    ``path[i]``; empty containers give no children and so vanish.
    """
    members = J.as_object(n["node"])
    items = J.as_array(n["node"])

    def member(e: Column) -> Column:
        key = e["key"]
        path = F.when(n["path"] == "", key).otherwise(F.concat(n["path"], F.lit("."), key))
        quoted = F.replace(F.replace(key, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        jpath = F.concat(n["jpath"], F.lit("['"), quoted, F.lit("']")) if with_jpath else n["jpath"]
        return F.struct(path.alias("path"), jpath.alias("jpath"), e["value"].alias("node"), F.lit(False).alias("leaf"))

    def item(e: Column, i: Column) -> Column:
        idx = F.concat(F.lit("["), i.cast("string"), F.lit("]"))
        return F.struct(
            F.concat(n["path"], idx if positions else F.lit("[]")).alias("path"),
            (F.concat(n["jpath"], idx) if with_jpath else n["jpath"]).alias("jpath"),
            e.alias("node"),
            F.lit(False).alias("leaf"),
        )

    self_leaf = F.array(
        F.struct(n["path"].alias("path"), n["jpath"].alias("jpath"), n["node"].alias("node"), F.lit(True).alias("leaf"))
    )
    return F.coalesce(
        F.transform(F.map_entries(members), member),
        F.transform(items, item),
        self_leaf,
    )


def with_leaf_nodes(
    df: DataFrame,
    root_col: str,
    prefix: str,
    out_col: str = "_nodes",
    with_jpath: bool = False,
    keep_leaf: Callable[[Column], Column] | None = None,
    positions: bool = True,
) -> DataFrame:
    """Add ``out_col``: every leaf under ``root_col`` as ``array<struct<path, jpath, node, leaf>>``.

    ``df`` comes from :func:`with_parsed` or :func:`with_attributes` with ``flat``. Each
    row's tree is expanded level by level, as many times as its own ``nesting`` asks for,
    so payloads of any depth are flattened to their last leaf, in streams too. Nothing is
    exploded until the caller does so, once, with ``explode_outer`` and a filter above it:
    a plain ``explode`` makes Spark infer a non-empty filter on this column and evaluate
    it twice. ``jpath`` (the variant path of each leaf) is only built when ``with_jpath``
    is set.

    ``keep_leaf`` (a predicate on the path) drops leaves as soon as they are
    found: a leaf's path never changes, so a leaf that fails it can never be
    wanted. Containers are always kept. Leaves that were found are set aside, so
    that later levels only go through what is still to be expanded.
    Without ``positions``, all items of an array have the same path, ``path[]``.
    """
    root = F.col(root_col)
    first = F.array(F.struct(F.lit(prefix).alias("path"), F.lit("$").alias("jpath"), root.alias("node"), F.lit(False).alias("leaf")))
    start = F.struct(F.array().cast(_NODES).alias("leaves"), first.cast(_NODES).alias("level"))

    def with_found(acc: Column) -> Column:
        return F.concat(acc["leaves"], F.filter(acc["level"], lambda n: n["leaf"] & keep_leaf(n["path"]) if keep_leaf else n["leaf"]))

    def grow(acc: Column, _: Column) -> Column:
        inner = F.filter(acc["level"], lambda n: ~n["leaf"])
        below = F.flatten(F.transform(inner, lambda n: _expand(n, with_jpath, positions)))
        return F.when(F.size(acc["level"]) == 0, acc).otherwise(F.struct(with_found(acc).alias("leaves"), below.alias("level")))

    leaves = F.aggregate(F.sequence(F.lit(0), F.col("nesting")), start, grow, with_found)
    return df.withColumn(out_col, F.when(root.isNotNull(), leaves))


def with_leaves(df: DataFrame, root_col: str, prefix: str, with_jpath: bool = False) -> DataFrame:
    """Add ``leaves``: every leaf under ``root_col`` as ``array<struct<path, jpath, value>>``; NULL without a root.

    ``df`` is parsed with ``flat`` and ``spelled``, so a leaf's value is its text as it is.
    """
    nodes = with_leaf_nodes(df, root_col, prefix, with_jpath=with_jpath)
    texts = F.transform("_nodes", lambda n: F.struct(n["path"].alias("path"), n["jpath"].alias("jpath"), F.try_variant_get(n["node"], "$", "string").alias("value")))
    return nodes.withColumn("leaves", texts).drop("_nodes")


def leaves_of(matches: DataFrame, vendor: str, with_jpath: bool = False) -> DataFrame:
    """Match rows with their flattened payload in ``leaves`` (see :func:`with_leaves`) instead of the payload.

    Vendor A's leaves are those of the attributes object, with paths prefixed
    ``data.document.attributes``; vendor B's are those of the whole (decoded) payload
    object, unprefixed.
    """
    if vendor.upper() == "A":
        rows = with_leaves(with_attributes(matches, flat=True, spelled=True), "attrs", VENDOR_A_PREFIX, with_jpath)
    else:
        rows = with_leaves(with_parsed(matches, "B", flat=True, spelled=True), "doc", "", with_jpath)
    return rows.select(*[c for c in matches.columns if c != "payload"], "leaves")


def _one_row_each(rows: DataFrame) -> DataFrame:
    """One row per leaf: ``record_id, external_store_id, path, jpath, value``."""
    leaves = rows.select("record_id", "external_store_id", F.explode_outer("leaves").alias("leaf")).filter(F.col("leaf").isNotNull())
    return leaves.select("record_id", "external_store_id", "leaf.path", "leaf.jpath", "leaf.value")


def flatten_vendor_a(matches: DataFrame) -> DataFrame:
    """Vendor A leaves of the attributes object, paths prefixed ``data.document.attributes``."""
    return _one_row_each(leaves_of(matches, "A"))


def flatten_vendor_b(matches: DataFrame, with_jpath: bool = False) -> DataFrame:
    """Vendor B leaves of the whole (decoded) payload object, unprefixed."""
    return _one_row_each(leaves_of(matches, "B", with_jpath))


def path_catalogue(matches: DataFrame, vendor: str) -> DataFrame:
    """``path``, ``jpath`` and ``rows``: every leaf path of a vendor's payloads, and in how many rows it occurs.

    ``jpath`` reads the leaf from the parsed payload (for vendor A, from its attributes).
    Keys with dots can give one path two ``jpath``, each with its own rows.
    """
    rows = matches.select("payload")
    if vendor.upper() == "A":
        nodes = with_leaf_nodes(with_attributes(rows, flat=True), "attrs", VENDOR_A_PREFIX, with_jpath=True)
    else:
        nodes = with_leaf_nodes(with_parsed(rows, "B", flat=True), "doc", "", with_jpath=True)
    paths = F.transform("_nodes", lambda n: F.struct(n["path"].alias("path"), n["jpath"].alias("jpath")))
    leaves = nodes.select(F.explode_outer(paths).alias("n")).filter(F.col("n").isNotNull())
    return leaves.groupBy("n.path", "n.jpath").agg(F.count(F.lit(1)).alias("rows"))


def widen(flat: DataFrame, keys: list[str], paths: list[str]) -> DataFrame:
    """One wide row per ``keys`` with one column per path, in the order of ``paths``.

    ``flat`` holds one row per leaf, or one row per payload with all its ``leaves`` (see
    :func:`leaves_of`); those are widened where they are, without a shuffle. The work
    grows with the number of leaves and columns, not with their product.
    """
    if "leaves" not in flat.columns:
        flat = flat.groupBy(*keys).agg(F.collect_list(F.struct("path", "value")).alias("leaves"))
    # Keys with dots can give several leaves one path. Such rows are sorted, and the first value of each path counts.
    repeated = F.size(F.array_distinct(F.col("leaves")["path"])) < F.size("leaves")
    rows = flat.select(*keys, "leaves", repeated.alias("repeated"))
    with_value = F.filter("leaves", lambda n: n["value"].isNotNull())
    rows = rows.withColumn("leaves", F.when(F.col("repeated"), F.array_sort(with_value)).otherwise(F.col("leaves")))
    firsts = F.filter("leaves", lambda n, i: ~n["path"].eqNullSafe(F.get("leaves", i - 1)["path"]))
    leaves = F.when(F.col("repeated"), firsts).otherwise(F.col("leaves"))
    columns = T.StructType([T.StructField(p, T.StringType()) for p in paths])
    # No path may pass for the column in which Spark keeps unreadable records.
    unused = "_" * (1 + max(map(len, paths), default=0))
    wide = F.from_json(F.to_json(F.map_from_arrays(leaves["path"], leaves["value"])), columns, {"columnNameOfCorruptRecord": unused})
    return rows.select(*keys, wide.alias("wide")).select(*keys, "wide.*")


def column_names(paths: list[str], taken: list[str]) -> list[str]:
    """A column name for each path, unique even when case is ignored: ``golf``, ``Golf~2``."""
    used, names = {t.lower() for t in taken}, []
    for path in paths:
        name, n = path, 1
        while name.lower() in used:
            n += 1
            name = f"{path}~{n}"
        used.add(name.lower())
        names.append(name)
    return names
