"""Watches which fields the vendors' answers have, month by month.

Reports read fields by their paths. When a vendor drops a field, renames it or sends text
instead of numbers, they go on with nulls; the shares computed here show it at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions.numbers import pct
from audora.operators.payload import VENDOR_A_PREFIX, with_attributes, with_leaf_nodes, with_parsed
from audora.session import materialize


def _leaf_type(node: Column) -> Column:
    kind = J.json_type(node)
    return F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")


def fields_by_month(matches: DataFrame, vendor: str) -> DataFrame:
    """``month, fields`` of each answer: its distinct ``(path, type)``, with ``[]`` for any array position.

    Rows without ``created_at`` or without a single value aren't answers.
    """
    rows = matches.select("payload", F.trunc("created_at", "month").alias("month")).filter(F.col("month").isNotNull())
    if vendor == "A":
        nodes = with_leaf_nodes(with_attributes(rows, flat=True), "attrs", VENDOR_A_PREFIX, positions=False)
    else:
        nodes = with_leaf_nodes(with_parsed(rows, "B", flat=True), "doc", "", positions=False)
    fields = F.array_distinct(F.transform("_nodes", lambda n: F.struct(n["path"].alias("path"), _leaf_type(n["node"]).alias("type"))))
    return nodes.select("month", fields.alias("fields"))


def field_shares(a: DataFrame, b: DataFrame) -> DataFrame:
    """``vendor, path, type, month, answers, found, pct, previous_pct``.

    ``pct`` is the share of the vendor's answers of a month that hold the path with this
    type, ``previous_pct`` that of the month before in which the vendor answered. Fields
    seen in any month are listed for all, with zeros where they are absent.
    """
    none = F.lit(None).cast("string")
    # An entry without a path stands for the answer itself, so that one count gives both figures.
    answer = F.array(F.struct(none.alias("path"), none.alias("type")))
    parts = [
        fields_by_month(matches, vendor).select(F.lit(vendor).alias("vendor"), "month", F.explode_outer(F.when(F.size("fields") > 0, F.concat(answer, "fields"))).alias("f"))
        for vendor, matches in (("A", a), ("B", b))
    ]
    seen = parts[0].unionByName(parts[1]).filter(F.col("f").isNotNull())
    counts = materialize(seen.groupBy("vendor", "month", "f.path", "f.type").agg(F.count(F.lit(1)).alias("found")))
    months = counts.filter("path is null").groupBy("vendor").agg(F.collect_list(F.struct("month", F.col("found").alias("answers"))).alias("months"))
    fields = counts.filter("path is not null").select("vendor", "path", "type").distinct()
    every = fields.join(months, "vendor").select("vendor", "path", "type", F.inline("months"))
    shares = every.join(counts, ["vendor", "path", "type", "month"], "left").withColumn("found", F.coalesce("found", F.lit(0)))
    before = F.lag("pct").over(Window.partitionBy("vendor", "path", "type").orderBy("month"))
    return shares.withColumn("pct", pct(F.col("found"), F.col("answers"))).select("vendor", "path", "type", "month", "answers", "found", "pct", before.alias("previous_pct"))
