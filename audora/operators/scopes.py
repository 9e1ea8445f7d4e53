"""Scoped aggregation: every analysis runs once over all rows and once per store.

A scope is ``('all', NULL)`` or ``('store', <store id>)``. Both are computed in
one pass with grouping sets: Spark expands each row into its two scopes and
aggregates partially before the shuffle, so the overall scope (one hot key)
reaches the exchange as one partial row per task, never as raw rows. Rows with
a NULL store count in the overall scope only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE_COLS = ["scope", "store_id"]


def scoped_agg(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    store_col: str = "store_id",
    extra_sets: bool = False,
) -> DataFrame:
    """Aggregate ``aggs`` per scope and ``keys``.

    Returns ``scope, store_id, *keys, <aggs>``. With ``extra_sets`` the result
    also carries the scope totals (keys NULL, ``_key_total`` true), which saves
    a second pass when a share of all rows is needed.
    """
    keys = list(keys)
    sets = [[store_col, *keys], keys]
    if extra_sets and keys:
        sets += [[store_col], []]
    gid_store = F.grouping(store_col)
    key_total = [F.grouping(k) for k in keys]
    grouped = df.groupingSets(sets, store_col, *keys).agg(
        *aggs,
        gid_store.alias("_all"),
        *([(key_total[0] if len(key_total) == 1 else F.greatest(*key_total)).alias("_key_total")] if (extra_sets and keys) else []),
    )
    out = grouped.filter((F.col("_all") == 1) | F.col(store_col).isNotNull()).select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("store")).alias("scope"),
        F.when(F.col("_all") == 0, F.col(store_col)).alias("store_id"),
        *[c for c in grouped.columns if c not in (store_col, "_all")],
    )
    if extra_sets and keys:
        out = out.withColumn("_key_total", F.col("_key_total") == 1)
    return out


def scope_rows(df: DataFrame, store_col: str = "store_id", name: str = "rows") -> DataFrame:
    """Rows per scope: ``scope, store_id, <name>``."""
    return scoped_agg(df, [], [F.count(F.lit(1)).alias(name)], store_col)


def scope_window(*extra: str) -> Window:
    return Window.partitionBy("scope", "store_id", *extra)


def join_scopes(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two scoped results on (scope, store_id), NULL-safe for the overall scope."""
    r = right.withColumnRenamed("scope", "_r_scope").withColumnRenamed("store_id", "_r_store")
    cond = (F.col("scope") == F.col("_r_scope")) & F.col("store_id").eqNullSafe(F.col("_r_store"))
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("join_scopes keeps the left side's scopes: use an inner or left join")
    return left.join(r, cond, how).drop("_r_scope", "_r_store")


def top_k(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows per partition in ``order`` and number them 1..k.

    Spark plans this as a window-group limit, which trims each partition to k
    rows before the shuffle; inputs here are already aggregated.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= k) if k is not None else ranked
