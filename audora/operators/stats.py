"""Generic scoped statistics: frequencies, histograms, brackets and quantiles.

Inputs are DataFrames with a ``store_id`` column and a value column; outputs
start with ``scope, store_id``. Row-level data is only ever aggregated (with
partial aggregation before each shuffle); windows run on aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audora.operators.scopes import scoped_agg, top_k
from audora.session import materialize


def with_scopes(df: DataFrame, store_col: str = "store_id") -> DataFrame:
    """Each row once per scope it belongs to: ``('all', NULL)`` and, with a store, ``('store', id)``.

    Used where a per-scope parameter (a range, a rank) must be joined back to
    rows before aggregating; the join side is one row per scope.
    """
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("_sid")),
        F.struct(F.lit("store").alias("scope"), F.col(store_col).alias("_sid")),
    )
    rest = [c for c in df.columns if c != store_col]
    return (
        df.select(*rest, F.inline(scopes))
        .filter((F.col("scope") == "all") | F.col("_sid").isNotNull())
        .withColumnRenamed("_sid", "store_id")
    )


def store_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows (``c``) per store and values of ``cols``, kept in the checkpoint folder.

    Histograms and quantiles need several passes; they make them over these
    counts, so the rows behind them are read once and never copied per scope.
    """
    return materialize(df.groupBy("store_id", *cols).agg(F.count(F.lit(1)).alias("c")))


def scoped_value_counts(
    df: DataFrame,
    value_col: str,
    count_name: str = "users",
    keep_nulls: bool = False,
    total_name: str | None = None,
    known_name: str | None = None,
) -> DataFrame:
    """Rows per scope and value, optionally with the scope's row total and non-null total.

    One aggregation: the grouping sets include the per-scope totals, so the
    denominators cost no second scan.
    """
    need_totals = total_name is not None or known_name is not None
    agg = scoped_agg(df, [value_col], [F.count(F.lit(1)).alias(count_name)], extra_sets=need_totals)
    if not need_totals:
        return agg if keep_nulls else agg.filter(F.col(value_col).isNotNull())
    w = Window.partitionBy("scope", "store_id")
    out = agg
    if total_name:
        out = out.withColumn(total_name, F.max(F.when(F.col("_key_total"), F.col(count_name))).over(w))
    if known_name:
        known = F.when(~F.col("_key_total") & F.col(value_col).isNotNull(), F.col(count_name))
        out = out.withColumn(known_name, F.sum(known).over(w))
    out = out.filter(~F.col("_key_total")).drop("_key_total")
    return out if keep_nulls else out.filter(F.col(value_col).isNotNull())


def top_values(
    df: DataFrame,
    value_col: str,
    k: int,
    count_name: str = "users",
    extra_partition: Sequence[str] = (),
) -> DataFrame:
    """The k most frequent values per scope (ties by value ascending), ranked 1..k."""
    return top_k(
        df,
        ["scope", "store_id", *extra_partition],
        [F.col(count_name).desc(), F.col(value_col).asc()],
        k,
    )


def _histogram_edges(stats: DataFrame, n_bins: int | Callable[[Column, Column], Column]) -> DataFrame:
    lo, hi = F.col("min_v"), F.col("max_v")
    same = lo == hi
    n = F.lit(n_bins) if isinstance(n_bins, int) else n_bins(lo, hi)
    return stats.select(
        "scope",
        "store_id",
        *[c for c in stats.columns if c not in ("scope", "store_id", "min_v", "max_v")],
        F.when(same, lo - 0.5).otherwise(lo).alias("h_lo"),
        F.when(same, hi + 0.5).otherwise(hi).alias("h_hi"),
        n.cast("int").alias("h_n"),
    )


def equal_width_histogram(
    df: DataFrame,
    value_col: str,
    n_bins: int | Callable[[Column, Column], Column] = 30,
    group_cols: Sequence[str] = (),
    count_name: str = "users",
) -> DataFrame:
    """Equal-width bins over each scope's own min..max, all bins returned.

    Bin b holds ``lo + b*w <= x < lo + (b+1)*w``; the last bin also holds the
    maximum; when min = max the range is widened by 0.5 each way. ``n_bins``
    is a number or a function of (min, max) giving one per scope.
    """
    counted = store_counts(df, [*group_cols, value_col]).filter(F.col(value_col).isNotNull())
    stats = scoped_agg(counted, list(group_cols), [F.min(value_col).alias("min_v"), F.max(value_col).alias("max_v")])
    edges = _histogram_edges(stats.filter(F.col("min_v").isNotNull()), n_bins)
    keys = ["scope", "store_id", *group_cols]
    cond = [F.col(f"v.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
    # One row per scope on the right: Spark's adaptive planner broadcasts it
    # once the aggregate has run and its real size is known.
    tagged = with_scopes(counted).alias("v").join(edges.alias("e"), cond)
    x = F.col(f"v.{value_col}")
    lo, hi, n = F.col("e.h_lo"), F.col("e.h_hi"), F.col("e.h_n")
    raw = F.floor((x - lo) * (n / (hi - lo)))
    bin_no = F.least(F.greatest(raw, F.lit(0)), n - 1).cast("int")
    counts = (
        tagged.groupBy(*[F.col(f"v.{k}").alias(k) for k in keys], bin_no.alias("bin"))
        .agg(F.sum("v.c").alias(count_name))
        .alias("c")
    )
    all_bins = edges.select(
        *keys, "h_lo", "h_hi", "h_n", F.explode(F.sequence(F.lit(0), F.col("h_n") - 1)).alias("bin")
    ).alias("b")
    on = [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys] + [F.col("b.bin") == F.col("c.bin")]
    width = (F.col("b.h_hi") - F.col("b.h_lo")) / F.col("b.h_n")
    b = F.col("b.bin")
    return all_bins.join(counts, on, "left").select(
        *[F.col(f"b.{k}").alias(k) for k in keys],
        b.alias("bin"),
        (F.col("b.h_lo") + b * width).alias("bin_lo"),
        F.when(b == F.col("b.h_n") - 1, F.col("b.h_hi")).otherwise(F.col("b.h_lo") + (b + 1) * width).alias("bin_hi"),
        F.coalesce(F.col(f"c.{count_name}"), F.lit(0)).cast("bigint").alias(count_name),
    )


def bracket_number(value: Column, edges: Sequence[float]) -> Column:
    """1-based right-closed bracket: (e0, e1] -> 1, ..., above the last edge -> len(edges).

    Values at or below the first edge fall in no bracket (NULL).
    """
    expr = None
    for i, upper in enumerate(edges[1:], start=1):
        cond = (value > edges[i - 1]) & (value <= upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = value > edges[-1]
    expr = F.when(last, F.lit(len(edges))) if expr is None else expr.when(last, F.lit(len(edges)))
    return expr


def bracket_counts(
    df: DataFrame,
    value_col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    count_name: str = "users",
) -> DataFrame:
    """Users per right-closed bracket per scope; every bracket shown, empty ones 0.

    Scopes appear when they hold at least one non-null value.
    """
    values = df.withColumn("bracket_no", bracket_number(F.col(value_col), edges))
    counts = scoped_agg(values, ["bracket_no"], [F.count(F.lit(1)).alias(count_name), F.count(value_col).alias("_known")])
    scopes = counts.groupBy("scope", "store_id").agg(F.sum("_known").alias("_known")).filter(F.col("_known") > 0)
    brackets = F.array(*[F.struct(F.lit(i + 1).alias("bracket_no"), F.lit(lbl).alias("bracket")) for i, lbl in enumerate(labels)])
    grid = scopes.select("scope", "store_id", F.inline(brackets)).alias("g")
    hits = counts.filter(F.col("bracket_no").isNotNull()).alias("h")
    cond = (
        (F.col("g.scope") == F.col("h.scope"))
        & F.col("g.store_id").eqNullSafe(F.col("h.store_id"))
        & (F.col("g.bracket_no") == F.col("h.bracket_no"))
    )
    return grid.join(hits, cond, "left").select(
        F.col("g.scope").alias("scope"),
        F.col("g.store_id").alias("store_id"),
        F.col("g.bracket_no").cast("int").alias("bracket_no"),
        F.col("g.bracket").alias("bracket"),
        F.coalesce(F.col(f"h.{count_name}"), F.lit(0)).cast("bigint").alias(count_name),
    )


def ranked_values(
    counts: DataFrame, keys: Sequence[str], value_col: str, buckets: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Give each distinct value its 0-based rank range ``[cum_start, cum_end)`` within its group.

    ``counts`` holds ``keys, value_col, c`` (rows per distinct value). A
    sketch per group splits the distinct values into about ``buckets``
    ranges; a window over the per-bucket totals (at most ``buckets`` rows
    per group) gives each bucket's offset, and the running count runs inside
    a bucket only. No task ever holds all distinct values of a group, so a
    scope with a third of all rows still spreads over many tasks. Exact: the
    sketch only decides where buckets split, never a value's rank.
    """
    keys = list(keys)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value_col, fractions, accuracy).alias("_bounds"))
    cv = counts.alias("cv")
    b = bounds.alias("b")
    on = [F.col(f"cv.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    # One row per group on the right: adaptive execution broadcasts it once its size is known.
    tagged = cv.join(b, on).select(
        *[F.col(f"cv.{k}").alias(k) for k in keys],
        F.col(f"cv.{value_col}").alias(value_col),
        F.col("cv.c").alias("c"),
        F.size(F.filter(F.col("b._bounds"), lambda x: x < F.col(f"cv.{value_col}"))).alias("_bucket"),
    )
    totals = tagged.groupBy(*keys, "_bucket").agg(F.sum("c").alias("_bc"))
    w_group = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_bc").over(w_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bc").over(w_group).alias("n"),
    ).alias("o")
    t = tagged.alias("t")
    on2 = [F.col(f"t.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys] + [F.col("t._bucket") == F.col("o._bucket")]
    joined = t.join(offsets, on2).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col(f"t.{value_col}").alias(value_col), F.col("t.c").alias("c"),
        F.col("t._bucket").alias("_bucket"), F.col("o._offset").alias("_offset"), F.col("o.n").alias("n"),
    )
    w_run = Window.partitionBy(*keys, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("cum_end", F.col("_offset") + F.sum("c").over(w_run)).withColumn(
        "cum_start", F.col("cum_end") - F.col("c")
    )


def quantiles_from_ranks(ranked: DataFrame, keys: Sequence[str], value_col: str, probs, names) -> DataFrame:
    """Linear-interpolation quantiles from :func:`ranked_values` output, one row per group."""

    def covers(r: Column) -> Column:
        return (F.col("cum_start") <= r) & (r < F.col("cum_end"))

    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        h = F.lit(p) * (F.col("n") - 1)
        i = F.floor(h)
        aggs += [
            F.max(F.when(covers(i), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when(covers(F.least(i + 1, F.col("n") - 1)), F.col(value_col))).alias(f"_{name}_hi"),
            F.first(h - i).alias(f"_{name}_frac"),
        ]
    out = ranked.groupBy(*keys).agg(*aggs)
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        *[
            (F.col(f"_{nm}_lo") + F.col(f"_{nm}_frac") * (F.col(f"_{nm}_hi") - F.col(f"_{nm}_lo"))).alias(nm)
            for nm in names
        ],
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation, per scope."""
    counted = store_counts(df, [*group_cols, value_col])
    return quantiles_from_counts(counted, value_col, probs, names, group_cols)


def quantiles_from_counts(
    counted: DataFrame,
    value_col: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles per scope from :func:`store_counts`.

    Ranks are found bucket by bucket (see :func:`ranked_values`). Returns
    ``scope, store_id, *group_cols, n, <names>``.
    """
    keys = ["scope", "store_id", *group_cols]
    known = counted.filter(F.col(value_col).isNotNull())
    counts = scoped_agg(known, [*group_cols, value_col], [F.sum("c").alias("c")])
    return quantiles_from_ranks(ranked_values(counts, keys, value_col), keys, value_col, probs, names)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from a mergeable sketch: memory per scope is fixed by ``accuracy``."""
    agg = scoped_agg(
        df,
        [],
        [F.count(value_col).alias("n"), F.percentile_approx(value_col, list(probs), accuracy).alias("_q")],
    )
    return agg.filter(F.col("n") > 0).select(
        "scope", "store_id", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    )
