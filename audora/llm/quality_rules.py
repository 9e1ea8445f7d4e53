"""Quality filtering by a learned decision list over text statistics.

Sequential covering learns rules that recognise poor documents. Each rule is a
conjunction of thresholds, grown by information gain on two thirds of the labelled
statistics and pruned on the rest. The ordered rules become one conditional
expression, so applying them is plain column arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What rules may ask for: name and expression over the columns of ``statistics``.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


#: A rule rejects the rows that meet all of its conditions.
Rule = tuple[Condition, ...]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once for each row."""
    return F.transform(F.array(value), use)[0]


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window which occurs at least twice."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bound(ordered, lambda s: F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        none = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.aggregate(starts, none, step)["n"])

    return _bound(windows, covered)


def statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the statistics of each whole text, all long; 0 for a null text.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one), ``n_repeat_words`` (in 3-word windows found twice or
    more), ``n_upper`` (A-Z), ``n_marks`` (``!`` and ``?``) and ``n_distinct`` words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    plain = F.btrim(value, F.lit(SPACES))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(value, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    of_words = _bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"), F.size(F.array_distinct(w)).alias("distinct")))
    of_lines = _bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    found = docs.select(
        *keep, of_words.alias("w"), of_lines.alias("l"), (F.length(value) - _removed(value, SPACES)).alias("word_chars"),
        _removed(value, SYMBOLS).alias("n_symbols"), _removed(value, UPPER).alias("n_upper"), _removed(value, "!?").alias("n_marks"),
    )
    columns = {
        "n_words": F.col("w.n"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_lines": F.col("l.n"),
        "n_dup_lines": F.col("l.n") - F.col("l.distinct"), "n_repeat_words": F.col("w.repeated"), "n_upper": F.col("n_upper"),
        "n_marks": F.col("n_marks"), "n_distinct": F.col("w.distinct"),
    }
    return found.select(*keep, *(c.cast("long").alias(name) for name, c in columns.items()))


def learn(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, cuts: int = 24, min_precision: float = 0.9, min_rows: int = 5) -> list[Rule]:
    """Rules that recognise rows with ``poor`` true among ``labelled`` statistics.

    Every row counts; Spark sums them by feature and bin, and the driver sees these
    sums only. Learning ends at ``max_rules``, when no rule covers ``min_rows`` poor
    rows, or when a new rule is right for less than ``min_precision`` of the rows that
    it covers. Without poor rows there are no rules.
    """
    names = list(FEATURES)
    values = labelled.where(F.col("poor").isNotNull()).select("poor", F.array(*(F.expr(e).cast("double") for e in FEATURES.values())).alias("x"), F.pmod(F.xxhash64(*labelled.columns), F.lit(3)).alias("fold"))
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    # Cuts of the poor and of the other rows: either may be few.
    found = values.groupBy("poor").agg(*(F.percentile_approx(F.col("x")[i], shares, 1000).alias(n) for i, n in enumerate(names))).collect()
    edges = {n: sorted({t for row in found for t in row[n]}) for n in names}
    binned = F.array(*(reduce(lambda a, t, i=i: a + (F.col("x")[i] >= t).cast("int"), edges[n], F.lit(0)) for i, n in enumerate(names)))
    rows = values.select("poor", "fold", binned.alias("bins")).persist() if found else None
    place = {n: i for i, n in enumerate(names)}
    meets = lambda c: (F.col("bins")[place[c.feature]] > edges[c.feature].index(c.threshold)) == F.lit(c.at_least)
    both = lambda rule: reduce(lambda a, c: a & meets(c), rule, F.lit(True))
    rules: list[Rule] = []
    while rows is not None and len(rules) < max_rules:
        rest = reduce(lambda df, r: df.where(~both(r)), rules, rows)
        rule = _pruned(rest.where("fold = 0"), _grown(rest.where("fold > 0"), both, edges, names, max_conditions), both)
        if not rule:
            break
        poor, other = _counts(rest, [both(rule)])[0]
        if poor < min_rows or poor < min_precision * (poor + other):
            break
        rules.append(rule)
    if rows is not None:
        rows.unpersist()
    return rules


def _grown(rows: DataFrame, both, edges: dict[str, list[float]], names: list[str], most: int) -> Rule:
    """Add the condition of the highest information gain until only poor rows are left."""
    rule: Rule = ()
    while len(rule) < most:
        counts = rows.where(both(rule)).select("poor", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin")
        sums = counts.agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("other")).collect()
        poor, other = (sum(r[k] for r in sums if r.feature == 0) for k in ("poor", "other"))
        if not poor or not other:
            break
        options = []
        for i, name in enumerate(names):
            for at, threshold in enumerate(edges[name]):
                above = [sum(r[k] for r in sums if r.feature == i and r.bin > at) for k in ("poor", "other")]
                for at_least, (p, n) in ((True, above), (False, (poor - above[0], other - above[1]))):
                    if p:
                        options.append((p * (math.log2(p / (p + n)) - math.log2(poor / (poor + other))), Condition(name, at_least, threshold)))
        gain, best = max(options, key=lambda o: o[0], default=(0, None))
        if gain <= 1e-9:
            break
        rule += (best,)
    return rule


def _pruned(rows: DataFrame, rule: Rule, both) -> Rule:
    """The beginning of a rule that tells poor rows from others best on rows it wasn't grown on."""
    if not rule:
        return rule
    counts = _counts(rows, [both(rule[: i + 1]) for i in range(len(rule))])
    worth = [(p - n) / (p + n) if p + n else -1 for p, n in counts]
    return rule[: worth.index(max(worth)) + 1]


def _counts(rows: DataFrame, conditions: list[Column]) -> list[tuple[int, int]]:
    """Poor and other rows that meet each condition."""
    row = rows.agg(*(F.count_if(c & (F.col("poor") == p)).alias(f"c{i}_{p}") for i, c in enumerate(conditions) for p in (True, False))).first()
    return list(zip(row[::2], row[1::2], strict=True))


def verdict(rules: list[Rule]) -> Column:
    """False for rows of ``statistics`` that a rule rejects, tried in order; true for all others."""
    tried = F.when(F.lit(False), True)
    for rule in rules:
        tried = tried.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), False)
    return tried.otherwise(True)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
