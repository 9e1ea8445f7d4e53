"""Numeric coercion and arithmetic helpers that never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by any
# white space. Spark's own string-to-double cast also accepts "NaN", "Infinity"
# and suffixes such as "7d"; the pattern keeps those out.
DECIMAL_TEXT = r"^(?U)[\s\x1c-\x1f]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\x1c-\x1f]*$"


def numeric_text_to_double(text: Column) -> Column:
    """Text that is a decimal number, as DOUBLE; NULL for anything else."""
    return F.when(
        text.rlike(DECIMAL_TEXT),
        F.regexp_extract(text, DECIMAL_TEXT, 1).cast("double"),
    )


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as DOUBLE, 0 when ``whole`` is 0 or NULL."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part, whole), F.lit(0.0))


def pct_or_null(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as DOUBLE, NULL when ``whole`` is 0."""
    return F.try_divide(F.lit(100.0) * part, whole)
