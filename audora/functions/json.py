"""Column expressions over JSON payloads held as Spark variants.

Payloads are parsed once per row with ``try_parse_json`` (strict: duplicate keys
and bare NaN make a payload malformed) and read with ``try_variant_get``, which
runs inside the JVM, so no row leaves Spark's execution engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from audora.functions.numbers import numeric_text_to_double

# JSON allows only these four characters as insignificant white space.
_JSON_SPACE = "[ \\t\\n\\r]"

# A string with its quotes.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# What stands before a number, from the number before it on, and the number.
_NUMBER = rf'\G([^"\-0-9]*+(?:{_STRING}[^"\-0-9]*+)*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?=[ \t\n\r]*+[,\]}}])'


def variant_path(keys: Sequence[str | int]) -> str:
    """A variant path such as ``$['family']['estimated_wealth'][0]``.

    Bracket notation keeps keys with dots, dashes or spaces exact.
    """
    parts = ["$"]
    for key in keys:
        if isinstance(key, int):
            parts.append(f"[{key}]")
        else:
            escaped = key.replace("\\", "\\\\").replace("'", "\\'")
            parts.append(f"['{escaped}']")
    return "".join(parts)


def first_json_char(text: Column) -> Column:
    """The first character of a JSON text after leading JSON white space."""
    return F.regexp_extract(text, f"^{_JSON_SPACE}*(.)", 1)


def parse_strict(text: Column) -> Column:
    """Parse JSON text to a variant; SQL NULL when the text is not one valid JSON value.

    The parser stops after the first value. So the text is parsed as the first of two
    array items, of which the second is the text's own hash: only a single value leaves
    both in place.
    """
    mark = F.xxhash64(text)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(items) == 2) & (F.try_variant_get(items[1], "$", "long") == mark), items[0])


def quoted_numbers(text: Column) -> Column:
    """A JSON text with its numbers as strings, so that ``1.50`` and ``1e3`` keep their spelling when parsed.

    Invalid JSON stays invalid: only numbers that end an item or a member are quoted.
    """
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def get(v: Column, keys: Sequence[str | int]) -> Column:
    """The variant at a path; SQL NULL when the path is absent.

    A key that is present with a JSON null gives a variant null, which is not a
    SQL NULL, so presence and null value stay distinguishable.
    """
    return F.try_variant_get(v, variant_path(keys), "variant")


def as_object(v: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The items of a JSON array as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """Whether a value is a JSON object; its members aren't read."""
    return F.try_variant_get(v, "$", "struct<_: boolean>").isNotNull()


def json_type(v: Column) -> Column:
    """Type name of a variant value: STRING, BOOLEAN, BIGINT, DECIMAL(..), OBJECT<..>, VOID ..."""
    return F.schema_of_variant(v)


def is_container(v: Column) -> Column:
    t = json_type(v)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, unchanged; NULL for any other type."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_boolean(v: Column) -> Column:
    """The value when it is a JSON boolean; NULL for any other type."""
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_number(v: Column) -> Column:
    """A number read tolerantly, as the profile tables define it.

    A JSON number as is; ``true``/``false`` as 1/0; text that, trimmed, is a
    decimal number with optional sign, fraction and exponent. Anything else
    (``NaN``, ``1,000``, ``7d``, empty text, objects, arrays) is NULL.
    """
    t = json_type(v)
    return F.when(t == "STRING", numeric_text_to_double(F.try_variant_get(v, "$", "string"))).when(
        ~(t.startswith("OBJECT") | t.startswith("ARRAY")), F.try_variant_get(v, "$", "double")
    )


def leaf_text(v: Column) -> Column:
    """Text of a JSON leaf as the flattened tables store it.

    Strings unchanged, numbers as written, booleans ``true``/``false``, JSON
    null as NULL. Objects and arrays are not leaves and give NULL.
    """
    text = F.try_variant_get(v, "$", "string")
    # A variant drops the zeros of 1.0 but remembers that it isn't an integer;
    # integers are decimals only beyond 18 digits.
    whole = json_type(v).startswith("DECIMAL") & ~text.contains(".") & (F.length(text) <= 18)
    return F.when(~is_container(v), F.when(whole, F.concat(text, F.lit(".0"))).otherwise(text))


def nesting(text: Column) -> Column:
    """How deep objects and arrays of a JSON text can be nested at most: the number of its opening brackets."""
    return F.length(text) - F.length(F.replace(F.replace(text, F.lit("{"), F.lit("")), F.lit("["), F.lit("")))
