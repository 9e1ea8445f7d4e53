"""Text clean-up and labelling expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip knows it: Unicode white space plus the
# information separators \x1c-\x1f (Spark's trim removes only spaces).
WHITE_SPACE = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip(text: Column) -> Column:
    """Remove all Unicode white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def has_text(text: Column) -> Column:
    """True when the value contains a non-white-space character (NULL is false)."""
    return F.coalesce(text.rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(False))


def blank_to_null(text: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(text != "", text)


def stripped_or_null(text: Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    return blank_to_null(strip(text))


def email_for_enrichment(email: Column) -> Column:
    """Lower-cased only; surrounding white space stays part of the email."""
    return F.lower(email)


def email_for_tagging(email: Column) -> Column:
    """Lower-cased and stripped; NULL when empty."""
    return stripped_or_null(F.lower(email))


def email_for_comparison(email: Column) -> Column:
    """Stripped only, case kept; NULL when empty."""
    return stripped_or_null(email)


def interest_label(key: Column) -> Column:
    """``credit_cards`` -> ``Credit Cards``, ``sci-fi`` -> ``Sci-Fi``, ``rvs`` -> ``Rvs``.

    Underscores become spaces, then every maximal run of letters gets an upper
    first letter and lower rest (title case restarts after any non-letter).
    """
    spaced = F.translate(key, "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def last_segment(path: Column) -> Column:
    """The part of a dotted path after its last dot."""
    return F.substring_index(path, ".", -1)


def marital_label(value: Column) -> Column:
    """``married`` -> Married, ``single`` -> Single, anything else (NULL too) -> Not disclosed."""
    t = F.lower(strip(value))
    return F.when(t == "married", "Married").when(t == "single", "Single").otherwise("Not disclosed")


def normalize_gender(value: Column) -> Column:
    """m/male -> Male, f/female -> Female, blank -> NULL, anything else untouched."""
    t = F.lower(strip(value))
    return (
        F.when(value.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.isin("m", "male"), "Male")
        .when(t.isin("f", "female"), "Female")
        .otherwise(value)
    )


def tenure_label(value: Column) -> Column:
    """Owner/renter code as shown: ``H`` becomes ``Owner (H)``."""
    return F.when(value == "H", "Owner (H)").otherwise(value)


# Characters a store folder name may keep: Unicode letters and digits, '_', '-'.
_SLUG_DROP = r"[^\p{L}\p{N}_\- ]"


def store_slug(store_id: Column) -> Column:
    """Folder-safe store name for per-store report folders.

    Strip, keep letters, digits, '_', '-', drop spaces, '-' to '_', then one
    left-to-right pass of '__' -> '_'; ``Store`` when nothing is left.
    """
    kept = F.regexp_replace(F.regexp_replace(strip(store_id), _SLUG_DROP, ""), " ", "")
    once = F.replace(F.translate(kept, "-", "_"), F.lit("__"), F.lit("_"))
    return F.when(store_id.isNull(), F.lit(None).cast("string")).when(once == "", "Store").otherwise(once)


def compare_slug(store_id: Column) -> Column:
    """Store name used by comparison reports: no strip, no '__' pass, ``store`` when empty."""
    kept = F.regexp_replace(F.regexp_replace(store_id, _SLUG_DROP, ""), " ", "")
    out = F.translate(kept, "-", "_")
    return F.when(store_id.isNull(), F.lit(None).cast("string")).when(out == "", "store").otherwise(out)


def money_band_value(band: Column) -> Column:
    """Number behind a money band label such as ``$75,000 - $99,999`` (87499.5).

    Runs of digits and commas: with two or more, the mean of the first two
    (NULL if either is only commas); with one, that number; with none, NULL.
    """
    runs = F.regexp_extract_all(band, F.lit(r"[0-9,]+"), 0)
    first = F.replace(F.get(runs, 0), F.lit(","), F.lit(""))
    second = F.replace(F.get(runs, 1), F.lit(","), F.lit(""))
    n = F.size(runs)
    return (
        F.when((n >= 2) & (first != "") & (second != ""), (first.cast("double") + second.cast("double")) / 2)
        .when(n == 1, F.when(first != "", first.cast("double")))
    )
