"""Typed, narrow profile tables built from vendor payloads.

Only the paths the analyses read are extracted, straight from the parsed
variant, so the full payload is never flattened on the hot path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audora.functions import json as J
from audora.functions import text as T
from audora.operators.interests import is_interest_path, person_scores
from audora.operators.payload import VENDOR_A_PREFIX, path_catalogue, with_attributes, with_leaf_nodes, with_parsed

# --------------------------------------------------------------------------- vendor A

# Vendor A attribute paths (under the attributes object) of the canonical fields.
VENDOR_A_STRINGS = {
    "gender": ["gender"],
    "state": ["state"],
    "city": ["city"],
    "education": ["family", "estimated_education_level"],
    "party": ["political_party_affiliation"],
}
VENDOR_A_NUMBERS = {
    "income": ["family", "estimated_income"],
    "wealth_lo": ["family", "estimated_wealth", 0],
    "wealth_hi": ["family", "estimated_wealth", 1],
    "members": ["family", "member_count"],
    "adults": ["family", "adult_count"],
    "lifestyle": ["lifestyle_segment"],
}

PROFILE_A_COLUMNS = [
    "record_id", "email", "store_id", "gender", "state", "city", "education", "party",
    "income", "wealth_lo", "wealth_hi", "wealth_mid", "members", "lifestyle", "home_owner", "marital",
]


def coerced_numbers(matches: DataFrame) -> DataFrame:
    """Vendor A numeric attributes as DOUBLE, for rows that have attributes."""
    base = with_attributes(matches.select("record_id", "payload"))
    a = F.col("attrs")
    return base.filter(F.col("envelope") != "none").select(
        "record_id",
        *[J.json_number(J.get(a, VENDOR_A_NUMBERS[name])).alias(name)
          for name in ["members", "adults", "income", "wealth_lo", "wealth_hi", "lifestyle"]],
    )


def with_normal_gender(profile: DataFrame) -> DataFrame:
    """``profile`` with its gender as Male, Female, NULL or the untouched original."""
    return profile.withColumn("gender", T.normalize_gender(F.col("gender")))


def profile_a(matches: DataFrame, keep: Sequence[str] = (), scores: bool = False) -> DataFrame:
    """One typed row per vendor A match row, rows without attributes included.

    Text fields are the JSON string values unchanged; numbers follow the
    tolerant rule of :func:`audora.functions.json.json_number`; ``home_owner``
    only from a JSON boolean; ``marital`` is labelled (Not disclosed when absent).
    Columns of ``matches`` named in ``keep`` come last. With ``scores``, the person's
    interests follow as ``array<struct<interest, score>>``, from the same parse.
    """
    base = with_attributes(matches.select("record_id", "email", "external_store_id", "payload", *keep), flat=scores)
    if scores:
        base = with_leaf_nodes(base, "attrs", VENDOR_A_PREFIX, keep_leaf=is_interest_path).withColumn("scores", person_scores())
        keep = [*keep, "scores"]
    a = F.col("attrs")
    strings = [J.json_string(J.get(a, path)).alias(name) for name, path in VENDOR_A_STRINGS.items()]
    numbers = {name: J.json_number(J.get(a, path)) for name, path in VENDOR_A_NUMBERS.items()}
    out = base.select(
        "record_id",
        "email",
        F.col("external_store_id").alias("store_id"),
        *strings,
        numbers["income"].alias("income"),
        numbers["wealth_lo"].alias("wealth_lo"),
        numbers["wealth_hi"].alias("wealth_hi"),
        numbers["members"].alias("members"),
        numbers["lifestyle"].alias("lifestyle"),
        J.json_boolean(J.get(a, ["family", "home_owner"])).alias("home_owner"),
        T.marital_label(J.json_string(J.get(a, ["estimated_married"]))).alias("marital"),
        *keep,
    )
    # Written after the select so the midpoint reuses the extracted bounds.
    return out.withColumn("wealth_mid", (F.col("wealth_lo") + F.col("wealth_hi")) / 2).select(*PROFILE_A_COLUMNS, *keep)


# --------------------------------------------------------------------------- vendor B

# Candidate paths of each vendor B field, in order of preference (flattened
# path names, as they appear in the flattened payload).
VENDOR_B_CANDIDATES = {
    "gender": ["fullcontact.gender", "fullcontact.details.gender"],
    "state": [
        "fullcontact.details.locations[0].region",
        "fullcontact.details.locations[0].regionCode",
        "fullcontact.location",
    ],
    "city": ["fullcontact.details.locations[0].city"],
    "name": ["fullcontact.fullName", "fullcontact.details.name.full"],
    "age": ["fullcontact.details.age.value", "fullcontact.details.age", "fullcontact.ageRange"],
    "income": ["fullcontact.details.household.finance.income"],
    "net_worth": ["fullcontact.details.household.finance.netWorth"],
    "owner_or_renter": ["fullcontact.details.household.homeInfo.ownerOrRenter"],
    "marital": ["fullcontact.details.household.homeInfo.maritalStatus"],
    "state_compare": [
        "fullcontact.details.locations[0].regionCode",
        "fullcontact.details.locations[0].region",
    ],
}
# Fields that fall back to the smallest path containing a substring when no
# candidate occurs anywhere in the table.
VENDOR_B_FALLBACKS = {"net_worth": "netWorth"}

PROFILE_B_COLUMNS = [
    "record_id", "email", "store_id", "gender", "state", "city", "name", "age",
    "income", "net_worth", "owner_or_renter", "marital",
]

_SEGMENT = re.compile(r"([^.\[\]]+)|\[(\d+)\]")


def flat_path_keys(path: str) -> list[str | int]:
    """``a.b[0].c`` -> ``['a', 'b', 0, 'c']`` for candidate paths without dots in keys."""
    return [int(idx) if idx else key for key, idx in _SEGMENT.findall(path)]


@dataclass(frozen=True)
class Resolved:
    """The payload path chosen for one field: flattened name and variant path."""

    path: str
    jpath: str


def resolve_vendor_b(
    matches: DataFrame,
    candidates: dict[str, list[str]] | None = None,
    fallbacks: dict[str, str] | None = None,
) -> dict[str, Resolved | None]:
    """Choose, once per table, the path that feeds each field; see :func:`choose_paths`."""
    return choose_paths(path_catalogue(matches, "B"), candidates, fallbacks)


def choose_paths(
    catalogue: DataFrame,
    candidates: dict[str, list[str]] | None = None,
    fallbacks: dict[str, str] | None = None,
) -> dict[str, Resolved | None]:
    """The path that feeds each field, from the :func:`path_catalogue` of a whole table.

    A candidate counts when it is a leaf (JSON null included) in at least one row. Where
    none is, a field may fall back to the smallest path that contains a text. At most one
    row per candidate and fallback comes to the driver.
    """
    candidates = candidates or VENDOR_B_CANDIDATES
    fallbacks = VENDOR_B_FALLBACKS if fallbacks is None else fallbacks
    plain = {p: J.variant_path(flat_path_keys(p)) for paths in candidates.values() for p in paths}
    found: dict[str, str] = {}
    for r in catalogue.filter(F.col("path").isin(list(plain))).groupBy("path").agg(F.min("jpath").alias("least"), F.collect_set(F.when(F.col("jpath").isin(list(plain.values())), F.col("jpath"))).alias("plain")).collect():
        # A key with dots can look like a nested one, which goes first.
        found[r.path] = plain[r.path] if plain[r.path] in r.plain else r.least
    chosen: dict[str, Resolved | None] = {}
    for field, paths in candidates.items():
        hit = next((p for p in paths if p in found), None)
        chosen[field] = Resolved(hit, found[hit]) if hit else None
    missing = {f: s for f, s in fallbacks.items() if chosen.get(f) is None}
    if missing:
        best = catalogue.agg(*[F.min(F.when(F.col("path").contains(s), F.struct("path", "jpath"))).alias(f) for f, s in missing.items()]).first()
        for f in missing:
            chosen[f] = Resolved(best[f]["path"], best[f]["jpath"]) if best[f] is not None else None
    return chosen


def profile_b(matches: DataFrame, resolved: dict[str, Resolved | None] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per vendor B match row; each field from its resolved path.

    Values are the leaf texts unchanged (``age`` made numeric). A row lacking
    the chosen path gets NULL even when another candidate exists in it. Columns of
    ``matches`` named in ``keep`` come last.
    """
    if resolved is None:
        resolved = resolve_vendor_b(matches)
    base = with_parsed(matches.select("record_id", "email", "external_store_id", "payload", *keep), "B")
    doc = F.col("doc")

    def field(name: str) -> Column:
        r = resolved.get(name)
        if r is None:
            return F.lit(None).cast("double" if name == "age" else "string").alias(name)
        node = F.try_variant_get(doc, r.jpath, "variant")
        return (J.json_number(node) if name == "age" else J.leaf_text(node)).alias(name)

    return base.select(
        "record_id",
        "email",
        F.col("external_store_id").alias("store_id"),
        *[field(n) for n in PROFILE_B_COLUMNS[3:]],
        *([field("state_compare")] if "state_compare" in resolved else []),
        *keep,
    )
