"""The enrichment tables of one folder, read with this package's readers.

A folder holds ``matches_a``, ``matches_b``, ``roster``, ``profiles``,
``lookups`` and ``flat_export`` as parquet tables named after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audora.sources.tables import (
    read_flat_export,
    read_lookups,
    read_matches,
    read_profiles,
    read_roster,
    table_path,
)

VENDOR_TABLES = {"A": "matches_a", "B": "matches_b"}


def matches(spark: SparkSession, base: str, vendor: str, timed: bool = False) -> DataFrame:
    """Vendor ``A`` or ``B`` match rows: ``record_id, email, payload, external_store_id``, and ``created_at`` if ``timed``."""
    return read_matches(spark, table_path(base, VENDOR_TABLES[vendor.upper()]), time_column="created_at" if timed else None)


def roster(spark: SparkSession, base: str) -> DataFrame:
    return read_roster(spark, table_path(base, "roster"))


def profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_profiles(spark, table_path(base, "profiles"))


def lookups(spark: SparkSession, base: str) -> DataFrame:
    return read_lookups(spark, table_path(base, "lookups"))


def flat_export(spark: SparkSession, base: str) -> DataFrame:
    return read_flat_export(spark, table_path(base, "flat_export"))
