"""Payload, profile and scan jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.functions import text as T
from audora.operators import payload as PL
from audora.operators import profiles as PR
from audora.operators.drift import field_shares
from audora.operators.scopes import scoped_agg
from audora.plans.catalogue import payload_paths, profile_b, profiles_by_store
from audora.sources import inputs


def _both_vendors(spark: SparkSession, base: str) -> DataFrame:
    a = inputs.matches(spark, base, "A").withColumn("vendor", F.lit("A"))
    b = inputs.matches(spark, base, "B").withColumn("vendor", F.lit("B"))
    return a.unionByName(b)


def scan_match_table(spark: SparkSession, base: str) -> DataFrame:
    """Both vendors' match rows with standard column names, tagged by vendor."""
    return _both_vendors(spark, base).select("vendor", "record_id", "email", "payload", "external_store_id")


def parse_payload(spark: SparkSession, base: str) -> DataFrame:
    """Parse status of every match payload: null, malformed, not_object or ok."""
    parts = [
        PL.with_parsed(inputs.matches(spark, base, v).select("record_id", "payload"), v).select(
            F.lit(v).alias("vendor"), "record_id", "parse_status"
        )
        for v in ("A", "B")
    ]
    return parts[0].unionByName(parts[1])


def unwrap_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Which wrappers each vendor A payload has, and how many attribute keys it carries."""
    return PL.with_attributes(inputs.matches(spark, base, "A").select("record_id", "payload")).select(
        "record_id", "envelope", "attribute_keys"
    )


def flatten_paths(spark: SparkSession, base: str) -> DataFrame:
    """Every leaf of every parsed payload, one row per path, for both vendors."""
    a = PL.flatten_vendor_a(inputs.matches(spark, base, "A")).select(F.lit("A").alias("vendor"), "record_id", "path", "value")
    b = PL.flatten_vendor_b(inputs.matches(spark, base, "B")).select(F.lit("B").alias("vendor"), "record_id", "path", "value")
    return a.unionByName(b)


def widen_paths(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per match row of either vendor, one column per path seen anywhere.

    The match tables' email and store id override payload paths of the same
    name. Of paths that differ only in case, the later ones in order are named
    ``path~2``, ``path~3`` and so on, since Spark's column names ignore case.
    """
    keys = ["vendor", "record_id", "email", "external_store_id"]
    known = payload_paths(spark, base, "A").unionByName(payload_paths(spark, base, "B")).select("path").distinct()
    paths = [r.path for r in known.orderBy("path").collect() if r.path not in keys[2:]]
    a, b = (PL.leaves_of(inputs.matches(spark, base, v), v).withColumn("vendor", F.lit(v)) for v in ("A", "B"))
    return PL.widen(a.unionByName(b), keys, paths).toDF(*keys, *PL.column_names(paths, keys))


def resolve_fields(spark: SparkSession, base: str) -> DataFrame:
    """The payload path chosen for each vendor B field, decided once for the whole table."""
    chosen = PR.choose_paths(payload_paths(spark, base, "B"))
    rows = [(field, r.path if r else None) for field, r in chosen.items()]
    return spark.createDataFrame(rows, "field string, path string")


def profile_table_a(spark: SparkSession, base: str) -> DataFrame:
    """Typed vendor A profile, one row per match row."""
    return PR.profile_a(inputs.matches(spark, base, "A"))


def profile_table_b(spark: SparkSession, base: str) -> DataFrame:
    """Typed vendor B profile, one row per match row, fields resolved per table."""
    return profile_b(spark, base).select(*PR.PROFILE_B_COLUMNS)


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Vendor A numeric attributes as numbers or NULL, for rows that have attributes."""
    return PR.coerced_numbers(inputs.matches(spark, base, "A"))


def normalize_gender(spark: SparkSession, base: str) -> DataFrame:
    """Both vendors' gender as Male, Female, NULL or the untouched original."""
    a = PR.profile_a(inputs.matches(spark, base, "A")).select(F.lit("A").alias("vendor"), "record_id", F.col("gender").alias("raw"))
    b = profile_b(spark, base).select(F.lit("B").alias("vendor"), "record_id", F.col("gender").alias("raw"))
    both = a.unionByName(b)
    return both.withColumn("gender", T.normalize_gender(F.col("raw")))


def parse_money_band(spark: SparkSession, base: str) -> DataFrame:
    """The number behind each distinct vendor B income or net-worth band label."""
    prof = profile_b(spark, base)
    bands = prof.select(F.explode(F.array("income", "net_worth")).alias("band")).filter(F.col("band").isNotNull()).distinct()
    return bands.select("band", T.money_band_value(F.col("band")).alias("value"))


def store_slug(spark: SparkSession, base: str) -> DataFrame:
    """Folder-safe names of every store id seen in either match table."""
    ids = (
        inputs.matches(spark, base, "A").select("external_store_id")
        .unionByName(inputs.matches(spark, base, "B").select("external_store_id"))
        .filter(F.col("external_store_id").isNotNull())
        .distinct()
    )
    s = F.col("external_store_id")
    return ids.select(s.alias("store_id"), T.store_slug(s).alias("slug"), T.compare_slug(s).alias("compare_slug"))


def filter_segment(spark: SparkSession, base: str, field: str = "state", value: str = "CA") -> DataFrame:
    """Vendor A profiles of one segment, such as one state or one store, from the stored profiles."""
    if field not in ("state", "store_id"):
        raise ValueError("field must be 'state' or 'store_id'")
    if field == "store_id":
        segment = profiles_by_store(spark, base, value)
    else:
        segment = profiles_by_store(spark, base).filter(F.col("state") == value)
    return segment.select("record_id", "email", "store_id", "state")


def scan_profile_documents(spark: SparkSession, base: str) -> DataFrame:
    """Profile documents in a typed table; absent fields are NULL."""
    return inputs.profiles(spark, base)


def scan_roster(spark: SparkSession, base: str) -> DataFrame:
    """The roster as text columns with its file position as row_no."""
    return inputs.roster(spark, base)


def scan_flat_csv(spark: SparkSession, base: str) -> DataFrame:
    """The flattened vendor A export with inferred types, minus three interest columns."""
    return inputs.flat_export(spark, base)


def normalize_email(spark: SparkSession, base: str) -> DataFrame:
    """Each vendor A match row's email in its enrichment, tagging and comparison forms."""
    m = inputs.matches(spark, base, "A")
    e = F.col("email")
    return m.select(
        "record_id",
        T.email_for_enrichment(e).alias("email_enrich"),
        T.email_for_tagging(e).alias("email_tag"),
        T.email_for_comparison(e).alias("email_compare"),
    )


def scope_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Match rows per vendor for all rows and for each store."""
    rows = _both_vendors(spark, base).select("vendor", F.col("external_store_id").alias("store_id"))
    agg = scoped_agg(rows, ["vendor"], [F.count(F.lit(1)).alias("rows")])
    return agg.select("vendor", "scope", "store_id", "rows")


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor: rows, number of flattened columns and number of stores.

    Columns are the catalogue's paths and the table's own email and store id; payloads
    aren't parsed again.
    """
    own = F.array(F.lit("email"), F.lit("external_store_id"))
    paths = [payload_paths(spark, base, v).select(F.lit(v).alias("vendor"), "path") for v in ("A", "B")]
    columns = paths[0].unionByName(paths[1]).filter(~F.array_contains(own, F.col("path"))).groupBy("vendor").agg(F.count_distinct("path").alias("paths"))
    rows = _both_vendors(spark, base).groupBy("vendor").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("external_store_id").alias("stores"))
    known = spark.createDataFrame([("A",), ("B",)], "vendor string").join(rows, "vendor", "left").join(columns, "vendor", "left").fillna(0)
    return known.select("vendor", "rows", (F.col("paths") + F.size(own)).alias("columns"), "stores")


def payload_drift(spark: SparkSession, base: str) -> DataFrame:
    """How often each payload field occurs in each vendor's answers of each month, by type."""
    return field_shares(*(inputs.matches(spark, base, v, timed=True) for v in ("A", "B")))
