"""Readers for the enrichment inputs, each with a declared schema.

Readers select only the columns the jobs use, so parquet scans prune columns
and later filters are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("customer_email", T.StringType()),
        T.StructField("external_store_id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("external_store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("store_info_updated_at", T.TimestampType()),
    ]
)

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("response_json", T.StringType()),
        T.StructField("external_store_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("response_json", T.StringType()),
        T.StructField("answered_at", T.TimestampType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


#: Session setting: how many tasks parse a match table. Unset, each split of its files is one.
PARSE_TASKS = "spark.audora.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows to as many tasks as the session sets in ``spark.audora.parseTasks``; unchanged if unset.

    Parsing payloads is CPU-bound, and a file written as one row group is one
    split. Tables of many row groups need no setting.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_matches(
    spark: SparkSession,
    path: str,
    email_column: str = "email",
    payload_column: str = "response_json",
    store_column: str | None = "external_store_id",
    id_column: str = "record_id",
    fmt: str = "parquet",
    time_column: str | None = None,
) -> DataFrame:
    """A vendor match table as ``record_id, email, payload, external_store_id``.

    Source column names are parameters; values are not trimmed or parsed. A
    table without a store column gets a NULL store. With ``time_column``, that
    column is added as ``created_at``.
    """
    raw = spark.read.format(fmt).load(path)
    store = F.col(store_column) if store_column else F.lit(None).cast("string")
    return spread(
        raw.select(
            F.col(id_column).cast("bigint").alias("record_id"),
            F.col(email_column).cast("string").alias("email"),
            F.col(payload_column).cast("string").alias("payload"),
            store.cast("string").alias("external_store_id"),
            *([F.col(time_column).cast("timestamp").alias("created_at")] if time_column else []),
        )
    )


def read_matches_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    email_column: str = "email",
    payload_column: str = "response_json",
    store_column: str | None = "external_store_id",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A vendor match table read from a database in ``num_partitions`` parallel id ranges."""
    raw = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    store = F.col(store_column) if store_column else F.lit(None).cast("string")
    return raw.select(
        F.col(id_column).cast("bigint").alias("record_id"),
        F.col(email_column).cast("string").alias("email"),
        F.col(payload_column).cast("string").alias("payload"),
        store.cast("string").alias("external_store_id"),
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The roster table as ``row_no, customer_email, external_store_id, name``, all text."""
    raw = spark.read.parquet(path)
    return raw.select(
        F.col("row_no").cast("bigint").alias("row_no"),
        *[F.col(f.name).cast("string").alias(f.name) for f in ROSTER_TEXT_SCHEMA.fields],
    )


def read_roster_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A roster CSV export, all text, with its 1-based row position as ``row_no``.

    Quoted fields may hold line breaks, so one task reads each file. Where no field
    does, ``line_breaks=False`` lets many tasks share a large file.

    Files are ordered by path and each file split by its start offset; inside a
    split Spark reads rows in file order, and consecutive rows of one split get
    consecutive ids. The position is the offset of the split (from per-split
    counts, one small aggregate) plus the row's place in its split, so no
    global sort or single-task window is needed.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", str(line_breaks).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(ROSTER_TEXT_SCHEMA)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    # One row per file split: a small table whose running total gives offsets.
    w = F.sum("_rows").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_offset", F.coalesce(w, F.lit(0)))
    numbered = raw.join(offsets.select("_file", "_block", "_offset", "_first"), ["_file", "_block"])
    # A CSV field has no NULL: an empty field is empty text, as in the export.
    return numbered.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("row_no"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("customer_email", "external_store_id", "name")],
    )


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Profile documents with every top-level field optional.

    JSON-lines exports are read with the declared schema, so a field that is
    absent from a document comes back NULL instead of changing the schema.
    """
    if fmt == "json":
        return spark.read.schema(PROFILE_SCHEMA).json(path)
    raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in PROFILE_SCHEMA.fields
        ]
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Vendor A lookup attempts: ``email, http_status, response_json, answered_at``."""
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOOKUP_SCHEMA.fields])


# Interest columns the flattened-export reader leaves out.
FLAT_EXCLUDED_INTERESTS = ("internet", "credit_cards", "catalogs")

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_MISSING = ("", "NaN", "nan", "NA", "N/A", "null", "NULL", "None")


def _is_excluded(name: str, excluded: Sequence[str]) -> bool:
    return any(name.endswith(f"interests_{e}") or name.endswith(f"interests.{e}") for e in excluded)


def infer_text_types(df: DataFrame) -> DataFrame:
    """Give all-text columns the narrowest type every value fits.

    One aggregate checks each column: integers that all fit -> BIGINT, numbers -> DOUBLE
    (empty and NaN-like cells are missing), True/False -> BOOLEAN, otherwise
    the text stays. Only the one-row result reaches the driver.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return df

    def present(c: str):
        return F.col(f"`{c}`").isNotNull() & ~F.trim(F.col(f"`{c}`")).isin(*_MISSING)

    checks = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        checks += [
            F.bool_and(F.when(present(c), v.rlike(_INTEGER) & F.trim(v).try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.bool_and(F.when(present(c), v.rlike(_NUMBER))).alias(f"n{i}"),
            F.bool_and(F.when(present(c), v.isin("True", "False"))).alias(f"b{i}"),
        ]
    fits = df.agg(*checks).first()
    out = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        cell = F.when(present(c), v)
        if fits[f"i{i}"]:
            out.append(F.regexp_extract(cell, r"^\s*([+-]?[0-9]+)", 1).cast("bigint").alias(c))
        elif fits[f"n{i}"]:
            out.append(F.trim(cell).cast("double").alias(c))
        elif fits[f"b{i}"]:
            out.append((cell == "True").alias(c))
        else:
            out.append(v.alias(c))
    others = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in cols]
    return df.select(*others, *out)


def read_flat_export(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    excluded: Sequence[str] = FLAT_EXCLUDED_INTERESTS,
) -> DataFrame:
    """An already flattened vendor A export with inferred column types.

    The internet, credit-card and catalog interest columns are dropped. CSV
    files are read as text first and typed by :func:`infer_text_types`.
    """
    if fmt == "csv":
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    kept = raw.select(*[F.col(f"`{c}`") for c in raw.columns if not _is_excluded(c, excluded)])
    return infer_text_types(kept)
