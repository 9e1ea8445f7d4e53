"""What jobs derive from a whole match table, stored once and shared by them until the table changes.

Which payload paths exist anywhere decides how vendor B's profiles are read, which
columns a wide table has and how many an overview counts. Vendor A's typed profiles lie
in one folder per store, so that a segment is read without parsing any payload.
Both are kept beside the checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audora.operators import payload as PL
from audora.operators import profiles as PR
from audora.session import checkpoint_root
from audora.sources import inputs
from audora.sources.tables import table_path


def _state(spark: SparkSession, path: str) -> str:
    """A name for a table's present content: its place, size, number of files and time of change."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole, status = fs.getContentSummary(at), fs.getFileStatus(at)
    facts = [fs.makeQualified(at).toString(), whole.getLength(), whole.getFileCount(), status.getModificationTime()]
    return sha256(repr(facts).encode()).hexdigest()[:32]


def _kept(spark: SparkSession, base: str, vendor: str, name: str, build: Callable[[str], None]) -> str:
    """The folder of what ``build`` derived from a vendor's match table as it is now, built if there is none yet."""
    root = f"{checkpoint_root(spark)}/{name}/{vendor}-{_state(spark, table_path(base, inputs.VENDOR_TABLES[vendor]))}"
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if found:
        return found[0].getPath().getParent().toString()
    # Jobs that build it at the same time write to folders of their own.
    path = f"{root}/{uuid.uuid4().hex}"
    build(path)
    return path


def payload_paths(spark: SparkSession, base: str, vendor: str) -> DataFrame:
    """The stored :func:`audora.operators.payload.path_catalogue` of a vendor's match table."""

    def build(path: str) -> None:
        PL.path_catalogue(inputs.matches(spark, base, vendor), vendor).coalesce(1).write.parquet(path)

    return spark.read.schema("path string, jpath string, rows long").parquet(_kept(spark, base, vendor, "payload-paths", build))


def _store_folder(store: Column) -> Column:
    """A store's folder: a hash of its id, which may hold any characters, or ``none``."""
    return F.when(store.isNull(), "none").otherwise(F.concat(F.lit("s"), F.hex(F.xxhash64(store))))


def profiles_by_store(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Vendor A's stored typed profiles; those of ``store`` only, if given, from that store's files alone.

    Large stores are spread over many files, and rows are sorted by state inside each.
    """
    profiles = PR.profile_a(inputs.matches(spark, base, "A"))

    def build(path: str) -> None:
        placed = profiles.withColumn("store_folder", _store_folder(F.col("store_id"))).hint("rebalance", "store_folder")
        placed.sortWithinPartitions("store_folder", "state").write.partitionBy("store_folder").parquet(path)

    path = _kept(spark, base, "A", "profiles-by-store", build)
    stored = spark.read.schema(T.StructType([*profiles.schema, T.StructField("store_folder", T.StringType())])).parquet(path)
    if store is not None:
        stored = stored.filter((F.col("store_folder") == _store_folder(F.lit(store))) & (F.col("store_id") == store))
    return stored.drop("store_folder")


def profile_b(spark: SparkSession, base: str, keep: Sequence[str] = (), timed: bool = False, fallbacks: dict[str, str] | None = None) -> DataFrame:
    """Vendor B's typed profiles, with the paths of their fields chosen from the stored catalogue."""
    chosen = PR.choose_paths(payload_paths(spark, base, "B"), fallbacks=fallbacks)
    return PR.profile_b(inputs.matches(spark, base, "B", timed), chosen, keep)
