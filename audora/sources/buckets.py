"""Tables kept in buckets by a key, so that later joins on the key don't shuffle them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to the folder ``path`` as Parquet, its rows dealt to ``buckets`` by a hash of ``key``.

    Rows that already lie in as many buckets, or come from a join on ``key`` into as many
    partitions, aren't shuffled again. What the folder held before is replaced.
    """
    name = _name()
    rows = df.repartition(buckets, key)
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).mode("overwrite").saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Read what :func:`write_buckets` wrote, given the same ``key`` and ``buckets``."""
    name = _name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", r"\\").replace("'", r"\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the plan knows the files by now
    return table


def _name() -> str:
    """A name for the time that Spark's catalogue must know a table by one."""
    return f"buckets_{uuid.uuid4().hex}"
