"""Helpers shared by the text operators: bounded batches, stored intermediates, checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audora.session import checkpoint_root

#: A side of a join is broadcast only when a count shows at most this many (narrow) rows.
BROADCAST_ROWS = 1_000_000

#: Arrow batches of texts stay below this many bytes, whatever the texts' lengths.
BATCH_BYTES = 4 * 1024 * 1024


#: Rows of a batch at most.
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes and rows, so that a run of very long texts can't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and read it back.

    Later steps then read files that every executor sees, so losing an executor
    never repeats the work before this point.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, otherwise unchanged."""
    return F.broadcast(df) if df.count() <= limit else df


def fold(key: Column, folds: int = 3) -> Column:
    """A stable fold number of a key: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def hash_share(key: Column, rows: int, bound: int) -> Column:
    """Condition that keeps about ``bound`` of ``rows`` rows, chosen by a hash of ``key``; all if fewer."""
    if rows <= bound:
        return F.lit(True)
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1_000_000)) < int(1_000_000 * bound / rows)
