"""Writers: append-only profile tables, immutable snapshots and per-store report folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame


def run_stamp(run_ts: dt.datetime) -> str:
    """Folder-safe UTC stamp of a run, such as ``20250102T030405Z``."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts.strftime("%Y%m%dT%H%M%SZ")


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table folder. Spark's commit protocol publishes the
    files of a job only when the whole job succeeds, so a failed run appends
    nothing and can simply be run again."""
    df.write.mode("append").format(fmt).save(path)


def write_snapshot(df: DataFrame, root: str, run_ts: dt.datetime, source_path: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and return its path.

    The folder name carries the run stamp and a random suffix; an existing
    folder is never overwritten, and writing over ``source_path`` (the
    snapshot being read) is refused.
    """
    path = f"{root.rstrip('/')}/snapshot_{run_stamp(run_ts)}_{uuid.uuid4().hex[:8]}"
    if source_path is not None and path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a snapshot may not overwrite the table it was read from")
    df.write.mode("errorifexists").format(fmt).save(path)
    return path
