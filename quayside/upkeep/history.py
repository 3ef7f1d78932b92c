"""Commit history and time travel for append-only tables stamped per batch.

Landing stamps each micro-batch's rows with ``_ingested_at``, so the distinct
stamps are the table's commits, numbered from 0 in time order.  Compaction
keeps the stamps, so earlier versions read the same rows afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAMP = "_ingested_at"


def ingest_history(table: DataFrame) -> DataFrame:
    """One row per commit: version, ingested_at, rows_added, total_rows.

    Rows are aggregated per stamp first (partial aggregation), so the ordered
    window runs over one row per commit only.
    """
    commits = table.groupBy(STAMP).agg(F.count(F.lit(1)).alias("rows_added"))
    ordered = Window.orderBy(STAMP)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return commits.select(
        (F.row_number().over(ordered) - 1).cast("bigint").alias("version"),
        F.col(STAMP).alias("ingested_at"),
        F.col("rows_added"),
        F.sum("rows_added").over(running).cast("bigint").alias("total_rows"),
    )


def as_of_timestamp(table: DataFrame, ts: dt.datetime | None = None) -> DataFrame:
    """The table as it was at ``ts`` (default now): rows stamped at or before it."""
    clock = F.lit(ts).cast("timestamp") if ts is not None else F.current_timestamp()
    return table.where(F.col(STAMP) <= clock)


def as_of_version(table: DataFrame, version: int) -> DataFrame:
    """The table as it was at commit ``version``; an unknown version is an error."""
    found = (ingest_history(table).where(F.col("version") == F.lit(int(version)))
             .select("ingested_at").first())
    if found is None:
        raise ValueError(f"version {version} does not exist")
    return as_of_timestamp(table, found[0])
