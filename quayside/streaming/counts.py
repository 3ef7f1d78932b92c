"""Per-minute message counts on the arrival time of bronze rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def live_minute_counts(bronze: DataFrame, as_of: dt.datetime | int | None = None,
                       lookback_minutes: int = 15, width: str = "60 seconds") -> DataFrame:
    """Rows with a body arriving strictly after ``as_of`` minus the look-back,
    counted per tumbling window of ``enqueuedTime``.

    Without a watermark the windows never expire, so this is for complete-mode
    output over a short look-back.  ``as_of`` is a time or epoch microseconds
    and defaults to the current time.
    """
    if as_of is None:
        clock = F.current_timestamp()
    elif isinstance(as_of, int):
        clock = F.timestamp_micros(F.lit(as_of))
    else:
        clock = F.lit(as_of).cast("timestamp")
    since = clock - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(lookback_minutes)))
    return (bronze.where((F.col("enqueuedTime") > since) & F.col("body").isNotNull())
            .groupBy(F.window("enqueuedTime", width).alias("window"))
            .agg(F.count(F.lit(1)).alias("count")))


def watermarked_minute_counts(bronze: DataFrame, delay: str = "15 minutes",
                              width: str = "60 seconds") -> DataFrame:
    """Counts per tumbling window, emitted once when the watermark passes the
    window's end; later rows for closed windows are dropped and their state
    released."""
    return (bronze.withWatermark("enqueuedTime", delay)
            .where(F.col("body").isNotNull())
            .groupBy(F.window("enqueuedTime", width).alias("window"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "count"))
