"""Builders of small multi-file message folders from the given tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F


def split_topic(spark, folder: str, topic: str, target: str, parts: int) -> list[str]:
    """Write a topic's messages as ``parts`` files in arrival order; returns the file folders.

    Each part goes to its own staging folder so files can be released to the
    stream one at a time.
    """
    rows = spark.read.parquet(os.path.join(folder, f"{topic}.parquet"))
    bounds = rows.select(F.percentile_approx(F.unix_micros("enqueuedTime"),
                                             [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        part = rows
        if edges[i] is not None:
            part = part.where(F.unix_micros("enqueuedTime") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("enqueuedTime") <= edges[i + 1])
        path = os.path.join(target, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out

