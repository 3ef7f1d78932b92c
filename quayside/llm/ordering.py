"""Order over tables that are too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import saved


def successors(ids: DataFrame) -> DataFrame:
    """``id, next_id``: the next smaller id of each, and of the smallest the largest.

    ``ids`` has one column, ``id``.  Repeated ids count once and nulls are left
    out.  Ids are dealt out by range, ordered within their range, and linked
    across ranges through one row for each range.
    """
    ranged = saved(ids.where("id is not null").distinct().repartitionByRange("id")
                   .withColumn("part", F.spark_partition_id()), "ranges")
    ends = ranged.groupBy("part").agg(F.max("id").alias("high"))
    every = Window.partitionBy(F.lit(0)).orderBy(F.desc("part"))
    below = ends.select("part", F.coalesce(
        F.lead("high").over(every), F.first("high").over(every)).alias("below"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return (ranged.withColumn("inside", inside).join(F.broadcast(below), "part")
            .select("id", F.coalesce("inside", "below").alias("next_id")))


def running_totals(rows: DataFrame, group: list[str], order: list[str], size: str, parts: int = 1024) -> DataFrame:
    """``rows`` with ``before``, the sum of ``size`` over the rows ahead of each
    in its group.

    Groups of any size are spread: a row's place is its part, given by a hash of
    ``order``, then its rank by ``order`` within the part.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    totals = rows.groupBy(*group, "part").agg(F.sum(size).alias("part_size"))
    ahead = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("part_start", F.coalesce(F.sum("part_size").over(ahead), F.lit(0))).drop("part_size")
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(totals, [*group, "part"])
            .withColumn("before", F.col("part_start") + F.col("inside")).drop("part", "inside", "part_start"))
