"""What became of every sales message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object
from quayside.functions.time import utc_date
from quayside.operators.dimension import validate_snapshots
from quayside.operators.parse import SALES_FIELDS, refine


def known_from(snapshots: DataFrame) -> DataFrame:
    """``productid, known_from``: the first day whose run had the product in its dimension.

    A run takes all snapshots up to the greatest number that its day has seen.
    """
    later = Window.orderBy(F.desc("snapshot_id")).rowsBetween(Window.unboundedPreceding, 0)
    taken = (snapshots.groupBy("snapshot_id").agg(F.min(utc_date("snapshot_ts")).alias("day"))
             .select("snapshot_id", F.min("day").over(later).alias("day"))
             .join(validate_snapshots(snapshots).where("accepted").select("snapshot_id"), "snapshot_id"))
    return (snapshots.where("productid is not null").join(taken, "snapshot_id")
            .groupBy(F.col("productid").cast("bigint").alias("productid")).agg(F.min("day").alias("known_from")))


def message_outcomes(bronze: DataFrame, gold: DataFrame, dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``arrival_date, outcome, messages`` over all bronze sales, repeated deliveries included.

    Of messages that give equal gold rows, as many count as ``in gold`` as gold has such
    rows.  Messages are compared by their number, so neither equal messages nor the
    sales of one product have to meet in one task.
    """
    rows = (refine(bronze.withColumn("readable", is_json_object("body")), SALES_FIELDS, keep=("readable",))
            .withColumn("arrival_date", utc_date("enqueuedTime")))
    key = ["arrival_date", "productid", "id", "purchasedate", "location"]
    sent = rows.where("productid is not null").groupBy(*key).agg(F.count("*").alias("sent"), F.lit(0).cast("long").alias("held"))
    held = (gold.select(F.col("run_date").alias("arrival_date"), "productid", F.col("salesid").alias("id"), "purchasedate",
                        F.col("saleslocation").alias("location"))
            .groupBy(*key).agg(F.lit(0).cast("long").alias("sent"), F.count("*").alias("held")))
    both = sent.unionByName(held).groupBy(*key).agg(F.sum("sent").alias("sent"), F.sum("held").alias("held"))
    found = F.least("sent", "held")
    products = both.groupBy("arrival_date", "productid").agg(F.sum(found).alias("found"), F.sum(F.col("sent") - found).alias("left"))
    known = (dimension.where("productid is not null").select(F.col("productid").cast("bigint").alias("productid"))
             .distinct().join(known_from(snapshots), "productid"))
    why = (F.when(F.col("known_from").isNull(), "unknown product")
           .when(F.col("known_from") > F.col("arrival_date"), "product came later").otherwise("lost"))
    outcomes = products.join(known, "productid", "left").select("arrival_date", F.inline(F.array(
        F.struct(F.lit("in gold").alias("outcome"), F.col("found").alias("messages")),
        F.struct(why.alias("outcome"), F.col("left").alias("messages")))))
    unsold = rows.where("productid is null").groupBy(
        "arrival_date", F.when(F.col("readable"), "no product id").otherwise("unreadable").alias("outcome")).agg(
        F.count("*").alias("messages"))
    return (outcomes.unionByName(unsold).where("messages > 0")
            .groupBy("arrival_date", "outcome").agg(F.sum("messages").alias("messages")))
