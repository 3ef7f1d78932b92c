"""How far the inputs of the voltage model have moved from those of a baseline day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import utc_date

NUMBERS = ["engineRPM", "vehicleSpeed", "XAccelerometer"]
TEXTS = ["modelName", "country"]
#: Ranges of values that are added up apart, each in a task of its own.
RANGES = 64


def value_counts(silver: DataFrame) -> DataFrame:
    """``day, feature, number, text, rows`` for every value of a feature; NaN counts as null."""
    def value(name: str, number, text):
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    values = [value(name, F.when(~F.isnan(name), F.col(name)), F.lit(None)) for name in NUMBERS]
    values += [value(name, F.lit(None), F.col(name)) for name in TEXTS]
    return (silver.select(utc_date("enqueuedTime").alias("day"), F.inline(F.array(*values))).where("day is not null")
            .groupBy("day", "feature", "number", "text").agg(F.count("*").alias("rows")))


def _number_distances(pairs: DataFrame) -> DataFrame:
    """Greatest difference between both shares of values up to any number.

    Values are summed within ranges, and the ranges then start from the sums before
    them, so no task has to sort all values of a day.
    """
    bounds = pairs.groupBy("feature").agg(
        F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 1000).alias("bounds"))
    ranged = (pairs.join(F.broadcast(bounds), "feature")
              .withColumn("range", F.size(F.filter("bounds", lambda bound: bound < F.col("number")))).drop("bounds"))
    before = Window.partitionBy("day", "feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("day", "feature", "range").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
              .select("day", "feature", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("own", "base")]))
    upto = Window.partitionBy("day", "feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)

    def share(column: str):
        return (F.col(f"{column}_before") + F.col(f"{column}_upto")) / F.col(f"{column}_total")

    return (ranged.withColumns({f"{c}_upto": F.sum(c).over(upto) for c in ("own", "base")})
            .join(starts, ["day", "feature", "range"])
            .groupBy("day", "feature").agg(F.max(F.abs(share("own") - share("base"))).alias("distance")))


def _text_distances(pairs: DataFrame) -> DataFrame:
    """Half the sum of differences between both shares, from whole numbers, so that 0 and 1 are exact."""
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("own", "base", "own_total", "base_total")}
    apart = F.sum(F.abs(whole["own"] * whole["base_total"] - whole["base"] * whole["own_total"])).cast("double")
    return pairs.groupBy("day", "feature").agg(
        (apart / (2 * F.max(F.col("own_total").cast("double") * F.col("base_total")))).alias("distance"))


def input_drift(counts: DataFrame, baseline: dt.date | None = None) -> DataFrame:
    """Per later or earlier day and feature, how far its values are from those of ``baseline``.

    ``counts`` comes from ``value_counts`` and is best written first, as it is read several
    times.  The baseline is the earliest day unless given.  ``distance`` is null where one
    of both days has no value.
    """
    baseline = baseline or counts.agg(F.min("day")).first()[0]
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy("day", "feature").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(present, F.col("rows")).otherwise(0)).alias("readings"))
    days = sizes.where(F.col("day") != F.lit(baseline))
    base = sizes.where(F.col("day") == F.lit(baseline)).select("feature", F.col("readings").alias("base_total"))
    # A few rows for each day, with the number of values on both sides.
    totals = (days.join(base, "feature").where("readings > 0 and base_total > 0")
              .select("day", "feature", F.col("readings").alias("own_total"), "base_total"))
    values, zero = ["day", "feature", "number", "text"], F.lit(0).cast("long")
    own = counts.where(present & (F.col("day") != F.lit(baseline))).select(*values, F.col("rows").alias("own"), zero.alias("base"))
    again = (counts.where(present & (F.col("day") == F.lit(baseline))).drop("day").join(F.broadcast(totals.select("day", "feature")), "feature")
             .select(*values, zero.alias("own"), F.col("rows").alias("base")))
    pairs = (own.unionByName(again).groupBy(*values).agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
             .join(F.broadcast(totals), ["day", "feature"]))
    distances = _number_distances(pairs.where("number is not null")).unionByName(_text_distances(pairs.where("text is not null")))
    return days.join(distances, ["day", "feature"], "left").select(
        "day", "feature", "readings", ((F.col("rows") - F.col("readings")) / F.col("rows")).alias("missing_share"), "distance")
