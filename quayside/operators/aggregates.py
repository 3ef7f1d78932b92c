"""Grouped reports.  Every aggregate here is algebraic or sketch-based, so Spark
combines it per partition before the shuffle and a hot key never lands in a
single task as raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READINGS = ["engineRPM", "vehicleSpeed", "internalBatteryVoltage", "XAccelerometer"]


def count_rows(df: DataFrame) -> DataFrame:
    """All rows of a table, nulls and repeats included, as one count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sales_per_origin(gold: DataFrame) -> DataFrame:
    """Gold rows per product origin, values exactly as stored, null its own group."""
    return gold.groupBy("productorigin").agg(F.count(F.lit(1)).alias("sales"))


def daily_origin_revenue(gold: DataFrame) -> DataFrame:
    """Sales and summed list price per purchase date, sales location and origin."""
    return gold.groupBy("purchasedate", "saleslocation", "productorigin").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("productprice").cast("bigint")).alias("revenue"),
    )


def window_reading_stats(silver: DataFrame, width: str = "1 hour") -> DataFrame:
    """Readings and mean of each reading per arrival window, country and model."""
    grouped = silver.groupBy(F.window("enqueuedTime", width).alias("w"), "country", "modelName")
    return grouped.agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(c).alias(f"avg_{c}") for c in READINGS],
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "country", "modelName", "readings", *[f"avg_{c}" for c in READINGS],
    )


def window_reading_sums(silver: DataFrame, width: str = "1 hour") -> DataFrame:
    """Mergeable partial state of ``window_reading_stats``: counts and sums."""
    grouped = silver.groupBy(F.window("enqueuedTime", width).alias("w"), "country", "modelName")
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in READINGS:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    return grouped.agg(*aggs).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "country", "modelName", "readings",
        *[x for c in READINGS for x in (f"sum_{c}", f"n_{c}")],
    )


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Turn merged counts and sums back into window statistics."""
    return sums.select(
        "window_start", "window_end", "country", "modelName", "readings",
        *[(F.col(f"sum_{c}") / F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}"))).alias(f"avg_{c}")
          for c in READINGS],
    )


def active_devices_approx(silver: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Readings and approximate distinct devices per arrival hour and country.

    The sketch counts small groups exactly and keeps 2**``log2_buckets`` buckets
    for large ones, which puts the standard error below 1 percent.
    """
    return silver.groupBy(F.window("enqueuedTime", "1 hour").alias("w"), "country").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("deviceID", log2_buckets)), F.lit(0)).alias("approx_devices"),
    ).select(F.col("w.start").alias("window_start"), "country", "readings", "approx_devices")


def voltage_quantiles_approx(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of battery voltage per model.

    ``percentile_approx`` keeps a bounded summary per group and partition and
    returns values that occur in the group; rank error is 1 / ``accuracy``.
    """
    voltage = F.col("internalBatteryVoltage")
    q = F.percentile_approx(voltage, [0.5, 0.9, 0.99], accuracy)
    return (silver.where(voltage.isNotNull())
            .groupBy("modelName")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("modelName", "readings",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null value per column; ties go to the smallest value.

    Values are counted with a distributed group-by per (column, value); then
    each column keeps its best count and the smallest value holding it.  A
    column with no value gives null and 0.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    best = counts.groupBy("column_name").agg(F.max("occurrences").alias("top"))
    # One row per column: the broadcast is bounded by the column list.
    modes = (counts.join(F.broadcast(best), "column_name")
             .where(F.col("occurrences") == F.col("top"))
             .groupBy("column_name")
             .agg(F.min("value").alias("mode"), F.first("top").alias("occurrences")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(modes), "column_name", "left").select(
        "column_name", "mode", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"))


def ingest_rate(bronze: DataFrame) -> DataFrame:
    """Per landing batch and broker partition: messages, sequence and arrival
    ranges, and messages per second of arrival span (null for a zero span)."""
    agg = bronze.groupBy("_ingested_at", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("sequenceNumber").alias("min_sequence"), F.max("sequenceNumber").alias("max_sequence"),
        F.min("enqueuedTime").alias("first_enqueued"), F.max("enqueuedTime").alias("last_enqueued"),
    )
    span = (F.unix_micros("last_enqueued") - F.unix_micros("first_enqueued")) / F.lit(1e6)
    return agg.withColumn("rows_per_second", F.when(span > 0, F.col("messages") / span))


def arrival_lag(silver: DataFrame, late_seconds: int = 600) -> DataFrame:
    """How long readings take to arrive, per hour of arrival.

    The lag is arrival time minus the parsed reading time.  Per one-hour
    window of ``enqueuedTime``: readings, readings with a readable time, mean
    and greatest lag in seconds, and how many arrived more than
    ``late_seconds`` after they were taken.  This is the spread a watermark
    delay has to cover.
    """
    from quayside.functions.time import parse_reading_time
    lag = (F.unix_micros("enqueuedTime") - F.unix_micros(parse_reading_time("eventTS"))) / F.lit(1e6)
    return (silver.withColumn("_lag", lag)
            .groupBy(F.window("enqueuedTime", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("_lag").alias("timed_readings"),
                 F.avg("_lag").alias("mean_lag_seconds"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.count(F.when(F.col("_lag") > F.lit(late_seconds), F.lit(1))).alias("late_readings"))
            .select(F.col("w.start").alias("window_start"), "readings", "timed_readings",
                    "mean_lag_seconds", "max_lag_seconds", "late_readings"))


def unknown_products(sales: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Product ids that sales name but the dimension lacks, with sales and first
    and last arrival.  Sales are counted per product id first, so the join sees
    each id once, however often it was sold."""
    from quayside.operators.joins import checked_broadcast
    known = products.select(F.col("productid").cast("bigint").alias("productid")).where(
        F.col("productid").isNotNull())
    if product_rows is not None:
        known = checked_broadcast(known, product_rows)
    sold = sales.where(F.col("productid").isNotNull()).groupBy("productid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("enqueuedTime").alias("first_seen"),
        F.max("enqueuedTime").alias("last_seen"),
    )
    return sold.join(known, "productid", "left_anti")


def device_health(silver: DataFrame) -> DataFrame:
    """Per device: readings, first and last arrival, and the share of readings
    missing speed, accelerometer or voltage.  Combined per partition before the
    shuffle, so the busiest device never meets as raw rows."""
    def share(c: str):
        return F.avg(F.col(c).isNull().cast("double")).alias(f"{c}_null_share")

    return silver.where(F.col("deviceID").isNotNull()).groupBy("deviceID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("enqueuedTime").alias("first_seen"),
        F.max("enqueuedTime").alias("last_seen"),
        share("vehicleSpeed"), share("XAccelerometer"), share("internalBatteryVoltage"),
    )
