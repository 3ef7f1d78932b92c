"""Gold streams: sales joined to products, and telemetry window statistics
folded in incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.aggregates import READINGS, means_from_sums, window_reading_sums
from quayside.operators.joins import sales_with_products
from quayside.functions.time import utc_date
from quayside.sources.files import path_exists
from quayside.streaming.refine import stream_table
from quayside.streaming.sinks import append_to_table

WINDOW_KEYS = ["window_start", "window_end", "country", "modelName"]


def sales_gold_stream(spark: SparkSession, silver_table: str, products: DataFrame,
                      product_rows: int, table: str, path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Join the silver sales stream to the product dimension into gold.

    The dimension is the static side and is read when the query starts, so
    each run sees the dimension as it is then; run it with ``available_now``
    after each dimension refresh.  Unmatched sales are dropped.
    """
    gold = sales_with_products(stream_table(spark, silver_table), products, "inner", product_rows)
    return append_to_table(gold, table, path, checkpoint, available_now)


def window_stats_stream(silver: DataFrame, width: str = "1 hour",
                        delay: str = "6 hours") -> DataFrame:
    """Window statistics of a silver stream, each window emitted once when the
    watermark on arrival time passes its end; later rows for it are dropped.

    For append-mode gold that a dashboard reads while data keeps arriving; the
    delay should cover how late rows arrive (see the arrival-lag report).
    """
    from quayside.operators.aggregates import window_reading_stats
    return window_reading_stats(silver.withWatermark("enqueuedTime", delay), width)


def sales_gold_writer(spark: SparkSession, dimension_table: str, path: str):
    """``foreachBatch`` function for a long-running gold stream.

    The dimension table is read again for every micro-batch, so products merged
    while the stream runs are matched from the next batch on.  Each batch goes
    to its own folder and is overwritten when retried, so a batch never lands
    twice.  Read the result with :func:`read_batch_folders`.
    """

    def write(sales_batch: DataFrame, batch_id: int) -> None:
        spark.catalog.refreshTable(dimension_table)
        products = spark.table(dimension_table)
        gold = sales_with_products(sales_batch, products, "inner", products.count())
        gold.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:08d}")

    return write


def sales_gold_continuous(spark: SparkSession, silver_table: str, dimension_table: str,
                          path: str, checkpoint: str,
                          processing_time: str | None = "1 minute") -> StreamingQuery:
    """Gold stream that keeps running and sees dimension refreshes per batch.

    With ``processing_time=None`` it processes what has arrived and stops.
    """
    writer = (stream_table(spark, silver_table).writeStream
              .foreachBatch(sales_gold_writer(spark, dimension_table, path))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def read_batch_folders(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by a per-batch-folder writer."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def _merge_sums(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add window sums of new rows to the stored sums; keys match null-safely."""
    both = current.unionByName(delta)
    aggs = [F.sum("readings").alias("readings")]
    for c in READINGS:
        aggs += [F.sum(f"sum_{c}").alias(f"sum_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    return both.groupBy(*WINDOW_KEYS).agg(*aggs)


def incremental_gold_writer(spark: SparkSession, state_path: str, staging: str, width: str):
    """``foreachBatch`` function folding new silver rows into stored window sums.

    The sums are partitioned by the day of the window start, and a batch
    rewrites only the days it touches (dynamic partition overwrite), so the
    cost of a batch follows its own size, not the size of gold.  Every
    rewritten day records the batch id that folded it; a batch run again after
    a failure skips the days that already carry its id, so no row counts twice.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = (window_reading_sums(batch, width)
                 .withColumn("window_day", utc_date("window_start"))).persist()
        try:
            _fold(delta, batch_id)
        finally:
            delta.unpersist()

    def _fold(delta: DataFrame, batch_id: int) -> None:
        days = [r.window_day for r in delta.select("window_day").distinct().collect()]
        if not days:
            return
        pending = days
        if path_exists(spark, state_path):
            state = spark.read.parquet(state_path).where(F.col("window_day").isin(days))
            done = {r.window_day for r in state.where(F.col("folded_batch") >= batch_id)
                    .select("window_day").distinct().collect()}
            pending = [d for d in days if d not in done]
            if not pending:
                return
            current = state.where(F.col("window_day").isin(pending)).drop("folded_batch")
            merged = _merge_sums(current.drop("window_day"),
                                 delta.where(F.col("window_day").isin(pending)).drop("window_day"))
        else:
            merged = _merge_sums(delta.limit(0).drop("window_day"), delta.drop("window_day"))
        stage = f"{staging}/batch-{batch_id:08d}"
        (merged.withColumn("window_day", utc_date("window_start"))
         .withColumn("folded_batch", F.lit(batch_id).cast("bigint"))
         .repartition("window_day")
         .write.mode("overwrite").partitionBy("window_day").parquet(stage))
        (spark.read.parquet(stage).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_day").parquet(state_path))

    return fold


def refresh_telemetry_gold(spark: SparkSession, silver_path: str, silver_schema,
                           state_path: str, staging: str, checkpoint: str,
                           width: str = "1 hour") -> StreamingQuery:
    """Fold the silver files not loaded before into the gold window sums, then stop.

    The file source's checkpoint remembers which files were taken.
    """
    files = spark.readStream.schema(silver_schema).parquet(silver_path)
    return (files.writeStream
            .foreachBatch(incremental_gold_writer(spark, state_path, staging, width))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def telemetry_gold_view(spark: SparkSession, state_path: str) -> DataFrame:
    """Gold window statistics from the stored sums."""
    return means_from_sums(spark.read.parquet(state_path))
