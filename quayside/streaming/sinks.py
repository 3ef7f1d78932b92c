"""Starting streams into tables, folders and in-memory views.

Every sink has its own checkpoint, so a restarted query resumes where it
stopped: the Parquet sink's commit log makes each micro-batch visible exactly
once.  A new checkpoint always goes with a new output folder, because a Parquet
sink silently skips batch numbers it has already committed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.tables import landing_folder, table_exists


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def add_missing_columns(spark: SparkSession, table: str, frame: DataFrame) -> list[str]:
    """Add to a table the columns of ``frame`` that it lacks; earlier rows read null."""
    if not table_exists(spark, table):
        return []
    present = {f.name.lower() for f in spark.table(table).schema.fields}
    missing = [f for f in frame.schema.fields if f.name.lower() not in present]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return [f.name for f in missing]


def append_to_table(stream: DataFrame, table: str, path: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    query_name: str | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, created over ``path`` if missing.

    Columns new to an existing table are added to it first, so appends with a
    wider schema are accepted.  ``partition_by`` lays files out in folders per
    value, so filters on those columns skip whole folders.

    The stream of a compacted table stays in the folder where it began, beside
    its commit log; ``quayside.upkeep.files.catch_up`` adds its rows to the table.
    """
    spark = stream.sparkSession
    add_missing_columns(spark, table, stream)
    landing = landing_folder(spark, table) if table_exists(spark, table) else None
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", landing or path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, available_now, processing_time)
    return writer.start() if landing else writer.toTable(table)


def append_to_folder(stream: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start(path)


def complete_to_memory(stream: DataFrame, name: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the whole result of an aggregating stream as an in-memory SQL view.

    Only for small results: the view lives in the driver.
    """
    writer = (stream.writeStream.format("memory").queryName(name).outputMode("complete")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A stateful stream fixes its state partitions from this setting when its
    checkpoint is new; use it around a query that is started and waited for
    inside the block, so the setting is restored only after the query ends.
    """
    if not n:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until each query has stopped; re-raise its failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


PROGRESS_SCHEMA = ("query string, batch_id bigint, timestamp string, input_rows bigint, "
                   "input_rows_per_second double, processed_rows_per_second double, "
                   "duration_ms bigint")


def stream_progress(spark: SparkSession, *queries: StreamingQuery) -> DataFrame:
    """Per micro-batch of each query: rows read, rows per second in and
    processed, and batch duration, from Spark's own progress reports.

    Spark keeps only the most recent reports per query
    (``spark.sql.streaming.numRecentProgressUpdates``), so this stays small.
    """
    rows = []
    for query in queries:
        for p in query.recentProgress:
            rows.append((query.name or str(query.id), int(p["batchId"]), p["timestamp"],
                         int(p["numInputRows"]), float(p.get("inputRowsPerSecond") or 0.0),
                         float(p.get("processedRowsPerSecond") or 0.0),
                         int((p.get("durationMs") or {}).get("triggerExecution", 0))))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
