"""Data files behind tables: inventory, compaction and a clean-up dry run.

Listings run as Spark jobs (the ``binaryFile`` source without its content
column, and the ``_metadata`` column of a table scan), so a table of millions
of files is listed by executors, not by a loop on the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import bytes_under
from quayside.sources.tables import (
    LANDING_FOLDER, landing_folder, partition_columns, register_partitions, repoint_table, table_location,
)
from quayside.upkeep.history import STAMP

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def file_inventory(table: DataFrame) -> DataFrame:
    """One row per data file a table reads: path, length, modification time, rows.

    Files without rows are listed too, with 0 rows.
    """
    counts = table.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    files = table.inputFiles()
    if not files:
        return counts.select("path", F.lit(None).cast("bigint").alias("length"),
                             F.lit(None).cast("timestamp").alias("modificationTime"), "rows").limit(0)
    listed = (table.sparkSession.read.format("binaryFile").load(files)
              .select("path", "length", "modificationTime"))
    return (listed.join(counts, "path", "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint")))


def list_data_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Data files under a folder with length and modification time.

    Hidden entries (names starting with ``_`` or ``.``, such as stream commit
    logs and checkpoints) are skipped by the listing.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern)
            .load(folder)
            .select("path", "length", "modificationTime"))


def stale_files(spark: SparkSession, table: str, folder: str, retain_hours: float = 168,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Dry run of clean-up: files under ``folder`` that the table does not read
    and that were last changed more than ``retain_hours`` before ``as_of``.
    Nothing is deleted."""
    in_use = file_inventory(spark.table(table)).select("path")
    clock = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    cutoff = clock - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                        F.lit(float(retain_hours) * 3600.0))
    listed = list_data_files(spark, folder)
    return (listed.join(in_use, "path", "left_anti")
            .where(F.col("modificationTime") < cutoff)
            .select("path", "length", "modificationTime"))


def compact_table(spark: SparkSession, table: str, new_path: str,
                  target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite a table's rows as files of about ``target_bytes`` in a new folder
    and point the table there.

    Partitions are merged without a shuffle (``coalesce``) down to total bytes
    over target.  A table laid out by columns keeps its layout: rows are dealt by
    those columns, and large values split, so that each gets few files.  Every
    row, with all columns, is kept as it was.  Streams go on
    writing to and reading from the folder where rows land, which the table
    remembers; ``catch_up`` adds what lands there later.
    """
    catch_up(spark, table)
    rows, location = spark.table(table), table_location(spark, table)
    files = max(1, math.ceil(bytes_under(spark, location) / target_bytes))
    layout = partition_columns(spark, table)
    if layout:
        rows.hint("rebalance", *layout).write.mode("errorifexists").partitionBy(*layout).parquet(new_path)
    else:
        out = rows.coalesce(files) if files < rows.rdd.getNumPartitions() else rows
        out.write.mode("errorifexists").parquet(new_path)
    if landing_folder(spark, table) is None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LANDING_FOLDER}' = '{location}')")
    repoint_table(spark, table, new_path)
    return spark.table(table)


def catch_up(spark: SparkSession, table: str) -> None:
    """Add to a compacted bronze table the rows that have landed since.

    Rows are new where their batch stamp is later than any in the table; a
    second call finds none.  Tables that were never compacted need nothing.
    """
    landing = landing_folder(spark, table)
    if landing is None:
        return
    spark.catalog.refreshTable(table)
    held = spark.table(table)
    latest = held.agg(F.unix_micros(F.max(STAMP))).first()[0]
    landed = spark.read.schema(held.schema).parquet(landing)
    if latest is not None:
        landed = landed.where(F.col(STAMP) > F.timestamp_micros(F.lit(latest)))
    if not landed.isEmpty():
        landed.write.mode("append").partitionBy(*partition_columns(spark, table)).parquet(table_location(spark, table))
        register_partitions(spark, table)
