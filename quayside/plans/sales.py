"""Sales jobs: landing, refining, live counts, gold and reports.

Streaming stages run with ``availableNow``: each run takes what has arrived,
processes it in micro-batches and stops, and a later run resumes from the
checkpoint.  Reports over gold use the same join function on batch inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.casts import date_or_null, integer_or_null, number_or_null
from quayside.functions.json import json_text
from quayside.operators.aggregates import daily_origin_revenue, ingest_rate, unknown_products
from quayside.operators.aggregates import sales_per_origin as per_origin
from quayside.operators.joins import sales_with_products
from quayside.operators.parse import refine_sales
from quayside.operators.validate import quarantine, sales_reason
from quayside.plans.products import product_dimension
from quayside.session import Workspace
from quayside.sources.messages import SALES_TOPIC, decode_body, read_messages, stream_messages
from quayside.streaming.counts import live_minute_counts, watermarked_minute_counts
from quayside.streaming.gold import sales_gold_stream
from quayside.streaming.landing import BRONZE_COLUMNS, land_bronze
from quayside.streaming.refine import refine_to_table, stream_table
from quayside.streaming.sinks import (
    append_to_folder, complete_to_memory, shuffle_partitions, wait_for,
)
from quayside.upkeep.files import catch_up

# ---- building blocks ----------------------------------------------------------------


def land_sales(spark: SparkSession, folder: str, ws: Workspace) -> str:
    """Land the sales topic into the bronze table; returns its name."""
    table = ws.table("bronze_sales")
    wait_for(*land_bronze(stream_messages(spark, folder, SALES_TOPIC), table,
                          ws.path("bronze_sales"), ws.checkpoint("bronze_sales")))
    catch_up(spark, table)
    return table


def refine_sales_stream(spark: SparkSession, bronze_table: str, ws: Workspace,
                        name: str = "silver_sales") -> str:
    """Stream bronze sales into a silver table; returns its name."""
    table = ws.table(name)
    wait_for(refine_to_table(spark, bronze_table, refine_sales, table,
                             ws.path(name), ws.checkpoint(name)))
    return table


def bronze_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sales rows computed in batch (body as text)."""
    return decode_body(read_messages(spark, folder, SALES_TOPIC))


def silver_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales rows computed in batch with the silver refinement."""
    return refine_sales(bronze_sales_batch(spark, folder))


def gold_sales_batch(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Gold rows in batch: silver sales joined to the dimension after all snapshots."""
    ws = ws or Workspace(spark)
    dim, run = product_dimension(spark, folder, ws=ws, stage_bronze=False)
    return sales_with_products(silver_sales_batch(spark, folder), dim, "inner", run.rows)


def stream_sales_gold(spark: SparkSession, folder: str, ws: Workspace) -> str:
    """Bronze, silver and dimension, then the gold stream; returns the gold table."""
    silver = refine_sales_stream(spark, land_sales(spark, folder, ws), ws)
    dim, run = product_dimension(spark, folder, ws=ws, stage_bronze=False)
    table = ws.table("gold_sales")
    wait_for(sales_gold_stream(spark, silver, dim, run.rows, table,
                               ws.path("gold_sales"), ws.checkpoint("gold_sales")))
    return table


def latest_arrival(spark: SparkSession, folder: str) -> int:
    """Greatest arrival time of the sales topic in epoch microseconds, the clock
    for replays (kept as a number so no time zone is applied on the way)."""
    return read_messages(spark, folder, SALES_TOPIC).agg(F.max(F.unix_micros("enqueuedTime"))).first()[0]


# ---- query entry points -------------------------------------------------------------

def sales_bronze_landing(spark: SparkSession, folder: str,
                         workspace: Workspace | None = None) -> DataFrame:
    """Bronze sales table after landing every message once."""
    ws = workspace or Workspace(spark)
    return spark.table(land_sales(spark, folder, ws)).select(*BRONZE_COLUMNS)


def sales_ingest_rate(spark: SparkSession, folder: str,
                      workspace: Workspace | None = None) -> DataFrame:
    """Messages, sequence and arrival ranges and rate per landing batch and partition."""
    ws = workspace or Workspace(spark)
    return ingest_rate(spark.table(land_sales(spark, folder, ws)))


def sales_silver_refine(spark: SparkSession, folder: str,
                        workspace: Workspace | None = None) -> DataFrame:
    """Silver sales table streamed from bronze."""
    ws = workspace or Workspace(spark)
    return spark.table(refine_sales_stream(spark, land_sales(spark, folder, ws), ws))


def sales_silver_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all of bronze into a fresh silver table with a fresh checkpoint.

    The earlier silver output is left as it was.
    """
    ws = Workspace(spark)
    bronze = land_sales(spark, folder, ws)
    refine_sales_stream(spark, bronze, ws, "silver_sales")
    return spark.table(refine_sales_stream(spark, bronze, ws, "silver_sales_replay"))


def sales_live_minute_counts(spark: SparkSession, folder: str,
                             as_of: dt.datetime | int | None = None,
                             state_partitions: int | None = None) -> DataFrame:
    """Per-minute counts over the 15 minutes before ``as_of``, as an in-memory view.

    ``as_of`` defaults to the latest arrival of the topic, so a replay of
    stored messages sees the same window a live run would have seen then.
    The state holds one small row per minute window, so it is kept in as many
    partitions as there are cores unless ``state_partitions`` says otherwise.
    """
    ws = Workspace(spark)
    bronze = land_sales(spark, folder, ws)
    clock = as_of or latest_arrival(spark, folder)
    view = f"{ws.namespace}_live_counts"
    with shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        wait_for(complete_to_memory(live_minute_counts(stream_table(spark, bronze), clock),
                                    view, ws.checkpoint("live_counts")))
    return spark.table(view).orderBy(F.col("window.end"))


def sales_watermarked_minute_counts(spark: SparkSession, folder: str,
                                    delay: str = "15 minutes",
                                    state_partitions: int | None = None) -> DataFrame:
    """Per-minute counts with a watermark; each closed window written once.

    The state holds one small row per open minute window, so it is kept in as
    many partitions as there are cores unless ``state_partitions`` says otherwise.
    """
    ws = Workspace(spark)
    bronze = land_sales(spark, folder, ws)
    path = ws.path("watermarked_counts")
    with shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
        wait_for(append_to_folder(watermarked_minute_counts(stream_table(spark, bronze), delay),
                                  path, ws.checkpoint("watermarked_counts")))
    return spark.read.parquet(path)


def sales_gold_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Gold table streamed from silver sales joined to the current dimension."""
    ws = Workspace(spark)
    return spark.table(stream_sales_gold(spark, folder, ws))


def sales_origin_report_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Messages to bronze, silver, gold, then sales per product origin."""
    ws = Workspace(spark)
    gold = stream_sales_gold(spark, folder, ws)
    report = ws.table("sales_per_origin")
    per_origin(spark.table(gold)).write.format("parquet").option(
        "path", ws.path("sales_per_origin")).saveAsTable(report)
    return spark.table(report)


def sales_product_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver sale with its product's origin, price and status, or nulls."""
    ws = Workspace(spark)
    dim, run = product_dimension(spark, folder, ws=ws, stage_bronze=False)
    return sales_with_products(silver_sales_batch(spark, folder), dim, "left", run.rows)


def sales_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids sold but missing from the dimension after all snapshots."""
    ws = Workspace(spark)
    dim, run = product_dimension(spark, folder, ws=ws, stage_bronze=False)
    return unknown_products(silver_sales_batch(spark, folder), dim, run.rows)


def sales_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows per product origin."""
    return per_origin(gold_sales_batch(spark, folder))


def sales_gold_daily_origin_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and list-price revenue per purchase date, location and origin."""
    return daily_origin_revenue(gold_sales_batch(spark, folder))


def sales_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sales rows that cannot yield a usable sale, with the reason."""
    ws = Workspace(spark)
    table = ws.table("quarantine_sales")
    quarantine(bronze_sales_batch(spark, folder), sales_reason()).write.format("parquet") \
        .option("path", ws.path("quarantine_sales")).saveAsTable(table)
    return spark.table(table)


def sales_lenient_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted sales texts converted to their types, null where they do not convert."""
    bronze = bronze_sales_batch(spark, folder)
    texts = bronze.select("partition", "sequenceNumber", *[
        json_text("body", f"$.{key}").alias(f"t_{key}")
        for key in ("productid", "bonuslevel", "purchasedate", "r_0")])
    return texts.select(
        "partition", "sequenceNumber",
        integer_or_null("t_productid", "bigint").alias("productid"),
        integer_or_null("t_bonuslevel", "int").alias("bonuslevel"),
        date_or_null("t_purchasedate").alias("purchasedate"),
        number_or_null("t_r_0").alias("r_0"),
    )
