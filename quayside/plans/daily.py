"""Daily runs of the sales and telemetry chains on tables that last.

A run takes the messages that arrived on one UTC day.  Given the workspace of earlier
runs, jobs take only the days that these have not finished; a day is finished once its
last table is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.time import utc_date
from quayside.operators.accounting import message_outcomes
from quayside.operators.aggregates import window_reading_stats
from quayside.operators.customers import CUSTOMER_SCHEMA, added_states, customer_profiles, customer_states
from quayside.operators.joins import GOLD_COLUMNS, sales_with_products
from quayside.operators.parse import SALES_FIELDS, refine, refine_sales, refine_telemetry
from quayside.plans.products import refresh_dimension
from quayside.plans.telemetry import SILVER_TELEMETRY_DDL
from quayside.session import Workspace
from quayside.sources.messages import SALES_TOPIC, TELEMETRY_TOPIC, decode_body, read_messages
from quayside.sources.tables import PRODUCT_SNAPSHOTS, read_table
from quayside.streaming.keyed import BUCKETS, KeyedTable
from quayside.streaming.landing import to_bronze
from quayside.upkeep.days import DAY, DayTable

BRONZE_DDL = ("body string, partition string, offset string, sequenceNumber bigint, "
              "enqueuedTime timestamp, _ingested_at timestamp")
SILVER_SALES_DDL = ("id string, purchasedate date, email string, ipaddr string, phone string, productid bigint, "
                    "bonuslevel int, location string, area string, r_0 double, enqueuedTime timestamp, Partition string")
GOLD_SALES_DDL = ("productid bigint, salesid string, purchasedate date, saleslocation string, "
                  "productorigin string, productprice int, productstatus string")
GOLD_TELEMETRY_DDL = ("window_start timestamp, window_end timestamp, country string, modelName string, readings bigint, "
                      "avg_engineRPM double, avg_vehicleSpeed double, avg_internalBatteryVoltage double, avg_XAccelerometer double")


def new_days(messages: DataFrame, finished: set[dt.date]) -> list[dt.date]:
    """UTC days on which messages arrived and that no run has finished, in order."""
    days = messages.select(utc_date("enqueuedTime").alias("day")).where("day is not null").distinct()
    return sorted({row.day for row in days.collect()} - finished)


def arrived_on(messages: DataFrame, day: dt.date) -> DataFrame:
    """Messages that arrived on a UTC day; the bounds reach the Parquet scan."""
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    at = F.col("enqueuedTime")
    return messages.where((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(start + 86_400_000_000))))


# ---- sales ------------------------------------------------------------------------------

class SalesTables:
    """Bronze, silver and gold sales of a workspace."""

    def __init__(self, ws: Workspace):
        self.bronze = DayTable(ws, "daily_bronze_sales", BRONZE_DDL)
        self.silver = DayTable(ws, "daily_silver_sales", SILVER_SALES_DDL)
        self.gold = DayTable(ws, "daily_gold_sales", GOLD_SALES_DDL)


def run_sales(spark: SparkSession, folder: str, ws: Workspace) -> SalesTables:
    """Run every new day of sales, each joined to the product dimension as it was then."""
    tables, messages, snapshots = SalesTables(ws), read_messages(spark, folder, SALES_TOPIC), read_table(spark, folder, PRODUCT_SNAPSHOTS)
    taken = snapshots.groupBy("snapshot_id").agg(F.min(utc_date("snapshot_ts")).alias("day")).collect()
    for day in new_days(messages, tables.gold.days()):
        latest = max((row.snapshot_id for row in taken if row.day and row.day <= day), default=None)
        known = snapshots if latest is not None else snapshots.limit(0)
        dimension = refresh_dimension(spark, known, ws, latest, stage_bronze=False)
        tables.bronze.write(to_bronze(arrived_on(messages, day)), day)
        tables.silver.write(refine_sales(tables.bronze.read(day)), day)
        products = spark.table(dimension.silver_table)
        tables.gold.write(sales_with_products(tables.silver.read(day), products, "inner", dimension.rows), day)
    return tables


def sales_daily_refresh(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Sales gold after a run for each day of sales; a sale keeps its product's price and status of that day."""
    return run_sales(spark, folder, workspace or Workspace(spark)).gold.read().select(DAY, *GOLD_COLUMNS)


def missing_from_gold(silver: DataFrame, gold: DataFrame, products: DataFrame, product_rows: int) -> DataFrame:
    """Silver sales of known products that gold lacks, joined to their products.

    Both sides are compared as bags: of equal sales, as many are missing as silver has
    more than gold.
    """
    sold = silver.where("productid is not null").select(DAY, "productid", "id", "purchasedate", "location")
    held = gold.select(DAY, "productid", F.col("salesid").alias("id"), "purchasedate", F.col("saleslocation").alias("location"))
    return sales_with_products(sold.exceptAll(held), products, "inner", product_rows, keep=(DAY,))


def sales_late_product_backfill(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Sales added to gold because their product reached the catalogue after their day's run.

    They are written to the day on which they were missed.  A call that was stopped
    midway adds the rest when it is repeated.
    """
    ws = workspace or Workspace(spark)
    tables = run_sales(spark, folder, ws)
    dimension = refresh_dimension(spark, read_table(spark, folder, PRODUCT_SNAPSHOTS), ws, stage_bronze=False)
    products = spark.table(dimension.silver_table)
    late = ws.materialize(missing_from_gold(tables.silver.read(), tables.gold.read(), products, dimension.rows),
                          f"backfill-{uuid.uuid4().hex[:12]}")
    for row in late.select(DAY).distinct().collect():
        tables.gold.write(late.where(F.col(DAY) == F.lit(row[0])), row[0], append=True)
    return late.select(F.col(DAY).alias("missed_on"), *GOLD_COLUMNS)


def sales_message_accounting(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Per day of arrival, how many sales messages reached gold, and why others did not."""
    ws = workspace or Workspace(spark)
    gold = run_sales(spark, folder, ws).gold.read()
    snapshots = read_table(spark, folder, PRODUCT_SNAPSHOTS)
    # No snapshot is merged here: the dimension stays as the last daily run left it.
    dimension = refresh_dimension(spark, snapshots.limit(0), ws, stage_bronze=False)
    return message_outcomes(decode_body(read_messages(spark, folder, SALES_TOPIC)), gold, spark.table(dimension.silver_table), snapshots)


def sales_customer_profiles(spark: SparkSession, folder: str, workspace: Workspace | None = None,
                            buckets: int = BUCKETS) -> DataFrame:
    """The table of customers after merging in every new day of sales.

    A day is merged under its own number, so a run that is repeated after a stop counts
    no sale twice.  Copies of a message arrive under one time and so in one day's run.
    """
    ws = workspace or Workspace(spark)
    customers = KeyedTable(spark, ws.path("customers"), CUSTOMER_SCHEMA, "email", buckets)
    messages, last = read_messages(spark, folder, SALES_TOPIC), customers.merged() or 0
    for day in new_days(messages, set()):
        if day.toordinal() > last:
            sales = refine(decode_body(arrived_on(messages, day)), SALES_FIELDS, keep=("sequenceNumber",))
            customers.merge(customer_states(sales.dropDuplicates(["Partition", "sequenceNumber"])), added_states, day.toordinal())
    return customer_profiles(customers.read())


# ---- telemetry --------------------------------------------------------------------------

def telemetry_daily_refresh(spark: SparkSession, folder: str, workspace: Workspace | None = None,
                            target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rows that each day's run added to bronze, silver and gold telemetry, and their totals.

    Gold windows of one hour never reach over midnight, so a day's windows are complete
    with its own readings.  Bronze is compacted after each run, the new day only.
    """
    ws = workspace or Workspace(spark)
    bronze = DayTable(ws, "daily_bronze_telemetry", BRONZE_DDL)
    silver = DayTable(ws, "daily_silver_telemetry", SILVER_TELEMETRY_DDL)
    gold = DayTable(ws, "daily_gold_telemetry", GOLD_TELEMETRY_DDL)
    log = DayTable(ws, "daily_telemetry_runs", "table_name string, rows_added bigint")
    messages = read_messages(spark, folder, TELEMETRY_TOPIC)
    for day in new_days(messages, log.days()):
        bronze.write(to_bronze(arrived_on(messages, day)), day)
        silver.write(refine_telemetry(bronze.read(day)), day)
        gold.write(window_reading_stats(silver.read(day)), day)
        bronze.compact(day, target_bytes)
        added = [(name, table.read(day).count()) for name, table in (("bronze", bronze), ("silver", silver), ("gold", gold))]
        log.write(spark.createDataFrame(added, "table_name string, rows_added bigint"), day)
    total = F.sum("rows_added").over(Window.partitionBy("table_name").orderBy(DAY))
    return log.read().select(DAY, "table_name", "rows_added", total.alias("total_rows"))
