"""Telemetry jobs: landing, refining, gold, monitoring aggregates and upkeep.

Streaming stages run with ``availableNow`` into per-run tables; analytic
reports apply the same silver refinement to the messages in batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import json_text
from quayside.operators.aggregates import (
    active_devices_approx, arrival_lag, column_modes, device_health, ingest_rate,
    voltage_quantiles_approx,
    window_reading_stats,
)
from quayside.operators.devices import (
    STATE_SCHEMA, device_states, event_context, latest_values, operating_periods, state_values,
)
from quayside.operators.parse import TELEMETRY_FIELDS, TELEMETRY_SILVER_COLUMNS, refine, refine_telemetry
from quayside.operators.sampling import seeded_sample
from quayside.operators.validate import quarantine, telemetry_reason
from quayside.session import Workspace
from quayside.sources.messages import TELEMETRY_TOPIC, decode_body, read_messages, stream_messages
from quayside.sources.tables import register_folder
from quayside.streaming.gold import refresh_telemetry_gold, telemetry_gold_view
from quayside.streaming.keyed import KeyedTable, keep_current
from quayside.streaming.landing import (
    BRONZE_COLUMNS, deduplicate_to_folder, land_bronze, read_deduplicated,
)
from quayside.streaming.publish import to_envelopes
from quayside.streaming.refine import refine_evolving, refine_to_folder, stream_table
from quayside.streaming.sinks import append_to_folder, wait_for
from quayside.upkeep.files import catch_up, compact_table, file_inventory, stale_files
from quayside.upkeep.history import as_of_timestamp, as_of_version, ingest_history

# ---- building blocks ----------------------------------------------------------------


def land_telemetry(spark: SparkSession, folder: str, ws: Workspace,
                   with_copy: bool = False) -> str:
    """Land the telemetry topic into the bronze table; returns its name.

    With ``with_copy`` a second, independent query with its own checkpoint also
    writes the rows to a bronze folder, registered as a table.
    """
    table = ws.table("bronze_telemetry")
    copy_path = ws.path("bronze_telemetry_copy") if with_copy else None
    wait_for(*land_bronze(stream_messages(spark, folder, TELEMETRY_TOPIC), table,
                          ws.path("bronze_telemetry/stream"), ws.checkpoint("bronze_telemetry"),
                          copy_path=copy_path,
                          copy_checkpoint=ws.checkpoint("bronze_telemetry_copy")))
    spark.catalog.refreshTable(table)
    catch_up(spark, table)
    if with_copy:
        register_folder(spark, ws.table("bronze_telemetry_copy"), copy_path)
    return table


def refine_telemetry_stream(spark: SparkSession, bronze_table: str, ws: Workspace) -> tuple[str, str]:
    """Stream bronze into the silver folder, registered as a table."""
    path = ws.path("silver_telemetry")
    wait_for(refine_to_folder(spark, bronze_table, refine_telemetry, path,
                              ws.checkpoint("silver_telemetry")))
    table = ws.table("silver_telemetry")
    register_folder(spark, table, path, schema=SILVER_TELEMETRY_DDL)
    spark.catalog.refreshTable(table)
    return table, path


SILVER_TELEMETRY_DDL = (
    "deviceID string, country string, modelName string, engineRPM double, vehicleSpeed double, "
    "internalBatteryVoltage double, XAccelerometer double, eventTS string, "
    "enqueuedTime timestamp, Partition string")


def bronze_telemetry_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze telemetry rows computed in batch (body as text)."""
    return decode_body(read_messages(spark, folder, TELEMETRY_TOPIC))


def silver_telemetry_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver telemetry rows computed in batch with the silver refinement."""
    return refine_telemetry(bronze_telemetry_batch(spark, folder))


# ---- query entry points: landing and silver ------------------------------------------

def telemetry_bronze_landing(spark: SparkSession, folder: str,
                             workspace: Workspace | None = None) -> DataFrame:
    """Bronze telemetry after landing every message once, plus an independent
    copy in a second bronze folder."""
    ws = workspace or Workspace(spark)
    return spark.table(land_telemetry(spark, folder, ws, with_copy=True)).select(*BRONZE_COLUMNS)


def telemetry_silver_refine(spark: SparkSession, folder: str,
                            workspace: Workspace | None = None) -> DataFrame:
    """Silver telemetry streamed from bronze into a folder registered as a table."""
    ws = workspace or Workspace(spark)
    table, _ = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    return spark.table(table)


def telemetry_silver_schema_evolution(spark: SparkSession, folder: str,
                                      workspace: Workspace | None = None) -> DataFrame:
    """Silver telemetry that gains ``firmwareVersion`` once messages carry it."""
    ws = workspace or Workspace(spark)
    bronze = land_telemetry(spark, folder, ws)
    table = ws.table("silver_telemetry_evolving")
    wait_for(refine_evolving(spark, bronze, table, ws.path("silver_telemetry_evolving"),
                             ws.checkpoint("silver_telemetry_evolving")))
    out = spark.table(table)
    if "firmwareVersion" not in out.columns:
        out = out.withColumn("firmwareVersion", F.lit(None).cast("string"))
    return out.select(*TELEMETRY_SILVER_COLUMNS, "firmwareVersion")


def telemetry_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (partition, sequenceNumber) however far apart copies arrive."""
    ws = Workspace(spark)
    path = ws.path("bronze_telemetry_dedup")
    wait_for(deduplicate_to_folder(stream_messages(spark, folder, TELEMETRY_TOPIC), path,
                                   ws.checkpoint("bronze_telemetry_dedup")))
    return read_deduplicated(spark, path)


def telemetry_republish_messages(spark: SparkSession, folder: str,
                                 workspace: Workspace | None = None) -> DataFrame:
    """Silver rows packed as JSON envelopes into an outgoing topic folder."""
    ws = workspace or Workspace(spark)
    silver, _ = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    path = ws.path("outgoing_telemetry")
    wait_for(append_to_folder(to_envelopes(stream_table(spark, silver)), path,
                              ws.checkpoint("outgoing_telemetry")))
    return spark.read.parquet(path)


def telemetry_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze telemetry rows without a JSON object carrying device_id, with the reason."""
    ws = Workspace(spark)
    table = ws.table("quarantine_telemetry")
    quarantine(bronze_telemetry_batch(spark, folder), telemetry_reason()).write.format("parquet") \
        .option("path", ws.path("quarantine_telemetry")).saveAsTable(table)
    return spark.table(table)


def json_field_extract(spark: SparkSession, folder: str, path: str = "$.event_type") -> DataFrame:
    """Text of one JSON path of every bronze telemetry body."""
    return bronze_telemetry_batch(spark, folder).select(
        "partition", "sequenceNumber", "enqueuedTime", json_text("body", path).alias("value"))


# ---- query entry points: gold and monitoring ------------------------------------------

def telemetry_gold_window_stats(spark: SparkSession, folder: str, width: str = "1 hour") -> DataFrame:
    """Gold table of readings and mean readings per arrival window, country and model."""
    ws = Workspace(spark)
    table = ws.table("gold_telemetry")
    window_reading_stats(silver_telemetry_batch(spark, folder), width).write.format("parquet") \
        .option("path", ws.path("gold_telemetry")).saveAsTable(table)
    return spark.table(table)


def telemetry_gold_incremental_refresh(spark: SparkSession, folder: str,
                                       workspace: Workspace | None = None) -> DataFrame:
    """Gold folded from silver files not loaded before; equal to one full run."""
    ws = workspace or Workspace(spark)
    silver, path = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    state = ws.path("gold_telemetry_sums")
    wait_for(refresh_telemetry_gold(spark, path, spark.table(silver).schema, state,
                                    ws.path("gold_telemetry_staging"),
                                    ws.checkpoint("gold_telemetry_sums")))
    return telemetry_gold_view(spark, state)


def telemetry_ingest_rate(spark: SparkSession, folder: str,
                          workspace: Workspace | None = None) -> DataFrame:
    """Messages, sequence and arrival ranges and rate per landing batch and partition."""
    ws = workspace or Workspace(spark)
    return ingest_rate(spark.table(land_telemetry(spark, folder, ws)))


def telemetry_arrival_lag(spark: SparkSession, folder: str, late_seconds: int = 600) -> DataFrame:
    """Per hour of arrival: readings, mean and greatest arrival lag, late readings."""
    return arrival_lag(silver_telemetry_batch(spark, folder), late_seconds)


def telemetry_device_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: readings, first and last arrival, and shares of missing readings."""
    return device_health(silver_telemetry_batch(spark, folder))


def telemetry_active_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and approximate distinct devices per arrival hour and country."""
    return active_devices_approx(silver_telemetry_batch(spark, folder))


def telemetry_voltage_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of battery voltage per model."""
    return voltage_quantiles_approx(silver_telemetry_batch(spark, folder))


def telemetry_column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent device, country and model values, ties to the smallest."""
    return column_modes(silver_telemetry_batch(spark, folder), ["deviceID", "country", "modelName"])


def telemetry_seeded_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) silver rows."""
    return seeded_sample(silver_telemetry_batch(spark, folder), n, seed, TELEMETRY_SILVER_COLUMNS)


def telemetry_operating_periods(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Gold table of each vehicle's operating periods, split at silences of ``gap`` or more."""
    ws = Workspace(spark)
    table = ws.table("gold_operating_periods")
    operating_periods(silver_telemetry_batch(spark, folder), gap).write.format("parquet") \
        .option("path", ws.path("gold_operating_periods")).saveAsTable(table)
    return spark.table(table)


def telemetry_fault_context(spark: SparkSession, folder: str, event_type: str = "fault code",
                            lookback: str = "30 minutes") -> DataFrame:
    """Every reported fault with the vehicle's readings just before it, and the time of its last fault."""
    bronze = bronze_telemetry_batch(spark, folder).withColumn("event_type", json_text("body", "$.event_type"))
    readings = refine(bronze, TELEMETRY_FIELDS, keep=("sequenceNumber", "event_type"))
    return event_context(readings.dropDuplicates(["Partition", "sequenceNumber"]), event_type, lookback)


def telemetry_device_current_state(spark: SparkSession, folder: str,
                                   workspace: Workspace | None = None) -> DataFrame:
    """Last known value of every reading per vehicle, kept current by the silver stream.

    With the workspace of an earlier run, only new messages are merged in.
    """
    ws = workspace or Workspace(spark)
    silver, _ = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    states = KeyedTable(spark, ws.path("device_state"), STATE_SCHEMA, "deviceID")
    wait_for(keep_current(stream_table(spark, silver), states, device_states, latest_values, ws.checkpoint("device_state")))
    return state_values(states.read())


# ---- query entry points: upkeep of bronze -------------------------------------------

def _compacted_folder(ws: Workspace) -> str:
    """A folder beside the landed files that no earlier compaction has used."""
    return ws.path(f"bronze_telemetry/compacted-{uuid.uuid4().hex[:12]}")


def bronze_file_compaction(spark: SparkSession, folder: str,
                           target_bytes: int = 128 * 1024 * 1024,
                           workspace: Workspace | None = None) -> DataFrame:
    """Bronze telemetry rewritten as files of about ``target_bytes`` in a new folder, same rows."""
    ws = workspace or Workspace(spark)
    table = land_telemetry(spark, folder, ws)
    return compact_table(spark, table, _compacted_folder(ws), target_bytes)


def bronze_ingest_history(spark: SparkSession, folder: str,
                          workspace: Workspace | None = None) -> DataFrame:
    """One row per landing commit of bronze telemetry: version, time, rows added and total."""
    ws = workspace or Workspace(spark)
    return ingest_history(spark.table(land_telemetry(spark, folder, ws)))


def bronze_as_of_version(spark: SparkSession, folder: str, version: int = 0,
                         workspace: Workspace | None = None) -> DataFrame:
    """Bronze telemetry as it was at commit ``version`` (an unknown version is an error)."""
    ws = workspace or Workspace(spark)
    return as_of_version(spark.table(land_telemetry(spark, folder, ws)), version)


def bronze_as_of_timestamp(spark: SparkSession, folder: str,
                           ts: dt.datetime | None = None,
                           workspace: Workspace | None = None) -> DataFrame:
    """Bronze as it was at ``ts`` (by default, when the landing run ended)."""
    ws = workspace or Workspace(spark)
    table = land_telemetry(spark, folder, ws)
    return as_of_timestamp(spark.table(table), ts)


def bronze_stale_file_report(spark: SparkSession, folder: str, retain_hours: float = 168,
                             as_of: dt.datetime | None = None,
                             workspace: Workspace | None = None) -> DataFrame:
    """Files under the bronze folder the table no longer reads, past retention."""
    ws = workspace or Workspace(spark)
    table = land_telemetry(spark, folder, ws)
    compact_table(spark, table, _compacted_folder(ws))
    return stale_files(spark, table, ws.path("bronze_telemetry"), retain_hours, as_of)


def table_file_inventory(spark: SparkSession, folder: str,
                         workspace: Workspace | None = None) -> DataFrame:
    """Data files behind the bronze telemetry table with size, time and rows each."""
    ws = workspace or Workspace(spark)
    return file_inventory(spark.table(land_telemetry(spark, folder, ws)))
