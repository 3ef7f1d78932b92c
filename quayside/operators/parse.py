"""Refinement of bronze envelopes into typed silver rows.

Each body is parsed once with ``json_tuple`` for all fields, then the texts are
converted with the lenient casts.  No row is dropped: a broken body gives null
payload columns next to an intact envelope.  The functions work on batch and
streaming DataFrames alike and keep the plan free of Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.casts import date_or_null, integer_or_null, number_or_null
from quayside.functions.json import json_fields

# Telemetry silver: (JSON key, silver column, kind), in silver column order.
TELEMETRY_FIELDS = [
    ("device_id", "deviceID", "text"),
    ("country", "country", "text"),
    ("model_name", "modelName", "text"),
    ("engineRPM", "engineRPM", "double"),
    ("vehicleSpeed", "vehicleSpeed", "double"),
    ("internalBatteryVoltage", "internalBatteryVoltage", "double"),
    ("XAccelerometer", "XAccelerometer", "double"),
    ("event_ts", "eventTS", "text"),
]

# Sales silver: (JSON key, silver column, kind), in silver column order.
SALES_FIELDS = [
    ("id", "id", "text"),
    ("purchasedate", "purchasedate", "date"),
    ("email", "email", "text"),
    ("ip_addr", "ipaddr", "text"),
    ("phone", "phone", "text"),
    ("productid", "productid", "bigint"),
    ("bonuslevel", "bonuslevel", "int"),
    ("location", "location", "text"),
    ("area", "area", "text"),
    ("r_0", "r_0", "double"),
]

TELEMETRY_SILVER_COLUMNS = [name for _, name, _ in TELEMETRY_FIELDS] + ["enqueuedTime", "Partition"]
SALES_SILVER_COLUMNS = [name for _, name, _ in SALES_FIELDS] + ["enqueuedTime", "Partition"]


def _convert(kind: str, text):
    if kind == "double":
        return number_or_null(text)
    if kind in ("bigint", "int"):
        return integer_or_null(text, kind)
    if kind == "date":
        return date_or_null(text)
    return text


def refine(bronze: DataFrame, fields: list[tuple[str, str, str]],
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns from top-level JSON keys plus arrival time and partition."""
    raw = [f"_raw_{name}" for _, name, _ in fields]
    parsed = bronze.select(
        json_fields("body", [key for key, _, _ in fields], raw),
        "enqueuedTime",
        F.col("partition").alias("Partition"),
        *keep,
    )
    typed = [_convert(kind, F.col(r)).alias(name) for (_, name, kind), r in zip(fields, raw)]
    return parsed.select(*typed, "enqueuedTime", "Partition", *keep)


def refine_telemetry(bronze: DataFrame) -> DataFrame:
    """Silver telemetry: eight payload fields, readings as doubles."""
    return refine(bronze, TELEMETRY_FIELDS)


def refine_sales(bronze: DataFrame) -> DataFrame:
    """Silver sales: ten payload fields cast to date, bigint, int and double."""
    return refine(bronze, SALES_FIELDS)
