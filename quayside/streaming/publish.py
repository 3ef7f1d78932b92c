"""Outgoing topic: silver rows packed back into JSON message envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import pack_json

REPUBLISHED_FIELDS = [
    "deviceID", "country", "modelName", "engineRPM", "vehicleSpeed",
    "internalBatteryVoltage", "XAccelerometer", "eventTS",
]


def to_envelopes(silver: DataFrame, fields: list[str] = REPUBLISHED_FIELDS) -> DataFrame:
    """Body with exactly ``fields`` (nulls as JSON null), partition, append time."""
    return silver.select(
        pack_json(*fields).alias("body"),
        F.col("Partition").alias("partition"),
        F.current_timestamp().alias("enqueuedTime"),
    )


def to_kafka_records(envelopes: DataFrame, topic: str | None = None) -> DataFrame:
    """Envelopes as Kafka-style records: the body as value, partition as key."""
    cols = [F.col("partition").cast("string").alias("key"), F.col("body").alias("value")]
    if topic:
        cols.append(F.lit(topic).alias("topic"))
    return envelopes.select(*cols)


def publish(envelopes: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
            available_now: bool = True):
    """Append an envelope stream to any sink format (a folder or a connector)."""
    writer = (envelopes.writeStream.format(fmt).options(**options).outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
