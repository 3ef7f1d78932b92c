"""Broker message envelopes, read in batch or as a stream.

A topic is a folder of Parquet files holding one envelope per message, as a
broker connector lands them.  Streams read the folder with a declared schema, so
no file is sampled to infer one, and pick files by a glob when several topics
share a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import is_folder

ENVELOPE_SCHEMA = (
    "body binary, partition string, offset string, "
    "sequenceNumber bigint, enqueuedTime timestamp"
)
ENVELOPE_COLUMNS = ["body", "partition", "offset", "sequenceNumber", "enqueuedTime"]

TELEMETRY_TOPIC = "telemetry_messages"
SALES_TOPIC = "sales_messages"


def topic_file(folder: str, topic: str) -> str:
    """Path of a topic's Parquet data inside a folder of tables."""
    return f"{folder.rstrip('/')}/{topic}.parquet"


def read_messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """All envelopes of a topic, in batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_file(folder, topic))


def stream_messages(spark: SparkSession, folder: str, topic: str | None = None,
                    max_files_per_trigger: int | None = None,
                    schema: str = ENVELOPE_SCHEMA) -> DataFrame:
    """Envelopes of a topic as a stream.

    With ``topic`` set, the topic is ``<folder>/<topic>.parquet``: a folder of
    message files, each file a batch of arrivals, or a single file picked from
    ``folder`` by name.  Without ``topic`` every Parquet file in ``folder`` is
    a batch of messages.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if topic:
        path = topic_file(folder, topic)
        if is_folder(spark, path):
            return reader.parquet(path)
        reader = reader.option("pathGlobFilter", f"{topic}.parquet")
    return reader.parquet(folder)


def decode_body(envelopes: DataFrame) -> DataFrame:
    """Body bytes read as UTF-8 text; null stays null and empty stays empty."""
    return envelopes.withColumn("body", F.col("body").cast("string"))


def stream_topic(spark: SparkSession, fmt: str, options: dict[str, str],
                 adapter=None, schema: str | None = None) -> DataFrame:
    """Envelopes from any streaming source format, such as a broker connector.

    ``adapter`` maps the connector's columns onto the envelope columns; for a
    Kafka-style source use :func:`kafka_envelopes`.  Folder formats need the
    envelope ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    frame = reader.load()
    return adapter(frame) if adapter else frame.select(*ENVELOPE_COLUMNS)


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Kafka-style records (value, partition, offset, timestamp) as envelopes.

    The offset is both the position text and the sequence number, as offsets
    count messages within a partition.
    """
    return records.select(
        F.col("value").alias("body"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("offset").cast("bigint").alias("sequenceNumber"),
        F.col("timestamp").cast("timestamp").alias("enqueuedTime"),
    )
