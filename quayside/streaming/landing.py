"""Landing broker messages as bronze tables.

Bronze keeps every delivery as it came, body decoded to text, stamped with the
start time of the micro-batch that wrote it (``_ingested_at``).  The stamp
gives the append-only table its commit history and time travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.time import utc_date
from quayside.sources.files import path_exists
from quayside.sources.messages import ENVELOPE_COLUMNS, decode_body
from quayside.streaming.sinks import append_to_folder, append_to_table

BRONZE_COLUMNS = ENVELOPE_COLUMNS + ["_ingested_at"]


def to_bronze(envelopes: DataFrame) -> DataFrame:
    """Envelopes with the body as text and the micro-batch stamp.

    ``current_timestamp()`` is fixed once per micro-batch, so all rows of a
    batch share one stamp.  Envelope columns beyond the standard five are kept.
    """
    extra = [c for c in envelopes.columns if c not in ENVELOPE_COLUMNS]
    return decode_body(envelopes).select(
        *ENVELOPE_COLUMNS, *extra, F.current_timestamp().alias("_ingested_at"))


def land_bronze(messages: DataFrame, table: str, path: str, checkpoint: str,
                copy_path: str | None = None, copy_checkpoint: str | None = None,
                available_now: bool = True, by_arrival_date: bool = False) -> list[StreamingQuery]:
    """Start the landing stream into a bronze table, and optionally a second,
    independent copy into a bronze folder with its own checkpoint.

    With ``by_arrival_date`` the table gains ``arrival_date`` (UTC date of
    ``enqueuedTime``) and is partitioned by it, so reads bounded in arrival
    time prune whole days.
    """
    bronze = to_bronze(messages)
    partitions = None
    if by_arrival_date:
        bronze = bronze.withColumn("arrival_date", utc_date("enqueuedTime"))
        partitions = ["arrival_date"]
    queries = [append_to_table(bronze, table, path, checkpoint, available_now,
                               partition_by=partitions)]
    if copy_path:
        queries.append(append_to_folder(bronze, copy_path, copy_checkpoint, available_now))
    return queries


def drop_redeliveries(messages: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """One row per (partition, sequenceNumber), keeping the first delivery.

    Without a delay the stream remembers every key it has passed, so copies
    are removed however far apart they arrive; the state lives in the state
    store of the key's shuffle partition.  With ``watermark_delay`` the state
    of keys older than the watermark on ``enqueuedTime`` is released, which
    bounds it, and copies of a message share its ``enqueuedTime``.
    """
    decoded = decode_body(messages)
    if watermark_delay:
        deduped = (decoded.withWatermark("enqueuedTime", watermark_delay)
                   .dropDuplicatesWithinWatermark(["partition", "sequenceNumber"]))
    else:
        deduped = decoded.dropDuplicates(["partition", "sequenceNumber"])
    return deduped.select("partition", "sequenceNumber", "offset", "enqueuedTime", "body")


DEDUP_COLUMNS = ["partition", "sequenceNumber", "offset", "enqueuedTime", "body"]
DEDUP_SCHEMA = ("sequenceNumber bigint, offset string, enqueuedTime timestamp, body string, "
                "partition string, seq_bucket bigint, batch_id bigint")
SEQUENCE_BUCKET = 1 << 20


def read_deduplicated(spark, path: str) -> DataFrame:
    """Rows of a deduplicated message folder, envelope columns only."""
    return spark.read.schema(DEDUP_SCHEMA).parquet(path).select(*DEDUP_COLUMNS)


def dedup_writer(spark, path: str, bucket: int = SEQUENCE_BUCKET):
    """``foreachBatch`` function keeping one row per (partition, sequenceNumber)
    for all time, with no state store.

    Within a batch, copies are dropped by an aggregation that combines rows per
    input partition before its shuffle, so even a key with a huge group of
    copies reaches the shuffle a few times only.  The surviving keys are then
    anti-joined with the keys already written, which are stored by broker
    partition and sequence-number bucket; only the buckets the batch touches
    are read.  Each batch writes its own partition folders (``batch_id``) with
    dynamic overwrite and compares only with earlier batches, so a retried
    batch replaces its own output and never lets a copy through.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = (decode_body(batch).dropDuplicates(["partition", "sequenceNumber"])
                  .withColumn("seq_bucket", F.floor(F.col("sequenceNumber") / F.lit(bucket)).cast("bigint"))
                  .persist())
        try:
            _write_fresh(firsts, batch_id)
        finally:
            firsts.unpersist()

    def _write_fresh(firsts: DataFrame, batch_id: int) -> None:
        fresh = firsts
        if path_exists(spark, path):
            seen = (spark.read.schema(DEDUP_SCHEMA).parquet(path)
                    .where(F.col("batch_id") < F.lit(batch_id))
                    .select("partition", "seq_bucket", "sequenceNumber"))
            # Buckets are few, and a filter on their names prunes the folders to read.
            name = F.concat_ws("/", "partition", F.col("seq_bucket").cast("string"))
            touched = [row[0] for row in firsts.select(name).distinct().collect()]
            seen = seen.where(name.isin(touched))
            fresh = firsts.join(seen, ["partition", "seq_bucket", "sequenceNumber"], "left_anti")
        # One file per (partition, bucket) folder; a bucket holds at most
        # ``bucket`` messages, so even a hot broker partition spreads over tasks.
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .select("sequenceNumber", "offset", "enqueuedTime", "body", "partition", "seq_bucket", "batch_id")
         .repartition("partition", "seq_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("partition", "seq_bucket", "batch_id").parquet(path))

    return write


def deduplicate_to_folder(messages: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True):
    """Stream messages into a folder holding each (partition, sequenceNumber) once."""
    writer = (messages.writeStream.foreachBatch(dedup_writer(messages.sparkSession, path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
