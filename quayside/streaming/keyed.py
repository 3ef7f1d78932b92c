"""Tables with one row per key that batches keep current.

Rows are stored by a hash of their key in buckets.  A merge reads and writes only the
buckets that hold keys of the batch, each as a new version beside the old one, so its
cost follows the batch and not the table.  A merge ends by writing a list of every
bucket's folder: readers never see half a merge, and a merge that was stopped is done
again from the state before it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.files import child_names, read_bytes, remove_folder, write_bytes

BUCKETS = 64


class KeyedTable:
    """A table over ``path`` with the columns ``schema`` (DDL), one of them ``key``.

    ``buckets`` holds from the first merge on; choose it so that one bucket fits in a
    task.  Rows read before a merge should be read again after the next one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def merged(self) -> int | None:
        """Number of the last merge, if any."""
        done = [int(name.split(".")[0]) for name in child_names(self.spark, f"{self.path}/_merges") if name.endswith(".json")]
        return max(done, default=None)

    def _state(self) -> tuple[int, dict[str, str]]:
        """Number of buckets, and the folder of each that has rows."""
        last = self.merged()
        if last is None:
            return self.buckets, {}
        state = json.loads(read_bytes(self.spark, f"{self.path}/_merges/{last}.json"))
        return state["buckets"], state["folders"]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """All rows as they are now."""
        return self._read(list(self._state()[1].values()))

    def merge(self, changes: DataFrame, fold: Callable[[DataFrame], DataFrame], number: int) -> None:
        """Merge ``changes``, rows like those of the table, as merge ``number``.

        ``fold`` makes one row per key of the rows that the table and ``changes`` have
        for it.  Numbers rise; one that is not above the last does nothing, so a batch
        may be sent again.
        """
        last = self.merged()
        if last is not None and number <= last:
            return
        buckets, folders = self._state()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        changes = changes.withColumn("bucket", bucket).persist()
        try:
            touched = [str(row.bucket) for row in changes.select("bucket").distinct().collect()]
            if touched:
                current = self._read([folders[b] for b in touched if b in folders])
                rows = fold(current.unionByName(changes.drop("bucket"))).withColumn("bucket", bucket)
                rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/merge={number}")
        finally:
            changes.unpersist()
        new = {b: f"merge={number}/bucket={b}" for b in touched}
        write_bytes(self.spark, f"{self.path}/_merges/{number}.json", json.dumps({"buckets": buckets, "folders": folders | new}).encode())
        # What the merge before this one replaced has no readers any more.
        for folder in self.replaced:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self.replaced = [folders[b] for b in touched if folders.get(b) in self.written]
        self.written |= set(new.values())


def keep_current(stream: DataFrame, table: KeyedTable, prepare: Callable[[DataFrame], DataFrame],
                 fold: Callable[[DataFrame], DataFrame], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of a stream, made into rows of the table by ``prepare``.

    The batch's number is that of its merge, so a batch that is repeated after a stop
    counts once.
    """
    writer = (stream.writeStream.foreachBatch(lambda batch, number: table.merge(prepare(batch), fold, number))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
