"""Token totals by source, language and tokenizer that are kept by deltas.

Every batch of changes is summed to signed deltas and committed under its own
id.  Totals are the sum of all committed deltas, so a batch costs what its own
rows cost.  A batch counts once, however often it is committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
_COMMITS = "batch string, attempt string"


def deltas(changes: DataFrame) -> DataFrame:
    """Signed sums of ``changes`` per source, language and tokenizer.

    ``changes`` has ``old_tokens`` and ``new_tokens`` beside the keys: an insert
    has no old count, a delete no new one, a revised count has both.  A row with
    neither changes nothing.  Null keys are groups of their own.
    """
    is_new, was_old = F.col("new_tokens").isNotNull().cast("long"), F.col("old_tokens").isNotNull().cast("long")
    return changes.groupBy(*KEYS).agg(
        F.sum(is_new - was_old).alias("documents"),
        F.sum(F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))).cast("long").alias("tokens"),
    ).where("documents <> 0 or tokens <> 0")


class TokenTotals:
    """Totals in a folder: deltas of all attempts, and a log of the committed ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _rows(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _committed(self) -> DataFrame:
        """One attempt per batch, also where two attempts ended at the same time."""
        return self._rows("commits", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, without any work, if it is there already.

        The log entry is written after the deltas, so an attempt that breaks off
        leaves nothing that counts and the batch can be committed again.
        """
        if not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        stamped = deltas(changes).withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        stamped.write.mode("append").parquet(f"{self.folder}/deltas")
        (self.spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/commits"))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; emptied groups go."""
        return (self._rows("deltas", _DELTAS).join(self._committed(), ["batch", "attempt"], "left_semi")
                .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))
