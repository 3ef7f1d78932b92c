"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.session import shared_root
from quayside.sources.files import remove_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's shared folder that no other call has."""
    return f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}/{name}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Later steps then start from files instead of repeating the work before
    them, also after executors are lost.  Every call writes a new folder below
    the session's shared folder.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Intermediate tables of one job, which can go before the job ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_folder(spark, "steps")
        self.made: list[tuple[str, DataFrame | None]] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``saved``, in a folder of this job."""
        path = f"{self.folder}/{len(self.made)}-{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((path, table))
        return table

    def forget(self, since: int, keep: list[DataFrame | None]) -> None:
        """Delete the tables from number ``since`` on, but for those to ``keep``."""
        for i, (path, table) in enumerate(self.made[since:], since):
            if table is not None and not any(table is kept for kept in keep):
                remove_folder(self.spark, path)
                self.made[i] = (path, None)


def extended(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with more fields behind it, given as DDL."""
    return StructType(df.schema.fields + StructType.fromDDL(fields).fields)
