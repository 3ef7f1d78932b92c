"""Tables that last between daily runs and are written one day at a time.

A day's rows lie in a partition folder of their own.  A run that is repeated after a
stop writes its day again and leaves all others as they are.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import Workspace
from quayside.sources.files import bytes_under, child_names

DAY = "run_date"


class DayTable:
    """The table ``name`` of a workspace with the columns ``schema`` (DDL), by day of the run."""

    def __init__(self, ws: Workspace, name: str, schema: str):
        self.spark, self.name, self.path = ws.spark, ws.table(name), ws.path(name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, {DAY} date) USING parquet "
                       f"PARTITIONED BY ({DAY}) LOCATION '{self.path}'")
        self.columns = [c for c in self.spark.table(self.name).columns if c != DAY]

    def days(self) -> set[dt.date]:
        """Days that have been written."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {dt.date.fromisoformat(row.partition.split("=")[1]) for row in rows}

    def read(self, day: dt.date | None = None) -> DataFrame:
        """All rows, or those of one day, read from its own folder only."""
        rows = self.spark.table(self.name)
        return rows if day is None else rows.where(F.col(DAY) == F.lit(day))

    def write(self, rows: DataFrame, day: dt.date, append: bool = False) -> None:
        """Write the rows of a day in place of those it has, or beside them."""
        rows.select(*self.columns).write.mode("append" if append else "overwrite").parquet(f"{self.path}/{DAY}={day}")
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({DAY}='{day}')")
        self.spark.catalog.refreshTable(self.name)

    def compact(self, day: dt.date, target_bytes: int) -> None:
        """Rewrite a day of many small files as files of about ``target_bytes``, in a new folder."""
        folder = f"{self.path}/{DAY}={day}"
        files = max(1, math.ceil(bytes_under(self.spark, folder) / target_bytes))
        if sum(name.endswith(".parquet") for name in child_names(self.spark, folder)) <= files:
            return
        target = f"{self.path}/_compacted/{uuid.uuid4().hex[:12]}"
        self.read(day).select(*self.columns).coalesce(files).write.parquet(target)
        self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({DAY}='{day}') SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(self.name)
