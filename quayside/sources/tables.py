"""Given tables read by folder, and table names in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_SNAPSHOTS = "product_snapshots"
HOLIDAY_CALENDAR = "holiday_calendar"

#: Table property that compaction sets.
LANDING_FOLDER = "landing_folder"


def table_path(folder: str, name: str) -> str:
    """Path of a given table's Parquet data inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A given table read from its folder."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a name is registered in the catalog."""
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder behind a registered table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise ValueError(f"table {name} has no location")


def landing_folder(spark: SparkSession, name: str) -> str | None:
    """The folder that streams write and read for a table that was compacted.

    Null for other tables, whose own folder serves streams and queries alike.
    """
    found = [row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if row.key == LANDING_FOLDER]
    return found[0] if found else None


def register_folder(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                    schema: str | None = None) -> None:
    """Name a folder as a table; a name that is taken keeps its folder.

    With ``schema`` (DDL) the table is declared rather than inferred, so an
    empty folder can be registered too.
    """
    columns = f"({schema}) " if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns}USING {fmt} LOCATION '{path}'")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns that a registered table is laid out by, in order."""
    return [column.name for column in spark.catalog.listColumns(name) if column.isPartition]


def register_partitions(spark: SparkSession, name: str) -> None:
    """Let the catalog know all partition folders below a table's own folder."""
    if partition_columns(spark, name):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def repoint_table(spark: SparkSession, name: str, path: str) -> None:
    """Let a registered table, with its partitions, read another folder from now on."""
    known = spark.sql(f"SHOW PARTITIONS {name}").collect() if partition_columns(spark, name) else []
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    for row in known:
        spec = ", ".join("{}='{}'".format(*part.split("=", 1)) for part in row.partition.split("/"))
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{path}/{row.partition}'")
    register_partitions(spark, name)
    spark.catalog.refreshTable(name)
