"""Product jobs: bronze snapshot loads and the silver dimension refresh.

The refresh replays catalogue snapshots in load order.  Each snapshot is first
checked; one with a repeated key is rejected and changes nothing.  An accepted
snapshot is loaded into bronze (the previous bronze table is dropped), its
origins are recoded, and it is merged into silver.  Each merged state is
written to a new folder and the silver table re-pointed to it, so the state
being read is never overwritten and every state stays readable.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import dimension
from quayside.operators.dimension import (
    INSERTED, MATCHED, MISSING, PRODUCT_COLUMNS, PRODUCT_SCHEMA,
    merge_branches, merge_dimension, recode_origin, snapshot_rows, validate_snapshots,
)
from quayside.session import Workspace
from quayside.sources.tables import PRODUCT_SNAPSHOTS, read_table, repoint_table, table_location
from quayside.upkeep.catalog import sql_over

log = logging.getLogger(__name__)


@dataclass
class DimensionRun:
    """Outcome of a dimension refresh."""

    silver_table: str
    bronze_table: str
    applied: list[int] = field(default_factory=list)
    rejected: list[int] = field(default_factory=list)
    rows: int = 0


def load_bronze_snapshot(spark: SparkSession, snapshots: DataFrame, snapshot_id: int,
                         bronze_table: str, path: str) -> DataFrame:
    """Drop the bronze product table and write one snapshot as its new content."""
    spark.sql(f"DROP TABLE IF EXISTS {bronze_table}")
    (snapshot_rows(snapshots, snapshot_id)
     .write.mode("errorifexists").format("parquet").option("path", path)
     .saveAsTable(bronze_table))
    return spark.table(bronze_table)


def create_empty_like(spark: SparkSession, table: str, source_table: str, path: str) -> DataFrame:
    """Create ``table`` with the columns of ``source_table`` and no rows, if missing.

    The constant-false filter is folded away by the optimizer, so no row of the
    source is read.  An existing table is left untouched.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}' "
        f"AS SELECT * FROM {source_table} WHERE 1 = 2"
    )
    return spark.table(table)


def last_applied_snapshot(spark: SparkSession, silver_table: str) -> int | None:
    """The last snapshot merged into a silver table, if any.

    It is read from the name of the table's folder, so a state and its number change
    in one step.
    """
    if not spark.catalog.tableExists(silver_table):
        return None
    found = re.search(r"/v(-?[0-9]+)-[0-9a-f]{8}$", table_location(spark, silver_table))
    return int(found[1]) if found else None


def refresh_dimension(spark: SparkSession, snapshots: DataFrame, ws: Workspace,
                      upto: int | None = None, silver_name: str = "silver_products",
                      bronze_name: str = "bronze_products",
                      stage_bronze: bool = True) -> DimensionRun:
    """Apply, in order, the snapshots up to ``upto`` that silver has not taken yet.

    Silver's folder names the last snapshot merged, so a later refresh continues
    where the previous one stopped; snapshots rejected since are checked again.  With ``stage_bronze``
    each accepted snapshot is first loaded into the bronze table and merged
    from there; without it the snapshot rows are merged directly, for jobs
    that only need the resulting dimension.  Only one small row per snapshot
    (its check) reaches the driver.
    """
    checks = {r.snapshot_id: r for r in validate_snapshots(snapshots).collect()}
    run = DimensionRun(silver_table=ws.table(silver_name), bronze_table=ws.table(bronze_name))
    done = last_applied_snapshot(spark, run.silver_table)
    ids = sorted(i for i in checks if (upto is None or i <= upto) and (done is None or i > done))
    tag = uuid.uuid4().hex[:8]
    for sid in ids:
        check = checks[sid]
        if not check.accepted:
            log.warning("snapshot %s rejected: %s repeated keys", sid, check.repeated_keys)
            run.rejected.append(sid)
        else:
            if stage_bronze:
                load_bronze_snapshot(spark, snapshots, sid, run.bronze_table,
                                     ws.path(f"{bronze_name}/load-{sid}-{tag}"))
                create_empty_like(spark, run.silver_table, run.bronze_table,
                                  ws.path(f"{silver_name}/empty-{tag}"))
                source = recode_origin(spark.table(run.bronze_table))
            else:
                spark.sql(f"CREATE TABLE IF NOT EXISTS {run.silver_table} ({PRODUCT_SCHEMA}) "
                          f"USING parquet LOCATION '{ws.path(f'{silver_name}/empty-{tag}')}'")
                source = recode_origin(snapshot_rows(snapshots, sid))
            merged = merge_dimension(spark.table(run.silver_table), source)
            target = ws.path(f"{silver_name}/v{sid}-{tag}")
            merged.write.mode("errorifexists").parquet(target)
            repoint_table(spark, run.silver_table, target)
            run.applied.append(sid)
    if not spark.catalog.tableExists(run.silver_table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {run.silver_table} ({PRODUCT_SCHEMA}) "
                  f"USING parquet LOCATION '{ws.path(f'{silver_name}/empty-{tag}')}'")
    run.rows = spark.table(run.silver_table).count()
    return run


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_SNAPSHOTS)


def _greatest_snapshot(snapshots: DataFrame) -> int:
    return snapshots.agg(F.max("snapshot_id")).first()[0]


def product_dimension(spark: SparkSession, folder: str, upto: int | None = None,
                      ws: Workspace | None = None,
                      stage_bronze: bool = True) -> tuple[DataFrame, DimensionRun]:
    """The silver product dimension after snapshots 1..``upto`` (all by default)."""
    ws = ws or Workspace(spark)
    run = refresh_dimension(spark, _snapshots(spark, folder), ws, upto, stage_bronze=stage_bronze)
    return spark.table(run.silver_table), run


# ---- query entry points -------------------------------------------------------------

def product_bronze_snapshot_load(spark: SparkSession, folder: str,
                                 snapshot_id: int | None = None) -> DataFrame:
    """Bronze product table after loading one snapshot (the greatest by default)."""
    ws = Workspace(spark)
    snapshots = _snapshots(spark, folder)
    sid = snapshot_id if snapshot_id is not None else _greatest_snapshot(snapshots)
    return load_bronze_snapshot(spark, snapshots, sid, ws.table("bronze_products"),
                                ws.path(f"bronze_products/load-{sid}"))


def product_origin_recode(spark: SparkSession, folder: str,
                          snapshot_id: int | None = None) -> DataFrame:
    """Snapshot rows with origin codes SE and FR written out."""
    snapshots = _snapshots(spark, folder)
    sid = snapshot_id if snapshot_id is not None else _greatest_snapshot(snapshots)
    return recode_origin(snapshot_rows(snapshots, sid))


def product_dimension_create_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Silver created empty with bronze's columns; a second call leaves it as is."""
    ws = Workspace(spark)
    snapshots = _snapshots(spark, folder)
    sid = _greatest_snapshot(snapshots)
    bronze = ws.table("bronze_products")
    load_bronze_snapshot(spark, snapshots, sid, bronze, ws.path(f"bronze_products/load-{sid}"))
    silver = ws.table("silver_products")
    create_empty_like(spark, silver, bronze, ws.path("silver_products/v0"))
    return create_empty_like(spark, silver, bronze, ws.path("silver_products/v0"))


def product_dimension_merge(spark: SparkSession, folder: str,
                            snapshot_id: int | None = None) -> DataFrame:
    """Silver dimension after merging snapshots 1..s in order (all by default)."""
    dim, _ = product_dimension(spark, folder, snapshot_id)
    return dim


def _branch(spark: SparkSession, folder: str, snapshot_id: int, branch: str) -> DataFrame:
    ws = Workspace(spark)
    snapshots = _snapshots(spark, folder)
    checks = {r.snapshot_id: r.accepted for r in validate_snapshots(snapshots).collect()}
    if not checks.get(snapshot_id, False):
        return spark.createDataFrame([], PRODUCT_SCHEMA)
    prior = refresh_dimension(spark, snapshots, ws, snapshot_id - 1)
    source = recode_origin(snapshot_rows(snapshots, snapshot_id))
    merged = merge_branches(spark.table(prior.silver_table), source)
    return merged.where(F.col("branch") == branch).select(*PRODUCT_COLUMNS)


def product_merge_updates(spark: SparkSession, folder: str, snapshot_id: int = 3) -> DataFrame:
    """Matched branch of the merge of snapshot s into silver after s - 1."""
    return _branch(spark, folder, snapshot_id, MATCHED)


def product_merge_inserts(spark: SparkSession, folder: str, snapshot_id: int = 4) -> DataFrame:
    """Insert branch of the merge of snapshot s into silver after s - 1."""
    return _branch(spark, folder, snapshot_id, INSERTED)


def product_merge_missing_flags(spark: SparkSession, folder: str, snapshot_id: int = 3) -> DataFrame:
    """Not-in-source branch of the merge of snapshot s into silver after s - 1."""
    return _branch(spark, folder, snapshot_id, MISSING)


def soft_deleted_products(spark: SparkSession, folder: str, snapshot_id: int = 3) -> DataFrame:
    """Silver products flagged as gone from the source, after snapshot s.

    Written as SQL over the silver table; the ``LIKE 'not%'`` prefix match
    reaches the Parquet scan as a pushed string-prefix filter.
    """
    ws = Workspace(spark)
    dim, run = product_dimension(spark, folder, snapshot_id, ws=ws)
    return sql_over(dim, f"{ws.namespace}_silver_products",
                    "SELECT * FROM {view} WHERE status LIKE 'not%'")


AUDIT_SCHEMA = ("snapshot_id int, accepted boolean, repeated_keys bigint, matched bigint, "
                "inserted bigint, flagged bigint, price_changes bigint, rows_after bigint")


def product_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue snapshot in load order: accepted or not, and for accepted
    ones how many rows the merge matched, inserted and flagged as gone, how many
    matched products changed price, and silver's size afterwards."""
    ws = Workspace(spark)
    snapshots = _snapshots(spark, folder)
    checks = sorted(validate_snapshots(snapshots).collect(), key=lambda r: r.snapshot_id)
    prior = spark.createDataFrame([], PRODUCT_SCHEMA)
    rows = []
    for check in checks:
        sid = check.snapshot_id
        if not check.accepted:
            rows.append((sid, False, check.repeated_keys, 0, 0, 0, 0, prior.count()))
            continue
        source = recode_origin(snapshot_rows(snapshots, sid))
        merged = ws.materialize(merge_branches(prior, source), f"audit/state-{sid}")
        changed = (source.where(F.col("productid").isNotNull()).alias("s")
                   .join(prior.where(F.col("productid").isNotNull()).alias("t"), "productid")
                   .where(~F.col("s.price").eqNullSafe(F.col("t.price"))).count())
        counts = {r.branch: r.n for r in merged.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).collect()}
        prior = merged.select(*PRODUCT_COLUMNS)
        rows.append((sid, True, 0, counts.get(MATCHED, 0), counts.get(INSERTED, 0),
                     counts.get(MISSING, 0), changed, sum(counts.values())))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every product over the catalogue snapshots, with the time it held."""
    return dimension.product_history(_snapshots(spark, folder))


def product_snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: counts, null and repeated keys, and whether the merge takes it."""
    return validate_snapshots(_snapshots(spark, folder))
