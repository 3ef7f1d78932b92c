"""Product dimension: origin recoding, snapshot checks and the three-way merge.

A merge takes the current silver dimension (target) and one catalogue snapshot
(source) and computes the next state with one full outer join on the key:

* key in both: every column comes from the source, nulls and status included;
* key only in the source: inserted with status ``new in silver``;
* key only in the target: kept, with status ``not in bronze source anymore``.

Null keys never match, so null-key source rows are inserted and null-key target
rows flagged.  No row is ever removed.  A presence flag per side tells the
branches apart, so an update to null is applied rather than ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT_COLUMNS = [
    "id", "productid", "registrationdate", "updatedts", "productlevel",
    "productname", "origin", "price", "status",
]
PRODUCT_SCHEMA = (
    "id bigint, productid int, registrationdate date, updatedts timestamp, "
    "productlevel int, productname string, origin string, price int, status string"
)
MERGE_KEY = "productid"

STATUS_NEW = "new in silver"
STATUS_GONE = "not in bronze source anymore"

# Origin codes written out in full before the merge; matched exactly, so other
# spellings such as 'se' or ' SE' pass through unchanged.
ORIGIN_NAMES = {"SE": "Sweden", "FR": "France"}

MATCHED, INSERTED, MISSING = "matched", "inserted", "missing"


def snapshot_rows(snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """Rows of one catalogue snapshot with the product columns only."""
    return snapshots.where(F.col("snapshot_id") == F.lit(int(snapshot_id))).select(*PRODUCT_COLUMNS)


def recode_values(column: str, mapping: dict[str, str]) -> Column:
    """Exact-match value recoding; other values and null pass through."""
    expr = None
    for code, name in mapping.items():
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.col(column)) if expr is not None else F.col(column)


def recode_origin(products: DataFrame) -> DataFrame:
    """Products with origin codes SE and FR written out; other values kept."""
    return products.withColumn("origin", recode_values("origin", ORIGIN_NAMES))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct and null keys, repeated keys, accepted flag.

    A key repeated in a snapshot, even in identical rows, makes the merge
    ambiguous, so such snapshots are rejected.  Two aggregations, both partial
    before their shuffle: keys per snapshot first, then snapshots.
    """
    per_key = (
        snapshots.groupBy("snapshot_id", MERGE_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = per_key.groupBy("snapshot_id").agg(
        F.sum("n").alias("rows"),
        F.count(MERGE_KEY).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(MERGE_KEY).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col(MERGE_KEY).isNotNull() & (F.col("n") > 1), F.lit(1))).alias("repeated_keys"),
    )
    return stats.select(
        F.col("snapshot_id").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
        (F.col("repeated_keys") == 0).alias("accepted"),
    )


def merge_branches(target: DataFrame, source: DataFrame, key: str = MERGE_KEY) -> DataFrame:
    """Full outer join of target and source, with the merged columns and a ``branch``.

    ``branch`` is ``matched``, ``inserted`` or ``missing``.  Rows with a null
    key can never match, so they bypass the join: however many there are, they
    are not hashed into one shuffle partition.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in PRODUCT_COLUMNS],
                      F.lit(True).alias("_in_target"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in PRODUCT_COLUMNS],
                      F.lit(True).alias("_in_source"))
    t_key, s_key = F.col(f"t_{key}"), F.col(f"s_{key}")
    joined = t.where(t_key.isNotNull()).join(s.where(s_key.isNotNull()), t_key == s_key, "full_outer")
    only_target = t.where(t_key.isNull())
    only_source = s.where(s_key.isNull())
    for c in PRODUCT_COLUMNS:
        only_target = only_target.withColumn(f"s_{c}", F.lit(None).cast(source.schema[c].dataType))
        only_source = only_source.withColumn(f"t_{c}", F.lit(None).cast(target.schema[c].dataType))
    only_target = only_target.withColumn("_in_source", F.lit(None).cast("boolean"))
    only_source = only_source.withColumn("_in_target", F.lit(None).cast("boolean"))
    rows = joined.unionByName(only_target).unionByName(only_source)
    in_t = F.col("_in_target").isNotNull()
    in_s = F.col("_in_source").isNotNull()
    branch = F.when(in_t & in_s, F.lit(MATCHED)).when(in_s, F.lit(INSERTED)).otherwise(F.lit(MISSING))
    merged = []
    for c in PRODUCT_COLUMNS:
        if c == "status":
            value = (F.when(in_t & in_s, F.col("s_status"))
                     .when(in_s, F.lit(STATUS_NEW))
                     .otherwise(F.lit(STATUS_GONE)))
        else:
            value = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        merged.append(value.alias(c))
    return rows.select(*merged, branch.alias("branch"))


def merge_dimension(target: DataFrame, source: DataFrame) -> DataFrame:
    """Next state of the dimension after merging one source snapshot."""
    return merge_branches(target, source).select(*PRODUCT_COLUMNS)


def soft_deleted(dimension: DataFrame, prefix: str = "not") -> DataFrame:
    """Rows whose status starts with ``prefix``, case-sensitively."""
    return dimension.where(F.col("status").startswith(prefix))


HISTORY_VALUES = ["productname", "origin", "price", "productlevel", "listed"]


def product_history(snapshots: DataFrame) -> DataFrame:
    """Every state that products went through over the accepted snapshots, and when it held.

    ``listed`` tells whether the latest accepted snapshot holds the product.  A state
    lasts while ``HISTORY_VALUES`` stay as they are.  Only a product's own rows meet in
    one task, at most two for each snapshot; the numbers of snapshots are few and are
    joined as a small table.
    """
    accepted = validate_snapshots(snapshots).where("accepted").select("snapshot_id")
    times = (snapshots.groupBy("snapshot_id").agg(F.min("snapshot_ts").alias("valid_from"))
             .join(accepted, "snapshot_id")
             .withColumn("at", F.row_number().over(Window.orderBy("snapshot_id"))))
    product = Window.partitionBy(MERGE_KEY).orderBy("at")
    rows = (recode_origin(snapshots.where(F.col(MERGE_KEY).isNotNull())).join(times.select("snapshot_id", "at"), "snapshot_id")
            .select(MERGE_KEY, "productname", "origin", "price", "productlevel", "at", F.lead("at").over(product).alias("next")))
    # A product that the next snapshot lacks goes on unlisted from there.
    gone = F.when(~F.col("next").eqNullSafe(F.col("at") + 1), F.col("at") + 1)
    events = rows.select(MERGE_KEY, *HISTORY_VALUES[:-1], F.inline(F.filter(F.array(
        F.struct("at", F.lit(True).alias("listed")), F.struct(gone.alias("at"), F.lit(False).alias("listed"))),
        lambda event: event["at"].isNotNull())))
    state = F.struct(*HISTORY_VALUES)
    begun = (events.join(times.select("at", "valid_from"), "at")
             .withColumn("same", F.lag(state).over(product).eqNullSafe(state)).where("not same"))
    return begun.select(
        MERGE_KEY, F.row_number().over(product).alias("version"), *HISTORY_VALUES, "valid_from",
        F.lead("valid_from").over(product).alias("valid_to"))
