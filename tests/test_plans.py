"""Plan shape and job-level behaviour: pushdown, no Python in hot paths,
replays, and a gold stream that sees a refreshed dimension."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quayside.operators.dimension import snapshot_rows
from quayside.operators.parse import refine_sales, refine_telemetry
from quayside.plans.products import refresh_dimension
from quayside.plans.sales import land_sales, refine_sales_stream
from quayside.session import Workspace
from quayside.sources.messages import decode_body, read_messages
from quayside.streaming.gold import sales_gold_stream
from quayside.streaming.sinks import wait_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plans_stay_in_the_jvm(spark, small):
    silver = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages")))
    for df in (silver, refine_sales(decode_body(read_messages(spark, small, "sales_messages")))):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_projections_reach_the_scan(spark, small):
    snaps = spark.read.parquet(os.path.join(small, "product_snapshots.parquet"))
    plan = _plan(snapshot_rows(snaps, 3))
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id,3)]" in plan
    silver = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages")))
    plan = _plan(silver.select("deviceID"))
    assert "ReadSchema: struct<body:binary>" in plan


def test_replay_writes_a_new_table_and_leaves_the_old_one(spark, small):
    ws = Workspace(spark)
    bronze = land_sales(spark, small, ws)
    first = refine_sales_stream(spark, bronze, ws, "silver_sales")
    before = sorted(map(repr, spark.table(first).collect()))
    replay = refine_sales_stream(spark, bronze, ws, "silver_sales_replay")
    assert sorted(map(repr, spark.table(replay).collect())) == before
    assert sorted(map(repr, spark.table(first).collect())) == before
    again = refine_sales_stream(spark, bronze, ws, "silver_sales")
    assert spark.table(again).count() == len(before)


def test_gold_stream_reads_the_dimension_fresh_on_each_run(spark, small):
    ws = Workspace(spark)
    silver = refine_sales_stream(spark, land_sales(spark, small, ws), ws)
    snaps = spark.read.parquet(os.path.join(small, "product_snapshots.parquet"))
    early = refresh_dimension(spark, snaps, ws, upto=1)
    gold = ws.table("gold")
    wait_for(sales_gold_stream(spark, silver, spark.table(early.silver_table), early.rows, gold,
                               ws.path("gold"), ws.checkpoint("gold")))
    first = spark.table(gold).count()
    statuses = {r.productstatus for r in spark.table(gold).select("productstatus").distinct().collect()}
    assert first > 0 and statuses == {"new in silver"}
    later = refresh_dimension(spark, snaps, ws, upto=3, silver_name="silver_products_3",
                              bronze_name="bronze_products_3")
    wait_for(sales_gold_stream(spark, silver, spark.table(later.silver_table), later.rows, gold,
                               ws.path("gold"), ws.checkpoint("gold")))
    assert spark.table(gold).count() == first
    assert spark.table(gold).where(F.col("productstatus") != "new in silver").count() == 0


def test_continuous_gold_reads_the_dimension_each_batch(spark, small, scratch):
    from quayside.streaming.gold import read_batch_folders, sales_gold_continuous
    ws = Workspace(spark)
    snaps = spark.read.parquet(os.path.join(small, "product_snapshots.parquet"))
    refresh_dimension(spark, snaps, ws, upto=1)
    silver_rows = refine_sales(decode_body(read_messages(spark, small, "sales_messages")))
    silver_path = ws.path("silver_plain")
    silver_rows.where("Partition = '0'").write.parquet(silver_path)
    silver = ws.table("silver_plain")
    spark.sql(f"CREATE TABLE {silver} USING parquet LOCATION '{silver_path}'")
    gold_path = ws.path("gold_continuous")

    def run():
        wait_for(sales_gold_continuous(spark, silver, ws.table("silver_products"), gold_path,
                                       ws.checkpoint("gold_continuous"), processing_time=None))

    run()
    first = read_batch_folders(spark, gold_path)
    assert {r.productstatus for r in first.select("productstatus").distinct().collect()} == {"new in silver"}
    first_rows = first.count()
    refreshed = refresh_dimension(spark, snaps, ws, upto=3)
    assert refreshed.applied == [3] and refreshed.rejected == [2]
    silver_rows.where("Partition = '1'").write.mode("append").parquet(silver_path)
    run()
    gold = read_batch_folders(spark, gold_path)
    later = gold.join(silver_rows.where("Partition = '1'").select(F.col("id").alias("salesid")), "salesid", "left_semi")
    assert later.count() > 0
    assert later.where(F.col("productstatus") != "new in silver").count() > 0
    assert gold.count() == first_rows + later.count()


def test_salted_join_equals_the_broadcast_join(spark, small):
    from quayside.operators.joins import sales_with_products
    from quayside.plans.products import product_dimension
    from quayside.plans.sales import silver_sales_batch
    dim, run = product_dimension(spark, small)
    silver = silver_sales_batch(spark, small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left"):
            broadcast = sales_with_products(silver, dim, how, run.rows)
            salted = sales_with_products(silver, dim, how, run.rows, max_rows=0, salts=4)
            assert "BroadcastHashJoin" not in _plan(salted)
            assert sorted(map(repr, broadcast.collect())) == sorted(map(repr, salted.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
