"""Tables that last between runs: repeated, late and stopped runs, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.ml.drift import input_drift, value_counts
from quayside.ml.scoring import LinearModel, load_python_model, save_python_model, with_python_predictions
from quayside.operators.customers import customer_profiles, customer_states
from quayside.operators.devices import (
    STATE_SCHEMA, device_states, event_context, latest_values, operating_periods, state_values,
)
from quayside.plans import daily, telemetry
from quayside.session import Workspace
from quayside.sources.messages import TELEMETRY_TOPIC, stream_messages
from quayside.sources.tables import table_location
from quayside.streaming.keyed import KeyedTable
from quayside.streaming.landing import land_bronze
from quayside.streaming.sinks import wait_for
from quayside.upkeep.files import catch_up, compact_table
from tests.helpers import split_topic

READINGS = ("deviceID string, enqueuedTime timestamp, country string, modelName string, engineRPM double, "
            "vehicleSpeed double, internalBatteryVoltage double, XAccelerometer double")
START = dt.datetime(2025, 6, 1)


def _readings(spark, seed: int, count: int = 300):
    """Made-up readings of five vehicles with nulls and equal times."""
    draw = random.Random(seed)
    pick = lambda *values: draw.choice([None, *values])
    return [(pick("a", "b", "c", "d"), START + dt.timedelta(minutes=draw.randrange(3000)), pick("SE", " se"), pick("m1", "m2"),
             pick(1.0, 2.0), pick(3.0), pick(12.1, 11.9), None) for _ in range(count)]


def _folders(table: KeyedTable) -> dict[str, str]:
    return table._state()[1]


def test_state_does_not_depend_on_batches_or_repeats(spark, scratch):
    rows = _readings(spark, 1)
    whole = state_values(device_states(spark.createDataFrame(rows, READINGS)))
    table = KeyedTable(spark, f"{scratch}/state", STATE_SCHEMA, "deviceID", buckets=8)
    assert table.read().count() == 0
    random.Random(2).shuffle(rows)
    for number, part in enumerate([rows[200:], rows[:150], rows[100:210], []]):
        table.merge(device_states(spark.createDataFrame(part, READINGS)), latest_values, number)
    table.merge(device_states(spark.createDataFrame([("new", START, *[None] * 6)], READINGS)), latest_values, 1)
    again = KeyedTable(spark, f"{scratch}/state", STATE_SCHEMA, "deviceID", buckets=99)
    assert sorted(state_values(again.read()).collect()) == sorted(whole.collect())
    assert {r.deviceID for r in whole.collect()} == {"a", "b", "c", "d"}


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    schema = "key long, n long"
    add = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    table = KeyedTable(spark, f"{scratch}/counts", schema, "key", buckets=16)
    table.merge(spark.range(1000).select(F.col("id").alias("key"), F.lit(1).cast("long").alias("n")), add, 1)
    before = _folders(table)
    # A merge that was stopped before its end has left files that nobody reads.
    spark.createDataFrame([(5, 100)], schema).write.parquet(f"{scratch}/counts/merge=2/bucket=3")
    assert table.read().agg(F.sum("n")).first()[0] == 1000
    table.merge(spark.createDataFrame([(5, 1), (2000, 1)], schema), add, 2)
    changed = {bucket for bucket, folder in _folders(table).items() if before.get(bucket) != folder}
    assert len(before) == 16 and 1 <= len(changed) <= 2
    assert table.read().count() == 1001 and table.read().where("key = 5").first().n == 2


def test_periods_equal_a_loop_over_sorted_readings(spark):
    rows = [*_readings(spark, 3), ("e", START, *[None] * 6), ("e", START + dt.timedelta(minutes=30), *[None] * 6),
            ("f", START, *[None] * 6), ("f", START + dt.timedelta(minutes=29, seconds=59), *[None] * 6)]
    expected, last = [], {}
    for device, at in sorted((r[0], r[1]) for r in rows if r[0]):
        if device not in last or at - last[device] >= dt.timedelta(minutes=30):
            expected.append([device, at, at, 0])
        expected[-1][2:] = [at, expected[-1][3] + 1]
        last[device] = at
    got = operating_periods(spark.createDataFrame(rows, READINGS).repartition(7)).collect()
    assert sorted((r.deviceID, r.period_start, r.period_end, r.readings) for r in got) == sorted(map(tuple, expected))
    assert sum(d == "e" for d, *_ in expected) == 2 and sum(d == "f" for d, *_ in expected) == 1


def test_compaction_keeps_partitions_and_later_rows(spark, small, scratch):
    parts = split_topic(spark, small, TELEMETRY_TOPIC, scratch, 2)
    ws = Workspace(spark)
    table, topic = ws.table("bronze"), ws.path(f"in/{TELEMETRY_TOPIC}.parquet")

    def land(part):
        spark.read.parquet(part).write.mode("append").parquet(topic)
        wait_for(*land_bronze(stream_messages(spark, ws.path("in"), TELEMETRY_TOPIC), table, ws.path("bronze/stream"),
                              ws.checkpoint("bronze"), by_arrival_date=True))
        spark.catalog.refreshTable(table)
        catch_up(spark, table)
        return spark.table(table).count()

    first = land(parts[0])
    for number in range(2):
        assert compact_table(spark, table, ws.path(f"bronze/compacted-{number}")).count() == first > 0
    total = land(parts[1])
    assert total == sum(spark.read.parquet(part).count() for part in parts)
    assert compact_table(spark, table, ws.path("bronze/compacted-2")).count() == total
    day = spark.table(table).where("arrival_date = date'2025-06-02'")
    assert 0 < day.count() < total and all("arrival_date=2025-06-02" in file for file in day.inputFiles())
    assert table_location(spark, table).endswith("compacted-2")


def test_daily_sales_add_only_new_days_and_late_products_once(spark, small):
    ws = Workspace(spark)
    first = daily.sales_daily_refresh(spark, small, ws)
    files, rows = sorted(first.inputFiles()), first.count()
    again = daily.sales_daily_refresh(spark, small, ws)
    assert sorted(again.inputFiles()) == files and again.count() == rows
    late = daily.sales_late_product_backfill(spark, small, ws).count()
    assert daily.sales_late_product_backfill(spark, small, ws).count() == 0
    assert daily.sales_daily_refresh(spark, small, ws).count() == rows + late


def test_daily_telemetry_compacts_and_goes_on(spark, small):
    ws = Workspace(spark)
    log = daily.telemetry_daily_refresh(spark, small, ws).collect()
    assert sorted(daily.telemetry_daily_refresh(spark, small, ws).collect()) == sorted(log)
    totals = {(r.run_date, r.table_name): r.total_rows for r in log}
    assert all(totals[day, "silver"] == total for (day, name), total in totals.items() if name == "bronze")
    bronze = spark.table(ws.table("daily_bronze_telemetry"))
    assert bronze.count() == max(totals.values()) and bronze.select("_ingested_at").distinct().count() == len(log) // 3


def test_device_state_continues(spark, small):
    ws = Workspace(spark)
    first = telemetry.telemetry_device_current_state(spark, small, workspace=ws).collect()
    assert sorted(telemetry.telemetry_device_current_state(spark, small, workspace=ws).collect()) == sorted(first)


def test_python_models_are_loaded_by_version(spark, scratch):
    rows = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, 4.0)], "x double, y double").repartition(3)
    for version, constant in (("1", 0.0), ("2", 10.0)):
        save_python_model(spark, LinearModel(constant, {"x": 1.0, "y": 2.0}), scratch, "m", version)
        scored = with_python_predictions(rows, load_python_model(spark, scratch, "m", version), ["x", "y"])
        assert sorted(r.prediction - constant for r in scored.collect()) == [1.0, 4.0, 11.0]
    with pytest.raises(ValueError):
        save_python_model(spark, LinearModel(0.0, {}), scratch, "m", "1")


def test_context_of_events_equals_a_loop_over_readings(spark):
    rows = [(str(n % 3), n, "fault code" if n % 4 == 0 else "trip", *row)
            for n, row in enumerate([*_readings(spark, 5), ("a", START, *[None] * 6), ("a", START + dt.timedelta(minutes=30), *[None] * 6)])]
    rows[-1] = (*rows[-1][:2], "fault code", *rows[-1][3:])
    frame = spark.createDataFrame(rows, f"partition string, sequenceNumber long, event_type string, {READINGS}")
    got = {r.sequenceNumber: r for r in event_context(frame.repartition(5)).collect()}
    events = [r for r in rows if r[2] == "fault code" and r[3]]
    assert len(got) == len(events) > 30
    for _, number, _, device, at, *_ in events:
        earlier = [r for r in rows if r[3] == device and r[4] < at]
        recent = [r for r in earlier if at - r[4] <= dt.timedelta(minutes=30)]
        assert got[number].readings == len(recent)
        assert got[number].avg_engineRPM == pytest.approx(_mean([r[7] for r in recent if r[7] is not None]))
        assert got[number].max_vehicleSpeed == max((r[8] for r in recent if r[8] is not None), default=None)
        assert got[number].min_internalBatteryVoltage == min((r[9] for r in recent if r[9] is not None), default=None)
        assert got[number].previous_fault == max((r[4] for r in earlier if r[2] == "fault code"), default=None)


def _mean(values):
    return sum(values) / len(values) if values else None


def test_drift_is_null_zero_or_one_where_it_must_be(spark):
    day = lambda number, times, rpm, model, speed=None: [
        ("a", START + dt.timedelta(days=number), "SE", model, value, speed, None, None) for value in rpm for _ in range(times)]
    rows = day(0, 1, [1.0, 2.0, float("nan")], "m1") + day(1, 3, [1.0, 2.0, None], "m2", 5.0) + day(2, 1, [7.0], None)
    drift = {(r.day.day, r.feature): r for r in input_drift(value_counts(spark.createDataFrame(rows, READINGS))).collect()}
    assert len(drift) == 10
    assert drift[2, "engineRPM"].distance == 0 and drift[3, "engineRPM"].distance == 1
    assert drift[2, "modelName"].distance == 1 and drift[2, "country"].distance == 0
    assert drift[2, "engineRPM"].missing_share == pytest.approx(1 / 3) and drift[3, "modelName"].missing_share == 1
    assert drift[2, "vehicleSpeed"].distance is None and drift[3, "modelName"].distance is None
    absent = input_drift(value_counts(spark.createDataFrame(rows, READINGS)), dt.date(2030, 1, 1)).collect()
    assert len(absent) == 15 and all(r.distance is None for r in absent)
    assert input_drift(value_counts(spark.createDataFrame([], READINGS))).count() == 0


def test_every_sale_is_accounted_for_and_a_removed_one_is_lost(spark, small):
    ws = Workspace(spark)
    counted = lambda: {(r.arrival_date, r.outcome): r.messages for r in daily.sales_message_accounting(spark, small, ws).collect()}
    before = counted()
    assert "lost" not in {outcome for _, outcome in before}
    assert sum(before.values()) == spark.read.parquet(f"{small}/sales_messages.parquet").count()
    gold = daily.SalesTables(ws).gold
    day = min(gold.days())
    kept = ws.materialize(gold.read(day), "kept")
    gold.write(kept.limit(kept.count() - 1), day)
    after = counted()
    assert after.pop((day, "lost")) == 1 and after[day, "in gold"] == before[day, "in gold"] - 1
    assert {**after, (day, "in gold"): before[day, "in gold"]} == before


def test_customers_continue_and_equal_a_single_merge(spark, small):
    ws = Workspace(spark)
    daily_runs = daily.sales_customer_profiles(spark, small, ws, buckets=4).collect()
    assert sorted(daily.sales_customer_profiles(spark, small, ws).collect(), key=str) == sorted(daily_runs, key=str)
    made_up = [(" A@x.org ", 1, START, "1"), ("a@x.org", 2, START, "2"), ("a@X.org", None, START + dt.timedelta(1), None), (" ", 3, START, None)]
    sales = spark.createDataFrame(made_up, "email string, productid long, enqueuedTime timestamp, phone string").withColumn("purchasedate", F.lit(None).cast("date"))
    row = customer_profiles(customer_states(sales)).collect()
    assert [tuple(r) for r in row] == [("a@x.org", 3, 2, None, None, START + dt.timedelta(1), "2")]
