"""Operators on small hand-made rows, including broken and odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.ml import features as fx
from quayside.operators.aggregates import active_devices_approx, voltage_quantiles_approx
from quayside.operators.dimension import (
    PRODUCT_SCHEMA, merge_branches, recode_origin, validate_snapshots,
)
from quayside.operators.parse import refine_sales, refine_telemetry
from quayside.plans.telemetry import silver_telemetry_batch

T0 = dt.datetime(2025, 6, 1, 10, 0, 0)


def _bronze(spark, bodies):
    rows = [(b, "0", str(i), i, T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "body string, partition string, offset string, sequenceNumber bigint, enqueuedTime timestamp")


def test_refine_keeps_every_row_and_nulls_bad_fields(spark):
    # Made-up message bodies, including truncated, empty and wrongly-cased ones.
    bodies = [
        '{"device_id":"0x1","country":"SE","model_name":"M","engineRPM":"905.8",'
        '"vehicleSpeed":null,"internalBatteryVoltage":11.5,"XAccelerometer":"x","event_ts":"t"}',
        '{"device_id":"0x2","Country":"SE"',
        "", None, "[1,2]", '{"Country":"SE","engineRPM":1e3}',
    ]
    out = refine_telemetry(_bronze(spark, bodies)).collect()
    assert len(out) == len(bodies)
    first = out[0]
    assert (first.deviceID, first.country, first.engineRPM, first.vehicleSpeed,
            first.internalBatteryVoltage, first.XAccelerometer) == ("0x1", "SE", 905.8, None, 11.5, None)
    for row in out[1:5]:
        assert row.deviceID is None and row.engineRPM is None
        assert row.enqueuedTime == T0 and row.Partition == "0"
    assert out[5].country is None and out[5].engineRPM == 1000.0


def test_sales_integer_rules(spark):
    # Made-up sales bodies with integer text, decimals and junk.
    bodies = ['{"productid":"12","bonuslevel":" 7 ","purchasedate":"2025-02-28"}',
              '{"productid":8.0,"bonuslevel":"x","purchasedate":"2025-02-30"}',
              '{"productid":"12.5","bonuslevel":99999999999,"purchasedate":"28/02/2025"}']
    out = refine_sales(_bronze(spark, bodies)).collect()
    assert [(r.productid, r.bonuslevel, r.purchasedate) for r in out] == [
        (12, 7, dt.date(2025, 2, 28)), (None, None, None), (None, None, None)]


def _products(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def _p(pid, price, origin="SE", status="active", rid=None):
    return (rid or pid or 0, pid, dt.date(2020, 1, 1), T0, 1, f"p{pid}", origin, price, status)


def test_merge_branches_update_to_null_insert_and_flag(spark):
    target = _products(spark, [_p(1, 10), _p(2, 20), _p(None, 5, rid=99)])
    source = recode_origin(_products(spark, [_p(1, None, status="deleted"), _p(3, 30, origin="se"),
                                             _p(None, 7, rid=98)]))
    rows = {(r.branch, r.productid, r.id): r for r in merge_branches(target, source).collect()}
    matched = rows[("matched", 1, 1)]
    assert matched.price is None and matched.status == "deleted" and matched.origin == "Sweden"
    assert rows[("inserted", 3, 3)].status == "new in silver" and rows[("inserted", 3, 3)].origin == "se"
    assert rows[("inserted", None, 98)].status == "new in silver"
    assert rows[("missing", 2, 2)].status == "not in bronze source anymore"
    assert rows[("missing", None, 99)].status == "not in bronze source anymore"
    assert len(rows) == 5


def test_snapshot_with_repeated_key_is_rejected(spark):
    snaps = spark.createDataFrame(
        [(1, 1), (1, 2), (1, None), (1, None), (2, 1), (2, 1)], "snapshot_id int, productid int")
    checks = {r.snapshot_id: r for r in validate_snapshots(snaps).collect()}
    assert checks[1].accepted and checks[1].null_keys == 2 and checks[1].distinct_keys == 2
    assert not checks[2].accepted and checks[2].repeated_keys == 1


def test_sketches_within_their_bounds(spark, medium):
    silver = silver_telemetry_batch(spark, medium)
    approx = active_devices_approx(silver)
    exact = silver.groupBy(F.window("enqueuedTime", "1 hour").start.alias("window_start"), "country") \
        .agg(F.countDistinct("deviceID").alias("exact"))
    cond = (approx.window_start == exact.window_start) & approx.country.eqNullSafe(exact.country)
    joined = approx.join(exact, cond, "left").select("approx_devices", "exact").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.approx_devices - (r.exact or 0)) <= 0.05 * (r.exact or 0)
    values = silver.where(F.col("internalBatteryVoltage").isNotNull())
    for q in voltage_quantiles_approx(silver).collect():
        group = values.where(F.col("modelName").eqNullSafe(q.modelName))
        n = group.count()
        assert q.readings == n
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            below = group.where(F.col("internalBatteryVoltage") < v).count()
            at_or_below = group.where(F.col("internalBatteryVoltage") <= v).count()
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_scaling_and_encoders(spark):
    df = spark.createDataFrame([(1.0, 5.0, "train", "b"), (2.0, 5.0, "train", "a"),
                                (3.0, 5.0, "train", "a"), (9.0, 5.0, "test", "zz"),
                                (None, 5.0, "test", None)],
                               "x double, c double, split string, country string")
    scaling = fx.fit_scaling(fx.train_rows(df), ["x", "c"])
    out = fx.standardize(df, scaling).collect()
    assert [round(r.x_z, 4) for r in out[:3]] == [-1.2247, 0.0, 1.2247]
    assert all(r.c_z == 0.0 for r in out)
    cats = fx.fit_categories(fx.train_rows(df), "country")
    assert cats == ["a", "b"]
    enc = df.select(fx.onehot("country", cats, unknown_slot=True).alias("u"),
                    fx.onehot("country", cats, drop_first=True).alias("d")).collect()
    assert [r.u for r in enc] == [[0, 1, 0], [1, 0, 0], [1, 0, 0], [0, 0, 1], [0, 0, 1]]
    assert [r.d for r in enc] == [[1], [0], [0], [0], [0]]


@pytest.mark.parametrize("text,expected", [
    ("2025-06-01T10:00:00.123Z", dt.datetime(2025, 6, 1, 10, 0, 0, 123000)),
    ("2025/06/01 10:00:00", dt.datetime(2025, 6, 1, 10, 0, 0)),
    ("01/06/2025", None), (None, None),
])
def test_reading_time_formats(spark, text, expected):
    from quayside.functions.time import parse_reading_time
    got = spark.createDataFrame([(text,)], "t string").select(parse_reading_time("t")).first()[0]
    assert got == expected


def test_time_features_ignore_the_session_time_zone(spark):
    from quayside.functions.time import parse_reading_time
    rows = spark.createDataFrame([("2025/06/07 23:30:00",), ("2025-06-08T00:30:00.000Z",)], "eventTS string")
    out = {}
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = rows.withColumn("event_time", parse_reading_time("eventTS")) \
                .withColumn("event_time_missing", F.lit(False))
            df = fx.with_hour_onehot(fx.with_cyclic(fx.with_calendar(df)))
            out[zone] = [(r.unix_time, r.is_weekend, r.day_sin, r.week_cos, r.hour_onehot)
                         for r in df.collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out["UTC"] == out["America/Los_Angeles"]
    assert out["UTC"][0][0] == 1749339000 and out["UTC"][0][1] is True
    assert out["UTC"][1][4][0] == 1


def test_driver_side_collections_are_bounded(spark):
    from quayside.operators.joins import checked_broadcast
    cal = spark.createDataFrame([(dt.date(2025, 1, d), "SE", "x") for d in range(1, 21)],
                                "holiday_date date, country string, holiday_name string")
    with pytest.raises(ValueError):
        fx.holiday_keys(cal, max_keys=10)
    assert len(fx.holiday_keys(cal)) == 20
    cats = spark.createDataFrame([(f"c{i}", "train") for i in range(30)], "country string, split string")
    with pytest.raises(ValueError):
        fx.fit_categories(cats, "country", max_values=5)
    small = spark.range(3)
    assert "broadcast" in checked_broadcast(small, 3, 10)._jdf.queryExecution().logical().toString().lower()
    assert checked_broadcast(small, 30, 10) is small


def test_only_whole_json_objects_give_values(spark):
    from quayside.functions.json import is_json_object, json_fields, json_text
    # Made-up bodies; all but the first two are malformed.
    bodies = ['{"d":"a"}', ' {"d":"it\'s"} ', '{"d":"a"}}', '{"d":"a"}{"d":"b"}', "{'d':'a'}", '{"d":"a"} x',
              '{"d":"a"}] }', '{"d":"a"},{"d":"b"}', '[{"d":"a"}]', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = rows.select("i", is_json_object("body"), json_text("body", "$.d"), json_fields("body", ["d"], ["d"])).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(True, "a", "a"), (True, "it's", "it's")] + [(False, None, None)] * 9


def test_the_first_of_repeated_keys_counts(spark):
    from quayside.functions.json import json_text
    # Made-up bodies that repeat a key.
    rows = spark.createDataFrame([('{"d":null,"d":"b"}',), ('{"d":"a","d":null}',), ('{"d":"a","d":"b"}',)], "body string")
    assert [r[0] for r in rows.select(json_text("body", "$.d")).collect()] == [None, "a", "a"]


def test_small_device_groups_are_counted_closely(spark):
    from pyspark.sql import functions as F
    from quayside.operators.aggregates import active_devices_approx
    rows = spark.range(60000).select(F.timestamp_seconds(F.lit(0)).alias("enqueuedTime"),
                                     F.expr("concat('0x', hex(id))").alias("deviceID"), F.expr("string(id div 15)").alias("country"))
    assert active_devices_approx(rows).where("abs(approx_devices - 15) > 0.75").count() == 0


def test_a_taken_table_name_keeps_its_folder_and_empty_files_count(spark, scratch):
    import uuid
    from quayside.sources.tables import register_folder, table_location
    from quayside.upkeep.files import file_inventory, stale_files
    name, one, two = f"t_{uuid.uuid4().hex}", f"{scratch}/one", f"{scratch}/two"
    for path in (one, two):
        spark.range(3).coalesce(1).write.parquet(path)
    spark.range(0).coalesce(1).write.mode("append").parquet(one)
    register_folder(spark, name, one)
    register_folder(spark, name, two)
    assert table_location(spark, name).endswith("/one")
    assert sorted(r.rows for r in file_inventory(spark.table(name)).collect()) == [0, 3]
    assert stale_files(spark, name, one, retain_hours=0, as_of=dt.datetime(2100, 1, 1)).count() == 0
