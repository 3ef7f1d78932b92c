"""Streaming jobs: restarts, commit history, schema growth, dedup, late rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.aggregates import window_reading_stats
from quayside.operators.parse import refine_telemetry
from quayside.session import Workspace
from quayside.sources.messages import ENVELOPE_COLUMNS, decode_body, read_messages, stream_messages
from quayside.streaming.counts import live_minute_counts, watermarked_minute_counts
from quayside.streaming.gold import refresh_telemetry_gold, telemetry_gold_view
from quayside.streaming.landing import drop_redeliveries, land_bronze
from quayside.streaming.sinks import append_to_table, wait_for
from quayside.upkeep.files import compact_table, file_inventory, stale_files
from quayside.upkeep.history import as_of_timestamp, as_of_version, ingest_history
from tests.helpers import split_topic


def _parts(spark, small, scratch, parts=3):
    return split_topic(spark, small, "telemetry_messages", os.path.join(scratch, "parts"), parts)


def _inbox_add(part: str, inbox: str, i: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    for f in glob.glob(os.path.join(part, "*.parquet")):
        target = os.path.join(inbox, f"batch-{i}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_landing_restart_keeps_every_delivery_once(spark, small, scratch):
    parts = _parts(spark, small, scratch)
    inbox = os.path.join(scratch, "inbox")
    ws = Workspace(spark, root=scratch)
    table = ws.table("bronze")
    for i, part in enumerate(parts[:2]):
        _inbox_add(part, inbox, i)

    def run():
        wait_for(*land_bronze(stream_messages(spark, inbox, max_files_per_trigger=1), table,
                              ws.path("bronze"), ws.checkpoint("bronze")))

    run()
    _inbox_add(parts[2], inbox, 2)
    run()
    run()
    landed = spark.table(table)
    expected = decode_body(read_messages(spark, small, "telemetry_messages"))
    assert _bag(landed, ENVELOPE_COLUMNS) == _bag(expected, ENVELOPE_COLUMNS)
    history = ingest_history(landed).orderBy("version").collect()
    assert [h.version for h in history] == [0, 1, 2]
    assert history[-1].total_rows == expected.count()
    assert sum(h.rows_added for h in history) == history[-1].total_rows


def test_versions_survive_compaction(spark, small, scratch):
    parts = _parts(spark, small, scratch)
    inbox = os.path.join(scratch, "inbox")
    for i, part in enumerate(parts):
        _inbox_add(part, inbox, i)
    ws = Workspace(spark, root=scratch)
    table = ws.table("bronze")
    wait_for(*land_bronze(stream_messages(spark, inbox, max_files_per_trigger=1), table,
                          ws.path("bronze/stream"), ws.checkpoint("bronze")))
    before = {v: _bag(as_of_version(spark.table(table), v), ENVELOPE_COLUMNS + ["_ingested_at"])
              for v in range(3)}
    first = ingest_history(spark.table(table)).where("version = 0").first()
    assert sum(before[0].values()) == first.rows_added
    with pytest.raises(ValueError):
        as_of_version(spark.table(table), 3)
    files_before = file_inventory(spark.table(table)).count()
    compact_table(spark, table, ws.path("bronze/compacted"), target_bytes=1 << 30)
    after = {v: _bag(as_of_version(spark.table(table), v), ENVELOPE_COLUMNS + ["_ingested_at"])
             for v in range(3)}
    assert after == before
    inventory = file_inventory(spark.table(table))
    assert inventory.count() < files_before
    assert inventory.agg(F.sum("rows")).first()[0] == spark.table(table).count()
    assert as_of_timestamp(spark.table(table), dt.datetime(2000, 1, 1)).count() == 0
    stale = stale_files(spark, table, ws.path("bronze"), retain_hours=0,
                        as_of=dt.datetime(2100, 1, 1))
    paths = [r.path for r in stale.collect()]
    assert paths and all("/stream/" in p for p in paths)
    assert stale_files(spark, table, ws.path("bronze")).count() == 0


def test_jobs_continue_their_tables_across_compaction(spark, small, scratch):
    from quayside.operators.parse import TELEMETRY_SILVER_COLUMNS
    from quayside.plans import telemetry
    parts = _parts(spark, small, scratch, parts=4)
    lake = os.path.join(scratch, "lake")
    inbox = os.path.join(lake, "telemetry_messages.parquet")
    ws = Workspace(spark, root=scratch)
    stamped = ENVELOPE_COLUMNS + ["_ingested_at"]

    def check(versions):
        bronze = spark.table(ws.table("bronze_telemetry"))
        sent = decode_body(spark.read.parquet(inbox))
        assert _bag(bronze, ENVELOPE_COLUMNS) == _bag(sent, ENVELOPE_COLUMNS)
        assert ingest_history(bronze).count() == versions
        silver = telemetry.telemetry_silver_refine(spark, lake, workspace=ws)
        assert _bag(silver, TELEMETRY_SILVER_COLUMNS) == _bag(refine_telemetry(sent), TELEMETRY_SILVER_COLUMNS)

    _inbox_add(parts[0], inbox, 0)
    telemetry.telemetry_bronze_landing(spark, lake, workspace=ws)
    check(1)
    first = _bag(telemetry.bronze_as_of_version(spark, lake, 0, workspace=ws), stamped)
    for i in (1, 2):
        telemetry.bronze_file_compaction(spark, lake, workspace=ws)
        _inbox_add(parts[i], inbox, i)
        telemetry.telemetry_ingest_rate(spark, lake, workspace=ws)
        check(i + 1)
    _inbox_add(parts[3], inbox, 3)
    telemetry.bronze_file_compaction(spark, lake, workspace=ws)
    check(4)
    files = set(glob.glob(os.path.join(ws.root, "**", "*.parquet"), recursive=True))
    assert _bag(telemetry.bronze_as_of_version(spark, lake, 0, workspace=ws), stamped) == first
    check(4)
    assert set(glob.glob(os.path.join(ws.root, "**", "*.parquet"), recursive=True)) == files


def test_a_run_removes_only_its_own_folder_and_namespace(spark, scratch):
    kept, gone = Workspace(spark, root=scratch), Workspace(spark, root=scratch)
    for ws in (kept, gone):
        spark.range(3).write.option("path", ws.path("t")).saveAsTable(ws.table("t"))
    gone.remove()
    assert not os.path.exists(gone.root) and not spark.catalog.databaseExists(gone.namespace)
    assert spark.table(kept.table("t")).count() == 3


def test_redeliveries_removed_across_batches(spark, small, scratch):
    from quayside.streaming.landing import deduplicate_to_folder, dedup_writer, read_deduplicated
    parts = _parts(spark, small, scratch, parts=2)
    inbox = os.path.join(scratch, "inbox")
    ws = Workspace(spark, root=scratch)
    table = ws.table("dedup")
    path = ws.path("dedup_folder")
    for i, part in enumerate(parts + parts[:1]):
        _inbox_add(part, inbox, i)
        wait_for(append_to_table(drop_redeliveries(stream_messages(spark, inbox)), table,
                                 ws.path("dedup"), ws.checkpoint("dedup")))
        wait_for(deduplicate_to_folder(stream_messages(spark, inbox), path, ws.checkpoint("dedup_folder")))
    before = _bag(read_deduplicated(spark, path), ENVELOPE_COLUMNS)
    assert before == _bag(spark.table(table), ENVELOPE_COLUMNS)
    # Running a batch again after a failure replaces its own output.
    retry = dedup_writer(spark, path)
    retry(spark.read.parquet(parts[0]), 0)
    assert _bag(read_deduplicated(spark, path), ENVELOPE_COLUMNS) == before
    out = spark.table(table)
    source = read_messages(spark, small, "telemetry_messages")
    assert out.count() == source.select("partition", "sequenceNumber").distinct().count()
    assert out.groupBy("partition", "sequenceNumber").count().where("count > 1").count() == 0


def test_live_and_watermarked_counts_on_late_rows(spark, scratch):
    base = dt.datetime(2025, 6, 1, 12, 0, 0)
    # Made-up envelopes: a row exactly on the look-back edge, one after the clock,
    # a null body, and a late row for a window the watermark has already closed.
    first = [(b"{}", base), (b"{}", base + dt.timedelta(minutes=1)),
             (None, base + dt.timedelta(minutes=2)), (b"{}", base + dt.timedelta(minutes=40))]
    second = [(b"{}", base + dt.timedelta(seconds=30))]
    third = [(b"{}", base + dt.timedelta(minutes=5))]
    schema = "body binary, enqueuedTime timestamp"
    inbox = os.path.join(scratch, "inbox")
    for i, rows in enumerate([first, second, third]):
        spark.createDataFrame(rows, schema).select(
            "body", F.lit("0").alias("partition"), F.lit("0").alias("offset"),
            F.lit(0).cast("bigint").alias("sequenceNumber"), "enqueuedTime",
        ).coalesce(1).write.parquet(os.path.join(scratch, f"p{i}"))
        _inbox_add(os.path.join(scratch, f"p{i}"), inbox, i)
    ws = Workspace(spark, root=scratch)
    src = decode_body(stream_messages(spark, inbox, max_files_per_trigger=1))
    path = ws.path("wm")
    wait_for(src.transform(watermarked_minute_counts).writeStream.format("parquet")
             .option("checkpointLocation", ws.checkpoint("wm")).trigger(availableNow=True)
             .start(path))
    closed = {r.window_start: r["count"] for r in spark.read.parquet(path).collect()}
    # Late rows are filtered with the watermark of the batch before, so the
    # row one batch late may still count, and the row two batches late may not.
    assert closed[base] in (1, 2)
    assert base + dt.timedelta(minutes=5) not in closed
    assert base + dt.timedelta(minutes=40) not in closed
    as_of = base + dt.timedelta(minutes=16)
    live = live_minute_counts(decode_body(spark.read.parquet(os.path.join(scratch, "p[01]"))), as_of)
    got = {r.window.start: r["count"] for r in live.collect()}
    assert got == {base + dt.timedelta(minutes=40): 1}


def test_incremental_gold_equals_one_full_run(spark, small, scratch):
    parts = _parts(spark, small, scratch)
    silver_dir = os.path.join(scratch, "silver")
    ws = Workspace(spark, root=scratch)
    state = ws.path("gold_sums")
    schema = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages"))).schema
    for i, part in enumerate(parts):
        refine_telemetry(decode_body(spark.read.parquet(part))).write.mode("append").parquet(silver_dir)
        wait_for(refresh_telemetry_gold(spark, silver_dir, schema, state, ws.path("staging"),
                                        ws.checkpoint("gold")))
    wait_for(refresh_telemetry_gold(spark, silver_dir, schema, state, ws.path("staging"),
                                    ws.checkpoint("gold")))
    folded = spark.read.parquet(state).groupBy("window_day").agg(F.countDistinct("folded_batch").alias("n"))
    assert folded.where("n > 1").count() == 0
    full = window_reading_stats(spark.read.parquet(silver_dir))
    keys = ["window_start", "country", "modelName"]
    got = {tuple(r[k] for k in keys): r for r in telemetry_gold_view(spark, state).collect()}
    want = {tuple(r[k] for k in keys): r for r in full.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key].readings == row.readings
        for c in ["avg_engineRPM", "avg_vehicleSpeed", "avg_internalBatteryVoltage", "avg_XAccelerometer"]:
            assert (got[key][c] is None) == (row[c] is None)
            if row[c] is not None:
                assert got[key][c] == pytest.approx(row[c], rel=1e-9)


def test_ingest_rate_accounts_for_every_message(spark, small):
    from quayside.plans.sales import sales_ingest_rate
    rows = sales_ingest_rate(spark, small).collect()
    total = spark.read.parquet(os.path.join(small, "sales_messages.parquet")).count()
    assert sum(r.messages for r in rows) == total
    for r in rows:
        assert r.min_sequence <= r.max_sequence and r.first_enqueued <= r.last_enqueued
        if r.first_enqueued < r.last_enqueued:
            span = (r.last_enqueued - r.first_enqueued).total_seconds()
            assert r.rows_per_second == pytest.approx(r.messages / span)


def test_bronze_landing_writes_an_independent_copy(spark, small):
    from quayside.plans.telemetry import telemetry_bronze_landing
    landed = telemetry_bronze_landing(spark, small)
    namespace = landed.inputFiles()[0].split("/run-")[1].split("/")[0]
    copy = spark.table(f"quayside_{namespace}.bronze_telemetry_copy")
    cols = ENVELOPE_COLUMNS
    assert _bag(copy, cols) == _bag(landed, cols)


def test_incremental_gold_batch_retry_counts_once(spark, small, scratch):
    from quayside.streaming.gold import incremental_gold_writer
    silver = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages")))
    state = os.path.join(scratch, "state")
    fold = incremental_gold_writer(spark, state, os.path.join(scratch, "staging"), "1 hour")
    fold(silver, 0)
    first = telemetry_gold_view(spark, state).agg(F.sum("readings")).first()[0]
    fold(silver, 0)
    assert telemetry_gold_view(spark, state).agg(F.sum("readings")).first()[0] == first
    fold(silver, 1)
    assert telemetry_gold_view(spark, state).agg(F.sum("readings")).first()[0] == 2 * first


def test_connector_adapters_and_generic_source(spark, small, scratch):
    import datetime as _dt

    from quayside.sources.messages import ENVELOPE_SCHEMA, kafka_envelopes, stream_topic
    from quayside.streaming.publish import publish, to_kafka_records
    records = spark.createDataFrame(
        [(b"k", b'{"a":1}', "topic", 2, 41, _dt.datetime(2025, 6, 1, 1, 0))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    env = kafka_envelopes(records).first()
    assert (env.partition, env.offset, env.sequenceNumber) == ("2", "41", 41)
    assert to_kafka_records(kafka_envelopes(records)).columns == ["key", "value"]
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox, exist_ok=True)
    shutil.copy(os.path.join(small, "telemetry_messages.parquet"), os.path.join(inbox, "m.parquet"))
    stream = stream_topic(spark, "parquet", {"path": inbox}, schema=ENVELOPE_SCHEMA)
    out = os.path.join(scratch, "out")
    wait_for(publish(stream, "parquet", {"path": out}, os.path.join(scratch, "ck")))
    assert spark.read.parquet(out).count() == spark.read.parquet(inbox).count()


def test_a_hot_group_of_copies_is_combined_before_the_shuffle(spark, scratch):
    from quayside.streaming.landing import dedup_writer, read_deduplicated
    t0 = dt.datetime(2025, 6, 1)
    # Made-up envelopes: one message delivered 5,000 times plus 50 distinct ones.
    rows = [(b'{"device_id":"0x1"}', "0", "7", 7, t0)] * 5000 + \
        [(b"{}", "1", str(i), i, t0) for i in range(50)]
    batch = spark.createDataFrame(rows, "body binary, partition string, offset string, "
                                        "sequenceNumber bigint, enqueuedTime timestamp").repartition(4)
    plan = decode_body(batch).dropDuplicates(["partition", "sequenceNumber"]) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan
    path = os.path.join(scratch, "dedup")
    dedup_writer(spark, path)(batch, 0)
    out = read_deduplicated(spark, path)
    assert out.count() == 51 and out.where("partition = '0'").count() == 1


def test_republished_bodies_parse_back_to_silver(spark, small):
    from quayside.plans.telemetry import telemetry_republish_messages
    from quayside.streaming.publish import REPUBLISHED_FIELDS
    out = telemetry_republish_messages(spark, small)
    schema = ("deviceID string, country string, modelName string, engineRPM double, "
              "vehicleSpeed double, internalBatteryVoltage double, XAccelerometer double, eventTS string")
    parsed = out.select("partition", F.from_json("body", schema).alias("j")).select("partition", "j.*")
    silver = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages")))
    assert _bag(parsed, ["partition", *REPUBLISHED_FIELDS]) == \
        _bag(silver.withColumnRenamed("Partition", "partition"), ["partition", *REPUBLISHED_FIELDS])
    keys = out.select(F.json_object_keys("body").alias("k")).distinct().collect()
    assert {tuple(r.k) for r in keys} == {tuple(REPUBLISHED_FIELDS)}
    assert out.select("enqueuedTime").distinct().count() == 1


def test_landing_accepts_a_new_envelope_column_on_restart(spark, small, scratch):
    parts = _parts(spark, small, scratch, parts=2)
    inbox = os.path.join(scratch, "inbox")
    ws = Workspace(spark, root=scratch)
    table = ws.table("bronze")
    _inbox_add(parts[0], inbox, 0)
    wait_for(*land_bronze(stream_messages(spark, inbox), table, ws.path("bronze"),
                          ws.checkpoint("bronze")))
    assert "region" not in spark.table(table).columns
    _inbox_add(parts[1], inbox, 1)
    wider = stream_messages(spark, inbox).withColumn("region", F.lit("eu-north"))
    wait_for(*land_bronze(wider, table, ws.path("bronze"), ws.checkpoint("bronze")))
    landed = spark.table(table)
    assert "region" in landed.columns
    first = spark.read.parquet(parts[0]).count()
    assert landed.where(F.col("region").isNull()).count() == first
    assert landed.where(F.col("region") == "eu-north").count() == spark.read.parquet(parts[1]).count()


def test_bronze_partitioned_by_arrival_date_prunes_days(spark, small, scratch):
    ws = Workspace(spark, root=scratch)
    table = ws.table("bronze_by_day")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    shutil.copy(os.path.join(small, "telemetry_messages.parquet"), os.path.join(inbox, "m.parquet"))
    wait_for(*land_bronze(stream_messages(spark, inbox), table, ws.path("bronze_by_day"),
                          ws.checkpoint("bronze_by_day"), by_arrival_date=True))
    landed = spark.table(table)
    assert landed.count() == spark.read.parquet(inbox).count()
    one_day = landed.where(F.col("arrival_date") == dt.date(2025, 6, 3))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan
    assert one_day.count() == landed.where(F.to_date("enqueuedTime") == dt.date(2025, 6, 3)).count()


def test_topics_stored_as_folders_of_files(spark, small, scratch):
    from quayside.plans.telemetry import telemetry_silver_refine
    folder = os.path.join(scratch, "lake")
    spark.read.parquet(os.path.join(small, "telemetry_messages.parquet")).repartition(3) \
        .write.parquet(os.path.join(folder, "telemetry_messages.parquet"))
    silver = telemetry_silver_refine(spark, folder)
    expected = refine_telemetry(decode_body(read_messages(spark, small, "telemetry_messages")))
    cols = ["deviceID", "engineRPM", "eventTS", "enqueuedTime", "Partition"]
    assert _bag(silver, cols) == _bag(expected, cols)


def test_watermarked_gold_emits_closed_windows_like_batch(spark, small, scratch):
    from quayside.operators.aggregates import window_reading_stats as batch_stats
    from quayside.streaming.gold import window_stats_stream
    parts = _parts(spark, small, scratch, parts=3)
    silver_dir = os.path.join(scratch, "silver")
    for i, part in enumerate(parts):
        refine_telemetry(decode_body(spark.read.parquet(part))).coalesce(1) \
            .write.parquet(os.path.join(silver_dir, f"p{i}"))
    inbox = os.path.join(scratch, "silver_inbox")
    for i in range(3):
        _inbox_add(os.path.join(silver_dir, f"p{i}"), inbox, i)
    schema = spark.read.parquet(os.path.join(silver_dir, "p0")).schema
    out = os.path.join(scratch, "gold")
    q = (window_stats_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox),
                             "1 hour", "1 day")
         .writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
         .trigger(availableNow=True).start(out))
    wait_for(q)
    streamed = spark.read.parquet(out)
    keys = ["window_start", "country", "modelName"]
    full = batch_stats(spark.read.parquet(inbox))
    watermark = spark.read.parquet(inbox).agg(F.max("enqueuedTime")).first()[0] - dt.timedelta(days=1)
    closed = full.where(F.col("window_end") <= F.lit(watermark))
    assert closed.count() > 0
    assert _bag(streamed, keys + ["readings"]) == _bag(closed, keys + ["readings"])


def test_stream_progress_reports_every_batch(spark, small, scratch):
    from quayside.streaming.sinks import stream_progress
    parts = _parts(spark, small, scratch, parts=3)
    inbox = os.path.join(scratch, "inbox")
    for i, part in enumerate(parts):
        _inbox_add(part, inbox, i)
    ws = Workspace(spark, root=scratch)
    queries = land_bronze(stream_messages(spark, inbox, max_files_per_trigger=1), ws.table("bronze"),
                          ws.path("bronze"), ws.checkpoint("bronze"))
    wait_for(*queries)
    progress = stream_progress(spark, *queries).collect()
    assert [p.batch_id for p in progress] == [0, 1, 2]
    assert sum(p.input_rows for p in progress) == spark.read.parquet(inbox).count()
