"""Registered jobs without reference SQL, checked by round trips and brute force."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from quayside.ml import features as fx
from quayside.plans import sales, telemetry, voltage
from quayside.sources.messages import ENVELOPE_COLUMNS, decode_body, read_messages


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_sales_landing_keeps_the_bag_of_messages(spark, small):
    landed = sales.sales_bronze_landing(spark, small)
    source = decode_body(read_messages(spark, small, "sales_messages"))
    assert _bag(landed, ENVELOPE_COLUMNS) == _bag(source, ENVELOPE_COLUMNS)
    assert landed.select("_ingested_at").distinct().count() == 1


def test_feature_matrix_layout(spark, small):
    matrix = voltage.voltage_feature_matrix(spark, small)
    rows = voltage.split_rows(spark, small)
    models = fx.fit_categories(fx.train_rows(rows), "modelName")
    countries = fx.fit_categories(fx.train_rows(rows), "country")
    width = 11 + 25 + (len(models) - 1) + 3 + (len(countries) + 1)
    sizes = {r[0] for r in matrix.select(F.size("features")).distinct().collect()}
    assert sizes == {width}
    assert matrix.count() == rows.count()
    assert matrix.where(F.col("label").isNull()).count() == 0


def test_metrics_agree_with_the_evaluator(spark, small):
    model, _ = voltage.registered_model(spark, small)
    scored = model.transform(voltage.split_rows(spark, small)).withColumnRenamed(fx.TARGET, "label")
    ours = {r.split: r for r in voltage.regression_metrics(scored).collect()}
    for split, row in ours.items():
        part = scored.where(F.col("split") == split)
        for metric, value in (("r2", row.r2), ("mae", row.mae), ("mse", row.mse), ("rmse", row.rmse)):
            expected = RegressionEvaluator(metricName=metric, labelCol="label").evaluate(part)
            assert value == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_prediction_error_by_window_brute_force(spark, small):
    got = {(r.window_start, r.modelName): r for r in
           voltage.voltage_prediction_error_by_window(spark, small).collect()}
    model, _ = voltage.registered_model(spark, small)
    scored = model.transform(telemetry.silver_telemetry_batch(spark, small)).select(
        "enqueuedTime", "modelName", "prediction", fx.TARGET).toPandas()
    scored = scored.dropna(subset=["prediction", fx.TARGET])
    scored["hour"] = scored["enqueuedTime"].dt.floor("h")
    scored["err"] = scored["prediction"] - scored[fx.TARGET]
    groups = scored.groupby(["hour", scored["modelName"].fillna("\0")])
    assert len(got) == groups.ngroups
    for (hour, model_name), part in groups:
        key = (hour.to_pydatetime(), None if model_name == "\0" else model_name)
        row = got[key]
        assert row.readings == len(part)
        assert row.mae == pytest.approx(part["err"].abs().mean())
        assert row.bias == pytest.approx(part["err"].mean())


def test_merge_audit_agrees_with_the_branches(spark, small):
    from quayside.plans import products
    audit = {r.snapshot_id: r for r in products.product_merge_audit(spark, small).collect()}
    assert not audit[2].accepted and audit[2].repeated_keys > 0 and not audit[5].accepted
    assert audit[3].matched == products.product_merge_updates(spark, small, 3).count()
    assert audit[3].flagged == products.product_merge_missing_flags(spark, small, 3).count()
    assert audit[4].inserted == products.product_merge_inserts(spark, small, 4).count()
    assert audit[4].rows_after == products.product_dimension_merge(spark, small, 4).count()
    assert audit[1].inserted == audit[1].rows_after and audit[1].matched == 0


def test_split_shares_and_copies_share_a_split(spark, medium):
    rows = voltage.voltage_training_split(spark, medium)
    n = rows.count()
    assert n >= 10_000
    shares = {r.split: r["count"] / n for r in rows.groupBy("split").count().collect()}
    for split, p in (("train", 0.6), ("val", 0.2), ("test", 0.2)):
        assert abs(shares[split] - p) <= 0.01
    per_row = rows.groupBy(*[c for c in rows.columns if c != "split"]).agg(
        F.countDistinct("split").alias("splits"))
    assert per_row.where("splits > 1").count() == 0


def test_command_line_writes_a_job_result(spark, small, scratch):
    from quayside.__main__ import main
    out = os.path.join(scratch, "per_origin")
    assert main(["run", "sales_per_origin", "--folder", small, "--output", out]) == 0
    written = {r.productorigin: r.sales for r in spark.read.parquet(out).collect()}
    assert written == {r.productorigin: r.sales for r in sales.sales_per_origin(spark, small).collect()}
