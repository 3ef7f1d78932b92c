"""Voltage model: quality, save and load, stream equals batch, Shapley laws."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.ml import features as fx
from quayside.plans.telemetry import silver_telemetry_batch
from quayside.plans.voltage import split_rows

FAST = {"maxIter": 15, "maxDepth": 5}


def _examples(rows, n):
    ex = rows.where("split = 'test'").orderBy("enqueuedTime").limit(n)
    return ex.withColumn("example_id", F.row_number().over(Window.orderBy("enqueuedTime")) - 1)


def test_model_version_follows_every_input_file(spark, small, scratch):
    from quayside.plans.voltage import default_version
    for name in ("telemetry_messages", "holiday_calendar"):
        os.makedirs(os.path.join(scratch, f"{name}.parquet", "day=1"))
        shutil.copy(os.path.join(small, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet", "day=1", "a.parquet"))
    before = default_version(spark, scratch, {})
    assert default_version(spark, scratch, {}) == before != default_version(spark, scratch, {"maxDepth": 3})
    topic = os.path.join(scratch, "telemetry_messages.parquet", "day=1")
    shutil.copy(os.path.join(topic, "a.parquet"), os.path.join(topic, "b.parquet"))
    assert default_version(spark, scratch, {}) != before
    assert default_version(spark, small, {}) != before


class _LinearModel:
    """A stand-in for a non-Spark model: fixed weights on two readings."""

    def predict(self, frame):
        return 10.0 + 0.001 * frame["engineRPM"].fillna(0.0) + 0.01 * frame["vehicleSpeed"].fillna(0.0)


def test_indicators_work_out_the_place_once_per_row(spark):
    rows = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "v string")
    out = rows.select(fx.onehot("v", ["a", "b", "c"], unknown_slot=True).alias("x"), fx.onehot("v", ["a", "b", "c"], drop_first=True).alias("y"))
    assert [(r.x, r.y) for r in out.collect()] == [
        ([1, 0, 0, 0], [0, 0]), ([0, 0, 1, 0], [0, 1]), ([0, 0, 0, 1], [0, 0]), ([0, 0, 0, 1], [0, 0])]
    assert "lambda" not in out._jdf.queryExecution().toString().lower()
