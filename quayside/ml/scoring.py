"""Scoring with models that are not Spark ML pipelines.

Any Python object with ``predict(pandas.DataFrame) -> array`` scores batch or
streaming DataFrames through an Arrow-batched pandas UDF: rows travel to the
Python workers in column batches, never one by one, and the model object is
shipped once per task.  Spark ML pipelines should use ``transform`` instead,
which stays in the JVM.

Models are registered under a name and version as pickled objects.  A worker unpickles
each version once, however many batches it scores.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quayside.sources.files import path_exists, read_bytes, write_bytes


def predictor_udf(model, feature_columns: list[str]):
    """A pandas UDF over ``struct(features...)`` returning a double prediction."""

    @pandas_udf("double")
    def predict(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.predict(rows[feature_columns]), index=rows.index, dtype="float64")

    return predict


def with_python_predictions(df: DataFrame, model, feature_columns: list[str],
                            output: str = "prediction") -> DataFrame:
    """Append ``output`` scored by a Python model, for batch or streaming input."""
    packed: Column = F.struct(*[F.col(c) for c in feature_columns])
    return df.withColumn(output, predictor_udf(model, feature_columns)(packed))


# ---- registry ---------------------------------------------------------------------------

def _model_file(registry: str, name: str, version: str) -> str:
    return f"{registry.rstrip('/')}/{name}/{version}.pickle"


def python_model_exists(spark: SparkSession, registry: str, name: str, version: str) -> bool:
    return path_exists(spark, _model_file(registry, name, version))


def save_python_model(spark: SparkSession, model, registry: str, name: str, version: str) -> None:
    """Register an object with ``predict(pandas.DataFrame)``; a version is never replaced.

    Classes defined in scripts are stored with the object, those of packages by name.
    """
    if python_model_exists(spark, registry, name, version):
        raise ValueError(f"version {version} of {name} exists")
    write_bytes(spark, _model_file(registry, name, version), cloudpickle.dumps(model))


@lru_cache(maxsize=8)
def _unpickled(data: bytes):
    return pickle.loads(data)


@dataclass(frozen=True)
class RegisteredModel:
    """A model version as stored, unpickled where it is first used."""

    data: bytes = field(repr=False)

    def predict(self, rows: pd.DataFrame):
        return _unpickled(self.data).predict(rows)


def load_python_model(spark: SparkSession, registry: str, name: str, version: str) -> RegisteredModel:
    """A registered model by name and version; only load what you trust, as unpickling runs code."""
    return RegisteredModel(read_bytes(spark, _model_file(registry, name, version)))


@dataclass(frozen=True)
class LinearModel:
    """A constant plus weighted columns; a missing value counts as 0."""

    constant: float
    weights: dict[str, float]

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return sum((weight * rows[name].astype("float64").fillna(0.0) for name, weight in self.weights.items()),
                   pd.Series(self.constant, index=rows.index))
