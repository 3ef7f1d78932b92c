"""Battery-voltage model jobs: feature steps, training, metrics, explanation, scoring.

Feature steps fit their statistics on the train split of the silver telemetry
and apply them to every row.  Trained pipelines go to a registry folder under
the shared folder, by name and version; the default version is derived from
the training input and the settings, so scoring jobs load the model that a
training run over the same input registered and train only when none exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.ml import features as fx
from quayside.ml.drift import input_drift, value_counts
from quayside.ml.explain import feature_importance, fit_modes, impute_modes, shapley_values
from quayside.ml.pipeline import VoltageFeatures
from quayside.ml.scoring import (
    LinearModel, load_python_model, python_model_exists, save_python_model, with_python_predictions,
)
from quayside.ml.training import (
    BOOSTER_DEFAULTS, fit_voltage_model, free_version, hyperparameter_search, load_model,
    model_exists, next_version, regression_metrics, retrain, save_model, score,
)
from quayside.operators.parse import TELEMETRY_SILVER_COLUMNS
from quayside.operators.sampling import seeded_sample
from quayside.plans.telemetry import (
    land_telemetry, refine_telemetry_stream, silver_telemetry_batch,
)
from quayside.session import Workspace, shared_root
from quayside.sources.messages import TELEMETRY_TOPIC, topic_file
from quayside.sources.tables import HOLIDAY_CALENDAR, read_table
from quayside.streaming.refine import stream_table
from quayside.streaming.sinks import append_to_table, wait_for
from quayside.upkeep.files import list_data_files

MODEL_NAME = "battery_voltage"
SPLIT_SEED = 42
EXPLAIN_SEED = 7


def registry_root(spark: SparkSession) -> str:
    """Folder of registered models below the shared folder."""
    return f"{shared_root(spark)}/model_registry"


def split_rows(spark: SparkSession, folder: str, seed: int = SPLIT_SEED,
               ws: Workspace | None = None) -> DataFrame:
    """Training rows with their split, written once to the run's workspace.

    Fitting takes several aggregation passes; they read the written columns
    instead of parsing every message body again.
    """
    ws = ws or Workspace(spark)
    rows = fx.assign_split(fx.training_rows(silver_telemetry_batch(spark, folder)), seed)
    return ws.materialize(rows, f"training_rows_seed_{seed}")


def calendar_keys(spark: SparkSession, folder: str) -> list[str]:
    """Holiday keys of the calendar table in the folder."""
    return fx.holiday_keys(read_table(spark, folder, HOLIDAY_CALENDAR))


def default_version(spark: SparkSession, folder: str, settings: dict) -> str:
    """Version id from the data files of the training input and the settings.

    Every file counts with its path, length and time, also in sub-folders, so a
    model is never taken for data that it has not seen.
    """
    status = []
    for path in (topic_file(folder, TELEMETRY_TOPIC), f"{folder.rstrip('/')}/{HOLIDAY_CALENDAR}.parquet"):
        file = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        status.append([str(v) for v in list_data_files(spark, path).agg(F.count("*"), F.sum(file)).first()])
    text = json.dumps({"inputs": status, "settings": settings, "seed": SPLIT_SEED}, sort_keys=True)
    return "v-" + hashlib.md5(text.encode("utf-8")).hexdigest()[:16]


def train_and_register(spark: SparkSession, folder: str, name: str = MODEL_NAME,
                       version: str | None = None, settings: dict | None = None):
    """Fit on the train split, save under name and version with its settings
    and per-split metrics; returns (model, version, scored rows)."""
    settings = {**BOOSTER_DEFAULTS, **(settings or {})}
    version = version or default_version(spark, folder, settings)
    rows = split_rows(spark, folder)
    model = fit_voltage_model(rows, calendar_keys(spark, folder), settings)
    version = free_version(spark, registry_root(spark), name, version)
    path = save_model(model, registry_root(spark), name, version)
    scored = score(model, rows).select(
        "enqueuedTime", "Partition", "split", F.col(fx.TARGET).alias("label"), "prediction")
    metrics = regression_metrics(scored)
    metrics.withColumn("settings", F.lit(json.dumps(settings, sort_keys=True))) \
        .write.mode("errorifexists").parquet(f"{path}/quality")
    return model, version, scored


def registered_model(spark: SparkSession, folder: str, name: str = MODEL_NAME,
                     version: str | None = None) -> tuple[PipelineModel, str]:
    """The model registered for this input (trained now if there is none)."""
    version = version or default_version(spark, folder, BOOSTER_DEFAULTS)
    if model_exists(spark, registry_root(spark), name, version):
        return load_model(registry_root(spark), name, version), version
    model, version, _ = train_and_register(spark, folder, name, version)
    return model, version


# ---- feature steps ----------------------------------------------------------------

def voltage_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Six features, the voltage target and trace columns of silver rows with a target."""
    return fx.training_rows(silver_telemetry_batch(spark, folder))


def voltage_training_split(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows with a seeded 60/20/20 train, val and test split."""
    return split_rows(spark, folder, seed).select(*fx.SPLIT_COLUMNS)


def _with_event_time(rows: DataFrame) -> DataFrame:
    return fx.with_event_time(rows, fx.fit_time_fill(fx.train_rows(rows)))


def event_time_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Reading time parsed as UTC; unreadable or missing times get the train-split mean."""
    return _with_event_time(split_rows(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Reading time plus whole epoch seconds and a UTC weekend flag."""
    return fx.with_calendar(_with_event_time(split_rows(spark, folder)))


def holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Reading time plus a flag for public holidays of the row's country, from the calendar."""
    return fx.with_calendar_holidays(_with_event_time(split_rows(spark, folder)), read_table(spark, folder, HOLIDAY_CALENDAR))


def cyclic_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day, week, month and year of the reading time as sine and cosine pairs."""
    return fx.with_cyclic(_with_event_time(split_rows(spark, folder)))


def hour_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """25 hour-of-day indicators; the last one marks an imputed time."""
    return fx.with_hour_onehot(_with_event_time(split_rows(spark, folder)))


def model_name_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-model indicators over train-split models except the first; unseen gives zeros."""
    rows = split_rows(spark, folder)
    cats = fx.fit_categories(fx.train_rows(rows), "modelName")
    return rows.withColumn("model_onehot", fx.onehot("modelName", cats, drop_first=True))


def country_one_hot_with_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Country indicators over train-split countries plus one slot for unseen or null."""
    rows = split_rows(spark, folder)
    cats = fx.fit_categories(fx.train_rows(rows), "country")
    return rows.withColumn("country_onehot", fx.onehot("country", cats, unknown_slot=True))


def coerce_numeric_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Split rows with NaN and infinite readings turned into nulls."""
    return fx.coerce_readings(split_rows(spark, folder))


def _imputed(spark: SparkSession, folder: str) -> DataFrame:
    rows = fx.coerce_readings(split_rows(spark, folder))
    return fx.impute_means(rows, fx.fit_means(fx.train_rows(rows)))


def impute_mean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Missing engine speed, vehicle speed and accelerometer readings filled with train means."""
    return _imputed(spark, folder)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and epoch time scaled with train-split mean and population deviation."""
    rows = fx.with_calendar(_with_event_time(_imputed(spark, folder)))
    scaled = fx.standardize(rows, fx.fit_scaling(fx.train_rows(rows)))
    return scaled.select(*fx.SPLIT_COLUMNS, *[f"{c}_z" for c in fx.SCALED])


def voltage_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One feature array per training row, with preprocessing fitted on train rows."""
    rows = split_rows(spark, folder)
    prep = VoltageFeatures(holidayKeys=calendar_keys(spark, folder)).fit(fx.train_rows(rows))
    return prep.feature_array(rows).select(
        "enqueuedTime", "Partition", "split", F.col(fx.TARGET).alias("label"),
        F.col("feature_array").alias("features"))


def impute_mode_for_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Missing raw features filled with their most frequent train values."""
    rows = split_rows(spark, folder)
    return impute_modes(rows, fit_modes(fx.train_rows(rows), fx.RAW_FEATURES))


# ---- model --------------------------------------------------------------------------

def voltage_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, register, and return every row with split, label and prediction."""
    _, _, scored = train_and_register(spark, folder)
    return scored


def voltage_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R squared, MAE, MSE and RMSE per split for the registered model."""
    model, _ = registered_model(spark, folder)
    scored = score(model, split_rows(spark, folder)).withColumnRenamed(fx.TARGET, "label")
    return regression_metrics(scored)


def voltage_hyperparameter_search(spark: SparkSession, folder: str,
                                  space: dict | None = None, max_evals: int = 1) -> DataFrame:
    """One row per search trial with its settings and val R squared; best marked.

    The best trial's model, with its preprocessing, is registered under
    ``<model name>_search`` so scoring jobs can load it by name and version.
    """
    table, best = hyperparameter_search(split_rows(spark, folder), calendar_keys(spark, folder),
                                        space, max_evals)
    name = f"{MODEL_NAME}_search"
    version = free_version(spark, registry_root(spark), name,
                           default_version(spark, folder, {"space": space, "max_evals": max_evals}))
    save_model(best, registry_root(spark), name, version)
    return table


def voltage_model_retraining(spark: SparkSession, folder: str, space: dict | None = None, max_evals: int = 4,
                             seed: int = 42, name: str = "battery_voltage_retrained") -> DataFrame:
    """Trials over ranges and choices of settings; the best model becomes the next version of its name.

    The trials, with their settings and errors, are kept beside the versions.
    """
    trials, best = retrain(split_rows(spark, folder), calendar_keys(spark, folder), space, max_evals, seed)
    registry = registry_root(spark)
    version = next_version(spark, registry, name)
    save_model(best, registry, name, version)
    path = f"{registry}/trials/{name}/{version}"
    trials.write.parquet(path)
    return spark.read.parquet(path)


def voltage_shapley_attribution(spark: SparkSession, folder: str, examples: int = 100,
                                background: int = 100, seed: int = EXPLAIN_SEED) -> DataFrame:
    """Exact Shapley values for a seeded sample of test rows against train rows."""
    model, _ = registered_model(spark, folder)
    rows = impute_mode_for_explain(spark, folder)
    keys = fx.TRAINING_COLUMNS
    ex = seeded_sample(rows.where(F.col("split") == "test"), examples, seed, keys)
    ex = ex.withColumn("example_id", F.row_number().over(Window.orderBy(*keys)) - 1)
    bg = seeded_sample(rows.where(F.col("split") == "train"), background, seed + 1, keys)
    return shapley_values(model, ex, bg)


def voltage_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The six raw features ranked by mean absolute Shapley value."""
    return feature_importance(voltage_shapley_attribution(spark, folder))


def voltage_batch_scoring(spark: SparkSession, folder: str, name: str = MODEL_NAME,
                          version: str | None = None) -> DataFrame:
    """Register the model by name and version, load it back and score silver."""
    _, version = registered_model(spark, folder, name, version)
    model = load_model(registry_root(spark), name, version)
    return score(model, silver_telemetry_batch(spark, folder)).select(
        *TELEMETRY_SILVER_COLUMNS, "prediction")


def telemetry_stream_scoring(spark: SparkSession, folder: str, name: str = MODEL_NAME,
                             version: str | None = None) -> DataFrame:
    """Score the silver stream with a registered version into a scored table."""
    _, version = registered_model(spark, folder, name, version)
    model = load_model(registry_root(spark), name, version)
    ws = Workspace(spark)
    silver, _ = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    scored = score(model, stream_table(spark, silver)).select(*TELEMETRY_SILVER_COLUMNS, "prediction")
    table = ws.table("scored_telemetry")
    wait_for(append_to_table(scored, table, ws.path("scored_telemetry"),
                             ws.checkpoint("scored_telemetry")))
    return spark.table(table)


#: Voltage rises with engine speed and, less so, with vehicle speed.
LINEAR_VOLTAGE = LinearModel(10.5, {"engineRPM": 0.0003, "vehicleSpeed": 0.002})


def telemetry_external_model_scoring(spark: SparkSession, folder: str, name: str = "linear_voltage",
                                     version: str = "1", workspace: Workspace | None = None) -> DataFrame:
    """Score the silver stream with a registered Python model into a scored table.

    Version 1 of the default model is registered if it is missing.  With the workspace
    of an earlier run, only new rows are scored.
    """
    ws, registry = workspace or Workspace(spark), f"{registry_root(spark)}/python"
    if (name, version) == ("linear_voltage", "1") and not python_model_exists(spark, registry, name, version):
        save_python_model(spark, LINEAR_VOLTAGE, registry, name, version)
    model = load_python_model(spark, registry, name, version)
    silver, _ = refine_telemetry_stream(spark, land_telemetry(spark, folder, ws), ws)
    scored = with_python_predictions(stream_table(spark, silver), model, TELEMETRY_SILVER_COLUMNS, "predictions")
    table, made = ws.table(f"scored_{name}_{version}"), f"scored_{name}_{version}"
    wait_for(append_to_table(scored, table, ws.path(made), ws.checkpoint(made)))
    return spark.table(table)


def voltage_prediction_error_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute and signed error per arrival hour and model, on scored rows."""
    scored = telemetry_stream_scoring(spark, folder)
    err = F.col("prediction") - F.col(fx.TARGET)
    return (scored.where(F.col(fx.TARGET).isNotNull() & F.col("prediction").isNotNull())
            .groupBy(F.window("enqueuedTime", "1 hour").alias("w"), "modelName")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias"))
            .select(F.col("w.start").alias("window_start"), "modelName", "readings", "mae", "bias"))


def voltage_input_drift(spark: SparkSession, folder: str, baseline: dt.date | None = None) -> DataFrame:
    """How far each feature's values of each day are from those of a baseline day."""
    counts = Workspace(spark).materialize(value_counts(silver_telemetry_batch(spark, folder)), "value_counts")
    return input_drift(counts, baseline)
