"""Feature steps for the voltage model.

Each step is a column expression over fitted statistics, so the same code
serves fitting, batch scoring and stream scoring.  ``fit_*`` functions compute
statistics over train rows with one aggregation each.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.casts import finite_or_null
from quayside.functions.random import row_key, seeded_uniform
from quayside.functions.time import parse_reading_time, utc_date, utc_hour

RAW_FEATURES = ["engineRPM", "XAccelerometer", "modelName", "eventTS", "country", "vehicleSpeed"]
TARGET = "internalBatteryVoltage"
TRACE = ["enqueuedTime", "Partition"]
TRAINING_COLUMNS = RAW_FEATURES + [TARGET] + TRACE
SPLIT_COLUMNS = TRAINING_COLUMNS + ["split"]
NUMERIC_READINGS = ["engineRPM", "vehicleSpeed", "XAccelerometer"]
COERCED = ["engineRPM", "vehicleSpeed", "XAccelerometer", TARGET]
SCALED = ["engineRPM", "vehicleSpeed", "XAccelerometer", "unix_time"]
CYCLIC = ["day_sin", "day_cos", "week_sin", "week_cos", "month_sin", "month_cos",
          "year_sin", "year_cos"]
SPLIT_WEIGHTS = (("train", 0.6), ("val", 0.2), ("test", 0.2))
MAX_CATEGORIES = 100_000


def training_rows(silver: DataFrame) -> DataFrame:
    """Six features, the voltage target and trace columns, where the target is known."""
    return silver.where(F.col(TARGET).isNotNull()).select(*TRAINING_COLUMNS)


def split_key() -> Column:
    """Row key for the split: partition, arrival time in microseconds and reading fields."""
    return row_key("Partition", F.unix_micros("enqueuedTime"), "eventTS", "modelName", "country")


def assign_split(rows: DataFrame, seed: int = 42) -> DataFrame:
    """``split`` drawn from a seeded value of the row: 60% train, 20% val, 20% test."""
    u = seeded_uniform(seed, split_key())
    bound, expr = 0.0, None
    for name, weight in SPLIT_WEIGHTS[:-1]:
        bound += weight
        expr = (F.when(u < bound, F.lit(name)) if expr is None
                else expr.when(u < bound, F.lit(name)))
    return rows.withColumn("split", expr.otherwise(F.lit(SPLIT_WEIGHTS[-1][0])))


def train_rows(df: DataFrame) -> DataFrame:
    """Rows of the train split."""
    return df.where(F.col("split") == "train")


# ---- reading time -------------------------------------------------------------------

def fit_time_fill(train: DataFrame) -> int:
    """Mean parsed reading time of train rows, in epoch seconds, to the nearest second."""
    micros = F.unix_micros(parse_reading_time("eventTS")).cast("decimal(38,0)")
    mean = train.agg(F.avg(micros)).first()[0]
    if mean is None:
        return 0
    seconds = Decimal(mean) / Decimal(1_000_000)
    return int(seconds.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def with_event_time(df: DataFrame, fill_seconds: int) -> DataFrame:
    """Parsed UTC reading time, or ``fill_seconds`` with a missing flag."""
    parsed = parse_reading_time("eventTS")
    return df.withColumns({
        "event_time": F.coalesce(parsed, F.timestamp_seconds(F.lit(int(fill_seconds)))),
        "event_time_missing": parsed.isNull(),
    })


def with_calendar(df: DataFrame) -> DataFrame:
    """Whole epoch seconds and a Saturday-or-Sunday flag, in UTC."""
    return df.withColumns({
        "unix_time": F.unix_seconds("event_time"),
        "is_weekend": F.dayofweek(utc_date("event_time")).isin(1, 7),
    })


def holiday_keys(calendar: DataFrame, max_keys: int = MAX_CATEGORIES) -> list[str]:
    """Distinct ``COUNTRY|yyyy-MM-dd`` keys of a holiday calendar.

    The calendar is small (a few hundred rows per year), so its keys are
    collected once, behind a size check, and matched with a hash set.
    """
    keys = (calendar.where(F.col("country").isNotNull() & F.col("holiday_date").isNotNull())
            .select(F.concat_ws("|", F.upper(F.trim("country")),
                                F.date_format("holiday_date", "yyyy-MM-dd")).alias("k"))
            .distinct())
    found = keys.limit(max_keys + 1).collect()
    if len(found) > max_keys:
        raise ValueError(f"holiday calendar has more than {max_keys} keys")
    return sorted(r.k for r in found)


def is_holiday(keys: list[str]) -> Column:
    """True when the row's country has a holiday on its UTC date."""
    key = F.concat_ws("|", F.upper(F.trim("country")),
                      F.date_format(utc_date("event_time"), "yyyy-MM-dd"))
    return F.when(F.col("country").isNull(), F.lit(False)).otherwise(
        F.coalesce(key.isin(keys), F.lit(False)) if keys else F.lit(False))


def with_holiday(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the holiday flag."""
    return df.withColumn("is_holiday", is_holiday(keys))


def with_calendar_holidays(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows with the holiday flag, joined to a calendar of any size."""
    country, day = F.upper(F.trim("country")), utc_date("event_time")
    holidays = calendar.select(country.alias("_country"), F.col("holiday_date").alias("_day")).distinct()
    joined = df.join(holidays.withColumn("is_holiday", F.lit(True)),
                     (country == F.col("_country")) & (day == F.col("_day")), "left")
    return joined.drop("_country", "_day").withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False)))


def with_cyclic(df: DataFrame) -> DataFrame:
    """Hour of day, week (from Monday), month and year on the unit circle."""
    day = utc_date("event_time")
    hour = utc_hour("event_time")
    days_in_month = F.dayofmonth(F.last_day(day))
    days_in_year = F.datediff(F.make_date(F.year(day) + 1, F.lit(1), F.lit(1)),
                              F.make_date(F.year(day), F.lit(1), F.lit(1)))
    periods = {
        "day": (hour, F.lit(24)),
        "week": (F.weekday(day) * 24 + hour, F.lit(168)),
        "month": ((F.dayofmonth(day) - 1) * 24 + hour, days_in_month * 24),
        "year": ((F.dayofyear(day) - 1) * 24 + hour, days_in_year * 24),
    }
    cols = {}
    for name, (h, p) in periods.items():
        angle = F.lit(2 * math.pi) * h / p
        cols[f"{name}_sin"] = F.sin(angle)
        cols[f"{name}_cos"] = F.cos(angle)
    return df.withColumns(cols)


def with_hour_onehot(df: DataFrame) -> DataFrame:
    """25 indicators: the UTC hour, or slot 24 for an imputed time."""
    slot = F.when(F.col("event_time_missing"), F.lit(24)).otherwise(utc_hour("event_time"))
    return df.withColumn("hour_onehot", indicators(slot + 1, 25))


# ---- categories -------------------------------------------------------------------

def fit_categories(train: DataFrame, column: str, max_values: int = MAX_CATEGORIES) -> list[str]:
    """Distinct non-null values of train rows, in code-point order."""
    found = (train.where(F.col(column).isNotNull()).select(column).distinct()
             .limit(max_values + 1).collect())
    if len(found) > max_values:
        raise ValueError(f"{column} has more than {max_values} values")
    return sorted((r[0] for r in found), key=lambda s: s.encode("utf-8"))


def indicators(place: Column, places: int) -> Column:
    """Array of ``places`` zeros with a one at ``place``, counted from 1; place 0 gives zeros only.

    It is a window of a constant array, so ``place`` is worked out once per row.
    """
    strip = F.lit([0] * (places - 1) + [1] + [0] * places)
    return F.slice(strip, F.lit(places + 1) - place.cast("int"), F.lit(places))


def onehot(column: str, categories: list[str], drop_first: bool = False,
           unknown_slot: bool = False) -> Column:
    """Indicator array over ``categories``; see the drop-first and unknown-slot rules."""
    cats = categories[1:] if drop_first else categories
    places = len(cats) + unknown_slot
    if not places:
        return F.array().cast("array<int>")
    # One lookup per row, however many categories there are.
    place = F.coalesce(F.array_position(F.lit(cats), F.col(column)), F.lit(0)) if cats else F.lit(0)
    if unknown_slot:
        seen = F.array_contains(F.lit(categories), F.col(column)) if categories else F.lit(False)
        place = F.when(F.coalesce(seen, F.lit(False)), place).otherwise(F.lit(places))
    return indicators(place, places)


# ---- numeric readings ---------------------------------------------------------------

def coerce_readings(df: DataFrame, columns: list[str] = COERCED) -> DataFrame:
    """NaN and infinities become null."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def fit_means(train: DataFrame, columns: list[str] = NUMERIC_READINGS) -> dict[str, float | None]:
    """Mean of each column's non-null values."""
    row = train.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Nulls replaced by the given means."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double"))
                           for c, m in means.items()})


def fit_scaling(train: DataFrame, columns: list[str] = SCALED) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column; a deviation of 0 becomes 1."""
    row = train.agg(*[x for c in columns for x in (
        F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"d_{c}"))]).first()
    out = {}
    for c in columns:
        m, d = row[f"m_{c}"], row[f"d_{c}"]
        out[c] = (float(m) if m is not None else 0.0, float(d) if d else 1.0)
    return out


def standardize(df: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    """``<column>_z`` columns scaled by the given mean and deviation."""
    return df.withColumns({f"{c}_z": (F.col(c).cast("double") - F.lit(m)) / F.lit(d)
                           for c, (m, d) in scaling.items()})


def feature_vector_columns() -> list[str]:
    """Blocks of the feature vector, in order."""
    return (["unix_time_z", "is_weekend", "is_holiday", *CYCLIC, "hour_onehot",
             "model_onehot", "engineRPM_z", "vehicleSpeed_z", "XAccelerometer_z",
             "country_onehot"])


def assemble(df: DataFrame) -> Column:
    """One array<double> from scalar and indicator-array blocks."""
    parts = []
    for c in feature_vector_columns():
        if c.endswith("onehot"):
            parts.append(F.col(c).cast("array<double>"))
        else:
            parts.append(F.array(F.col(c).cast("double")))
    return F.concat(*parts)
