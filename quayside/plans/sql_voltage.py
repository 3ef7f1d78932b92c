"""Reference SQL (DuckDB) for the voltage feature steps, used to test them.

The split draws the same seeded value as ``quayside.functions.random``: the
first 52 bits of the MD5 of ``seed|Partition|arrival micros|eventTS|modelName|country``.
"""

from quayside.plans.sql_telemetry import SILVER_CTES, parsed_reading_time

_BASE = ("engineRPM, XAccelerometer, modelName, eventTS, country, vehicleSpeed, "
         "internalBatteryVoltage, enqueuedTime, Partition")
_SPLIT_BASE = _BASE + ", split"


_SPLIT_CTES = SILVER_CTES + f""",
training AS (SELECT {_BASE} FROM silver WHERE internalBatteryVoltage IS NOT NULL),
drawn AS (
  SELECT *, CAST('0x' || substr(md5('42|' || concat_ws('|', coalesce(Partition, ''),
              coalesce(CAST(epoch_us(enqueuedTime) AS VARCHAR), ''), coalesce(eventTS, ''),
              coalesce(modelName, ''), coalesce(country, ''))), 1, 13) AS UBIGINT)
            / 4503599627370496.0 AS u
  FROM training),
split AS (
  SELECT {_BASE}, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'val' ELSE 'test' END AS split
  FROM drawn)"""

_EVENT_CTES = _SPLIT_CTES + f""",
time_parsed AS (
  SELECT *, {parsed_reading_time('eventTS')} AS parsed_time
  FROM split),
fill AS (
  SELECT CAST(round(avg(epoch_us(parsed_time)) / 1000000.0) AS BIGINT) AS s
  FROM time_parsed WHERE split = 'train'),
timed AS (
  SELECT {_SPLIT_BASE},
         coalesce(parsed_time, make_timestamp(coalesce((SELECT s FROM fill), 0) * 1000000)) AS event_time,
         parsed_time IS NULL AS event_time_missing
  FROM time_parsed)"""

TRAINING_ROWS_SQL = f"WITH {SILVER_CTES}\nSELECT {_BASE} FROM silver WHERE internalBatteryVoltage IS NOT NULL"

SPLIT_ROWS_SQL = f"WITH {_SPLIT_CTES}\nSELECT * FROM split"

EVENT_TIME_SQL = f"WITH {_EVENT_CTES}\nSELECT * FROM timed"

CALENDAR_SQL = f"""WITH {_EVENT_CTES}
SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS unix_time,
       dayofweek(event_time) IN (0, 6) AS is_weekend
FROM timed"""

HOLIDAY_SQL = f"""WITH {_EVENT_CTES},
days AS (SELECT DISTINCT upper(trim(country)) AS c, holiday_date AS d FROM holiday_calendar
         WHERE country IS NOT NULL AND holiday_date IS NOT NULL)
SELECT timed.*, coalesce(EXISTS (SELECT 1 FROM days WHERE days.c = upper(trim(timed.country))
                                   AND days.d = CAST(timed.event_time AS DATE)), false)
                AND timed.country IS NOT NULL AS is_holiday
FROM timed"""

CYCLIC_SQL = f"""WITH {_EVENT_CTES},
hours AS (
  SELECT *, hour(event_time) AS h_day,
         (isodow(event_time) - 1) * 24 + hour(event_time) AS h_week,
         (day(event_time) - 1) * 24 + hour(event_time) AS h_month,
         day(last_day(event_time)) * 24 AS p_month,
         (dayofyear(event_time) - 1) * 24 + hour(event_time) AS h_year,
         date_diff('day', make_date(year(event_time), 1, 1), make_date(year(event_time) + 1, 1, 1)) * 24 AS p_year
  FROM timed)
SELECT {_SPLIT_BASE}, event_time, event_time_missing,
       sin(2 * pi() * h_day / 24) AS day_sin, cos(2 * pi() * h_day / 24) AS day_cos,
       sin(2 * pi() * h_week / 168) AS week_sin, cos(2 * pi() * h_week / 168) AS week_cos,
       sin(2 * pi() * h_month / p_month) AS month_sin, cos(2 * pi() * h_month / p_month) AS month_cos,
       sin(2 * pi() * h_year / p_year) AS year_sin, cos(2 * pi() * h_year / p_year) AS year_cos
FROM hours"""

HOUR_ONEHOT_SQL = f"""WITH {_EVENT_CTES}
SELECT *, list_transform(range(25), lambda i: CAST(
         i = CASE WHEN event_time_missing THEN 24 ELSE hour(event_time) END AS INTEGER)) AS hour_onehot
FROM timed"""

_CATEGORIES = """
cats AS (SELECT coalesce(list(DISTINCT {col} ORDER BY {col}), []) AS c
         FROM split WHERE split = 'train' AND {col} IS NOT NULL)"""

MODEL_ONEHOT_SQL = f"""WITH {_SPLIT_CTES},{_CATEGORIES.format(col='modelName')}
SELECT split.*, list_transform(cats.c[2:], lambda v: CAST(coalesce(split.modelName = v, false) AS INTEGER))
       AS model_onehot
FROM split, cats"""

COUNTRY_ONEHOT_SQL = f"""WITH {_SPLIT_CTES},{_CATEGORIES.format(col='country')}
SELECT split.*, list_concat(
         list_transform(cats.c, lambda v: CAST(coalesce(split.country = v, false) AS INTEGER)),
         [CASE WHEN coalesce(list_contains(cats.c, split.country), false) THEN 0 ELSE 1 END])
       AS country_onehot
FROM split, cats"""

_COERCED_CTES = _SPLIT_CTES + """,
coerced AS (
  SELECT CASE WHEN isfinite(engineRPM) THEN engineRPM END AS engineRPM,
         CASE WHEN isfinite(XAccelerometer) THEN XAccelerometer END AS XAccelerometer,
         modelName, eventTS, country,
         CASE WHEN isfinite(vehicleSpeed) THEN vehicleSpeed END AS vehicleSpeed,
         CASE WHEN isfinite(internalBatteryVoltage) THEN internalBatteryVoltage END AS internalBatteryVoltage,
         enqueuedTime, Partition, split
  FROM split)"""

COERCED_SQL = f"WITH {_COERCED_CTES}\nSELECT * FROM coerced"

_IMPUTED_CTES = _COERCED_CTES + """,
means AS (SELECT avg(engineRPM) AS rpm, avg(vehicleSpeed) AS speed, avg(XAccelerometer) AS acc
          FROM coerced WHERE split = 'train'),
imputed AS (
  SELECT coalesce(engineRPM, rpm) AS engineRPM, coalesce(XAccelerometer, acc) AS XAccelerometer,
         modelName, eventTS, country, coalesce(vehicleSpeed, speed) AS vehicleSpeed,
         internalBatteryVoltage, enqueuedTime, Partition, split
  FROM coerced, means)"""

MEAN_IMPUTED_SQL = f"WITH {_IMPUTED_CTES}\nSELECT * FROM imputed"

STANDARDIZED_SQL = "WITH " + _IMPUTED_CTES + f""",
time_parsed AS (
  SELECT *, {parsed_reading_time('eventTS')} AS parsed_time
  FROM imputed),
fill AS (
  SELECT CAST(round(avg(epoch_us(parsed_time)) / 1000000.0) AS BIGINT) AS s
  FROM time_parsed WHERE split = 'train'),
timed AS (
  SELECT *, CAST(floor(epoch_us(coalesce(parsed_time,
           make_timestamp(coalesce((SELECT s FROM fill), 0) * 1000000))) / 1000000.0) AS BIGINT) AS unix_time
  FROM time_parsed),
stats AS (
  SELECT avg(engineRPM) AS m1, stddev_pop(engineRPM) AS d1, avg(vehicleSpeed) AS m2,
         stddev_pop(vehicleSpeed) AS d2, avg(XAccelerometer) AS m3, stddev_pop(XAccelerometer) AS d3,
         avg(unix_time) AS m4, stddev_pop(unix_time) AS d4
  FROM timed WHERE split = 'train')
SELECT {_SPLIT_BASE},
       (engineRPM - m1) / CASE WHEN coalesce(d1, 0) = 0 THEN 1 ELSE d1 END AS engineRPM_z,
       (vehicleSpeed - m2) / CASE WHEN coalesce(d2, 0) = 0 THEN 1 ELSE d2 END AS vehicleSpeed_z,
       (XAccelerometer - m3) / CASE WHEN coalesce(d3, 0) = 0 THEN 1 ELSE d3 END AS XAccelerometer_z,
       (unix_time - m4) / CASE WHEN coalesce(d4, 0) = 0 THEN 1 ELSE d4 END AS unix_time_z
FROM timed, stats"""


def _mode(col: str) -> str:
    return (f"(SELECT {col} FROM split WHERE split = 'train' AND {col} IS NOT NULL "
            f"GROUP BY {col} ORDER BY count(*) DESC, {col} ASC LIMIT 1)")


MODE_IMPUTED_SQL = f"""WITH {_SPLIT_CTES}
SELECT coalesce(engineRPM, {_mode('engineRPM')}) AS engineRPM,
       coalesce(XAccelerometer, {_mode('XAccelerometer')}) AS XAccelerometer,
       coalesce(modelName, {_mode('modelName')}) AS modelName,
       coalesce(eventTS, {_mode('eventTS')}) AS eventTS,
       coalesce(country, {_mode('country')}) AS country,
       coalesce(vehicleSpeed, {_mode('vehicleSpeed')}) AS vehicleSpeed,
       internalBatteryVoltage, enqueuedTime, Partition, split
FROM split"""

# The whole feature vector per row, block by block, from the same statistics
# of train rows as the separate steps above.
FEATURE_MATRIX_SQL = "WITH " + _IMPUTED_CTES + f""",
time_parsed AS (SELECT *, {parsed_reading_time('eventTS')} AS parsed_time FROM imputed),
fill AS (
  SELECT CAST(round(avg(epoch_us(parsed_time)) / 1000000.0) AS BIGINT) AS s
  FROM time_parsed WHERE split = 'train'),
timed AS (
  SELECT *, coalesce(parsed_time, make_timestamp(coalesce((SELECT s FROM fill), 0) * 1000000)) AS event_time,
         parsed_time IS NULL AS event_time_missing
  FROM time_parsed),
clocked AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS unix_time,
         hour(event_time) AS h_day, (isodow(event_time) - 1) * 24 + hour(event_time) AS h_week,
         (day(event_time) - 1) * 24 + hour(event_time) AS h_month, day(last_day(event_time)) * 24 AS p_month,
         (dayofyear(event_time) - 1) * 24 + hour(event_time) AS h_year,
         date_diff('day', make_date(year(event_time), 1, 1), make_date(year(event_time) + 1, 1, 1)) * 24 AS p_year
  FROM timed),
stats AS (
  SELECT avg(engineRPM) AS m1, stddev_pop(engineRPM) AS d1, avg(vehicleSpeed) AS m2,
         stddev_pop(vehicleSpeed) AS d2, avg(XAccelerometer) AS m3, stddev_pop(XAccelerometer) AS d3,
         avg(unix_time) AS m4, stddev_pop(unix_time) AS d4
  FROM clocked WHERE split = 'train'),
days AS (SELECT DISTINCT upper(trim(country)) AS c, holiday_date AS d FROM holiday_calendar
         WHERE country IS NOT NULL AND holiday_date IS NOT NULL),
models AS (SELECT coalesce(list(DISTINCT modelName ORDER BY modelName), []) AS c
           FROM split WHERE split = 'train' AND modelName IS NOT NULL),
countries AS (SELECT coalesce(list(DISTINCT country ORDER BY country), []) AS c
              FROM split WHERE split = 'train' AND country IS NOT NULL)
SELECT k.enqueuedTime, k.Partition, k.split, k.internalBatteryVoltage AS label,
  list_concat(
    [(k.unix_time - m4) / CASE WHEN coalesce(d4, 0) = 0 THEN 1 ELSE d4 END,
     CAST(dayofweek(k.event_time) IN (0, 6) AS DOUBLE),
     CAST(k.country IS NOT NULL AND EXISTS (SELECT 1 FROM days WHERE days.c = upper(trim(k.country))
                                          AND days.d = CAST(k.event_time AS DATE)) AS DOUBLE),
     sin(2 * pi() * h_day / 24), cos(2 * pi() * h_day / 24),
     sin(2 * pi() * h_week / 168), cos(2 * pi() * h_week / 168),
     sin(2 * pi() * h_month / p_month), cos(2 * pi() * h_month / p_month),
     sin(2 * pi() * h_year / p_year), cos(2 * pi() * h_year / p_year)],
    list_transform(range(25), lambda i: CAST(
      i = CASE WHEN k.event_time_missing THEN 24 ELSE k.h_day END AS DOUBLE)),
    list_transform(models.c[2:], lambda v: CAST(coalesce(k.modelName = v, false) AS DOUBLE)),
    [(k.engineRPM - m1) / CASE WHEN coalesce(d1, 0) = 0 THEN 1 ELSE d1 END,
     (k.vehicleSpeed - m2) / CASE WHEN coalesce(d2, 0) = 0 THEN 1 ELSE d2 END,
     (k.XAccelerometer - m3) / CASE WHEN coalesce(d3, 0) = 0 THEN 1 ELSE d3 END],
    list_transform(countries.c, lambda v: CAST(coalesce(k.country = v, false) AS DOUBLE)),
    [CASE WHEN coalesce(list_contains(countries.c, k.country), false) THEN 0.0 ELSE 1.0 END]
  ) AS features
FROM clocked k, stats, models, countries
"""
