"""Reference SQL (DuckDB) for the telemetry jobs, used to test them."""

from quayside.plans.sql_sales import _num, _text

# Reading-time shapes: ISO-8601 with a zone, and a slash form taken as UTC.
ISO_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})"
SLASH_TIME = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parsed_reading_time(column: str) -> str:
    """SQL for the UTC reading time of a text column, null for other shapes."""
    return (f"CASE WHEN regexp_full_match({column}, '{ISO_TIME}') "
            f"THEN TRY_CAST({column} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
            f"WHEN regexp_full_match({column}, '{SLASH_TIME}') "
            f"THEN try_strptime({column}, '%Y/%m/%d %H:%M:%S') END")

_BRONZE = """
bronze AS (
  SELECT decode(body) AS body, partition, "offset", sequenceNumber,
         enqueuedTime AT TIME ZONE 'UTC' AS enqueuedTime
  FROM telemetry_messages),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb
  FROM bronze)"""

_SILVER_COLUMNS = f"""
  {_text('device_id')} AS deviceID, {_text('country')} AS country,
  {_text('model_name')} AS modelName, {_num('engineRPM')} AS engineRPM,
  {_num('vehicleSpeed')} AS vehicleSpeed, {_num('internalBatteryVoltage')} AS internalBatteryVoltage,
  {_num('XAccelerometer')} AS XAccelerometer, {_text('event_ts')} AS eventTS,
  enqueuedTime, partition AS Partition"""

SILVER_CTES = f"{_BRONZE},\nsilver AS (SELECT {_SILVER_COLUMNS} FROM parsed)"

TELEMETRY_SILVER_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM silver"

TELEMETRY_SILVER_WITH_FIRMWARE_SQL = f"""
WITH {_BRONZE}
SELECT {_SILVER_COLUMNS}, {_text('firmwareVersion')} AS firmwareVersion FROM parsed
"""

EVENT_TYPE_TEXT_SQL = """
SELECT partition, sequenceNumber, enqueuedTime AT TIME ZONE 'UTC' AS enqueuedTime,
       CASE WHEN json_valid(decode(body)) THEN json_extract_string(decode(body), '$.event_type')
       END AS value
FROM telemetry_messages
"""

FIRST_DELIVERIES_SQL = """
SELECT partition, sequenceNumber, "offset", enqueuedTime AT TIME ZONE 'UTC' AS enqueuedTime,
       decode(body) AS body
FROM (SELECT *, row_number() OVER (PARTITION BY partition, sequenceNumber) AS copy
      FROM telemetry_messages)
WHERE copy = 1
"""

TELEMETRY_QUARANTINE_SQL = f"""
WITH {_BRONZE},
checked AS (
  SELECT partition, sequenceNumber, enqueuedTime, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN regexp_full_match(body, '[ \\t\\n\\r\\f]*') THEN 'empty_body'
         WHEN jb IS NULL THEN 'malformed_json'
         WHEN json_extract(jb, '$.device_id') IS NULL
           OR json_type(json_extract(jb, '$.device_id')) = 'NULL' THEN 'missing_device_id'
    END AS reason
  FROM parsed)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

HOURLY_WINDOW_STATS_SQL = f"""
WITH {SILVER_CTES},
bucketed AS (
  SELECT *, epoch_us(enqueuedTime) - epoch_us(enqueuedTime) % 3600000000 AS w FROM silver)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3600000000) AS window_end,
       country, modelName, count(*) AS readings,
       avg(engineRPM) AS avg_engineRPM, avg(vehicleSpeed) AS avg_vehicleSpeed,
       avg(internalBatteryVoltage) AS avg_internalBatteryVoltage,
       avg(XAccelerometer) AS avg_XAccelerometer
FROM bucketed GROUP BY w, country, modelName
"""

COLUMN_MODES_SQL = f"""
WITH {SILVER_CTES},
pairs AS (
  SELECT 'deviceID' AS c, deviceID AS v FROM silver
  UNION ALL SELECT 'country', country FROM silver
  UNION ALL SELECT 'modelName', modelName FROM silver),
counts AS (SELECT c, v, count(*) AS n FROM pairs WHERE v IS NOT NULL GROUP BY c, v),
ranked AS (
  SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v ASC) AS r FROM counts)
SELECT names.c AS column_name, ranked.v AS mode, CAST(coalesce(ranked.n, 0) AS BIGINT) AS occurrences
FROM (VALUES ('deviceID'), ('country'), ('modelName')) AS names(c)
LEFT JOIN ranked ON ranked.c = names.c AND ranked.r = 1
"""

BRONZE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  (1, 'body', 'string'), (2, 'partition', 'string'), (3, 'offset', 'string'),
  (4, 'sequenceNumber', 'bigint'), (5, 'enqueuedTime', 'timestamp'),
  (6, '_ingested_at', 'timestamp')) AS t(position, col_name, data_type)
"""

GIVEN_TABLE_COUNTS_SQL = """
SELECT 'telemetry_messages' AS table_name, count(*) AS rows, count(*) AS rows_by_path
FROM telemetry_messages
UNION ALL SELECT 'sales_messages', count(*), count(*) FROM sales_messages
UNION ALL SELECT 'product_snapshots', count(*), count(*) FROM product_snapshots
UNION ALL SELECT 'holiday_calendar', count(*), count(*) FROM holiday_calendar
"""

ARRIVAL_LAG_SQL = f"""
WITH {SILVER_CTES},
timed AS (
  SELECT enqueuedTime,
         (epoch_us(enqueuedTime) - epoch_us({parsed_reading_time('eventTS')})) / 1000000.0 AS lag,
         epoch_us(enqueuedTime) - epoch_us(enqueuedTime) % 3600000000 AS w
  FROM silver)
SELECT make_timestamp(w) AS window_start, count(*) AS readings, count(lag) AS timed_readings,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 600) AS late_readings
FROM timed GROUP BY w
"""

DEVICE_HEALTH_SQL = f"""
WITH {SILVER_CTES}
SELECT deviceID, count(*) AS readings, min(enqueuedTime) AS first_seen, max(enqueuedTime) AS last_seen,
       avg(CAST(vehicleSpeed IS NULL AS DOUBLE)) AS vehicleSpeed_null_share,
       avg(CAST(XAccelerometer IS NULL AS DOUBLE)) AS XAccelerometer_null_share,
       avg(CAST(internalBatteryVoltage IS NULL AS DOUBLE)) AS internalBatteryVoltage_null_share
FROM silver WHERE deviceID IS NOT NULL GROUP BY deviceID
"""

_STATE_COLUMNS = ",\n  ".join(
    f"max_by({name}, (enqueuedTime, {name})) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("country", "modelName", "engineRPM", "vehicleSpeed", "internalBatteryVoltage", "XAccelerometer"))

DEVICE_STATE_SQL = f"""
WITH {SILVER_CTES}
SELECT deviceID, max(enqueuedTime) AS last_seen,
  {_STATE_COLUMNS}
FROM silver WHERE deviceID IS NOT NULL GROUP BY deviceID
"""

OPERATING_PERIODS_SQL = f"""
WITH {SILVER_CTES},
steps AS (
  SELECT *, coalesce(enqueuedTime - lag(enqueuedTime) OVER device >= INTERVAL 30 MINUTE, true) AS begins
  FROM silver WHERE deviceID IS NOT NULL
  WINDOW device AS (PARTITION BY deviceID ORDER BY enqueuedTime)),
periods AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY deviceID ORDER BY enqueuedTime) AS period FROM steps)
SELECT deviceID, min(enqueuedTime) AS period_start, max(enqueuedTime) AS period_end, count(*) AS readings,
  avg(engineRPM), max(vehicleSpeed), min(internalBatteryVoltage)
FROM periods GROUP BY deviceID, period
"""

DAILY_RUNS_SQL = f"""
WITH {SILVER_CTES},
days AS (SELECT CAST(enqueuedTime AS DATE) AS run_date, count(*) AS n FROM silver GROUP BY 1),
windows AS (
  SELECT CAST(w AS DATE) AS run_date, count(*) AS n
  FROM (SELECT DISTINCT date_trunc('hour', enqueuedTime) AS w, country, modelName FROM silver) GROUP BY 1),
added AS (
  SELECT run_date, unnest(['bronze', 'silver']) AS table_name, n FROM days
  UNION ALL SELECT run_date, 'gold', n FROM windows)
SELECT run_date, table_name, n AS rows_added,
       CAST(sum(n) OVER (PARTITION BY table_name ORDER BY run_date) AS BIGINT) AS total_rows
FROM added
"""

LINEAR_SCORES_SQL = f"""
WITH {SILVER_CTES}
SELECT *, 10.5 + 0.0003 * coalesce(engineRPM, 0) + 0.002 * coalesce(vehicleSpeed, 0) AS predictions FROM silver
"""

FAULT_CONTEXT_SQL = f"""
WITH {_BRONZE},
readings AS (
  SELECT {_SILVER_COLUMNS}, sequenceNumber, {_text('event_type')} AS event_type
  FROM (SELECT *, row_number() OVER (PARTITION BY partition, sequenceNumber) AS copy FROM parsed) AS parsed WHERE copy = 1),
faults AS (SELECT * FROM readings WHERE event_type = 'fault code' AND deviceID IS NOT NULL)
SELECT f.Partition, f.sequenceNumber, f.deviceID, f.enqueuedTime,
  count(r.enqueuedTime) FILTER (recent) AS readings, avg(r.engineRPM) FILTER (recent),
  max(r.vehicleSpeed) FILTER (recent), min(r.internalBatteryVoltage) FILTER (recent),
  max(r.enqueuedTime) FILTER (r.event_type = 'fault code') AS previous_fault
FROM faults f LEFT JOIN (SELECT * FROM readings) r ON r.deviceID = f.deviceID AND r.enqueuedTime < f.enqueuedTime,
  LATERAL (SELECT r.enqueuedTime >= f.enqueuedTime - INTERVAL 30 MINUTE AS recent)
GROUP BY ALL
"""

INPUT_DRIFT_SQL = f"""
WITH {SILVER_CTES},
long AS (
  SELECT CAST(enqueuedTime AS DATE) AS day,
    unnest(['engineRPM', 'vehicleSpeed', 'XAccelerometer', 'modelName', 'country']) AS feature,
    unnest([engineRPM, vehicleSpeed, XAccelerometer, NULL, NULL]) AS number,
    unnest([NULL, NULL, NULL, modelName, country]) AS word
  FROM silver),
sizes AS (SELECT day, feature, count(*) AS n, count(number) + count(word) AS readings FROM long GROUP BY ALL),
days AS (SELECT * FROM sizes WHERE day > (SELECT min(day) FROM sizes)),
base AS (SELECT * FROM sizes WHERE day = (SELECT min(day) FROM sizes)),
weighted AS (
  SELECT day, feature, number, word, 1.0::DOUBLE / readings AS share FROM long JOIN days USING (day, feature)
  WHERE number IS NOT NULL OR word IS NOT NULL
  UNION ALL
  SELECT d.day, l.feature, number, word, -1.0::DOUBLE / b.readings
  FROM long l JOIN base b USING (day, feature) JOIN days d ON d.feature = l.feature
  WHERE number IS NOT NULL OR word IS NOT NULL),
summed AS (
  SELECT day, feature, word, sum(share) AS share,
    abs(sum(sum(share)) OVER (PARTITION BY day, feature ORDER BY number)) AS upto
  FROM weighted GROUP BY day, feature, number, word),
distances AS (
  SELECT day, feature, CASE WHEN feature IN ('modelName', 'country') THEN sum(abs(share)) / 2 ELSE max(upto) END AS distance
  FROM summed GROUP BY day, feature)
SELECT d.day, d.feature, d.readings, (d.n - d.readings) / d.n AS missing_share,
  CASE WHEN d.readings > 0 AND b.readings > 0 THEN distance END AS distance
FROM days d JOIN base b USING (feature) LEFT JOIN distances x ON x.day = d.day AND x.feature = d.feature
"""
