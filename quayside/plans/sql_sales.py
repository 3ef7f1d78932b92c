"""Reference SQL (DuckDB) for the sales jobs, used to test them.

Bodies are decoded from bytes and only parsed when they are one valid JSON
object; the accepted text shapes match those of ``quayside.functions.casts``.
"""

from quayside.plans.sql_products import _dimension

_INT = r"[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*"
_NUM = r"[ \t\n\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _text(key: str) -> str:
    return f"json_extract_string(jb, '$.{key}')"


def _int(key: str, type_name: str) -> str:
    t = _text(key)
    return f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST(trim({t}) AS {type_name}) END"


def _num(key: str) -> str:
    t = _text(key)
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST(trim({t}) AS DOUBLE) END"


def _date(key: str) -> str:
    t = _text(key)
    return f"CASE WHEN regexp_full_match({t}, '{_DATE}') THEN TRY_CAST({t} AS DATE) END"


_BRONZE = """
bronze AS (
  SELECT decode(body) AS body, partition, "offset", sequenceNumber,
         enqueuedTime AT TIME ZONE 'UTC' AS enqueuedTime
  FROM sales_messages),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb
  FROM bronze)"""

_SILVER_SELECT = f"""
  SELECT {_text('id')} AS id, {_date('purchasedate')} AS purchasedate, {_text('email')} AS email,
         {_text('ip_addr')} AS ipaddr, {_text('phone')} AS phone,
         {_int('productid', 'BIGINT')} AS productid, {_int('bonuslevel', 'INTEGER')} AS bonuslevel,
         {_text('location')} AS location, {_text('area')} AS area, {_num('r_0')} AS r_0,
         enqueuedTime, partition AS Partition
  FROM parsed"""

SALES_SILVER_SQL = f"WITH {_BRONZE}\n{_SILVER_SELECT}"

SALES_LENIENT_CASTS_SQL = f"""
WITH bronze AS (SELECT decode(body) AS body, partition, sequenceNumber FROM sales_messages),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM bronze)
SELECT partition, sequenceNumber, {_int('productid', 'BIGINT')} AS productid,
       {_int('bonuslevel', 'INTEGER')} AS bonuslevel, {_date('purchasedate')} AS purchasedate,
       {_num('r_0')} AS r_0
FROM parsed
"""

_GOLD = (_dimension("SELECT max(snapshot_id) FROM product_snapshots") + f""",
{_BRONZE},
silver AS ({_SILVER_SELECT}),
gold AS (
  SELECT s.productid, s.id AS salesid, s.purchasedate, s.location AS saleslocation,
         d.origin AS productorigin, d.price AS productprice, d.status AS productstatus
  FROM silver s JOIN dim d ON s.productid = d.productid)
""")

SALES_GOLD_SQL = _GOLD + "SELECT * FROM gold"

SALES_PER_ORIGIN_SQL = _GOLD + "SELECT productorigin, count(*) AS sales FROM gold GROUP BY productorigin"

DAILY_ORIGIN_REVENUE_SQL = _GOLD + """
SELECT purchasedate, saleslocation, productorigin, count(*) AS sales,
       CAST(sum(productprice) AS BIGINT) AS revenue
FROM gold GROUP BY ALL
"""

SALES_LEFT_JOIN_SQL = (_dimension("SELECT max(snapshot_id) FROM product_snapshots") + f""",
{_BRONZE},
silver AS ({_SILVER_SELECT})
SELECT s.id AS salesid, s.productid, s.purchasedate, d.origin AS productorigin,
       d.price AS productprice, s.location AS saleslocation, d.status AS productstatus
FROM silver s LEFT JOIN dim d ON s.productid = d.productid
""")

LIVE_MINUTE_COUNTS_SQL = f"""
WITH {_BRONZE},
clock AS (SELECT max(enqueuedTime) AS as_of FROM bronze),
counted AS (
  SELECT epoch_us(enqueuedTime) - epoch_us(enqueuedTime) % 60000000 AS w
  FROM bronze, clock
  WHERE enqueuedTime > as_of - INTERVAL 15 MINUTE AND body IS NOT NULL)
SELECT {{'start': make_timestamp(w), 'end': make_timestamp(w + 60000000)}} AS "window",
       count(*) AS count
FROM counted GROUP BY w ORDER BY w
"""

CLOSED_MINUTE_COUNTS_SQL = f"""
WITH {_BRONZE},
clock AS (SELECT epoch_us(max(enqueuedTime)) - 15 * 60000000 AS watermark FROM bronze),
counted AS (
  SELECT epoch_us(enqueuedTime) - epoch_us(enqueuedTime) % 60000000 AS w
  FROM bronze WHERE body IS NOT NULL)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end,
       count(*) AS count
FROM counted, clock WHERE w + 60000000 <= watermark GROUP BY w
"""

SALES_QUARANTINE_SQL = f"""
WITH {_BRONZE},
checked AS (
  SELECT partition, sequenceNumber, enqueuedTime, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN regexp_full_match(body, '[ \\t\\n\\r\\f]*') THEN 'empty_body'
         WHEN jb IS NULL THEN 'malformed_json'
         WHEN {_text('productid')} IS NULL
           OR NOT regexp_full_match({_text('productid')}, '{_INT}') THEN 'bad_productid'
         WHEN {_text('purchasedate')} IS NULL
           OR NOT regexp_full_match({_text('purchasedate')}, '{_DATE}')
           OR TRY_CAST({_text('purchasedate')} AS DATE) IS NULL THEN 'bad_purchasedate'
    END AS reason
  FROM parsed)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

UNKNOWN_PRODUCTS_SQL = (_dimension("SELECT max(snapshot_id) FROM product_snapshots") + f""",
{_BRONZE},
silver AS ({_SILVER_SELECT})
SELECT productid, count(*) AS sales, min(enqueuedTime) AS first_seen, max(enqueuedTime) AS last_seen
FROM silver
WHERE productid IS NOT NULL
  AND productid NOT IN (SELECT productid FROM dim WHERE productid IS NOT NULL)
GROUP BY productid
""")

# The product dimension after each of the first snapshots, with the number of the snapshot.
_DIMENSIONS = "\n  UNION ALL\n".join(
    f"  SELECT {number} AS upto, * FROM ({_dimension(str(number))} SELECT productid, origin, price, status FROM dim)"
    for number in range(1, 6))

_DAILY_CTES = f"""
{_BRONZE}, silver AS ({_SILVER_SELECT}),
sold AS (
  SELECT *, CAST(enqueuedTime AS DATE) AS run_date,
         (SELECT max(snapshot_id) FROM product_snapshots
          WHERE CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) <= CAST(enqueuedTime AS DATE)) AS upto
  FROM silver),
dims AS (
{_DIMENSIONS})"""

DAILY_GOLD_SQL = f"""
WITH {_DAILY_CTES}
SELECT s.run_date, s.productid, s.id, s.purchasedate, s.location, d.origin, d.price, d.status
FROM sold s JOIN dims d ON d.upto = s.upto AND d.productid = s.productid
"""

LATE_PRODUCT_SALES_SQL = f"""
WITH {_DAILY_CTES}
SELECT s.run_date AS missed_on, s.productid, s.id, s.purchasedate, s.location, d.origin, d.price, d.status
FROM sold s JOIN dims d ON d.upto = (SELECT max(snapshot_id) FROM product_snapshots) AND d.productid = s.productid
WHERE NOT EXISTS (SELECT 1 FROM dims o WHERE o.upto = s.upto AND o.productid = s.productid)
"""

MESSAGE_OUTCOMES_SQL = f"""
WITH {_DAILY_CTES},
messages AS (
  SELECT jb, {_int('productid', 'BIGINT')} AS productid, CAST(enqueuedTime AS DATE) AS arrival_date,
         (SELECT max(snapshot_id) FROM product_snapshots
          WHERE CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) <= CAST(enqueuedTime AS DATE)) AS upto
  FROM parsed)
SELECT arrival_date,
  CASE WHEN jb IS NULL THEN 'unreadable' WHEN productid IS NULL THEN 'no product id'
       WHEN EXISTS (SELECT 1 FROM dims d WHERE d.upto = m.upto AND d.productid = m.productid) THEN 'in gold'
       WHEN EXISTS (SELECT 1 FROM dims d WHERE d.upto = (SELECT max(upto) FROM messages) AND d.productid = m.productid)
       THEN 'product came later' ELSE 'unknown product' END AS outcome,
  count(*) AS messages
FROM messages m GROUP BY ALL
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {_BRONZE},
once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, sequenceNumber) AS copy FROM parsed) WHERE copy = 1),
silver AS ({_SILVER_SELECT.replace('FROM parsed', 'FROM once')})
SELECT lower(trim(email, ' ')) AS email, count(*) AS sales, count(DISTINCT productid) AS products,
  min(purchasedate) AS first_purchase, max(purchasedate) AS last_purchase, max(enqueuedTime) AS last_seen,
  max_by(phone, (enqueuedTime, phone)) FILTER (phone IS NOT NULL) AS phone
FROM silver WHERE trim(email, ' ') <> '' GROUP BY 1
"""
