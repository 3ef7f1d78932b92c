"""Reference SQL (DuckDB) for the product jobs, used to test them.

The dimension after snapshot ``s`` has a closed form that needs no loop: a
non-null key takes its row from the last accepted snapshot holding it; its
status is the snapshot's, or ``new in silver`` when that was its first
accepted snapshot, or ``not in bronze source anymore`` when a later accepted
snapshot lacks it.  Each null-key row of an accepted snapshot is its own row,
flagged when a later accepted snapshot exists.
"""

_COLUMNS = "id, productid, registrationdate, updatedts, productlevel, productname, origin, price, status"
_COLUMNS_UTC = ("id, productid, registrationdate, updatedts AT TIME ZONE 'UTC' AS updatedts, "
                "productlevel, productname, origin, price, status")

SNAPSHOT_CHECKS_SQL = """
SELECT snapshot_id,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(productid) AS BIGINT) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE productid IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE productid IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
       count(*) FILTER (WHERE productid IS NOT NULL AND n > 1) = 0 AS accepted
FROM (SELECT snapshot_id, productid, count(*) AS n FROM product_snapshots GROUP BY ALL)
GROUP BY snapshot_id
"""

_RECODED = ("CASE WHEN origin = 'SE' THEN 'Sweden' WHEN origin = 'FR' THEN 'France' "
            "ELSE origin END")

LATEST_SNAPSHOT_ROWS_SQL = f"""
SELECT {_COLUMNS_UTC} FROM product_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM product_snapshots)
"""

LATEST_SNAPSHOT_RECODED_SQL = f"""
SELECT id, productid, registrationdate, updatedts AT TIME ZONE 'UTC' AS updatedts, productlevel,
       productname, {_RECODED} AS origin, price, status
FROM product_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM product_snapshots)
"""

EMPTY_DIMENSION_SQL = f"SELECT {_COLUMNS_UTC} FROM product_snapshots WHERE 1 = 2"

# Dimension after snapshots up to {upto} (an SQL expression), as CTEs ending in `dim`.
_DIMENSION_CTES = """
checks AS (
  SELECT snapshot_id, count(*) FILTER (WHERE productid IS NOT NULL AND n > 1) = 0 AS accepted
  FROM (SELECT snapshot_id, productid, count(*) AS n FROM product_snapshots GROUP BY ALL)
  GROUP BY snapshot_id),
accepted AS (SELECT snapshot_id FROM checks WHERE accepted AND snapshot_id <= ({upto})),
last_accepted AS (SELECT max(snapshot_id) AS m FROM accepted),
src AS (
  SELECT p.snapshot_id, p.id, p.productid, p.registrationdate, p.updatedts, p.productlevel,
         p.productname, """ + _RECODED + """ AS origin, p.price, p.status
  FROM product_snapshots p JOIN accepted a ON p.snapshot_id = a.snapshot_id),
spans AS (
  SELECT productid, min(snapshot_id) AS first_s, max(snapshot_id) AS last_s
  FROM src WHERE productid IS NOT NULL GROUP BY productid),
dim AS (
  SELECT s.id, s.productid, s.registrationdate, s.updatedts, s.productlevel, s.productname,
         s.origin, s.price,
         CASE WHEN k.last_s < (SELECT m FROM last_accepted) THEN 'not in bronze source anymore'
              WHEN k.first_s = k.last_s THEN 'new in silver'
              ELSE s.status END AS status
  FROM src s JOIN spans k ON s.productid = k.productid AND s.snapshot_id = k.last_s
  UNION ALL
  SELECT id, productid, registrationdate, updatedts, productlevel, productname, origin, price,
         CASE WHEN snapshot_id < (SELECT m FROM last_accepted) THEN 'not in bronze source anymore'
              ELSE 'new in silver' END
  FROM src WHERE productid IS NULL)
"""


def _dimension(upto: str) -> str:
    return "WITH " + _DIMENSION_CTES.replace("{upto}", upto)


DIMENSION_AFTER_ALL_SNAPSHOTS_SQL = (
    _dimension("SELECT max(snapshot_id) FROM product_snapshots")
    + f"SELECT {_COLUMNS_UTC} FROM dim"
)

SOFT_DELETED_AFTER_SNAPSHOT_3_SQL = (
    _dimension("3") + f"SELECT {_COLUMNS_UTC} FROM dim WHERE status LIKE 'not%'"
)


def _branch(snapshot: int, body: str) -> str:
    prior = _dimension(str(snapshot - 1))
    return prior + f""",
this AS (
  SELECT id, productid, registrationdate, updatedts, productlevel, productname,
         {_RECODED} AS origin, price, status
  FROM product_snapshots
  WHERE snapshot_id = {snapshot}
    AND (SELECT accepted FROM checks WHERE snapshot_id = {snapshot}))
""" + body


MERGE_UPDATES_OF_SNAPSHOT_3_SQL = _branch(3, f"""
SELECT {_COLUMNS_UTC} FROM this
WHERE productid IS NOT NULL AND productid IN (SELECT productid FROM dim WHERE productid IS NOT NULL)
""")

MERGE_INSERTS_OF_SNAPSHOT_4_SQL = _branch(4, """
SELECT id, productid, registrationdate, updatedts AT TIME ZONE 'UTC' AS updatedts, productlevel,
       productname, origin, price, 'new in silver' AS status
FROM this
WHERE productid IS NULL
   OR productid NOT IN (SELECT productid FROM dim WHERE productid IS NOT NULL)
""")

MERGE_MISSING_OF_SNAPSHOT_3_SQL = _branch(3, """
SELECT id, productid, registrationdate, updatedts AT TIME ZONE 'UTC' AS updatedts, productlevel,
       productname, origin, price, 'not in bronze source anymore' AS status
FROM dim
WHERE coalesce((SELECT accepted FROM checks WHERE snapshot_id = 3), false)
  AND (productid IS NULL
       OR productid NOT IN (SELECT productid FROM this WHERE productid IS NOT NULL))
""")

# Per snapshot, what its merge changed.  Before snapshot j, silver holds every
# key of an earlier accepted snapshot (with the row of the last one) and every
# null-key row of an earlier accepted snapshot.
MERGE_AUDIT_SQL = """
WITH checks AS (
  SELECT snapshot_id, count(*) FILTER (WHERE productid IS NOT NULL AND n > 1) AS repeated_keys
  FROM (SELECT snapshot_id, productid, count(*) AS n FROM product_snapshots GROUP BY ALL)
  GROUP BY snapshot_id),
accepted AS (SELECT snapshot_id FROM checks WHERE repeated_keys = 0),
rows_of AS (SELECT p.* FROM product_snapshots p JOIN accepted a USING (snapshot_id)),
keyed AS (SELECT DISTINCT snapshot_id, productid FROM rows_of WHERE productid IS NOT NULL),
prior_keys AS (
  SELECT c.snapshot_id AS j, k.productid, max(k.snapshot_id) AS last_s
  FROM checks c JOIN keyed k ON k.snapshot_id < c.snapshot_id GROUP BY c.snapshot_id, k.productid),
prior_nulls AS (
  SELECT c.snapshot_id AS j, count(r.snapshot_id) AS n
  FROM checks c LEFT JOIN rows_of r ON r.snapshot_id < c.snapshot_id AND r.productid IS NULL
  GROUP BY c.snapshot_id),
prior_size AS (
  SELECT c.snapshot_id AS j,
         (SELECT count(*) FROM prior_keys pk WHERE pk.j = c.snapshot_id) + pn.n AS n
  FROM checks c JOIN prior_nulls pn ON pn.j = c.snapshot_id),
this AS (SELECT * FROM rows_of),
per_snapshot AS (
  SELECT c.snapshot_id,
    (SELECT count(*) FROM this t JOIN prior_keys pk ON pk.j = t.snapshot_id AND pk.productid = t.productid
     WHERE t.snapshot_id = c.snapshot_id) AS matched,
    (SELECT count(*) FROM this t WHERE t.snapshot_id = c.snapshot_id AND (t.productid IS NULL OR NOT EXISTS
       (SELECT 1 FROM prior_keys pk WHERE pk.j = t.snapshot_id AND pk.productid = t.productid))) AS inserted,
    (SELECT count(*) FROM prior_keys pk WHERE pk.j = c.snapshot_id AND NOT EXISTS
       (SELECT 1 FROM this t WHERE t.snapshot_id = c.snapshot_id AND t.productid = pk.productid))
      + (SELECT n FROM prior_nulls WHERE j = c.snapshot_id) AS flagged,
    (SELECT count(*) FROM this t
       JOIN prior_keys pk ON pk.j = t.snapshot_id AND pk.productid = t.productid
       JOIN rows_of old ON old.snapshot_id = pk.last_s AND old.productid = pk.productid
     WHERE t.snapshot_id = c.snapshot_id AND t.price IS DISTINCT FROM old.price) AS price_changes
  FROM checks c)
SELECT c.snapshot_id, c.repeated_keys = 0 AS accepted,
       CAST(c.repeated_keys AS BIGINT) AS repeated_keys,
       CAST(CASE WHEN c.repeated_keys = 0 THEN s.matched ELSE 0 END AS BIGINT) AS matched,
       CAST(CASE WHEN c.repeated_keys = 0 THEN s.inserted ELSE 0 END AS BIGINT) AS inserted,
       CAST(CASE WHEN c.repeated_keys = 0 THEN s.flagged ELSE 0 END AS BIGINT) AS flagged,
       CAST(CASE WHEN c.repeated_keys = 0 THEN s.price_changes ELSE 0 END AS BIGINT) AS price_changes,
       CAST(ps.n + CASE WHEN c.repeated_keys = 0 THEN s.inserted ELSE 0 END AS BIGINT) AS rows_after
FROM checks c JOIN per_snapshot s USING (snapshot_id) JOIN prior_size ps ON ps.j = c.snapshot_id
"""

# States on a grid of products and accepted snapshots, equal neighbours merged.
PRODUCT_HISTORY_SQL = f"""
WITH {_DIMENSION_CTES.replace("{upto}", "SELECT max(snapshot_id) FROM product_snapshots")},
times AS (
  SELECT snapshot_id, min(snapshot_ts AT TIME ZONE 'UTC') AS ts FROM product_snapshots
  WHERE snapshot_id IN (SELECT snapshot_id FROM accepted) GROUP BY snapshot_id),
grid AS (
  SELECT k.productid, t.snapshot_id, t.ts,
         (SELECT max(s.snapshot_id) FROM src s WHERE s.productid = k.productid AND s.snapshot_id <= t.snapshot_id) AS held
  FROM spans k JOIN times t ON t.snapshot_id >= k.first_s),
states AS (
  SELECT g.productid, g.snapshot_id, g.ts, s.productname, s.origin, s.price, s.productlevel, g.held = g.snapshot_id AS listed
  FROM grid g JOIN src s ON s.productid = g.productid AND s.snapshot_id = g.held),
marked AS (
  SELECT *, lag((productname, origin, price, productlevel, listed)) OVER (PARTITION BY productid ORDER BY snapshot_id)
            IS DISTINCT FROM (productname, origin, price, productlevel, listed) AS begins
  FROM states)
SELECT productid, CAST(row_number() OVER product AS INTEGER) AS version, productname, origin, price, productlevel, listed,
       ts AS valid_from, lead(ts) OVER product AS valid_to
FROM marked WHERE begins WINDOW product AS (PARTITION BY productid ORDER BY snapshot_id)
"""
