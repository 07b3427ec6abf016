"""Reference SQL (DuckDB dialect) for the audit checks on the archive table."""

from aqlake.operators.silver_sql import CLASSIFIED_CTE

_COLS = ["reading_id", "location_id", "sensor_id", "parameter", "unit", "value",
         "observed_at", "observed_local", "page", "load_ts", "source_file"]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_failed, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM readings" for c in _COLS)

CHECK_UNIQUE_SQL = """
SELECT 'reading_id' AS check_name, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_failed,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT reading_id, count(*) AS n FROM readings WHERE reading_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'sensor_id,observed_at', count(*), count(*) FILTER (WHERE n > 1),
       count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT sensor_id, observed_at, count(*) AS n FROM readings
      WHERE sensor_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1, 2)"""

CHECK_ACCEPTED_RANGE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT p_norm AS parameter, count(value_ugm3) AS n_checked,
       count(*) FILTER (WHERE value_ugm3 < 0 OR value_ugm3 > 2000) AS n_failed,
       count(*) FILTER (WHERE value_ugm3 < 0 OR value_ugm3 > 2000) = 0 AS passed
FROM conv GROUP BY p_norm"""

CHECK_FRESHNESS_SQL = f"""WITH {CLASSIFIED_CTE},
places AS (SELECT location_id FROM station_listing UNION SELECT location_id FROM clean),
newest AS (SELECT location_id, max(observed_at) AS newest_observed_at FROM clean GROUP BY 1),
aged AS (
  SELECT p.location_id, n.newest_observed_at,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(n.newest_observed_at))
           / 3.6e9 AS age_hours
  FROM places p LEFT JOIN newest n USING (location_id))
SELECT *, CASE WHEN age_hours IS NULL OR age_hours > 6 THEN 'error'
               WHEN age_hours > 2 THEN 'warn' ELSE 'ok' END AS status
FROM aged"""

CHECK_CUSTOM_SQL = """
SELECT r.reading_id, r.location_id, r.sensor_id, r.observed_at, r.load_ts
FROM readings r
WHERE r.sensor_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM station_listing l
  WHERE l.location_id = r.location_id AND l.sensor_id = r.sensor_id
    AND l.snapshot_date = CAST(timezone('UTC', r.observed_at) AS DATE))"""
