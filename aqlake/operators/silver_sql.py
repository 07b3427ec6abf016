"""Reference SQL (DuckDB dialect) stating what the silver queries return.

Written independently of the DataFrame code, over the input tables registered
as views under their own names; the tests compare both on the same data.
"""

# Classification of every readings row: the first rule it breaks, then the
# duplicate rule among valid rows of one (sensor_id, observed_at).
CLASSIFIED_CTE = """
factors AS (
  SELECT DISTINCT lower(trim(parameter)) AS p_norm, unit, CAST(factor AS DOUBLE) AS factor
  FROM unit_factors
),
conv AS (
  SELECT r.*, lower(trim(r.parameter)) AS p_norm, f.factor,
         CASE WHEN r.value IS NULL OR isnan(r.value) THEN NULL
              ELSE r.value * f.factor END AS value_ugm3
  FROM readings r LEFT JOIN factors f
    ON lower(trim(r.parameter)) = f.p_norm AND r.unit = f.unit
),
ruled AS (
  SELECT *, CASE WHEN sensor_id IS NULL THEN 'missing_key'
                 WHEN isnan(value) THEN 'bad_cast'
                 WHEN value IS NULL THEN 'null_value'
                 WHEN factor IS NULL THEN 'unknown_unit'
                 WHEN value_ugm3 < 0 THEN 'negative'
                 WHEN value_ugm3 > 2000 THEN 'implausible' END AS rule
  FROM conv
),
classified AS (
  SELECT *, COALESCE(rule, CASE WHEN row_number() OVER (
              PARTITION BY sensor_id, observed_at, rule IS NULL
              ORDER BY load_ts DESC, page DESC, reading_id DESC,
                       value_ugm3 DESC NULLS LAST) > 1
            THEN 'duplicate' END) AS reason
  FROM ruled
),
clean AS (
  SELECT sensor_id, location_id, p_norm AS parameter, observed_at,
         CAST(timezone('Europe/Warsaw', observed_at) AS DATE) AS local_date,
         CAST(hour(timezone('Europe/Warsaw', observed_at)) AS INTEGER) AS local_hour,
         value_ugm3, reading_id, page, load_ts
  FROM classified WHERE reason IS NULL
)"""

SILVER_TRANSFORM_SQL = f"WITH {CLASSIFIED_CTE}\nSELECT * FROM clean"

QUARANTINE_SPLIT_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT reading_id, sensor_id, location_id, parameter, unit, value, observed_at, page,
       load_ts, source_file, reason
FROM classified WHERE reason IS NOT NULL"""

SILVER_AS_OF_LOAD_SQL = SILVER_TRANSFORM_SQL.replace(
    "FROM readings r LEFT JOIN",
    "FROM (SELECT * FROM readings WHERE load_ts < TIMESTAMPTZ '2025-12-15 00:00:00+00') r"
    " LEFT JOIN")

DEDUP_READINGS_SQL = """
SELECT sensor_id, observed_at,
       arg_max(reading_id, (load_ts, page, reading_id)) AS reading_id,
       arg_max(page, (load_ts, page, reading_id)) AS page,
       max(load_ts) AS load_ts,
       arg_max_null(value, (load_ts, page, reading_id,
                       CASE WHEN value IS NULL THEN 0 WHEN isnan(value) THEN 1 ELSE 2 END,
                       CASE WHEN NOT isnan(value) THEN value ELSE 0.0 END)) AS value,
       count(*) AS n_rows
FROM readings WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, observed_at"""

NORMALIZE_UNITS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT reading_id, page, load_ts, p_norm AS parameter, unit, value, factor, value_ugm3
FROM conv"""

NORMALIZE_TIME_SQL = """
SELECT observed_local, CAST(observed_local AS TIMESTAMPTZ) AS observed_utc,
       CASE WHEN observed_local LIKE '%Z' THEN 0
            ELSE (CASE WHEN substr(observed_local, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(observed_local, -5, 2) AS INTEGER) * 60
                    + CAST(substr(observed_local, -2, 2) AS INTEGER)) END AS utc_offset_minutes,
       CAST(timezone('Europe/Warsaw', CAST(observed_local AS TIMESTAMPTZ)) AS DATE) AS local_date,
       CAST(hour(timezone('Europe/Warsaw', CAST(observed_local AS TIMESTAMPTZ))) AS INTEGER)
         AS local_hour
FROM (SELECT DISTINCT observed_local FROM readings)"""

SCOPE_FILTER_SQL = """
SELECT reading_id, location_id, sensor_id, parameter, unit, value, observed_at, page, load_ts
FROM readings
WHERE lower(trim(parameter)) IN ('pm10', 'pm25')
  AND location_id IN (SELECT location_id FROM station_listing WHERE region = 'Nadwiślańskie')"""

WINDOW_SCAN_SQL = """
SELECT reading_id, location_id, sensor_id, parameter, unit, value, observed_at, page, load_ts
FROM readings
WHERE observed_at >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
  AND observed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"""

LATE_ARRIVALS_SQL = """
SELECT * FROM (
  SELECT sensor_id, observed_at, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
         count(DISTINCT load_ts) AS n_loads,
         (epoch_us(min(load_ts)) - epoch_us(observed_at) - 3600000000) / 3600000000.0
           AS late_hours,
         count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) >= 2
           AS revised
  FROM readings WHERE sensor_id IS NOT NULL
  GROUP BY sensor_id, observed_at)
WHERE n_loads > 1 OR late_hours > 24"""

PAGE_DUPLICATES_SQL = """
SELECT reading_id, load_ts, list_sort(list(DISTINCT page)) AS pages, count(*) AS n_rows
FROM readings GROUP BY reading_id, load_ts
HAVING count(DISTINCT page) > 1"""

UNIT_MIX_REPORT_SQL = """
WITH g AS (
  SELECT location_id, lower(trim(parameter)) AS parameter, unit, count(*) AS n_rows
  FROM readings GROUP BY ALL)
SELECT g.location_id, g.parameter, g.unit, g.n_rows,
       EXISTS (SELECT 1 FROM unit_factors f
               WHERE lower(trim(f.parameter)) = g.parameter AND f.unit = g.unit) AS has_factor
FROM g"""

QUALITY_METRICS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT location_id, CAST(timezone('UTC', observed_at) AS DATE) AS obs_date,
       count(*) AS n_input, count(*) FILTER (WHERE reason IS NULL) AS n_clean,
       count(*) FILTER (WHERE reason = 'missing_key') AS n_missing_key,
       count(*) FILTER (WHERE reason = 'bad_cast') AS n_bad_cast,
       count(*) FILTER (WHERE reason = 'null_value') AS n_null_value,
       count(*) FILTER (WHERE reason = 'unknown_unit') AS n_unknown_unit,
       count(*) FILTER (WHERE reason = 'negative') AS n_negative,
       count(*) FILTER (WHERE reason = 'implausible') AS n_implausible,
       count(*) FILTER (WHERE reason = 'duplicate') AS n_duplicate,
       1 - count(*) FILTER (WHERE reason IS NULL) / count(*) AS rejection_rate
FROM classified GROUP BY ALL"""

QUALITY_ROLLUP_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT location_id, CAST(timezone('UTC', observed_at) AS DATE) AS obs_date,
       count(*) AS n_input, count(*) FILTER (WHERE reason IS NULL) AS n_clean,
       count(*) FILTER (WHERE reason = 'missing_key') AS n_missing_key,
       count(*) FILTER (WHERE reason = 'bad_cast') AS n_bad_cast,
       count(*) FILTER (WHERE reason = 'null_value') AS n_null_value,
       count(*) FILTER (WHERE reason = 'unknown_unit') AS n_unknown_unit,
       count(*) FILTER (WHERE reason = 'negative') AS n_negative,
       count(*) FILTER (WHERE reason = 'implausible') AS n_implausible,
       count(*) FILTER (WHERE reason = 'duplicate') AS n_duplicate,
       CAST(grouping(location_id, CAST(timezone('UTC', observed_at) AS DATE)) AS BIGINT) AS level,
       1 - count(*) FILTER (WHERE reason IS NULL) / count(*) AS rejection_rate
FROM classified
GROUP BY ROLLUP (location_id, CAST(timezone('UTC', observed_at) AS DATE))"""
