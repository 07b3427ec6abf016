"""Reference SQL (DuckDB dialect) for the run-log and ingest-coverage queries."""

EXPECTED_CTE = """
exp AS (
  SELECT DISTINCT location_id,
         timezone('UTC', CAST(snapshot_date AS TIMESTAMP)) + h * INTERVAL 1 HOUR AS window_start
  FROM station_listing, range(0, 24) t(h)
  WHERE station_status = 'active'
    AND snapshot_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'),
att AS (
  SELECT location_id, window_start, count(*) AS n_attempts,
         count(*) FILTER (WHERE state = 'success') AS n_success,
         count(*) FILTER (WHERE state = 'success' AND n_records > 0) AS n_loaded,
         count(*) FILTER (WHERE state = 'success' AND n_records = 0) AS n_empty,
         count(*) FILTER (WHERE state = 'running') AS n_running,
         arg_max_null(state, (started_at, attempt_id)) AS last_state,
         arg_max_null(error, (started_at, attempt_id)) AS last_error
  FROM task_runs WHERE dag_id = 'aq_ingest_hourly' AND location_id IS NOT NULL
  GROUP BY ALL)"""

WINDOW_STATUS_SQL = f"""WITH {EXPECTED_CTE}
SELECT e.location_id, e.window_start,
       CASE WHEN a.n_loaded > 0 THEN 'loaded' WHEN a.n_empty > 0 THEN 'empty'
            WHEN a.n_running > 0 THEN 'running' WHEN a.n_attempts > 0 THEN 'failed'
            ELSE 'missing' END AS status,
       coalesce(a.n_attempts, 0) AS n_attempts
FROM exp e LEFT JOIN att a USING (location_id, window_start)"""

INGEST_RESUME_SQL = f"""WITH {EXPECTED_CTE}
SELECT coalesce(e.location_id, a.location_id) AS location_id,
       coalesce(e.window_start, a.window_start) AS window_start,
       coalesce(a.n_attempts, 0) AS n_attempts, a.last_state, a.last_error
FROM exp e FULL OUTER JOIN att a USING (location_id, window_start)
WHERE coalesce(a.n_success, 0) = 0"""

RUN_OVERRUNS_SQL = """
WITH r AS (
  SELECT dag_id, run_id, min(started_at) AS run_start,
         CASE WHEN count(*) = count(ended_at) THEN max(ended_at) END AS run_end,
         count(*) > count(ended_at) AS is_open
  FROM task_runs GROUP BY dag_id, run_id)
SELECT *, (epoch_us(coalesce(run_end, TIMESTAMPTZ '2026-01-01 06:00:00+00'))
           - epoch_us(run_start)) / 1e6 AS duration_s
FROM r
WHERE (epoch_us(coalesce(run_end, TIMESTAMPTZ '2026-01-01 06:00:00+00'))
       - epoch_us(run_start)) / 1e6 > 1800"""

ALERT_DIGEST_SQL = """
SELECT dag_id, timezone('UTC', date_trunc('hour', timezone('UTC', ended_at))) AS bucket_start, count(*) AS n_failures,
       coalesce(list_sort(list(DISTINCT location_id) FILTER (WHERE location_id IS NOT NULL)),
                []) AS locations,
       arg_min_null(error, (ended_at, attempt_id)) AS first_error
FROM task_runs WHERE state = 'failed' GROUP BY ALL"""

RETRY_STORMS_SQL = """
SELECT dag_id, to_timestamp(floor(epoch(started_at) / 600) * 600) AS bucket_start,
       count(*) AS n_retries, count(DISTINCT location_id) AS n_locations
FROM task_runs WHERE attempt >= 2 GROUP BY ALL HAVING count(*) >= 10"""

OVERLAPPING_RUNS_SQL = """
WITH a AS (SELECT attempt_id, dag_id, location_id, window_start, started_at,
                  coalesce(ended_at, TIMESTAMPTZ '2026-01-01 06:00:00+00') AS ended_at
           FROM task_runs WHERE location_id IS NOT NULL)
SELECT x.attempt_id AS attempt_a, y.attempt_id AS attempt_b, x.dag_id, x.location_id,
       x.window_start,
       (epoch_us(least(x.ended_at, y.ended_at)) - epoch_us(greatest(x.started_at, y.started_at)))
         / 1e6 AS overlap_s
FROM a x JOIN a y ON x.dag_id = y.dag_id AND x.location_id = y.location_id
 AND x.window_start = y.window_start AND x.attempt_id < y.attempt_id
WHERE least(x.ended_at, y.ended_at) > greatest(x.started_at, y.started_at)"""

DISCOVER_SENSORS_SQL = """
WITH d AS (SELECT * FROM station_listing WHERE snapshot_date = DATE '2025-12-31'),
last AS (SELECT location_id, max(listed_at) AS listed_at FROM d GROUP BY location_id)
SELECT location_id, sensor_id, max(parameter) AS parameter, max(unit) AS unit,
       max(station_status) AS station_status
FROM d JOIN last USING (location_id, listed_at) GROUP BY location_id, sensor_id"""

BACKFILL_WINDOWS_SQL = """
WITH span AS (
  SELECT location_id, timezone('UTC', CAST(min(snapshot_date) AS TIMESTAMP)) AS s,
         timezone('UTC', CAST(max(snapshot_date) + 1 AS TIMESTAMP)) AS e
  FROM station_listing GROUP BY location_id),
months AS (SELECT timezone('UTC', m) AS m0, timezone('UTC', m + INTERVAL 1 MONTH) AS m1
           FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT location_id, greatest(m0, s) AS window_start, least(m1, e) AS window_end
FROM span, months WHERE greatest(m0, s) < least(m1, e)"""

STREAM_DEADLINE_ALERTS_SQL = """
WITH ends AS (SELECT dag_id, run_id, min(started_at) + INTERVAL 30 MINUTE AS deadline_at FROM task_runs GROUP BY ALL),
tasks AS (
  SELECT dag_id, run_id, deadline_at, location_id,
         bool_or(ended_at IS NULL OR ended_at > deadline_at)
           OR arg_max(state, (ended_at, attempt_id)) = 'up_for_retry' AS late
  FROM task_runs JOIN ends USING (dag_id, run_id) WHERE started_at <= deadline_at GROUP BY ALL)
SELECT dag_id, run_id, deadline_at, count(*) AS n_late_tasks,
       coalesce(list_sort(list(location_id) FILTER (location_id IS NOT NULL)), []) AS late_locations
FROM tasks WHERE late GROUP BY ALL"""

BACKFILL_SCHEDULE_SQL = f"""
WITH w AS ({BACKFILL_WINDOWS_SQL}),
days AS (SELECT DISTINCT location_id, sensor_id, timezone('UTC', CAST(snapshot_date AS TIMESTAMP)) AS day
         FROM station_listing),
sized AS (
  SELECT w.location_id, window_start, window_end,
         CAST(greatest(ceil(count(day) * 24 / 25), 1) AS BIGINT) AS n_requests
  FROM w LEFT JOIN days d ON d.location_id = w.location_id AND day >= window_start AND day < window_end
  GROUP BY ALL),
numbered AS (SELECT *, sum(n_requests) OVER (ORDER BY window_start, location_id) AS upto FROM sized)
SELECT location_id, window_start, window_end, n_requests,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_minutes(CAST((upto - n_requests) // 2000 * 60
         + (upto - n_requests) % 2000 // 60 AS BIGINT)) AS first_request_at,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_minutes(CAST((upto - 1) // 2000 * 60
         + (upto - 1) % 2000 // 60 AS BIGINT)) AS last_request_at
FROM numbered"""
