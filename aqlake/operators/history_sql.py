"""Reference SQL (DuckDB dialect) for the station history queries."""

from aqlake.operators.marts_sql import DAILY_CTE
from aqlake.operators.silver_sql import CLASSIFIED_CTE

# Daily state from each location's last fetch of the day, the numbered listing
# days, and Type 2 versions as islands of equal state on consecutive days.
HISTORY_CTE = """
lastfetch AS (SELECT location_id, snapshot_date, max(listed_at) AS listed_at
              FROM station_listing GROUP BY ALL),
state AS (
  SELECT location_id, snapshot_date,
         struct_pack(location_name := nfc_normalize(trim(max(location_name))),
                     city := max(city), region := max(region),
                     latitude := round(max(latitude), 4),
                     longitude := round(max(longitude), 4),
                     station_status := max(station_status),
                     sensors := list_sort(list(DISTINCT sensor_id))) AS st
  FROM station_listing JOIN lastfetch USING (location_id, snapshot_date, listed_at)
  GROUP BY ALL),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
         FROM (SELECT DISTINCT snapshot_date FROM station_listing)),
numbered AS (SELECT s.*, d.idx FROM state s JOIN days d USING (snapshot_date)),
flagged AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR lag(st) OVER w IS DISTINCT FROM st THEN 1 ELSE 0 END AS brk,
         lag(idx) OVER w AS prev_idx, lead(idx) OVER w AS next_idx,
         lag(st) OVER w AS prev_st
  FROM numbered WINDOW w AS (PARTITION BY location_id ORDER BY idx)),
versioned AS (
  SELECT *, sum(brk) OVER (PARTITION BY location_id ORDER BY idx) AS v FROM flagged),
versions AS (
  SELECT location_id, min(snapshot_date) AS valid_from, max(idx) AS last_idx,
         arg_min(st, idx) AS st
  FROM versioned GROUP BY location_id, v),
history AS (
  SELECT location_id, valid_from, d.snapshot_date AS valid_to,
         d.snapshot_date IS NULL AS is_current,
         st.location_name, st.city, st.region,
         st.latitude, st.longitude,
         st.station_status, st.sensors
  FROM versions LEFT JOIN days d ON d.idx = versions.last_idx + 1)"""

STATION_HISTORY_SQL = f"WITH {HISTORY_CTE}\nSELECT * FROM history"

STATIONS_AS_OF_SQL = f"""WITH {HISTORY_CTE}
SELECT location_id, valid_from, location_name, city, region, latitude, longitude,
       station_status, sensors
FROM history
WHERE valid_from <= DATE '2025-07-01' AND (valid_to IS NULL OR DATE '2025-07-01' < valid_to)"""

STATION_CHANGES_SQL = f"""WITH {HISTORY_CTE}
SELECT location_id, snapshot_date,
       CASE WHEN prev_idx IS NULL THEN 'appeared' WHEN prev_idx <> idx - 1 THEN 'reappeared'
            ELSE 'changed' END AS change_type
FROM flagged WHERE prev_idx IS NULL OR prev_idx <> idx - 1 OR prev_st IS DISTINCT FROM st
UNION ALL
SELECT f.location_id, d.snapshot_date, 'disappeared'
FROM flagged f JOIN days d ON d.idx = f.idx + 1
WHERE f.next_idx IS NULL OR f.next_idx <> f.idx + 1"""

SENSOR_SET_DIFF_SQL = f"""WITH {HISTORY_CTE},
sets AS (SELECT location_id, snapshot_date, st.sensors AS cur,
                lag(st.sensors) OVER (PARTITION BY location_id ORDER BY snapshot_date) AS prev
         FROM state)
SELECT location_id, snapshot_date,
       list_sort(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS removed
FROM sets WHERE prev IS NOT NULL AND cur <> prev"""

JOIN_STATION_AS_OF_SQL = f"""WITH {CLASSIFIED_CTE}, {HISTORY_CTE}
SELECT c.sensor_id, c.observed_at, c.location_id, c.parameter, c.value_ugm3, h.valid_from,
       h.location_name, h.city, h.region
FROM clean c LEFT JOIN history h ON h.location_id = c.location_id
 AND h.valid_from <= c.local_date AND (h.valid_to IS NULL OR c.local_date < h.valid_to)"""

CITY_DAILY_MEANS_SQL = f"""WITH {CLASSIFIED_CTE}, {HISTORY_CTE}, {DAILY_CTE}
SELECT h.city, d.parameter, d.local_date, count(*) AS n_stations,
       avg(d.mean_ugm3) AS city_mean_ugm3
FROM daily d JOIN history h ON h.location_id = d.location_id
 AND h.valid_from <= d.local_date AND (h.valid_to IS NULL OR d.local_date < h.valid_to)
WHERE h.city IS NOT NULL GROUP BY ALL"""

CITY_EXCEEDANCE_RANKING_SQL = f"""WITH {CLASSIFIED_CTE}, {HISTORY_CTE}, {DAILY_CTE},
lim24 AS (SELECT DISTINCT parameter, limit_ugm3 FROM pollutant_limits
          WHERE averaging_period = '24h'),
cd AS (
  SELECT h.city, d.parameter, d.local_date, d.location_id, d.mean_ugm3 > l.limit_ugm3 AS ex
  FROM daily d JOIN lim24 l USING (parameter)
  JOIN history h ON h.location_id = d.location_id
   AND h.valid_from <= d.local_date AND (h.valid_to IS NULL OR d.local_date < h.valid_to)
  WHERE d.n_hours >= 18 AND h.city IS NOT NULL),
c AS (
  SELECT city, parameter, CAST(year(local_date) AS INTEGER) AS year,
         count(DISTINCT local_date) FILTER (WHERE ex) AS exceedance_days,
         count(DISTINCT location_id) AS n_stations
  FROM cd GROUP BY ALL)
SELECT * FROM (
  SELECT city, parameter, year,
         CAST(rank() OVER (PARTITION BY parameter, year ORDER BY exceedance_days DESC)
              AS INTEGER) AS place, exceedance_days, n_stations
  FROM c WHERE exceedance_days > 0) WHERE place <= 10"""

STATION_SNAPSHOT_RUN_SQL = f"""WITH versions AS ({STATION_HISTORY_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
         FROM station_listing)
SELECT d.snapshot_date,
       CASE WHEN d.snapshot_date IN (SELECT snapshot_date FROM station_listing) THEN 'applied' ELSE 'empty' END AS status,
       (SELECT count(*) FROM versions v WHERE v.valid_from = d.snapshot_date) AS n_opened,
       (SELECT count(*) FROM versions v WHERE v.valid_to = d.snapshot_date) AS n_closed,
       (SELECT count(*) FROM versions v WHERE v.valid_from <= d.snapshot_date
          AND (v.valid_to IS NULL OR v.valid_to > d.snapshot_date)) AS n_open
FROM days d"""
