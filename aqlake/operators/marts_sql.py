"""Reference SQL (DuckDB dialect) stating what the gold marts return."""

from aqlake.operators.silver_sql import CLASSIFIED_CTE

_W = f"WITH {CLASSIFIED_CTE},\n"

HOURLY_CTE = """
hourly AS (
  SELECT location_id, parameter, observed_at, any_value(local_date) AS local_date,
         any_value(local_hour) AS local_hour, count(*) AS n_readings,
         avg(value_ugm3) AS mean_ugm3, min(value_ugm3) AS min_ugm3, max(value_ugm3) AS max_ugm3
  FROM clean GROUP BY location_id, parameter, observed_at)"""

DAILY_CTE = """
daily AS (
  SELECT location_id, parameter, local_date, count(*) AS n_readings,
         count(DISTINCT observed_at) AS n_hours, sum(value_ugm3) AS sum_ugm3,
         avg(value_ugm3) AS mean_ugm3, min(value_ugm3) AS min_ugm3, max(value_ugm3) AS max_ugm3
  FROM clean GROUP BY location_id, parameter, local_date)"""

HOURLY_STATION_MEANS_SQL = _W + HOURLY_CTE + "\nSELECT * FROM hourly"

DAILY_STATION_STATS_SQL = _W + DAILY_CTE + "\nSELECT * FROM daily"

MONTHLY_STATION_STATS_SQL = _W + """
m AS (SELECT 1)
SELECT location_id, parameter, CAST(year(local_date) AS INTEGER) AS year,
       CAST(month(local_date) AS INTEGER) AS month, count(*) AS n_readings,
       count(DISTINCT local_date) AS n_days, avg(value_ugm3) AS mean_ugm3,
       min(value_ugm3) AS min_ugm3, max(value_ugm3) AS max_ugm3
FROM clean GROUP BY ALL"""

ANNUAL_STATION_STATS_SQL = _W + """
m AS (SELECT 1)
SELECT location_id, parameter, CAST(year(local_date) AS INTEGER) AS year, count(*) AS n_readings,
       count(DISTINCT local_date) AS n_days, avg(value_ugm3) AS mean_ugm3,
       min(value_ugm3) AS min_ugm3, max(value_ugm3) AS max_ugm3
FROM clean GROUP BY ALL"""

DAILY_EXCEEDANCES_CTE = """
lim24 AS (SELECT DISTINCT parameter, limit_ugm3, allowed_per_year FROM pollutant_limits
          WHERE averaging_period = '24h'),
exceed AS (
  SELECT d.location_id, d.parameter, CAST(year(d.local_date) AS INTEGER) AS year,
         count(*) AS valid_days, count(*) FILTER (WHERE d.mean_ugm3 > l.limit_ugm3)
           AS exceedance_days,
         any_value(l.limit_ugm3) AS limit_ugm3, any_value(l.allowed_per_year) AS allowed_per_year
  FROM daily d JOIN lim24 l ON d.parameter = l.parameter
  WHERE d.n_hours >= 18 GROUP BY ALL)"""

DAILY_EXCEEDANCES_SQL = _W + DAILY_CTE + "," + DAILY_EXCEEDANCES_CTE + """
SELECT *, CASE WHEN allowed_per_year IS NOT NULL THEN exceedance_days > allowed_per_year END
  AS over_allowed FROM exceed"""

EXCEEDANCE_RANKING_SQL = _W + DAILY_CTE + "," + DAILY_EXCEEDANCES_CTE + """
SELECT * FROM (
  SELECT parameter, year, CAST(rank() OVER (PARTITION BY parameter, year
                                            ORDER BY exceedance_days DESC) AS INTEGER) AS place,
         location_id, exceedance_days, valid_days
  FROM exceed WHERE exceedance_days > 0) WHERE place <= 10"""

ANNUAL_MEAN_EXCEEDANCES_SQL = _W + """
lim AS (SELECT DISTINCT parameter, limit_ugm3 FROM pollutant_limits WHERE averaging_period = '1y')
SELECT c.location_id, c.parameter, CAST(year(c.local_date) AS INTEGER) AS year,
       count(*) AS n_readings, avg(c.value_ugm3) AS annual_mean_ugm3,
       any_value(l.limit_ugm3) AS limit_ugm3,
       avg(c.value_ugm3) > any_value(l.limit_ugm3) AS exceeds
FROM clean c JOIN lim l ON c.parameter = l.parameter GROUP BY ALL"""

HOURLY_LIMIT_EXCEEDANCES_SQL = _W + HOURLY_CTE + """,
lim AS (SELECT DISTINCT parameter, limit_ugm3, allowed_per_year FROM pollutant_limits
        WHERE averaging_period = '1h'),
x AS (
  SELECT h.location_id, h.parameter, CAST(year(h.local_date) AS INTEGER) AS year,
         count(*) AS n_hours, count(*) FILTER (WHERE h.mean_ugm3 > l.limit_ugm3)
           AS exceedance_hours,
         any_value(l.limit_ugm3) AS limit_ugm3, any_value(l.allowed_per_year) AS allowed_per_year
  FROM hourly h JOIN lim l ON h.parameter = l.parameter GROUP BY ALL)
SELECT *, CASE WHEN allowed_per_year IS NOT NULL THEN exceedance_hours > allowed_per_year END
  AS over_allowed FROM x"""

O3_8H_EXCEEDANCES_SQL = _W + HOURLY_CTE + """,
lim AS (SELECT DISTINCT limit_ugm3, allowed_per_year FROM pollutant_limits
        WHERE parameter = 'o3' AND averaging_period = '8h'),
o3 AS (SELECT location_id, observed_at, mean_ugm3 FROM hourly WHERE parameter = 'o3'),
ends AS (SELECT DISTINCT location_id, observed_at + k * INTERVAL 1 HOUR AS h
         FROM o3, range(0, 8) t(k)),
m8 AS (
  SELECT e.location_id, e.h, count(*) AS n, avg(o.mean_ugm3) AS mean_8h
  FROM ends e JOIN o3 o ON o.location_id = e.location_id
   AND o.observed_at BETWEEN e.h - INTERVAL 7 HOUR AND e.h
  GROUP BY ALL HAVING count(*) >= 6),
days AS (
  SELECT location_id, CAST(timezone('Europe/Warsaw', h) AS DATE) AS local_date,
         max(mean_8h) AS mx
  FROM m8 GROUP BY ALL HAVING count(*) >= 18)
SELECT location_id, CAST(year(local_date) AS INTEGER) AS year, count(*) AS valid_days,
       count(*) FILTER (WHERE mx > (SELECT limit_ugm3 FROM lim)) AS exceedance_days,
       (SELECT allowed_per_year FROM lim) AS allowed_per_year,
       count(*) FILTER (WHERE mx > (SELECT limit_ugm3 FROM lim))
         > (SELECT allowed_per_year FROM lim) AS over_allowed
FROM days GROUP BY ALL"""

MONTHLY_PROFILE_SQL = _W + """
sm AS (SELECT location_id, parameter, CAST(month(local_date) AS INTEGER) AS month,
              avg(value_ugm3) AS m FROM clean GROUP BY ALL)
SELECT parameter, month,
       CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
            WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS n_stations, avg(m) AS mean_ugm3
FROM sm GROUP BY ALL"""

WINTER_SUMMER_RATIO_SQL = _W + """
s AS (
  SELECT location_id, parameter,
         avg(value_ugm3) FILTER (WHERE month(local_date) IN (12, 1, 2)) AS winter_mean_ugm3,
         avg(value_ugm3) FILTER (WHERE month(local_date) IN (6, 7, 8)) AS summer_mean_ugm3
  FROM clean GROUP BY ALL)
SELECT *, winter_mean_ugm3 / NULLIF(summer_mean_ugm3, 0) AS ratio FROM s"""

DIURNAL_PROFILE_SQL = _W + """
m AS (SELECT 1)
SELECT parameter, local_hour, count(*) AS n_readings, avg(value_ugm3) AS mean_ugm3
FROM clean GROUP BY ALL"""

DIURNAL_PEAK_HOUR_SQL = _W + """
h AS (SELECT location_id, parameter, local_hour, avg(value_ugm3) AS m FROM clean GROUP BY ALL)
SELECT location_id, parameter, arg_max(local_hour, (m, -local_hour)) AS peak_hour,
       max(m) AS peak_mean_ugm3, count(*) AS n_hours_covered
FROM h GROUP BY ALL"""

REGIONAL_RANKING_SQL = _W + """
reg AS (SELECT location_id, arg_max(region, (snapshot_date, listed_at)) AS region
        FROM station_listing GROUP BY location_id),
sm AS (SELECT location_id, parameter, avg(value_ugm3) AS m FROM clean GROUP BY ALL),
r AS (SELECT reg.region, sm.parameter, count(*) AS n_stations, avg(sm.m) AS region_mean_ugm3
      FROM sm JOIN reg USING (location_id) GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY parameter ORDER BY region_mean_ugm3) AS INTEGER)
            AS cleanest_place,
          CAST(rank() OVER (PARTITION BY parameter ORDER BY region_mean_ugm3 DESC) AS INTEGER)
            AS dirtiest_place
FROM r"""

POLLUTANT_RELATIONSHIP_SQL = _W + HOURLY_CTE + """,
p AS (SELECT x.location_id, x.mean_ugm3 AS x, y.mean_ugm3 AS y
      FROM hourly x JOIN hourly y ON x.location_id = y.location_id
       AND x.observed_at = y.observed_at AND x.parameter = 'no2' AND y.parameter = 'o3'),
s AS (SELECT location_id, count(*) AS n_pairs, covar_samp(x, y) AS cxy,
             var_samp(x) AS vx, var_samp(y) AS vy FROM p GROUP BY location_id)
SELECT location_id, n_pairs,
       CASE WHEN n_pairs >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN n_pairs >= 2 AND vx > 0 THEN cxy / vx END AS slope
FROM s"""

STATION_HOUR_PIVOT_SQL = _W + HOURLY_CTE + """
SELECT location_id, observed_at, any_value(local_date) AS local_date,
       any_value(local_hour) AS local_hour,
       max(mean_ugm3) FILTER (WHERE parameter = 'pm25') AS pm25,
       max(mean_ugm3) FILTER (WHERE parameter = 'pm10') AS pm10,
       max(mean_ugm3) FILTER (WHERE parameter = 'no2') AS no2,
       max(mean_ugm3) FILTER (WHERE parameter = 'o3') AS o3,
       max(mean_ugm3) FILTER (WHERE parameter = 'so2') AS so2
FROM hourly WHERE parameter IN ('pm25', 'pm10', 'no2', 'o3', 'so2')
GROUP BY location_id, observed_at"""

STATION_COMPLETENESS_SQL = _W + """
listed AS (SELECT DISTINCT sensor_id, snapshot_date, location_id, parameter FROM station_listing),
exp AS (
  SELECT location_id, parameter,
         sum(CAST(epoch(timezone('Europe/Warsaw', CAST(snapshot_date + 1 AS TIMESTAMP)))
                  - epoch(timezone('Europe/Warsaw', CAST(snapshot_date AS TIMESTAMP))) AS BIGINT)
             // 3600) AS expected_hours
  FROM listed GROUP BY ALL),
obs AS (
  SELECT l.location_id, l.parameter, count(DISTINCT (c.sensor_id, c.observed_at)) AS observed_hours
  FROM clean c JOIN listed l ON c.sensor_id = l.sensor_id AND c.local_date = l.snapshot_date
  GROUP BY ALL)
SELECT e.location_id, e.parameter, CAST(e.expected_hours AS BIGINT) AS expected_hours,
       coalesce(o.observed_hours, 0) AS observed_hours,
       coalesce(o.observed_hours, 0) / e.expected_hours AS completeness
FROM exp e LEFT JOIN obs o USING (location_id, parameter)"""

DETECT_ANOMALIES_SQL = _W + """
w AS (
  SELECT sensor_id, observed_at, value_ugm3,
         count(value_ugm3) OVER r AS n_ref, avg(value_ugm3) OVER r AS ref_mean,
         stddev_samp(value_ugm3) OVER r AS ref_sd
  FROM clean
  WINDOW r AS (PARTITION BY sensor_id ORDER BY observed_at
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT *, (value_ugm3 - ref_mean) / ref_sd AS z FROM w
WHERE n_ref >= 12 AND ref_sd > 0 AND abs((value_ugm3 - ref_mean) / ref_sd) > 3"""

DETECT_GAPS_SQL = _W + """
sensors AS (SELECT DISTINCT sensor_id FROM station_listing),
hours AS (SELECT h FROM range(TIMESTAMPTZ '2025-01-01 00:00:00+00',
                              TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 HOUR) t(h)),
grid AS (SELECT s.sensor_id, hours.h,
                EXISTS (SELECT 1 FROM clean c WHERE c.sensor_id = s.sensor_id
                        AND c.observed_at = hours.h) AS present
         FROM sensors s, hours),
runs AS (SELECT *, h - (row_number() OVER (PARTITION BY sensor_id, present ORDER BY h))
                       * INTERVAL 1 HOUR AS grp FROM grid)
SELECT sensor_id, min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_end, count(*) AS n_hours
FROM runs WHERE NOT present GROUP BY sensor_id, grp"""

SEASONAL_PROFILE_SQL = _W + """
sm AS (SELECT location_id, parameter,
              CASE WHEN month(local_date) IN (12, 1, 2) THEN 'winter'
                   WHEN month(local_date) IN (3, 4, 5) THEN 'spring'
                   WHEN month(local_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
              avg(value_ugm3) AS m FROM clean GROUP BY ALL)
SELECT parameter, season, count(*) AS n_stations, avg(m) AS mean_ugm3 FROM sm GROUP BY ALL"""

POLLUTION_EPISODES_SQL = _W + DAILY_CTE + """,
over_limit AS (
  SELECT d.*, local_date - CAST(row_number() OVER (PARTITION BY location_id, d.parameter ORDER BY local_date)
                                AS INTEGER) AS run
  FROM daily d JOIN (SELECT DISTINCT parameter, limit_ugm3 FROM pollutant_limits WHERE averaging_period = '24h') l
    ON d.parameter = l.parameter
  WHERE n_hours >= 18 AND mean_ugm3 > limit_ugm3)
SELECT location_id, parameter, min(local_date) AS start_date, max(local_date) AS end_date, count(*) AS n_days,
       avg(mean_ugm3) AS mean_ugm3, max(mean_ugm3) AS peak_ugm3,
       arg_min(local_date, (-mean_ugm3, local_date)) AS peak_date
FROM over_limit GROUP BY location_id, parameter, run"""
