"""Reference SQL per query name, for testing the DataFrame jobs against DuckDB."""

from aqlake.operators import silver_sql as _s

ORACLE_SQL = {
    "silver_transform": _s.SILVER_TRANSFORM_SQL,
    "quarantine_split": _s.QUARANTINE_SPLIT_SQL,
    "silver_as_of_load": _s.SILVER_AS_OF_LOAD_SQL,
    "dedup_readings": _s.DEDUP_READINGS_SQL,
    "normalize_units": _s.NORMALIZE_UNITS_SQL,
    "normalize_time": _s.NORMALIZE_TIME_SQL,
    "scope_filter": _s.SCOPE_FILTER_SQL,
    "window_scan": _s.WINDOW_SCAN_SQL,
    "late_arrivals": _s.LATE_ARRIVALS_SQL,
    "page_duplicates": _s.PAGE_DUPLICATES_SQL,
    "unit_mix_report": _s.UNIT_MIX_REPORT_SQL,
    "quality_metrics": _s.QUALITY_METRICS_SQL,
}

from aqlake.operators import marts_sql as _m

ORACLE_SQL.update({
    "hourly_station_means": _m.HOURLY_STATION_MEANS_SQL,
    "daily_station_stats": _m.DAILY_STATION_STATS_SQL,
    "monthly_station_stats": _m.MONTHLY_STATION_STATS_SQL,
    "annual_station_stats": _m.ANNUAL_STATION_STATS_SQL,
    "daily_exceedances": _m.DAILY_EXCEEDANCES_SQL,
    "exceedance_ranking": _m.EXCEEDANCE_RANKING_SQL,
    "annual_mean_exceedances": _m.ANNUAL_MEAN_EXCEEDANCES_SQL,
    "hourly_limit_exceedances": _m.HOURLY_LIMIT_EXCEEDANCES_SQL,
    "o3_8h_exceedances": _m.O3_8H_EXCEEDANCES_SQL,
    "monthly_profile": _m.MONTHLY_PROFILE_SQL,
    "winter_summer_ratio": _m.WINTER_SUMMER_RATIO_SQL,
    "diurnal_profile": _m.DIURNAL_PROFILE_SQL,
    "diurnal_peak_hour": _m.DIURNAL_PEAK_HOUR_SQL,
    "regional_ranking": _m.REGIONAL_RANKING_SQL,
    "pollutant_relationship": _m.POLLUTANT_RELATIONSHIP_SQL,
    "station_hour_pivot": _m.STATION_HOUR_PIVOT_SQL,
    "station_completeness": _m.STATION_COMPLETENESS_SQL,
    "detect_anomalies": _m.DETECT_ANOMALIES_SQL,
    "detect_gaps": _m.DETECT_GAPS_SQL,
})

from aqlake.operators import runs_sql as _r

ORACLE_SQL.update({
    "window_status": _r.WINDOW_STATUS_SQL,
    "ingest_resume": _r.INGEST_RESUME_SQL,
    "run_overruns": _r.RUN_OVERRUNS_SQL,
    "alert_digest": _r.ALERT_DIGEST_SQL,
    "retry_storms": _r.RETRY_STORMS_SQL,
    "overlapping_runs": _r.OVERLAPPING_RUNS_SQL,
    "discover_sensors": _r.DISCOVER_SENSORS_SQL,
    "backfill_windows": _r.BACKFILL_WINDOWS_SQL,
})

from aqlake.operators import audit_sql as _a

ORACLE_SQL.update({
    "check_not_null": _a.CHECK_NOT_NULL_SQL,
    "check_unique": _a.CHECK_UNIQUE_SQL,
    "check_accepted_range": _a.CHECK_ACCEPTED_RANGE_SQL,
    "check_freshness": _a.CHECK_FRESHNESS_SQL,
    "check_custom": _a.CHECK_CUSTOM_SQL,
})

from aqlake.operators import history_sql as _h

ORACLE_SQL.update({
    "station_history": _h.STATION_HISTORY_SQL,
    "station_snapshot_run": _h.STATION_SNAPSHOT_RUN_SQL,
    "stations_as_of": _h.STATIONS_AS_OF_SQL,
    "station_changes": _h.STATION_CHANGES_SQL,
    "sensor_set_diff": _h.SENSOR_SET_DIFF_SQL,
    "join_station_as_of": _h.JOIN_STATION_AS_OF_SQL,
    "city_daily_means": _h.CITY_DAILY_MEANS_SQL,
    "city_exceedance_ranking": _h.CITY_EXCEEDANCE_RANKING_SQL,
})

ORACLE_SQL.update({
})

from aqlake.operators import marts_sql as _m2
from aqlake.plans import plans_sql as _p

ORACLE_SQL.update({
    "gold_incremental": _p.GOLD_INCREMENTAL_SQL,
    "merge_live_into_silver": _p.MERGE_LIVE_INTO_SILVER_SQL,
    "archive_backfill": _p.ARCHIVE_BACKFILL_SQL,
    "silver_stream": _p.SILVER_STREAM_SQL,
    "stream_hourly_aggregates": _m2.HOURLY_STATION_MEANS_SQL,
    "stream_alert_digest": _r.ALERT_DIGEST_SQL,
})

ORACLE_SQL["quality_rollup"] = _s.QUALITY_ROLLUP_SQL
ORACLE_SQL["seasonal_profile"] = _m.SEASONAL_PROFILE_SQL
ORACLE_SQL["stream_publish"] = _m.DAILY_STATION_STATS_SQL
ORACLE_SQL["stream_quarantine"] = _s.QUARANTINE_SPLIT_SQL
ORACLE_SQL["backfill_on_demand"] = _p.BACKFILL_ON_DEMAND_SQL
ORACLE_SQL["hourly_refresh"] = _p.HOURLY_REFRESH_SQL
ORACLE_SQL["stream_deadline_alerts"] = _r.STREAM_DEADLINE_ALERTS_SQL
ORACLE_SQL["backfill_schedule"] = _r.BACKFILL_SCHEDULE_SQL
ORACLE_SQL["pollution_episodes"] = _m.POLLUTION_EPISODES_SQL
