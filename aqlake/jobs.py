"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``readings.parquet``, ``responses.parquet``, ...) and returns a
DataFrame. Writers store their layers in a fresh run folder under the shared
``spark.checkpoint.dir`` and return the table read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators import audit as A
from aqlake.operators import audit_history as AH
from aqlake.operators import exceedances as X
from aqlake.operators import freshness as FR
from aqlake.operators import history as H
from aqlake.operators import marts as M
from aqlake.operators import runs as R
from aqlake.operators import silver as S
from aqlake.plans import alarms as AL
from aqlake.plans import backfill as BF
from aqlake.plans import contracts as CT
from aqlake.plans import feed
from aqlake.plans import incremental as INC
from aqlake.plans import layers
from aqlake.plans import outputs as P
from aqlake.plans import publish as WAP
from aqlake.plans import requests as RQ
from aqlake.plans import snapshots as SN
from aqlake.sources import storage
from aqlake.sources import bronze as B
from aqlake.sources import ingest as I
from aqlake.session import new_run_dir, pin_utc
from aqlake.sources.tables import read_table, table_path
from aqlake.streaming import deadlines as DL
from aqlake.streaming import jobs as SJ
from aqlake.streaming import refresh as RF

UTC = timezone.utc
# End of the working window and the run time the audits measure against.
RUN_AS_OF = datetime(2026, 1, 1, 0, 0, tzinfo=UTC)
# Load time at which the mid-December transform run is reproduced.
DECEMBER_CUTOFF = datetime(2025, 12, 15, 0, 0, tzinfo=UTC)
# Stations and hours that are backfilled on request.
BACKFILL_SCOPE = ([2178], datetime(2025, 12, 10, tzinfo=UTC), datetime(2025, 12, 20, tzinfo=UTC))
# Reporting year of the archive (UTC hours, end excluded).
YEAR_START = datetime(2025, 1, 1, 0, 0, tzinfo=UTC)
YEAR_END = datetime(2026, 1, 1, 0, 0, tzinfo=UTC)
# Listing days that define the expected hourly ingest windows.
WORKING_FIRST_DAY = date(2025, 12, 2)
WORKING_LAST_DAY = date(2025, 12, 31)
# Last listing day of the archive; later ones arrive day by day.
DAILY_RUNS_AFTER = date(2025, 12, 24)
# Time the orchestration log is read at.
LOG_AS_OF = datetime(2026, 1, 1, 6, 0, tzinfo=UTC)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, name)


# ---------------------------------------------------------------- silver
def silver_transform(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archive readings into silver and quarantine; return silver."""
    out = new_run_dir(spark, "silver")
    layers.write_silver(_t(spark, root, "readings"), _t(spark, root, "unit_factors"), out)
    return layers.read_silver(spark, out)


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Write silver and quarantine; return the quarantined rows."""
    out = new_run_dir(spark, "quarantine")
    layers.write_silver(_t(spark, root, "readings"), _t(spark, root, "unit_factors"), out)
    return layers.read_quarantine(spark, out)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    return S.dedup_readings(_t(spark, root, "readings"))


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_units(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


def normalize_time(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_time(_t(spark, root, "readings"))


def scope_filter(spark: SparkSession, root: str) -> DataFrame:
    return S.scope_filter(_t(spark, root, "readings"), _t(spark, root, "station_listing"),
                          pollutants=["pm10", "pm25"], regions=["Nadwiślańskie"])


def window_scan(spark: SparkSession, root: str) -> DataFrame:
    return S.window_scan(_t(spark, root, "readings"), as_of=RUN_AS_OF, days=30)


def silver_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    return S.silver_as_of_load(_t(spark, root, "readings"),
                               _t(spark, root, "unit_factors"), DECEMBER_CUTOFF)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return S.late_arrivals(_t(spark, root, "readings"))


def page_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return S.page_duplicates(_t(spark, root, "readings"))


def unit_mix_report(spark: SparkSession, root: str) -> DataFrame:
    return S.unit_mix_report(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    return S.quality_metrics(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


# ---------------------------------------------------------------- audit
def _clean(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_readings(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


READING_COLUMNS = ["reading_id", "location_id", "sensor_id", "parameter", "unit", "value",
                   "observed_at", "observed_local", "page", "load_ts", "source_file"]
# Declared contract of the archive feed: (name, type, required).
READINGS_CONTRACT = [("reading_id", "bigint", True), ("location_id", "bigint", True),
                     ("sensor_id", "bigint", True), ("parameter", "string", True),
                     ("unit", "string", True), ("value", "double", True),
                     ("observed_at", "timestamp", True), ("quality_flag", "string", False)]


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return A.check_not_null(_t(spark, root, "readings"), READING_COLUMNS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return A.check_unique(_t(spark, root, "readings"),
                          {"reading_id": ["reading_id"],
                           "sensor_id,observed_at": ["sensor_id", "observed_at"]})


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    return A.check_accepted_range(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    return A.check_freshness(_clean(spark, root), _t(spark, root, "station_listing"),
                             RUN_AS_OF, warn_hours=2.0, error_hours=6.0)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    return A.check_contract(spark, _t(spark, root, "readings"), READINGS_CONTRACT)


def check_custom(spark: SparkSession, root: str) -> DataFrame:
    """Store the failing rows of the unlisted-sensor test under the check's name."""
    out = new_run_dir(spark, "checks")
    failing = A.unlisted_sensor_readings(_t(spark, root, "readings"),
                                         _t(spark, root, "station_listing"))
    return P.store_check_result(spark, failing, out, "readings_from_unlisted_sensors")


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archive once, then audit the written rows."""
    path = f"{new_run_dir(spark, 'audit')}/clean"
    storage.write_table(_clean(spark, root), path)
    suite = A.suite_from_table(_t(spark, root, "check_suite"))
    return A.audit_report(spark, spark.read.parquet(path), suite, RUN_AS_OF)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.detect_anomalies(_clean(spark, root), hours=24, z=3.0, min_n=12)


# ---------------------------------------------------------------- history
def _history(spark: SparkSession, root: str) -> DataFrame:
    return H.station_history(_t(spark, root, "station_listing"))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the Type 2 station dimension, write it to gold, return it."""
    out = new_run_dir(spark, "history")
    return P.write_station_history(spark, _history(spark, root), out)


def station_snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily snapshot for every day since the first listing; what each run changed, or why not.
    The days before the last week are caught up with in one step."""
    out = new_run_dir(spark, "snapshots")
    SN.run_open_days(spark, _t(spark, root, "station_listing"), out, at_once=DAILY_RUNS_AFTER)
    return SN.read_runs(spark, out)


def station_hashdiff(spark: SparkSession, root: str) -> DataFrame:
    return H.station_hashdiff(_t(spark, root, "station_listing"))


def station_changes(spark: SparkSession, root: str) -> DataFrame:
    return H.station_changes(_t(spark, root, "station_listing"))


def sensor_set_diff(spark: SparkSession, root: str) -> DataFrame:
    return H.sensor_set_diff(_t(spark, root, "station_listing"))


def stations_as_of(spark: SparkSession, root: str) -> DataFrame:
    return H.stations_as_of(_history(spark, root), date(2025, 7, 1))


def join_station_as_of(spark: SparkSession, root: str) -> DataFrame:
    return H.join_station_as_of(_clean(spark, root), _history(spark, root))


# ---------------------------------------------------------------- marts
def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return M.hourly_station_means(_clean(spark, root))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_station_stats(_clean(spark, root))


def hourly_station_means(spark: SparkSession, root: str) -> DataFrame:
    return _hourly(spark, root)


def daily_station_stats(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def monthly_station_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_station_stats(_clean(spark, root))


def annual_station_stats(spark: SparkSession, root: str) -> DataFrame:
    return M.annual_station_stats(_clean(spark, root))


def daily_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return X.daily_exceedances(_daily(spark, root), _t(spark, root, "pollutant_limits"))


def annual_mean_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return X.annual_mean_exceedances(_clean(spark, root), _t(spark, root, "pollutant_limits"))


def exceedance_ranking(spark: SparkSession, root: str) -> DataFrame:
    return X.exceedance_ranking(daily_exceedances(spark, root), k=10)


def city_exceedance_ranking(spark: SparkSession, root: str) -> DataFrame:
    return X.city_exceedance_ranking(_daily(spark, root), _history(spark, root),
                                     _t(spark, root, "pollutant_limits"), k=10)


def hourly_limit_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return X.hourly_limit_exceedances(_hourly(spark, root), _t(spark, root, "pollutant_limits"))


def o3_8h_exceedances(spark: SparkSession, root: str) -> DataFrame:
    return X.o3_8h_exceedances(_hourly(spark, root), _t(spark, root, "pollutant_limits"))


def monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_profile(_clean(spark, root))


def winter_summer_ratio(spark: SparkSession, root: str) -> DataFrame:
    return M.winter_summer_ratio(_clean(spark, root))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.diurnal_profile(_clean(spark, root))


def diurnal_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return M.diurnal_peak_hour(_clean(spark, root))


def regional_ranking(spark: SparkSession, root: str) -> DataFrame:
    return M.regional_ranking(_clean(spark, root), _t(spark, root, "station_listing"))


def pollutant_relationship(spark: SparkSession, root: str) -> DataFrame:
    return M.pollutant_relationship(_hourly(spark, root), x="no2", y="o3")


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    return M.station_completeness(_clean(spark, root), _t(spark, root, "station_listing"))


def city_daily_means(spark: SparkSession, root: str) -> DataFrame:
    return M.city_daily_means(_daily(spark, root), _history(spark, root))


def station_hour_pivot(spark: SparkSession, root: str) -> DataFrame:
    return M.station_hour_pivot(_hourly(spark, root))


def detect_gaps(spark: SparkSession, root: str) -> DataFrame:
    return M.detect_gaps(_clean(spark, root), _t(spark, root, "station_listing"),
                         YEAR_START, YEAR_END)


# ---------------------------------------------------------------- run log
def window_status(spark: SparkSession, root: str) -> DataFrame:
    return R.window_status(_t(spark, root, "task_runs"), _t(spark, root, "station_listing"),
                           WORKING_FIRST_DAY, WORKING_LAST_DAY)


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    return R.ingest_resume(_t(spark, root, "task_runs"), _t(spark, root, "station_listing"),
                           WORKING_FIRST_DAY, WORKING_LAST_DAY)


def run_overruns(spark: SparkSession, root: str) -> DataFrame:
    return R.run_overruns(_t(spark, root, "task_runs"), deadline_s=30 * 60.0,
                          as_of=LOG_AS_OF)


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Append the digest to an alert table and return the table."""
    out = new_run_dir(spark, "alerts")
    return P.append_alerts(spark, R.alert_digest(_t(spark, root, "task_runs")), out)


def overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    return R.overlapping_runs(_t(spark, root, "task_runs"), as_of=LOG_AS_OF)


def retry_storms(spark: SparkSession, root: str) -> DataFrame:
    return R.retry_storms(_t(spark, root, "task_runs"), bucket_minutes=10, threshold=10)


# ---------------------------------------------------------------- bronze
def bronze_land(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "bronze")
    return P.append_landing(spark, B.bronze_land(_t(spark, root, "responses")), out)


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "bronze")
    P.land_responses(spark, _t(spark, root, "responses"), out)
    return P.read_bronze(spark, out)


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    return B.flatten_payload(_t(spark, root, "responses"))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.fetch_error_summary(_t(spark, root, "responses"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return B.schema_drift(_t(spark, root, "responses"))


def window_reload_diff(spark: SparkSession, root: str) -> DataFrame:
    return B.window_reload_diff(_t(spark, root, "responses"))


def discover_sensors(spark: SparkSession, root: str) -> DataFrame:
    return I.discover_sensors(_t(spark, root, "station_listing"), date(2025, 12, 31))


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    return I.backfill_windows(_t(spark, root, "station_listing"), YEAR_START, YEAR_END)


# ---------------------------------------------------------------- plans
def wap_publish(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, audit it, publish the daily mart only if the gate passes."""
    out = new_run_dir(spark, "wap")
    suite = A.suite_from_table(_t(spark, root, "check_suite"))
    return WAP.wap_publish(spark, _t(spark, root, "readings"), _t(spark, root, "unit_factors"),
                           suite, out, run_id="hourly-2026-01-01T00", as_of=RUN_AS_OF)


def gold_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily mart as of the mid-December cutoff, then recompute only
    the groups that later loads touched and publish the updated mart."""
    out = new_run_dir(spark, "gold")
    readings, factors = _t(spark, root, "readings"), _t(spark, root, "unit_factors")
    suite = A.suite_from_table(_t(spark, root, "check_suite"))
    WAP.wap_publish(spark, readings.where(F.col("load_ts") < F.lit(DECEMBER_CUTOFF)), factors, suite,
                    out, "before-cutoff", DECEMBER_CUTOFF)
    inc_path = f"{out}/gold/daily_increment"
    storage.write_table(INC.gold_incremental(readings, factors, DECEMBER_CUTOFF), inc_path)
    increment = spark.read.parquet(inc_path)
    later = readings.where(~F.coalesce(F.col("load_ts") < F.lit(DECEMBER_CUTOFF), F.lit(False)))
    days = [r[0] for r in later.select(F.to_date("observed_at")).distinct().collect()]  # as many as the calendar has
    layers.write_silver(readings, factors, out, only=days)
    if WAP.last_published_run(spark, out):
        INC.apply_gold_increment(spark, out, increment, suite, "after-cutoff", RUN_AS_OF)
    return increment


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill 2025 month by month into silver; return the final silver."""
    out = new_run_dir(spark, "backfill")
    BF.archive_backfill(spark, _t(spark, root, "readings"), _t(spark, root, "unit_factors"),
                        out, year=2025)
    return layers.read_silver(spark, out)


def _bronze_silver(spark: SparkSession, root: str, out: str) -> None:
    P.land_responses(spark, _t(spark, root, "responses"), out)
    recs = S.records_as_readings(B.typed_records(B.records(P.read_bronze(spark, out))))
    layers.write_silver(recs, _t(spark, root, "unit_factors"), f"{out}/live")


def silver_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the responses in bronze, then rebuild silver from bronze alone."""
    out = new_run_dir(spark, "live")
    _bronze_silver(spark, root, out)
    return layers.read_silver(spark, f"{out}/live")


def merge_live_into_silver(spark: SparkSession, root: str) -> DataFrame:
    """Archive silver, upserted with the live-feed silver window by window."""
    out = new_run_dir(spark, "merge")
    layers.write_silver(_t(spark, root, "readings"), _t(spark, root, "unit_factors"), out,
                        source="archive")
    _bronze_silver(spark, root, out)
    live = (layers.read_silver(spark, f"{out}/live").withColumn("source", F.lit("live")))
    scopes = B.winning_loads(_t(spark, root, "responses")).select(*B.WINDOW_KEY)
    INC.merge_into_silver(spark, f"{out}/silver", live, scopes)
    return spark.read.parquet(f"{out}/silver").select(*S.SILVER_COLUMNS, "source")


# ---------------------------------------------------------------- streams
def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table in ``root``, one file or a folder of files, read as a stream.

    All files that are there go into one batch: each may hold every date, and a batch rewrites
    the dates it touches.
    """
    schema, path = _t(spark, root, name).schema, table_path(root, name)
    if storage.is_folder(spark, path):
        return SJ.file_stream(spark, path, schema)
    return SJ.file_stream(spark, root, schema, glob=f"{name}.parquet")


def silver_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "silver-stream")
    SJ.silver_stream(spark, _stream_of(spark, root, "readings"),
                     _t(spark, root, "unit_factors"), out, f"{out}/_checkpoint")
    return layers.read_silver(spark, out)


def stream_hourly_aggregates(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "hourly-stream")
    SJ.hourly_stream(spark, _stream_of(spark, root, "readings"),
                     _t(spark, root, "unit_factors"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/gold/hourly_station_means").drop("observed_date")


def stream_bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "bronze-stream")
    SJ.bronze_stream(spark, _stream_of(spark, root, "responses"), out, f"{out}/_checkpoint")
    return P.read_bronze(spark, out)


def stream_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "alert-stream")
    SJ.alert_stream(spark, _stream_of(spark, root, "task_runs"), out, f"{out}/_checkpoint")
    return (spark.read.parquet(f"{out}/ops/alerts")
            .select("dag_id", "bucket_start", "n_failures", "locations", "first_error"))


def station_day_states(spark: SparkSession, root: str) -> DataFrame:
    """Normalized station state per listing day, with its change hash."""
    return H.daily_state(_t(spark, root, "station_listing"))


def quality_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts per station and day with station and overall totals."""
    return S.quality_rollup(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonality mart: per pollutant and season, the mean of station seasonal means."""
    return M.seasonal_profile(_clean(spark, root))


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Run silver, audit and the daily mart per micro-batch of arriving readings;
    return the daily mart of the newest published run."""
    out = new_run_dir(spark, "publish-stream")
    suite = A.suite_from_table(_t(spark, root, "check_suite"))
    SJ.publish_stream(spark, _stream_of(spark, root, "readings"),
                      _t(spark, root, "unit_factors"), suite, out, f"{out}/_checkpoint",
                      RUN_AS_OF)
    return WAP.read_published(spark, out, "daily_station_stats")


def monthly_exceedance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Exceedance days per pollutant and month, to show the heating season."""
    return X.monthly_exceedance_trend(M.daily_station_stats(_clean(spark, root)), _t(spark, root, "pollutant_limits"))


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The front page of the dashboard: what each station measures now."""
    return X.current_conditions(M.hourly_station_means(_clean(spark, root)), _t(spark, root, "pollutant_limits"),
                                H.station_history(_t(spark, root, "station_listing")), RUN_AS_OF)


def hourly_completeness_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of the expected sensor-hours that arrived, per region and day."""
    return M.hourly_completeness_by_region(_clean(spark, root), _t(spark, root, "station_listing"))


def freshness_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station's newest reading was too old, one alert for each."""
    out = new_run_dir(spark, "freshness")
    deliveries = FR.valid_deliveries(_t(spark, root, "readings"), _t(spark, root, "unit_factors"))
    return AL.record_stale_periods(spark, FR.stale_periods(deliveries, _history(spark, root), RUN_AS_OF), out, RUN_AS_OF)


def schema_breaker(spark: SparkSession, root: str) -> DataFrame:
    """Live silver without the loads whose records changed shape: what each load gave to it."""
    out = new_run_dir(spark, "breaker")
    return AL.silver_behind_breaker(spark, _t(spark, root, "responses"), _t(spark, root, "unit_factors"), out, RUN_AS_OF)


def silver_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What every load of both feeds changed in silver, with the old and new version of each reading."""
    out = new_run_dir(spark, "changes")
    feed.extend_changes(spark, _t(spark, root, "readings"), _t(spark, root, "responses"),
                        _t(spark, root, "unit_factors"), out)
    return feed.read_changes(spark, out)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected and displaced rows that the silver stream set aside, each exactly once."""
    out = new_run_dir(spark, "quarantine-stream")
    SJ.silver_stream(spark, _stream_of(spark, root, "readings"), _t(spark, root, "unit_factors"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/quarantine_batches").select(*S.QUARANTINE_COLUMNS)


def backfill_on_demand(spark: SparkSession, root: str) -> DataFrame:
    """Silver as of mid-December, then one station's readings of ten days loaded again in full."""
    out = new_run_dir(spark, "on-demand")
    readings, factors = _t(spark, root, "readings"), _t(spark, root, "unit_factors")
    RQ.write_base(readings.where(F.col("load_ts") < F.lit(DECEMBER_CUTOFF)), factors, out)
    RQ.request(spark, out, "supersite-december", *BACKFILL_SCOPE)
    RQ.run_requests(readings, factors, out)
    return layers.read_silver(spark, out).withColumn("backfilled", RQ.in_scope(*BACKFILL_SCOPE))


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the live feed over the archive, and return the daily mart that readers see after the refresh:
    empty if the audit kept it back."""
    out = new_run_dir(spark, "refresh")
    factors, suite = _t(spark, root, "unit_factors"), A.suite_from_table(_t(spark, root, "check_suite"))
    layers.write_silver(_t(spark, root, "readings"), factors, f"{out}/archive")
    RF.land_new(spark, _t(spark, root, "responses"), out)
    RF.refresh(spark, factors, suite, out, RUN_AS_OF)
    mart = WAP.read_published(spark, out, RF.MART)
    return RF.daily_mart(RF.read_merged(spark, out)).limit(0) if mart is None else mart


def gold_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Publish three marts, each only if it keeps its contract; the report on their columns."""
    out = new_run_dir(spark, "contracts")
    storage.write_table(_clean(spark, root), f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    marts = {"hourly_station_means": M.hourly_station_means(clean), "daily_station_stats": M.daily_station_stats(clean),
             "station_history": _history(spark, root).select(*H.HISTORY_COLUMNS)}
    return CT.publish_marts(spark, marts, out, "yearly", RUN_AS_OF)


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """The audit suite's result for silver as it stood at the end of every day, and since when a check fails."""
    out = new_run_dir(spark, "audit-history")
    readings, suite = _t(spark, root, "readings"), A.suite_from_table(_t(spark, root, "check_suite"))
    storage.write_table(AH.silver_versions(readings, _t(spark, root, "unit_factors")), f"{out}/versions")
    changes = AH.daily_changes(spark.read.parquet(f"{out}/versions"), suite)
    storage.write_table(AH.audit_history(readings, changes, suite), f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def stream_deadline_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each run that was unfinished half an hour after its start, from the task log as a stream."""
    out = new_run_dir(spark, "deadline-stream")
    return DL.watch_deadlines(spark, _stream_of(spark, root, "task_runs"), out, f"{out}/_checkpoint")


def backfill_schedule(spark: SparkSession, root: str) -> DataFrame:
    """When each window of the 2025 backfill is fetched within the source's limits per minute and hour."""
    return I.backfill_schedule(backfill_windows(spark, root), _t(spark, root, "station_listing"), RUN_AS_OF)


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long smog lasted: days in a row above the daily limit, per station and pollutant."""
    return X.pollution_episodes(_daily(spark, root), _t(spark, root, "pollutant_limits"))


def anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each period in which a reading was an anomaly: first with the loads up to mid-December, then
    brought up to date with the rest."""
    out = new_run_dir(spark, "anomalies")
    readings, factors = _t(spark, root, "readings"), _t(spark, root, "unit_factors")
    AL.record_anomalies(spark, readings.where(F.col("load_ts") < F.lit(DECEMBER_CUTOFF)), factors, out)
    return AL.record_anomalies(spark, readings, factors, out, since=DECEMBER_CUTOFF)
