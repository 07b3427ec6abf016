"""Station history: daily listing state, change hash, Type 2 versions.

A station's state on a listing day comes from its latest fetch that day:
name (trimmed, NFC), city, region, coordinates rounded half away from zero to
4 decimals (so jitter of a few 1e-6 degrees is not a change), status and the
sorted distinct sensor ids. Versions are half-open ``[valid_from, valid_to)``;
``valid_to`` is null while open. Disappearing closes a version; a return opens
a new one even if nothing changed. A day with no listing at all is skipped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.functions.columns import bounded_broadcast
from aqlake.functions.text import nfc

STATE_COLUMNS = ["location_name", "city", "region", "latitude", "longitude",
                 "station_status", "sensors"]
HISTORY_COLUMNS = ["location_id", "valid_from", "valid_to", "is_current", *STATE_COLUMNS]
COORD_SCALE = 4
OPEN_END = date(9999, 12, 31)


def latest_fetch(station_listing: DataFrame) -> DataFrame:
    """Listing rows of each location's last fetch of the day."""
    w = Window.partitionBy("location_id", "snapshot_date")
    return (station_listing.withColumn("_last", F.max("listed_at").over(w))
            .where(F.col("listed_at") == F.col("_last")).drop("_last"))


def hashdiff_of(cols=STATE_COLUMNS) -> F.Column:
    """SHA-256 of the JSON of the tracked attributes; nulls are kept as null
    fields, so a null never collides with a value or with a null elsewhere."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def daily_state(station_listing: DataFrame) -> DataFrame:
    """One normalized state per (location_id, snapshot_date), with its hashdiff."""
    rows = latest_fetch(station_listing)
    state = (rows.groupBy("location_id", "snapshot_date")
             .agg(F.max(F.trim("location_name")).alias("raw_name"),
                  F.max("city").alias("city"), F.max("region").alias("region"),
                  F.max("latitude").alias("lat"), F.max("longitude").alias("lon"),
                  F.max("station_status").alias("station_status"),
                  F.array_sort(F.collect_set("sensor_id")).alias("sensors")))
    return (state.select(
        "location_id", "snapshot_date", nfc(F.col("raw_name")).alias("location_name"),
        "city", "region",
        F.round("lat", COORD_SCALE).alias("latitude"),
        F.round("lon", COORD_SCALE).alias("longitude"),
        "station_status", "sensors")
        .withColumn("hashdiff", hashdiff_of()))


def station_hashdiff(station_listing: DataFrame) -> DataFrame:
    return daily_state(station_listing).select("location_id", "snapshot_date", "hashdiff")


def listing_days(states: DataFrame) -> DataFrame:
    """Dates with any listing, numbered in order (one row per day: tiny)."""
    days = states.select("snapshot_date").distinct()
    return days.withColumn("day_idx", F.row_number().over(Window.orderBy("snapshot_date")))


def _indexed(states: DataFrame):
    days = F.broadcast(listing_days(states))
    s = states.join(days, "snapshot_date")
    w = Window.partitionBy("location_id").orderBy("day_idx")
    s = (s.withColumn("prev_idx", F.lag("day_idx").over(w))
         .withColumn("prev_hash", F.lag("hashdiff").over(w))
         .withColumn("next_idx", F.lead("day_idx").over(w)))
    return s, days, w


def history_from_states(states: DataFrame) -> DataFrame:
    """Type 2 versions from all daily states at once (same result as applying
    the days one by one with :func:`apply_snapshot`)."""
    s, days, w = _indexed(states)
    starts = (F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("day_idx") - 1)
              | (F.col("prev_hash") != F.col("hashdiff")))
    s = s.withColumn("version", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    state = F.struct(*STATE_COLUMNS, "hashdiff")
    versions = (s.groupBy("location_id", "version")
                .agg(F.min("snapshot_date").alias("valid_from"),
                     F.max("day_idx").alias("last_idx"),
                     F.min_by(state, "day_idx").alias("st")))
    nxt = days.select((F.col("day_idx") - 1).alias("last_idx"),
                      F.col("snapshot_date").alias("valid_to"))
    return (versions.join(F.broadcast(nxt), "last_idx", "left")
            .select("location_id", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    *[F.col(f"st.{c}").alias(c) for c in STATE_COLUMNS],
                    F.col("st.hashdiff").alias("hashdiff")))


def station_history(station_listing: DataFrame) -> DataFrame:
    return history_from_states(daily_state(station_listing))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date: date,
                   last_applied: date | None) -> DataFrame:
    """Apply one day's states to a history (incremental daily run).

    Rejects an older snapshot and an empty one (a failed listing must not close
    every station). A second fetch of the last applied day replaces the first.
    """
    if last_applied is not None and snapshot_date < last_applied:
        raise ValueError(f"snapshot {snapshot_date} is older than {last_applied}")
    if snapshot.limit(1).count() == 0:
        raise ValueError(f"snapshot {snapshot_date} is empty")
    # The history is read four times below; a reliable checkpoint keeps the
    # plan flat when days are applied one after another.
    d = F.lit(snapshot_date)
    if snapshot_date == last_applied:  # undo that day before it is applied anew
        ended = F.col("valid_to") == d
        history = (history.where(F.col("valid_from") != d)
                   .withColumn("is_current", F.col("is_current") | F.coalesce(ended, F.lit(False)))
                   .withColumn("valid_to", F.when(~F.col("is_current"), F.col("valid_to"))))
    history = history.checkpoint()
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("c")
    new = snapshot.alias("n")
    j = cur.join(new, F.col("c.location_id") == F.col("n.location_id"), "full_outer")
    same = F.col("c.hashdiff") == F.col("n.hashdiff")
    keep = j.where(F.col("c.location_id").isNotNull()
                   & (F.col("n.location_id").isNull() | ~same)
                   ).select(*[F.col(f"c.{c}") for c in ("location_id", "valid_from")],
                            d.alias("valid_to"), F.lit(False).alias("is_current"),
                            *[F.col(f"c.{c}") for c in STATE_COLUMNS], F.col("c.hashdiff"))
    unchanged = j.where(same).select("c.*")
    opened = j.where(F.col("n.location_id").isNotNull()
                     & (F.col("c.location_id").isNull() | ~same)
                     ).select(F.col("n.location_id"), d.alias("valid_from"),
                              F.lit(None).cast("date").alias("valid_to"),
                              F.lit(True).alias("is_current"),
                              *[F.col(f"n.{c}") for c in STATE_COLUMNS], F.col("n.hashdiff"))
    cols = HISTORY_COLUMNS + ["hashdiff"]
    return (closed.select(*cols).unionByName(keep.select(*cols))
            .unionByName(unchanged.select(*cols)).unionByName(opened.select(*cols)))


def station_changes(station_listing: DataFrame) -> DataFrame:
    """appeared / reappeared / changed / disappeared per location and listing day."""
    s, days, _ = _indexed(daily_state(station_listing))
    kind = (F.when(F.col("prev_idx").isNull(), "appeared")
            .when(F.col("prev_idx") != F.col("day_idx") - 1, "reappeared")
            .when(F.col("prev_hash") != F.col("hashdiff"), "changed"))
    present = (s.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
               .select("location_id", "snapshot_date", "change_type"))
    gone = (s.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("day_idx") + 1))
            .select("location_id", (F.col("day_idx") + 1).alias("day_idx"))
            .join(days, "day_idx")
            .select("location_id", "snapshot_date", F.lit("disappeared").alias("change_type")))
    return present.unionByName(gone)


def sensor_set_diff(station_listing: DataFrame) -> DataFrame:
    """Sensors added and removed between consecutive listings of each station."""
    sets = (latest_fetch(station_listing).groupBy("location_id", "snapshot_date")
            .agg(F.array_sort(F.collect_set("sensor_id")).alias("sensors")))
    w = Window.partitionBy("location_id").orderBy("snapshot_date")
    prev = F.lag("sensors").over(w)
    d = (sets.withColumn("prev", prev).where(F.col("prev").isNotNull())
         .select("location_id", "snapshot_date",
                 F.array_sort(F.array_except("sensors", "prev")).alias("added"),
                 F.array_sort(F.array_except("prev", "sensors")).alias("removed")))
    return d.where((F.size("added") > 0) | (F.size("removed") > 0))


def stations_as_of(history: DataFrame, at: date) -> DataFrame:
    a = F.lit(at)
    return (history.where((F.col("valid_from") <= a)
                          & (F.col("valid_to").isNull() | (a < F.col("valid_to"))))
            .select("location_id", "valid_from", *STATE_COLUMNS))


def attach_version(facts: DataFrame, history: DataFrame, date_col: str,
                   cols: list[str], how: str = "left") -> DataFrame:
    """Join each fact to the station version valid on its ``date_col``.

    An equi-join on location_id plus the validity interval, so Spark plans a
    hash or sort-merge join, never a nested loop. The history is small (a few
    versions per station) and broadcast after a size check.
    """
    h = bounded_broadcast(history.select(
        F.col("location_id").alias("_loc"), F.col("valid_from").alias("_from"),
        F.coalesce("valid_to", F.lit(OPEN_END)).alias("_to"), *cols), materialize=True)
    cond = ((F.col("location_id") == F.col("_loc")) & (F.col("_from") <= F.col(date_col))
            & (F.col(date_col) < F.col("_to")))
    return facts.join(h, cond, how).drop("_loc", "_to")


def join_station_as_of(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean reading with the station version valid on its local date."""
    j = attach_version(silver, history, "local_date",
                       ["location_name", "city", "region"], how="left")
    return j.select("sensor_id", "observed_at", "location_id", "parameter", "value_ugm3",
                    F.col("_from").alias("valid_from"), "location_name", "city", "region")
