"""When readings became anomalies, and when late or revised data showed that they were none."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.operators import silver as S

ALERTS = ("sensor_id bigint, month date, observed_at bigint, raised_at bigint, cleared_at bigint, "
          "value_ugm3 double, z double")
BLOCK = 1 << 20  # values that are compared at once


def value_changes(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """The loads that gave a reading its first value or another one."""
    valid = S.with_factor(readings, unit_factors).where(S.rule_reason().isNull())
    last = Window.partitionBy(*S.READING_KEY, "load_ts").orderBy(*S.delivery_order())
    before = F.lag("value_ugm3").over(Window.partitionBy(*S.READING_KEY).orderBy("load_ts"))
    return (valid.withColumn("_rank", F.row_number().over(last)).where("_rank = 1")
            .select(*S.READING_KEY, "load_ts", "value_ugm3", before.alias("_before"))
            .where("_before IS NULL OR _before != value_ugm3").drop("_before"))


def months_served(hours: int) -> F.Column:
    """The months whose anomalies a reading bears on: its own, and the next one for readings of the last ``hours``."""
    later = F.timestamp_seconds(F.unix_seconds("observed_at") + hours * 3600)
    return F.array_distinct(F.array(*[F.trunc(F.to_date(t), "month") for t in (F.col("observed_at"), later)]))


def spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``count`` numbers from each ``start``, end to end: whose range it is, and the number."""
    owner = np.repeat(np.arange(len(start)), count)
    return owner, np.arange(len(owner)) + np.repeat(start - np.cumsum(count) + count, count)


def blocks(sizes: np.ndarray) -> list[slice]:
    """Consecutive items in blocks of about ``BLOCK`` in total size, so that memory stays bounded."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)])]


def anomaly_periods(changes: DataFrame, hours: int = 24, z: float = 3.0, min_n: int = 12) -> DataFrame:
    """One row per reading and unbroken period in which it was an anomaly, by the rule of ``detect_anomalies``.

    A reading is judged at every load that changed it or a reading of the ``hours`` before it, by the values
    known then. One sensor's month is a group of its own, which also sees the last hours of the month before.
    """
    span = hours * 3600

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["at", "loaded"])
        value = rows["value_ugm3"].to_numpy()
        at, begin, place = np.unique(rows["at"].to_numpy(), return_index=True, return_inverse=True)
        loads, load = np.unique(rows["loaded"].to_numpy(), return_inverse=True)
        version, stop = place * len(loads) + load, np.append(begin, len(rows))  # versions in order of reading and load
        second = at // 1_000_000
        first, end = np.searchsorted(second, second - span), np.searchsorted(second, second)
        own = np.flatnonzero(pd.to_datetime(at, unit="us").to_period("M") == pd.Period(rows["month"].iloc[0], "M"))

        def known_at(reading: np.ndarray, when: np.ndarray) -> np.ndarray:
            """The values that the readings had after the loads ``when`` (NaN: none yet)."""
            last = np.searchsorted(version, reading * len(loads) + when, side="right") - 1
            return np.where((last >= 0) & (place[last] == reading), value[last], np.nan)

        def score(reading: np.ndarray, when: np.ndarray) -> np.ndarray:
            owner, other = spread(first[reading], end[reading] - first[reading])
            known = known_at(other, when[owner])
            owner, known = owner[~np.isnan(known)], known[~np.isnan(known)]
            n = np.bincount(owner, minlength=len(reading))
            low, high = np.full(len(reading), np.inf), np.full(len(reading), -np.inf)
            np.minimum.at(low, owner, known)
            np.maximum.at(high, owner, known)
            mean = np.bincount(owner, known, len(reading)) / np.maximum(n, 1)
            squares = np.bincount(owner, (known - mean[owner]) ** 2, len(reading))
            fit = (n >= max(min_n, 2)) & (low < high)
            return np.where(fit, known_at(reading, when) - mean, 0) / np.sqrt(np.where(fit, squares, 1) / np.maximum(n - 1, 1))

        found = []
        for part in blocks(stop[own + 1] - begin[first[own]]):
            some = own[part]
            owner, by = spread(begin[first[some]], stop[some + 1] - begin[first[some]])
            judged = np.unique((some[owner] * len(loads) + load[by])[load[by] >= load[begin[some]][owner]])
            reading, when = judged // len(loads), judged % len(loads)
            scores = np.concatenate([score(reading[b], when[b]) for b in blocks(end[reading] - first[reading])])
            odd = np.abs(scores) > z
            standing = (np.diff(reading, prepend=-1) == 0) & np.roll(odd, 1)
            turn = np.flatnonzero(odd != standing)
            # The turns of a reading alternate: it becomes an anomaly, then it is none.
            after = np.roll(turn, -1)
            cleared = pd.array(loads[when[after]], "Int64")
            cleared[(after <= turn) | (reading[after] != reading[turn])] = pd.NA
            found.append(pd.DataFrame({
                "observed_at": at[reading[turn]], "raised_at": loads[when[turn]], "cleared_at": cleared,
                "value_ugm3": known_at(reading[turn], when[turn]), "z": scores[turn]})[odd[turn]])
        out = pd.concat(found)
        return out.assign(sensor_id=rows["sensor_id"].iloc[0], month=rows["month"].iloc[0])

    def micros(name: str) -> F.Column:
        return F.timestamp_micros(name).alias(name)

    return (changes.select("sensor_id", F.explode(months_served(hours)).alias("month"), "value_ugm3",
                           F.unix_micros("observed_at").alias("at"), F.unix_micros("load_ts").alias("loaded"))
            .groupBy("sensor_id", "month").applyInPandas(judge, ALERTS)
            .select("sensor_id", micros("observed_at"), micros("raised_at"), micros("cleared_at"), "value_ugm3", "z",
                    "month"))
