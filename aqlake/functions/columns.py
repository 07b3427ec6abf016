"""Reusable column expressions: normalization, local time, durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake import LOCAL_TZ

# Config tables (factors, limits, checks) are broadcast only below this size.
BROADCAST_MAX_ROWS = 100_000


def norm_parameter(col: str | Column) -> Column:
    """Pollutant code as compared everywhere: trimmed and lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def local_wall(col: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (session zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_utc_timestamp(c, tz)


def local_date(col: str | Column, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_wall(col, tz))


def local_hour(col: str | Column, tz: str = LOCAL_TZ) -> Column:
    return F.hour(local_wall(col, tz)).cast("int")


def utc_date(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1e6)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      materialize: bool = False) -> DataFrame:
    """Broadcast a lookup table only after checking it is small.

    Past the bound the plain frame is returned and Spark picks a shuffle join.
    With ``materialize`` the table is first written to the reliable checkpoint
    folder, so a derived table (for example the station history) is computed
    once for both the size check and the join.
    """
    if materialize:
        from aqlake.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to all of the session's shuffle partitions.

    Adaptive execution merges partitions by their compressed size. Rows of a few sorted
    numbers compress so well that one task would get, and sort, many millions of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
