"""Written intermediate tables shared by the operators of this package."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.session import new_run_dir


def share_package(df: DataFrame) -> None:
    """Let Python workers import this package from where it lies, whatever folder the job runs in."""
    root, env = str(Path(__file__).parents[2]), df.sparkSession.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts lineage, survives lost executors, and gives later joins the table's
    real size, so Spark itself decides what is small enough to broadcast.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def sample_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run: those whose hashed key is least."""
    return df.orderBy(F.xxhash64(F.col(key), F.lit("sample")), key).limit(rows)
