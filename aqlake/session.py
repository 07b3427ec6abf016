"""Session settings and shared scratch locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """All instants are UTC; local wall time is derived explicitly per row."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...). In local mode, when nothing
    is configured, a private temporary folder is created and registered so that
    ``DataFrame.checkpoint()`` and run tables work the same way.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    local = tempfile.mkdtemp(prefix="aqlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = shared_dir(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/aqlake-runs/{job}-{uuid.uuid4().hex[:12]}"
