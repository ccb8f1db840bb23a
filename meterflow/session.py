"""Session settings the jobs rely on: UTC calendar logic and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> None:
    """Make every calendar part, hour bucket and date of a job a UTC one."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep tables, checkpoints and models.

    It is the folder named by ``spark.checkpoint.dir``, which on a cluster must
    be storage that every executor reaches. Only a local session with no such
    setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder too.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="meterflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/meterflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the work root as the RDD checkpoint folder if none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
