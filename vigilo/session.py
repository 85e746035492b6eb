"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe parsing is written into the expressions,
# AQE re-plans joins and coalesces shuffle partitions at run time, and skew joins
# split hot keys (one drug or sender can hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vigilo",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; meant for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = os.environ.get("VIGILO_DRIVER_MEMORY", "8g")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Where the setting is absent, a session on one machine gets ``fallback`` or else a new
    scratch folder, which is recorded for later reads. On a cluster the executors could not
    share such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.partition("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = fallback or tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def share(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches of one plan read.

    With a shared checkpoint folder configured the result is checkpointed there, which
    also cuts its lineage, so a lost executor does not replay the upstream stages;
    otherwise it is persisted (memory, then disk) and recomputed from lineage if lost.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"
