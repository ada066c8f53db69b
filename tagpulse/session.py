"""Session construction and the shared working folder.

Jobs that store datasets or cut lineage write below the folder named by ``spark.checkpoint.dir``, which
on a cluster must be a shared file system. Only a local session without that setting gets a fresh
private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tagpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh private folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tagpulse jobs")
    folder = tempfile.mkdtemp(prefix="tagpulse-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tagpulse-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize a DataFrame in the checkpoint folder so later stages do not recompute its inputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
