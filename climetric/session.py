"""Session settings the jobs are written for, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes and splits skewed join partitions;
# UTC keeps dates stable; ANSI mode stays on and parsing uses try_* functions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "climetric", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_output_root(spark: SparkSession) -> str:
    """A fresh folder for a job's outputs, under a location the whole cluster sees.

    That is the session's checkpoint folder.  Only a session that runs in one
    process (``local[...]``) may do without: it uses its warehouse folder.  On
    a cluster that folder can lie on one machine, so a missing setting is an
    error there.  Each call returns a new subfolder, so reruns never collide.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share, or name an output folder")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/climetric-out/{uuid.uuid4().hex}"
