"""Spark session helpers.

The settings here are the ones the jobs rely on: adaptive query execution with
skew-join splitting (one firm can hold a large share of all contacts), UTC
session time, and a checkpoint folder taken from the cluster's own setting.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

#: Settings every job expects; a cluster's own values for other keys are kept.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "contactflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any.

    Jobs cut long lineages by writing to this folder; it must be storage that
    every executor can reach, never a machine-local temporary folder.
    """
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        return cp
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which every executor can reach.

    This is the cluster's checkpoint folder.  Without one it is the warehouse
    folder, unless the session runs on several machines and that folder is
    local: each executor would then write to its own disk and later reads
    would miss rows, so this raises instead.
    """
    checkpoints = checkpoint_dir(spark)
    if checkpoints:
        return checkpoints.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
    if not one_machine and re.match(r"file:|/|(?![a-z0-9+.-]+:)", warehouse):
        raise ValueError(
            f"intermediate tables need a folder that all executors share, and {warehouse} is local: "
            "set spark.checkpoint.dir, or pass an output folder")
    return warehouse
