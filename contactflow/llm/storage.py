"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contactflow.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table; no two calls give the same one."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and return it as read back.

    What is built on the result starts from the files, so an executor that is
    lost later costs only its own tasks, not the steps before.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_fewer_rows(spark: SparkSession, rows: int = 2000, size: str = "8m") -> None:
    """Have Spark send Python at most this many rows, or little more than this size, at once.

    Each row holds a whole text, and texts can be long.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
