"""Writing stage tables, review sheets and reports.

Stage tables are Parquet; sheets meant for people are CSV with a header.
Writes overwrite their target so that a re-run of a stage replaces its output
atomically per folder.  Reading a written table back cuts the lineage of long
plans, which is how the stage-by-stage workflow restarts after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contactflow.session import shared_dir
from contactflow.sources.tables import SHEET_FORMAT


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, order_by: str | None = None, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, all values quoted and ``""`` escapes.

    ``order_by`` sorts the output globally (range-partitioned, so part files
    are in order); ``single_file`` is for small sheets meant for people only.
    """
    out = df.orderBy(order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**SHEET_FORMAT, quoteAll=True).csv(path)


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job writes its tables: ``out_dir``, or else a new folder that all executors share."""
    return out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/contactflow/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it several times.

    The rows are written to the shared folder and read back, so a lost executor
    never costs the steps before.
    """
    path = output_dir(df.sparkSession, None, "rows")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
