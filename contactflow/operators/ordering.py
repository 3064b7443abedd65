"""Dense row numbers in a global order without a single-partition window.

A ``row_number()`` over the whole table sorts every row in one task.  Here
rows are cut into ranges of the (unique) order column, each range is numbered
by its own window, and each range's offset is a running sum over the small
table of range sizes.  The result equals a global ``row_number()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of one range of the order column; a range is numbered by one task.
RANGE_WIDTH = 1 << 20


def add_section(df: DataFrame, order_col: str, starts: DataFrame, start_col: str,
                width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``start_col``: the highest start at or below each row's ``order_col``.

    Rows before every start are left out.  Starts and rows meet in ranges of
    the order column; a range without a start of its own takes the last one of
    the ranges before it.
    """
    both = (df.withColumn("_at", F.col(order_col)).withColumn("_row", F.lit(True))
            .unionByName(starts.select(start_col, F.col(start_col).alias("_at"), F.lit(False).alias("_row")),
                         allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_at") / F.lit(width)).cast("bigint")))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_bucket").agg(F.max(start_col).alias("_last"))
               .select("_bucket", F.max("_last").over(before).alias("_carried")))
    within = Window.partitionBy("_bucket").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn(start_col, F.max(start_col).over(within)).join(carried, "_bucket")
            .withColumn(start_col, F.coalesce(start_col, "_carried"))
            .where(F.col("_row") & F.col(start_col).isNotNull())
            .select(*df.columns, start_col))


def number_rows(df: DataFrame, order_col: str, out: str, start: int = 0,
                width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``out``: ``start`` plus the 0-based rank of each row by the unique ``order_col``."""
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.coalesce(F.sum("_size").over(Window.orderBy("_bucket")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1
    return (keyed.join(offsets, "_bucket")
            .withColumn(out, (F.col("_offset") + within + F.lit(start)).cast("bigint"))
            .drop("_bucket", "_offset"))
