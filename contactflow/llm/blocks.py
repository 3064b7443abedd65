"""Comparing all rows of equal key when a few keys hold very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, key: str, ident: Column, limit: int) -> DataFrame:
    """Deal rows to blocks so that each pair of rows of one key meets in exactly one of them.

    A key with more than ``limit`` rows is cut into slices, and each pair of
    slices makes a block of its own, so no block grows with its key.  Adds
    ``block`` (long), ``right`` (the row is in the second slice) and ``across``
    (only pairs of a left and a right row belong to this block).
    """
    heavy = (rows.groupBy(key).count().where(F.col("count") > limit)
             .select(key, F.ceil(F.col("count") / limit).cast("int").alias("slices")))
    cut = (rows.join(heavy, key, "left")
           .withColumn("slices", F.coalesce("slices", F.lit(1)))
           .withColumn("slice", F.pmod(F.xxhash64(ident), F.col("slices")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    return (cut.withColumn("block", F.xxhash64(key, F.least("slice", "other"), F.greatest("slice", "other")))
            .withColumn("right", F.col("slice") > F.col("other"))
            .withColumn("across", F.col("slice") != F.col("other"))
            .drop("slices", "slice", "other"))
