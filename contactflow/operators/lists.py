"""Final lists: channel labels, unions of verified rows and evidence picks, merges.

Positions in a list are explicit columns (never the physical row order), so
unions and merges stay deterministic on any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.ordering import number_rows

#: Default length of a merged list.
MERGE_LIMIT = 50


def verified_split(df: DataFrame) -> DataFrame:
    """Add ``part``: ``verified`` when ``verified`` is true, else ``unverified`` (null counts as false)."""
    return df.withColumn("part", F.when(F.coalesce(F.col("verified"), F.lit(False)), F.lit("verified"))
                         .otherwise(F.lit("unverified")))


def label_verified(verified: DataFrame) -> DataFrame:
    """Verified rows: their verification source as channel, confidence ``100%``."""
    return verified.withColumn("channel", F.col("verification_source")) \
        .withColumn("evidence_label", F.lit(None).cast("string")) \
        .withColumn("confidence_pct", F.lit("100%"))


def label_picks(picks: DataFrame) -> DataFrame:
    """Evidence picks: channel ``YouTube``, their evidence label, ``<score>%``."""
    return picks.withColumn("channel", F.lit("YouTube")) \
        .withColumn("evidence_label", F.col("evidence")) \
        .withColumn("confidence_pct", F.concat(F.col("evidence_score").cast("string"), F.lit("%")))


def evidence_union(verified: DataFrame, picks: DataFrame) -> DataFrame:
    """All verified rows (by ``source_order``) followed by all picks (by ``rank``), with ``position``.

    No dedup and no cap.  Verified rows are numbered by a range-partitioned
    count (no single-task window); picks continue after them.
    """
    # One order column for both lists: picks sort after every verified row.
    after = F.lit(1 << 62)
    both = (label_verified(verified).withColumn("_key", F.col("source_order"))
            .unionByName(label_picks(picks).withColumn("_key", after + F.col("rank")), allowMissingColumns=True))
    return (number_rows(both, "_key", "position", start=1)
            .withColumn("position", F.col("position").cast("int")).drop("_key"))


def priority_merge(first: DataFrame, second: DataFrame, n: int = MERGE_LIMIT,
                   keys=("name", "company")) -> DataFrame:
    """Concatenate two ordered lists, keep the first row per exact key, take the first ``n``.

    Each input carries ``_order`` (its position within its list).  The first
    list wins on a repeated (case-sensitive, null-equal) key.
    """
    both = (first.withColumn("_list", F.lit(1))
            .unionByName(second.withColumn("_list", F.lit(2)), allowMissingColumns=True))
    order = [F.col("_list").asc(), F.col("_order").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    kept = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    top = kept.orderBy(*order).limit(n)
    # Numbering the at most n kept rows is a single small task.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n(df: DataFrame, n: int = MERGE_LIMIT, order_col: str = "source_order") -> DataFrame:
    """The ``n`` rows with the lowest ``order_col`` (a top-n, planned as ``TakeOrderedAndProject``)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)
