"""Periods in which a host was down, from the fetch log, and what fell into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.companies import host_of
from contactflow.sources.sinks import materialize


def add_last(df: DataFrame, by: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows before each row with the same ``by``.

    ``order`` starts with a timestamp.  Each hour is looked through on its own,
    and starts from the largest value of the hours before, so a ``by`` that
    holds very many rows isn't gathered in one task.
    """
    timed = df.withColumns({"_hour": F.date_trunc("hour", order[0]), "_value": value})
    earlier = Window.partitionBy(by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(by, "_hour").agg(F.max("_value").alias("_value"))
               .select(F.col(by).alias("_by"), F.col("_hour").alias("_at"), F.max("_value").over(earlier).alias("_carried")))
    within = Window.partitionBy(by, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (timed.withColumn(out, F.max("_value").over(within))
            .join(carried, (F.col(by) == F.col("_by")) & (F.col("_hour") == F.col("_at")))
            .select(*df.columns, F.coalesce(out, "_carried").alias(out)))


def host_outages(snapshot: DataFrame) -> DataFrame:
    """Each longest series of a host's failed fetches without a good one between them.

    A fetch fails without a status, with 429 or with 500 and above; url and
    attempt identify it, so repeated log rows count once.  Failures at the
    moment of a good fetch of the host don't count.  Returns ``host, down_from,
    down_until`` (the next good fetch, null if none followed) and ``fetches``.
    """
    fetches = (snapshot.groupBy("url", "attempt").agg(F.min(F.struct("fetched_at", "status")).alias("f"))
               .select(host_of("url").alias("host"), F.col("f.fetched_at").alias("at"),
                       (F.col("f.status").isNull() | (F.col("f.status") == 429) | (F.col("f.status") >= 500)).alias("down")))
    moments = fetches.groupBy("host", "at").agg(F.bool_and("down").alias("down"), F.count_if("down").alias("fetches"))
    # Between two good fetches there is one outage at most, and the second one ends it.
    since = add_last(moments, "host", ["at"], F.when(~F.col("down"), F.col("at")), "since")
    return (since.groupBy("host", "since").agg(
        F.min(F.when(F.col("down"), F.col("at"))).alias("down_from"), F.min(F.when(~F.col("down"), F.col("at"))).alias("down_until"),
        F.sum(F.when(F.col("down"), F.col("fetches"))).alias("fetches"))
        .where(F.col("down_from").isNotNull()).drop("since"))


def affected(outages: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``affected_contacts``: the sum of ``n`` over the ``visits`` (host, at, n) that fall into each outage.

    A host's outages don't overlap, so each visit is given the last one that
    began by then and counts if that one hadn't ended.
    """
    outages = materialize(outages)
    starts = outages.select("host", F.col("down_from").alias("at"), F.lit(0).alias("late"), F.struct("down_from", "down_until").alias("outage"))
    both = starts.unionByName(visits.select("host", "at", F.lit(1).alias("late"), "n"), allowMissingColumns=True)
    hit = (add_last(both, "host", ["at", "late"], F.col("outage"), "during").where("late = 1")
           .where(F.col("during.down_until").isNull() | (F.col("at") < F.col("during.down_until")))
           .groupBy("host", "during.down_from").agg(F.sum("n").alias("n")))
    return (outages.join(hit, ["host", "down_from"], "left")
            .select(*outages.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias("affected_contacts")))
