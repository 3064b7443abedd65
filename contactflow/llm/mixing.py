"""Mixing sources to target weights by repeating documents.

Tokens are summed per source, each source gets a repetition rate, and each
document is taken floor(rate) times plus once more with a probability equal to
the rate's fraction, drawn from a hash of its id.  Of the rates next to target
/ size, the one whose draws come nearest to the target is taken, so that a
source of few or uneven documents meets its target too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contactflow.llm.storage import save


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Number the rows of ``sources`` (source) by code point, null last, and repeat ``weights`` over them.

    Positions come from a range-partitioned sort: each part counts its own
    rows, and only the parts' counts are summed up in order.
    """
    parts = save(sources.repartitionByRange(F.col("source").asc_nulls_last())
                 .withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (parts.withColumn("inside", inside).join(earlier, "part")
            .select("source", F.get(cycle, F.pmod(F.col("earlier") + F.col("inside") - 1, F.lit(len(weights))).cast("int")).alias("weight")))


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Share ``share`` times all tokens among sources by weight, each at most ``most`` times its own.

    ``sources`` holds ``source, source_size, weight``.  What a capped source
    can't take goes to the others by weight, until none is above its cap.  Only
    the sums that each pass needs come back to the caller.  Adds ``target``.
    """
    cap = F.col("source_size") * F.lit(float(most))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        taken, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = max(0.0, total - (taken or 0.0)) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = raised


#: Draws are whole numbers below this; the first step of the search for a rate looks at so many ranges of them.
DRAWS, RANGES = 1 << 40, 4096


def draw(seed: int = 7) -> Column:
    """A document's draw from its ``doc_id``, or from its ``text`` where that is null."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(DRAWS))


def rates(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often documents of each source are taken: ``source, source_size, target, whole, below``.

    Each document is taken ``whole`` times, and once more if its :func:`draw` is
    less than ``below``.  Draws are summed up by range first; only documents of
    the range in which a source meets its target are looked at one by one.
    """
    sized = save(docs.select("source", draw(seed).alias("draw"), word_count(F.col("text")).alias("size")), "sizes")
    sums = save(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    weighted = sums.join(cyclic_weights(sums.select("source"), weights).withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    aimed = save(targets(save(weighted, "source_weights"), share, most).withColumn("whole", F.floor(rate))
                 .withColumn("more", F.col("target") - F.col("whole") * F.col("source_size")), "source_targets")
    wanted = aimed.where("more > 0").select(F.col("source").alias("s"), "more")

    def crossing(parts: DataFrame, by: str, before: Column) -> DataFrame:
        """For each source the row of ``parts`` (source, by, size) in which the sum of sizes reaches what is wanted."""
        running = Window.partitionBy("source").orderBy(by)
        return (parts.withColumn("after", F.sum("size").over(running) + before).join(wanted, F.col("source").eqNullSafe(F.col("s")))
                .where((F.col("after") >= F.col("more")) & (F.col("after") - F.col("size") < F.col("more"))))

    ranges = sized.groupBy("source", F.floor(F.col("draw") / (DRAWS // RANGES)).alias("range")).agg(F.sum("size").alias("size"))
    there = crossing(ranges, "range", F.lit(0)).select(F.col("s").alias("of"), "range", (F.col("after") - F.col("size")).alias("before"))
    near = (sized.join(there, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("draw") / (DRAWS // RANGES)) == F.col("range")))
            .groupBy("source", "draw", "before").agg(F.sum("size").alias("size")))
    # The last document counts if the sum is nearer to what is wanted with it than without.
    nearer = F.col("after") - F.col("more") < F.col("more") - (F.col("after") - F.col("size"))
    last = crossing(near, "draw", F.col("before")).select(F.col("s").alias("of"), (F.col("draw") + nearer.cast("long")).alias("below"))
    # Where rounding keeps the sum from reaching what is wanted, all documents are taken once more.
    found = aimed.join(last, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "below", F.coalesce("below", F.when(F.col("more") > 0, F.lit(DRAWS)).otherwise(0)))
    return save(found.select("source", "source_size", "target", "whole", "below"), "rates")


def copies(seed: int = 7) -> Column:
    """How often a document is taken, on its row joined with its source's :func:`rates`."""
    return F.col("whole") + (draw(seed) < F.col("below")).cast("long")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Decide how often each document of ``docs`` (doc_id, source, text) is taken.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    input row; a null text has size 0, null is a source like any other.  The
    same rows give the same copies again; rows that repeat a doc_id are drawn
    alike.  A source without words has rate 0.
    """
    by_source = rates(docs, weights, share, most, seed).withColumnRenamed("source", "s")
    return (docs.select("doc_id", "source", "text").join(by_source, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "source", word_count(F.col("text")).alias("size"), "source_size", "target", copies(seed).alias("copies")))
