"""Document fingerprints from closed syncmers, in Spark SQL functions only.

A run of characters is kept where the smallest hash among the short pieces
inside it is that of its first or its last piece.  Whether a run is kept
depends on that run alone, not on its neighbours, so texts that share a passage
share its anchors wherever the passage stands, and edits elsewhere leave them
as they are.  Characters serve every script, with or without spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Characters in a piece, and pieces in a run of 24 characters; of these runs about one in ten is kept.
PIECE, PIECES = 4, 21
#: Characters in a short run; of these about two in five are kept.
SHORT_RUN = 5
#: Texts of fewer characters have anchors of short runs too, the fewer the longer the text.
FADE = 200


def _let(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _closed(hashes: Column, pieces: int, step: int = 1) -> Column:
    """Hashes of the runs of ``pieces`` pieces whose smallest is the first or the last; every ``step``-th piece covers a run."""
    def anchor(first: Column, i: Column) -> Column:
        last = F.get(hashes, i + (pieces - 1))

        def smallest(end: Column) -> Column:
            # Nested to the right, so that the first larger piece ends the comparison.
            return reduce(lambda rest, here: here & rest, [end <= F.get(hashes, i + j) for j in range(pieces - 2, 0, -1)])

        return F.when(F.when(first <= last, smallest(first)).otherwise(smallest(last)),
                      F.hash(*[F.get(hashes, i + j) for j in range(0, pieces, step)]))

    # Where a run would go past the end its last piece is null, and so is the anchor.
    return F.array_compact(F.transform(hashes, anchor))


def anchors(text: Column) -> Column:
    """Hashes of the closed syncmers of a text, in its order.

    A stretch of ASCII white space counts as one space.  Long runs of
    characters serve texts of every length.  A text of fewer than ``FADE``
    characters holds few of them, so anchors of short runs follow; which of
    these are left out grows evenly with the length, so texts of nearly the
    same length stay comparable.  A text in which no run is kept has one anchor
    for all of it; a null text or one of white space only has none.
    """
    clean = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]++", " "))

    def of_characters(hashes: Column) -> Column:
        size = F.size(hashes)
        pieces = F.transform(hashes, lambda h, i: F.when(i <= size - PIECE, F.hash(h, *[F.get(hashes, i + j) for j in range(1, PIECE)])))
        long = _let(pieces, lambda p: _closed(p, PIECES, PIECE))
        short = F.filter(_closed(hashes, SHORT_RUN), lambda h: F.pmod(h, F.lit(FADE)) >= size)
        whole = F.array(F.aggregate(hashes, F.lit(0), lambda a, b: F.hash(a, b)))
        return _let(F.when(size < FADE, F.concat(long, short)).otherwise(long), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    hashes = F.transform(F.split(clean, ""), lambda c: F.hash(c))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), _let(hashes, of_characters)).otherwise(F.array().cast("array<int>"))


def fingerprint(found: Column) -> Column:
    """Anchors as text."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of two texts' different anchors that both texts have, from 0 to 1; 1 if neither has any."""
    common, each = F.size(F.array_intersect(a, b)), F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(each == 0, 1.0).otherwise(2 * common / each)


def in_place(a: Column, b: Column) -> Column:
    """How many anchors of ``a`` stand at the same place in ``b``, counted from the start.

    Texts that begin alike agree there up to the first difference.
    """
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)).cast("long")


#: Rows in a range that one task works on.
RANGE_ROWS = 20_000


def with_next(docs: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row values of the row that follows by ``order``; the first row follows the last.

    ``columns`` names the new columns and the ones they come from.  Rows are cut
    into ranges at values that occur, and the first row of each range is also
    shown to the range before it, so no range needs to hold all rows, and their
    number grows with the rows.  Rows with a null ``order`` come last; which of
    several rows with an equal or null ``order`` comes first is left open.
    """
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // RANGE_ROWS)
    low, found = docs.agg(F.min(order), F.percentile_approx(order, [i / parts for i in range(1, parts)], 10_000)).first()
    cuts = sorted({c for c in found or [] if c > low})
    edges = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{docs.schema[order].dataType.simpleString()}>")
    here = F.when(F.col(order).isNull(), len(cuts)).otherwise(F.size(F.filter(edges, lambda c: c <= F.col(order))))

    def show(place: Column, guest: bool) -> Column:
        return F.struct(place.alias("range"), F.lit(guest).alias("guest"))

    shown = (F.when(F.array_contains(edges, F.col(order)), F.array(show(here, False), show(here - 1, True)))
             .when(F.col(order) == F.lit(low), F.array(show(here, False), show(F.lit(len(cuts)), True)))
             .otherwise(F.array(show(here, False))))
    following = Window.partitionBy("_shown.range").orderBy("_shown.guest", F.col(order).asc_nulls_last())
    return (docs.withColumn("_shown", F.explode(shown))
            .select("*", *[F.lead(old).over(following).alias(new) for new, old in columns.items()])
            .where(~F.col("_shown.guest")).drop("_shown"))
