"""Deduplication of contact rows.

:func:`dedup_best` merges the many spellings of one person at one firm:
rows are grouped by a normalised name key and company key, and the most
complete row (ties to the earliest) survives with its original text.
:func:`dedup_first` keeps the first row per exact name and company.

Both are ``row_number() == 1`` windows.  Spark plans them with a partial
``WindowGroupLimit`` before the shuffle, so every map task already reduces a
group to one row; a hot key that holds a third of all rows therefore ships
only one row per map task, not the whole group.  ``dropDuplicates`` is not
used because it keeps an arbitrary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.text import company_key, filled, name_key

#: Contact fields counted by :func:`completeness`.
CONTACT_FIELDS = ("name", "title", "company", "video_url")


def add_name_key(df: DataFrame, name_col: str = "name", out: str = "name_key") -> DataFrame:
    return df.withColumn(out, name_key(F.col(name_col)))


def add_company_key(df: DataFrame, company_col: str = "company", out: str = "company_key") -> DataFrame:
    return df.withColumn(out, company_key(F.col(company_col)))


def completeness(df: DataFrame, fields=CONTACT_FIELDS, out: str = "filled") -> DataFrame:
    """Add the number of ``fields`` that are neither null nor ``''`` (absent columns count 0)."""
    present = [f for f in fields if f in df.columns]
    total = F.lit(0)
    for f in present:
        total = total + filled(F.col(f))
    return df.withColumn(out, total.cast("int"))


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (which must end in a unique column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_best(df: DataFrame, order_col: str = "source_order", company: Column | None = None,
               within: tuple[str, ...] = ()) -> DataFrame:
    """One row per name key and company key: most complete, then earliest.

    ``company`` replaces the usual company key.  ``within`` names columns whose
    values are deduplicated apart from each other.

    All input columns pass through unchanged; the helper key columns are
    dropped.  Idempotent, and independent of partitioning because the sort key
    ends with the unique ``order_col``.
    """
    cols = df.columns
    firm = company_key("company") if company is None else company
    keyed = completeness(add_name_key(df, out="_nk").withColumn("_ck", firm), out="_filled")
    best = keep_first(keyed, [*within, "_nk", "_ck"], [F.col("_filled").desc(), F.col(order_col).asc()])
    return best.select(*cols)


def dedup_first(df: DataFrame, keys=("name", "company"), order_col: str = "source_order") -> DataFrame:
    """One row per exact (case-sensitive) key; null equals null and differs from ``''``."""
    return keep_first(df, list(keys), [F.col(order_col).asc()])


def update_list(existing: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Merge uploaded contacts into a list that holds one row per name and company key.

    ``existing`` has ``source_order``, ``uploaded`` has ``line_no``; both have
    the contact fields.  The more complete row wins, the existing one on a tie,
    and of several uploaded rows the first.  ``change`` says ``kept``,
    ``replaced`` or ``added``.  Merging the same upload again changes nothing.
    """
    def keyed(df: DataFrame, order: str) -> DataFrame:
        return completeness(add_company_key(add_name_key(df)), out="filled").select(
            "name_key", "company_key", F.struct("filled", order, *CONTACT_FIELDS).alias(order))

    best = keep_first(keyed(uploaded, "line_no"), ["name_key", "company_key"],
                      [F.col("line_no.filled").desc(), F.col("line_no.line_no").asc()])
    both = keyed(existing, "source_order").withColumnRenamed("source_order", "old").join(
        best.withColumnRenamed("line_no", "new"), ["name_key", "company_key"], "full")
    wins = F.col("old").isNull() | F.coalesce(F.col("new.filled") > F.col("old.filled"), F.lit(False))
    return both.select(
        F.col("old.source_order").alias("source_order"), F.when(wins, F.col("new.line_no")).alias("line_no"),
        *[F.when(wins, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in CONTACT_FIELDS],
        F.when(~wins, "kept").when(F.col("old").isNotNull(), "replaced").otherwise("added").alias("change"))


def duplicate_groups(df: DataFrame, order_col: str = "source_order") -> DataFrame:
    """Groups merged by :func:`dedup_best` with more than one row.

    One aggregation pass: the group size is a count and the survivor is the
    minimum of ``(-filled, order)``, both combined map-side before the shuffle.
    """
    keyed = completeness(add_company_key(add_name_key(df)), out="_filled")
    grouped = keyed.groupBy("name_key", "company_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct((-F.col("_filled")).alias("neg_filled"), F.col(order_col).alias("o"))).alias("_best"),
    )
    return (grouped.where(F.col("rows") > 1)
            .select("name_key", "company_key", "rows",
                    F.col("_best.o").alias("survivor_order"),
                    (F.col("rows") - 1).alias("removed")))
