"""Manual review: search links, the review sheet, and applying its answers.

People verify employment by hand in a sheet exported from the contact table;
the filled sheet is read back as ``review_overrides`` and applied with an
equi-join on a normalised (name, company) key.  Overrides are reduced to one
winner per key before the join, so a repeated review never multiplies
contacts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import strip_ws
from contactflow.functions.urls import percent_encode
from contactflow.sources.tables import require_columns

#: People-search page the review link points to; the query text is appended.
SEARCH_PREFIX = "https://www.linkedin.com/search/results/all/?keywords="

#: Answers that verify a contact (after trimming and lower-casing).
TRUTHY = ("yes", "true", "y", "1")

#: Stamp used when an override carries no date of its own.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

VERIFICATION_COLUMNS = ("verified", "verification_source", "verified_at")


def search_url(name: Column, company: Column) -> Column:
    """Percent-encoded people-search link for ``name + ' ' + company`` (null as ``''``)."""
    q = F.concat(F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(company, F.lit("")))
    return F.concat(F.lit(SEARCH_PREFIX), percent_encode(q))


def review_key(c: Column) -> Column:
    """Trimmed, lower-cased text; null as ``''``."""
    return F.lower(strip_ws(F.coalesce(c, F.lit(""))))


def is_truthy(c: Column) -> Column:
    return F.coalesce(review_key(c).isin(*TRUTHY), F.lit(False))


def review_sheet(contacts: DataFrame) -> DataFrame:
    """The six-column sheet (plus ``source_order``) people fill in to verify employment."""
    return contacts.select(
        "source_order", "name", "company",
        search_url(F.col("name"), F.col("company")).alias("search_url"),
        F.lit(None).cast("string").alias("verification_source"),
        F.lit("no").alias("verified"),
        F.lit(None).cast("date").alias("verified_at"),
    )


def sheet_overrides(sheet: DataFrame) -> DataFrame:
    """A filled review sheet, read as text, in the form of review overrides.

    Only name, company and verified are required.  The sheet's ``source_order``
    decides between several answers; a date that can't be read is null.
    """
    require_columns(sheet, ["name", "company", "verified"], "review sheet")

    def of(name: str, kind: str) -> Column:
        return F.expr(f"try_cast({name} as {kind})" if name in sheet.columns else f"cast(null as {kind})")

    return sheet.select(of("source_order", "bigint").alias("review_id"), "name", "company", "verified",
                        of("verification_source", "string").alias("verification_source"),
                        of("verified_at", "date").alias("verified_at"))


def sheet_rows(contacts: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add ``sheet_rows``: how many rows of the sheet have the contact's name and company."""
    counts = (sheet.groupBy(review_key(F.col("name")).alias("_kn"), review_key(F.col("company")).alias("_kc"))
              .agg(F.count("*").alias("_rows")))
    joined = (contacts.withColumn("_kn", review_key(F.col("name"))).withColumn("_kc", review_key(F.col("company")))
              .join(counts, ["_kn", "_kc"], "left"))
    return joined.select(*contacts.columns, F.coalesce("_rows", F.lit(0)).cast("bigint").alias("sheet_rows"))


def winning_overrides(overrides: DataFrame) -> DataFrame:
    """Per key, the truthy override with the lowest ``review_id``: its source and date."""
    require_columns(overrides, ["name", "company", "verified"], "review sheet")
    src = F.col("verification_source") if "verification_source" in overrides.columns else F.lit(None).cast("string")
    at = F.col("verified_at") if "verified_at" in overrides.columns else F.lit(None).cast("date")
    order = F.col("review_id") if "review_id" in overrides.columns else F.lit(0)
    return (overrides.where(is_truthy(F.col("verified")))
            .select(review_key(F.col("name")).alias("_kn"), review_key(F.col("company")).alias("_kc"),
                    F.struct(order.alias("review_id"), src.alias("source"), at.alias("at")).alias("_o"))
            .groupBy("_kn", "_kc")
            .agg(F.min("_o").alias("_o")))


def override_apply(contacts: DataFrame, overrides: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mark contacts verified from the review sheet; every row starts unverified.

    One row per contact, none added or lost.  A matched contact gets
    ``verified`` true, the override's trimmed source (null when empty) and its
    date, else ``as_of``.
    """
    wins = winning_overrides(overrides)
    base = contacts.drop(*[c for c in VERIFICATION_COLUMNS if c in contacts.columns])
    cols = base.columns
    keyed = (base.withColumn("_kn", review_key(F.col("name")))
             .withColumn("_kc", review_key(F.col("company"))))
    joined = keyed.join(wins, ["_kn", "_kc"], "left")
    matched = F.col("_o").isNotNull()
    source = F.nullif(strip_ws(F.col("_o.source")), F.lit(""))
    return joined.select(
        *cols,
        matched.alias("verified"),
        F.when(matched, source).alias("verification_source"),
        F.when(matched, F.coalesce(F.col("_o.at"), F.lit(as_of))).alias("verified_at"),
    )


def override_audit(overrides: DataFrame, contacts: DataFrame) -> DataFrame:
    """Outcome of every review row: applied, superseded, ignored or unmatched.

    Contacts are counted per key in one map-side-combined aggregate; the
    winning review per key comes from :func:`winning_overrides`.
    """
    counts = (contacts.select(review_key(F.col("name")).alias("_kn"), review_key(F.col("company")).alias("_kc"))
              .groupBy("_kn", "_kc").agg(F.count(F.lit(1)).alias("_matched")))
    wins = winning_overrides(overrides).select("_kn", "_kc", F.col("_o.review_id").alias("_win"))
    keyed = overrides.select("review_id", "verified",
                             review_key(F.col("name")).alias("_kn"), review_key(F.col("company")).alias("_kc"))
    joined = keyed.join(counts, ["_kn", "_kc"], "left").join(wins, ["_kn", "_kc"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(0)).cast("bigint")
    outcome = (F.when(matched == 0, F.lit("unmatched"))
               .when(~is_truthy(F.col("verified")), F.lit("ignored"))
               .when(F.col("review_id") == F.col("_win"), F.lit("applied"))
               .otherwise(F.lit("superseded")))
    return joined.select("review_id", outcome.alias("outcome"), matched.alias("matched_rows"))
