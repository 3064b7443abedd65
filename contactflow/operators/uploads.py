"""Uploaded files over time: mergeable profiles, and the titles that contacts had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.text import company_key, is_blank, name_key, squeeze, strip_ws
from contactflow.operators.titles import TITLE_PLACEHOLDERS, is_senior_title

#: Size of the distinct-count sketches as a power of two: a standard error below 1%.
DISTINCT_SIZE = 14


def profiles(contacts: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row of counts and sketches per upload with an arrival time, files without contacts included.

    ``contacts`` has ``first_line, line_no, name, title, company``.  Profiles of
    any uploads can be merged later without their contacts: distinct names and
    companies are counted from HyperLogLog sketches, and the median title
    length from a quantile sketch.
    """
    def distinct(key):
        return F.hll_sketch_agg(F.when(key != "", key), DISTINCT_SIZE)

    # Files without a contact keep a row of nulls, which gives them sketches of the same size as the others'.
    arrived = uploads.where(F.col("uploaded_at").isNotNull()).select("first_line", F.to_date("uploaded_at").alias("day"))
    blank = is_blank("title")
    return arrived.join(contacts, "first_line", "left").groupBy("first_line", "day").agg(
        F.count("line_no").alias("contacts"), F.count_if(blank & F.col("line_no").isNotNull()).alias("untitled"),
        distinct(name_key("name")).alias("speakers"), distinct(company_key("company")).alias("companies"),
        F.kll_sketch_agg_bigint(F.when(~blank, F.length("title").cast("bigint"))).alias("title_lengths"))


def merged_profiles(saved: DataFrame, days: int = 30) -> DataFrame:
    """Figures of each day with an upload and the ``days`` - 1 days before, from saved :func:`profiles` alone."""
    def merged(df: DataFrame, uploads) -> DataFrame:
        return df.groupBy("day").agg(
            uploads.alias("uploads"), F.sum("contacts").alias("contacts"), F.sum("untitled").alias("untitled"),
            F.hll_union_agg("speakers").alias("speakers"), F.hll_union_agg("companies").alias("companies"),
            F.kll_merge_agg_bigint("title_lengths").alias("title_lengths"))

    daily = merged(saved, F.count("*"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.withColumn("_ahead", ahead).withColumn("day", F.date_add("day", F.col("_ahead"))).join(daily.select("day"), "day", "left_semi")
    figures = merged(spread, F.sum("uploads"))
    estimate = lambda c: F.hll_sketch_estimate(c).cast("double").alias(c)
    some = F.kll_sketch_get_n_bigint("title_lengths") > 0
    return figures.select("day", "uploads", "contacts", "untitled", estimate("speakers"), estimate("companies"),
                          F.when(some, F.kll_sketch_get_quantile_bigint("title_lengths", F.lit(0.5))).cast("int").alias("title_length"))


def title_history(contacts: DataFrame, uploads: DataFrame) -> DataFrame:
    """The titles of each contact over all uploads, with the time each was valid.

    ``contacts`` has ``first_line, line_no, name, title, company``; a contact is
    a name key and a company key.  Of several lines in one upload the last
    counts.  A new period starts where the title differs from that of the
    upload before, apart from case and white space; uploads without an arrival
    time and lines without a name or title are left out.
    """
    given = contacts.where(~is_blank("title") & ~strip_ws("title").isin(*TITLE_PLACEHOLDERS))
    lines = (given.withColumns({"name_key": name_key("name"), "company_key": company_key("company")}).where("name_key <> ''")
             .groupBy("name_key", "company_key", "first_line").agg(F.max(F.struct("line_no", "title")).alias("last"))
             .join(uploads.select("first_line", "uploaded_at").where(F.col("uploaded_at").isNotNull()), "first_line")
             .withColumns({"title": F.col("last.title"), "same": F.lower(squeeze("last.title"))}))
    contact = Window.partitionBy("name_key", "company_key").orderBy("uploaded_at", "first_line")
    starts = F.coalesce(F.lag("same").over(contact) != F.col("same"), F.lit(True))
    periods = (lines.withColumn("_new", starts.cast("int")).withColumn("_period", F.sum("_new").over(contact))
               .groupBy("name_key", "company_key", "_period").agg(
                   F.min(F.struct("uploaded_at", "first_line", "title")).alias("first"), F.count("*").alias("uploads")))
    following = Window.partitionBy("name_key", "company_key").orderBy("_period")
    return periods.select("name_key", "company_key", "first.first_line", "first.title", is_senior_title("first.title").alias("senior"),
                          F.col("first.uploaded_at").alias("valid_from"), F.lead("first.uploaded_at").over(following).alias("valid_to"), "uploads")
