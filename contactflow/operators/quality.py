"""Scoring, tiered selection and the data-quality report.

Selection is a top-n by (tier rank, score, source_order): Spark plans it as
``TakeOrderedAndProject``, so every task keeps only its best n rows and the
driver merges a few hundred rows, whatever the table size.  Report figures
are global aggregates computed in one pass each and combined map-side.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.text import strip_ws
from contactflow.sources.sinks import materialize
from contactflow.sources.tables import require_columns

#: Selection tiers, best first.
TIERS = ("strict", "A", "B", "C", "fallback")

#: Default size of the shortlist.
DEFAULT_TARGET = 50

#: Title substrings (any case) that earn the title point.
TITLE_BONUS_TERMS = ("Chief", "CEO", "COO", "CMO", "CFO", "CTO", "CRO", "CPO", "President",
                     "SVP", "EVP", "Managing Director", "Founder")

#: Columns the shortlist and report rely on.
REQUIRED_COLUMNS = ("name", "title", "company", "website", "website_source", "email_1", "email_2")

#: Shape of a well-formed address.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def score(df: DataFrame) -> Column:
    """Weighted evidence score from 0 to 10."""
    title = F.lower(F.coalesce(_col_or_null(df, "title"), F.lit("")))
    bonus = F.lit(False)
    for term in TITLE_BONUS_TERMS:
        bonus = bonus | F.contains(title, F.lit(term.lower()))
    verified = F.coalesce(F.col("verified"), F.lit(False)) if "verified" in df.columns else F.lit(False)
    pts = (F.when(F.coalesce(F.contains(_col_or_null(df, "website_source"), F.lit("https")), F.lit(False)), 2).otherwise(0)
           + F.when(F.coalesce(F.contains(_col_or_null(df, "website"), F.lit("https")), F.lit(False)), 2).otherwise(0)
           + F.when(verified, 3).otherwise(0)
           + F.when(_present(_col_or_null(df, "email_1")) & _present(_col_or_null(df, "email_2")), 2).otherwise(0)
           + F.when(bonus, 1).otherwise(0))
    return pts.cast("int")


def tier(df: DataFrame) -> Column:
    """The first selection tier a row meets; null without an e-mail (never selected)."""
    n = (F.when(_present(_col_or_null(df, "email_1")), 1).otherwise(0)
         + F.when(_present(_col_or_null(df, "email_2")), 1).otherwise(0))
    site = _present(_col_or_null(df, "website"))
    v = F.coalesce(F.col("verified"), F.lit(False)) if "verified" in df.columns else F.lit(False)
    return (F.when(v & (n == 2) & site, F.lit("strict"))
            .when(v & (n >= 1) & site, F.lit("A"))
            .when(v & (n >= 1), F.lit("B"))
            .when(~v & (n == 2) & site, F.lit("C"))
            .when(n >= 1, F.lit("fallback")))


def tier_rank(c: Column) -> Column:
    rank = F.lit(None).cast("int")
    expr = None
    for i, t in enumerate(TIERS, start=1):
        expr = (F.when(c == t, F.lit(i)) if expr is None else expr.when(c == t, F.lit(i)))
    return expr.otherwise(rank)


def add_tier_and_score(df: DataFrame) -> DataFrame:
    return df.withColumn("tier", tier(df)).withColumn("score", score(df))


def tiered_top_n(df: DataFrame, n: int = DEFAULT_TARGET) -> DataFrame:
    """The best ``n`` rows by tier rank, score (descending) and ``source_order``, with ``rank``.

    Raises :class:`~contactflow.sources.tables.MissingInputError` when a
    required column is absent.  Rows without an e-mail are never chosen.
    """
    require_columns(df, ("source_order",) + REQUIRED_COLUMNS, "shortlist input")
    scored = add_tier_and_score(df) if "tier" not in df.columns else df
    order = [tier_rank(F.col("tier")).asc(), F.col("score").desc(), F.col("source_order").asc()]
    chosen = scored.where(F.col("tier").isNotNull()).orderBy(*order).limit(n)
    # Numbering the at most n chosen rows is a single small task.
    return chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def balanced_shortlist(scored: DataFrame, per_company: int = 3, per_video: int = 1, per_tier: int = 200) -> DataFrame:
    """The best contacts while no company, video or tier takes more than its share, with ``rank`` in order of choice.

    Contacts are gone through by tier, score (descending) and ``source_order``,
    and one is chosen unless that breaks a limit.  Limits only ever get
    tighter, so the search reads on in rounds: each takes the next few hundred
    contacts whose company and video have room left, and chooses among them.
    Only those rows come to the driver, at most ``per_tier`` times five in a
    round, whatever the table's size.  Blank companies and videos that aren't
    links have no limit.
    """
    firm, video = F.lower(strip_ws("company")), F.when(F.col("video_url").startswith("http"), F.col("video_url"))
    keyed = materialize(scored.where(F.col("tier").isNotNull()).select(
        "source_order", "tier", "score", F.when(firm != "", firm).alias("_firm"), video.alias("_video")))
    order, taken = [F.col("score").desc(), F.col("source_order").asc()], {"_firm": Counter(), "_video": Counter()}
    limits, chosen = {"_firm": per_company, "_video": per_video}, []
    for name in TIERS:
        left, ahead = per_tier, keyed.where(F.col("tier") == name)
        while left:
            open_ = ahead
            for column, count in taken.items():
                full = [value for value, n in count.items() if n >= limits[column]]
                open_ = open_.where(F.col(column).isNull() | ~F.col(column).isin(full)) if full else open_
            batch = open_.orderBy(*order).limit(5 * per_tier).collect()
            if not batch:
                break
            for row in batch:
                keys = [c for c in taken if row[c] is not None]
                if left and all(taken[c][row[c]] < limits[c] for c in keys):
                    chosen.append((row["source_order"], len(chosen) + 1))
                    left -= 1
                    for c in keys:
                        taken[c][row[c]] += 1
            last = batch[-1]
            ahead = ahead.where((F.col("score") < last["score"]) | ((F.col("score") == last["score"]) & (F.col("source_order") > last["source_order"])))
    ranks = scored.sparkSession.createDataFrame(chosen, "source_order bigint, rank int")
    return scored.join(F.broadcast(ranks), "source_order")  # five tiers' places at most


def tier_counts(shortlist: DataFrame) -> DataFrame:
    """Exactly one row per tier with its number of chosen rows (zeros included)."""
    counts = shortlist.agg(*[F.count_if(F.col("tier") == t).alias(t) for t in TIERS])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("tier"), F.lit(i).alias("tier_rank"), F.col(f"`{t}`").alias("selected"))
        for i, t in enumerate(TIERS, start=1)])).alias("r"))
    return stacked.select("r.tier", F.col("r.tier_rank").cast("int").alias("tier_rank"),
                          F.col("r.selected").cast("bigint").alias("selected"))


def invalid_email_count(df: DataFrame) -> DataFrame:
    """``checked`` non-empty addresses and how many are ``invalid`` (both e-mail columns)."""
    vals = [F.trim(_col_or_null(df, c)) for c in ("email_1", "email_2")]
    checked = sum((F.when(_present(v), 1).otherwise(0) for v in vals), F.lit(0))
    bad = sum((F.when(_present(v) & ~v.rlike(EMAIL_PATTERN), 1).otherwise(0) for v in vals), F.lit(0))
    return df.agg(F.sum(checked).cast("bigint").alias("checked"),
                  F.sum(bad).cast("bigint").alias("invalid")).na.fill(0)


def domain_mismatch_count(df: DataFrame) -> DataFrame:
    """Rows compared, and those whose first address's domain does not end with the website's site."""
    website = _col_or_null(df, "website")
    email = _col_or_null(df, "email_1")
    site = F.replace(F.replace(F.replace(website, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit("")),
                     F.lit("www."), F.lit(""))
    site = F.substring_index(site, "/", 1)
    edom = F.try_element_at(F.split(email, "@"), F.lit(2))
    tested = _present(website) & F.coalesce(F.contains(email, F.lit("@")), F.lit(False))
    mismatch = tested & (site != "") & ~F.endswith(edom, site)
    return df.agg(F.count_if(tested).cast("bigint").alias("compared"),
                  F.count_if(mismatch).cast("bigint").alias("mismatches"))


def quality_report(enriched: DataFrame, shortlist: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Report rows ``(section, metric, value, detail)``: size, tiers, missing columns and issues.

    The e-mail checks cover all enriched rows, not only the chosen ones; every
    metric is present even when zero.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in enriched.columns]
    spark = enriched.sparkSession
    size = shortlist.agg(F.count(F.lit(1)).alias("v"))
    summary = size.select(F.lit("summary").alias("section"), F.lit("selected").alias("metric"),
                          F.col("v").cast("bigint").alias("value"), F.lit(f"target {target}").alias("detail"))
    tiers = tier_counts(shortlist).select(F.lit("tiers").alias("section"), F.col("tier").alias("metric"),
                                          F.col("selected").alias("value"),
                                          F.lit(None).cast("string").alias("detail"))
    miss = spark.createDataFrame(
        [("issues", "missing_columns", len(missing), ", ".join(missing) if missing else None)],
        "section string, metric string, value bigint, detail string")
    shortfall = size.select(F.lit("issues").alias("section"), F.lit("shortfall").alias("metric"),
                            F.greatest(F.lit(target) - F.col("v"), F.lit(0)).cast("bigint").alias("value"),
                            F.lit(None).cast("string").alias("detail"))
    checks = (enriched.select(*[c for c in ("website", "email_1", "email_2") if c in enriched.columns])
              .transform(lambda d: invalid_email_count(d).select(
                  F.lit("issues").alias("section"), F.lit("invalid_emails").alias("metric"),
                  F.col("invalid").alias("value"), F.lit(None).cast("string").alias("detail"))))
    mismatch = domain_mismatch_count(enriched).select(
        F.lit("issues").alias("section"), F.lit("domain_mismatches").alias("metric"),
        F.col("mismatches").alias("value"), F.lit(None).cast("string").alias("detail"))
    return summary.unionByName(tiers).unionByName(miss).unionByName(shortfall) \
        .unionByName(checks).unionByName(mismatch)
