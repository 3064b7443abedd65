"""Bringing a saved site check up to date after new page fetches.

A run of the site check keeps three tables: what its companies' websites were
guessed from, the pages visited on each website, and the checked contacts.
A new fetch can change a contact in two ways only: its URL is one of those
guesses, so that the company's website may move, or it is on the website's visit
list, so that links, later visits or the text on a page may differ.  The saved
tables tell which companies and websites that holds for.  Their contacts are
checked again, and all other rows are carried over.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import companies, review, sites
from contactflow.sources.sinks import materialize, write_table

#: What the site check finds out about a contact.
FOUND = ("website", "verified", "verification_source", "verified_at")


@dataclass(frozen=True)
class SiteCheck:
    """The tables of one run.

    ``guesses``: ``company_clean, mapped_url, slug_url, website`` per distinct cleaned company.
    ``visits``: ``website, visit_pos, url`` of each checked website.
    ``contacts``: ``source_order, name, company`` (cleaned), the columns of
    :data:`FOUND`, ``reviewed`` (verified by the review sheet) and ``changed``
    (whether the run before found something else).
    """

    guesses: DataFrame
    visits: DataFrame
    contacts: DataFrame

    def save(self, path: str) -> SiteCheck:
        """Write the tables below ``path`` and return them as read back."""
        for table in fields(self):
            write_table(getattr(self, table.name), f"{path}/{table.name}")
        return SiteCheck.load(self.contacts.sparkSession, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SiteCheck:
        return SiteCheck(*[spark.read.parquet(f"{path}/{table.name}") for table in fields(SiteCheck)])


def _check(contacts: DataFrame, snapshot: DataFrame, as_of, deep: bool) -> tuple[DataFrame, DataFrame]:
    """The visit lists of the contacts' websites, and the contacts after the site check."""
    visits = sites.visit_list(sites.seed_urls(sites.site_check_eligible(contacts), deep), snapshot, deep)
    return visits.select("website", "visit_pos", "url"), sites.site_verification(contacts, snapshot, as_of, deep, visits=visits)


def first_check(contacts: DataFrame, rules: DataFrame, overrides: DataFrame, snapshot: DataFrame, as_of,
                deep: bool = True) -> SiteCheck:
    """Check all ``contacts`` (distinct ``source_order``) from scratch, keeping what later updates need."""
    table = materialize(companies.company_table(contacts, rules, snapshot.drop("html")))
    names = table.select(F.col("company").alias("company_clean"), "website").where("company_clean is not null").distinct()
    resolved = companies.attach_companies(contacts.select("source_order", "name", "company"), table.select("_raw", "company", "website"))
    reviewed = materialize(review.override_apply(resolved, overrides, as_of).withColumn("reviewed", F.col("verified")))
    visits, checked = _check(reviewed, snapshot, as_of, deep)
    return SiteCheck(companies.site_guesses(names, rules).join(names, "company_clean"), visits,
                     checked.withColumn("changed", F.lit(False)))


def update_check(run: SiteCheck, fetched: DataFrame, snapshot: DataFrame, as_of, deep: bool = True) -> SiteCheck:
    """The tables that :func:`first_check` would give over ``snapshot``, computed from ``run`` where it still holds.

    ``fetched`` has the ``url`` of every fetch that ``snapshot`` holds and
    ``run`` didn't know; URLs it did know do no harm.  ``as_of`` and ``deep``
    are those of the saved run.
    """
    urls = materialize(fetched.select("url").distinct())

    # Companies whose website was guessed from a URL fetched since, and those whose website thereby moved.
    asked = run.guesses.select("company_clean", F.explode(F.array("mapped_url", "slug_url")).alias("url"))
    touched = run.guesses.join(asked.join(urls, "url", "left_semi").select("company_clean").distinct(), "company_clean")
    touched = materialize(touched)
    pages = companies.fetches_of(snapshot.drop("html"), touched.select(F.explode(F.array("mapped_url", "slug_url"))))
    now = companies.live_sites(touched.drop("website"), pages).select("company_clean", F.col("website").alias("_site"))
    moved = materialize(touched.join(now, "company_clean").where(~F.col("website").eqNullSafe(F.col("_site")))
                        .select("company_clean", "_site", F.lit(True).alias("_moved")))

    def with_new_sites(df: DataFrame, company: str) -> DataFrame:
        joined = df.join(moved.withColumnRenamed("company_clean", "_c"), F.col(company) == F.col("_c"), "left").drop("_c")
        return joined.withColumn("website", F.when(F.col("_moved"), F.col("_site")).otherwise(F.col("website"))).drop("_site")

    # Websites with a visited page fetched since.
    stale = materialize(run.visits.join(urls, "url", "left_semi").select("website").distinct())
    before = run.contacts.withColumn("_before", F.struct(*FOUND))
    placed = (with_new_sites(before, "company").join(stale.withColumn("_stale", F.lit(True)), "website", "left")
              .withColumn("_again", F.coalesce("_moved", F.lit(False)) | (F.coalesce("_stale", F.lit(False)) & ~F.col("reviewed"))))
    again = materialize(placed.where("_again").withColumns({
        "verified": F.col("reviewed"),
        "verification_source": F.when(F.col("reviewed"), F.col("verification_source")),
        "verified_at": F.when(F.col("reviewed"), F.col("verified_at"))}))
    visits, checked = _check(again, snapshot, as_of, deep)

    columns = run.contacts.columns
    contacts = (checked.withColumn("changed", ~F.struct(*FOUND).eqNullSafe(F.col("_before"))).select(columns)
                .unionByName(placed.where("not _again").withColumn("changed", F.lit(False)).select(columns)))
    renewed = stale.union(visits.select("website")).distinct()
    return SiteCheck(with_new_sites(run.guesses, "company_clean").drop("_moved"),
                     run.visits.join(renewed, "website", "left_anti").unionByName(visits), contacts)
