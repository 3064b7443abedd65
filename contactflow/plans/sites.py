"""Jobs of the company-site check: seeds, links, page text, visit lists, mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import companies, emails, reruns, review, sites
from contactflow.plans import enrich, inputs
from contactflow.sources.sinks import materialize, output_dir, write_table


def _resolved_with_overrides(spark, base_dir, contacts=None):
    contacts = contacts if contacts is not None else inputs.appearances(spark, base_dir)
    resolved = enrich.websites_of(spark, base_dir, contacts)
    return review.override_apply(resolved, inputs.overrides(spark, base_dir), inputs.AS_OF)


def site_check_eligible(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts with a name and a website that the review sheet did not verify.

    The review state is matched on each appearance's own name and company (as
    typed in the raw list) and joined to its resolved website by
    ``source_order``.
    """
    contacts = inputs.appearances(spark, base_dir)
    resolved = enrich.websites_of(spark, base_dir, contacts)
    reviewed = review.override_apply(contacts.select("source_order", "name", "company"),
                                     inputs.overrides(spark, base_dir), inputs.AS_OF)
    df = resolved.join(reviewed.select("source_order", "verified"), "source_order")
    return sites.site_check_eligible(df).select("source_order", "name", "website")


def _websites(spark, base_dir):
    return enrich.websites_of(spark, base_dir, inputs.appearances(spark, base_dir)).select("website")


def seed_urls(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Ordered, deduplicated seed pages of each distinct resolved website."""
    return sites.seed_urls(_websites(spark, base_dir), deep)


def page_links(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Same-host team links of every live page, as an edge table."""
    return sites.page_links(inputs.snapshot(spark, base_dir), sites.budget(deep).links_per_page)


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case ASCII visible text of every live page with a body."""
    return sites.page_texts(inputs.snapshot(spark, base_dir))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live page's own text, without the parts that most pages of its host share."""
    return sites.main_texts(inputs.snapshot(spark, base_dir))


def site_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team or company page that links lead to from each company home page, and the clicks it takes.

    ``live`` says whether the page was fetched successfully, ``guessed`` whether
    it is among the pages that the deep site check would try anyway.
    """
    snapshot = inputs.snapshot(spark, base_dir)
    starts = materialize(companies.home_pages(inputs.appearances(spark, base_dir, ["company"]), inputs.domain_rules(spark, base_dir),
                                              inputs.snapshot(spark, base_dir, with_html=False)).toDF("start_url"))
    # Links stay on their host, so only pages of the starts' hosts matter.
    hosts = starts.select(companies.host_of("start_url").alias("_host")).distinct()
    pages = snapshot.withColumn("_host", companies.host_of("url")).join(hosts, "_host", "left_semi")
    links = materialize(companies.live_pages(pages, {"targets": sites.link_targets(limit=None)})
                        .select("url", F.explode("targets").alias("target"))
                        .withColumn("target", F.substring_index("target", "#", 1)).distinct())
    found = sites.site_reach(starts, links)
    live = companies.url_liveness(inputs.snapshot(spark, base_dir, with_html=False)).select("url", "live")
    seeds = sites.seed_urls(starts, deep=True, website_col="start_url").select(
        F.col("website").alias("start_url"), F.col("seed_url").alias("url"), F.lit(True).alias("guessed")).distinct()
    return found.join(live, "url", "left").join(seeds, ["start_url", "url"], "left").select(
        "start_url", "url", "clicks", F.coalesce("live", F.lit(False)).alias("live"), F.coalesce("guessed", F.lit(False)).alias("guessed"))


def visit_budget(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Visit list of each resolved website, cut at the page budgets."""
    seeds = sites.seed_urls(_websites(spark, base_dir), deep)
    seeds = materialize(seeds)
    pages = companies.fetches_of(inputs.snapshot(spark, base_dir), seeds.select("seed_url"))
    return sites.visit_budget(seeds, materialize(sites.page_links(pages, sites.budget(deep).links_per_page)), deep)


def name_mention_join(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """For every contact with a website and each visited page of it: does the page mention them?"""
    contacts = emails.add_name_parts(
        enrich.websites_of(spark, base_dir, inputs.appearances(spark, base_dir))
        .where(F.col("website").isNotNull()).select("source_order", "name", "website"))
    snap = inputs.snapshot(spark, base_dir)
    visits = sites.visit_list(sites.seed_urls(contacts, deep), snap, deep)
    return sites.site_mentions(contacts, visits, snap).select("source_order", "url", "mentioned")


def site_verification(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Every contact, verified by review overrides and then by a mention on its company site."""
    df = _resolved_with_overrides(spark, base_dir)
    return sites.site_verification(df, inputs.snapshot(spark, base_dir), inputs.AS_OF, deep)


def verified_contacts(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Distinct senior contacts with verification from review overrides and the company-site check."""
    df = _resolved_with_overrides(spark, base_dir, enrich.saved_senior(spark, base_dir))
    return sites.site_verification(df, inputs.snapshot(spark, base_dir), inputs.AS_OF, deep)


def deep_site_verification(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct senior contacts checked on more pages of their company's site; written."""
    path = f"{output_dir(spark, out_dir, 'deep_site_verification')}/contacts"
    write_table(verified_contacts(spark, base_dir, deep=True).select(
        "source_order", "name", "company", "website", "verified", "verification_source", "verified_at"), path)
    return spark.read.parquet(path)


def saved_site_check(spark: SparkSession, base_dir: str, run_dir: str, until: str | None = None) -> DataFrame:
    """Check distinct senior contacts as :func:`deep_site_verification` does, and save what updates need in ``run_dir``.

    ``until`` leaves out page fetches from that time on.
    """
    snapshot = inputs.snapshot(spark, base_dir)
    if until:
        snapshot = snapshot.where(F.col("fetched_at") < F.lit(until).cast("timestamp"))
    run = reruns.first_check(enrich.senior(spark, base_dir), inputs.domain_rules(spark, base_dir),
                             inputs.overrides(spark, base_dir), snapshot, inputs.AS_OF)
    return run.save(run_dir).contacts


def updated_site_check(spark: SparkSession, base_dir: str, saved_dir: str, run_dir: str, since: str) -> DataFrame:
    """Bring the check saved in ``saved_dir`` up to date with the fetches made from ``since`` on; saved in ``run_dir``.

    Only contacts whose company site those fetches can affect are checked
    again.  The saved run stays as it is, so a failed update can be repeated.
    """
    snapshot = inputs.snapshot(spark, base_dir)
    fetched = snapshot.where(F.col("fetched_at") >= F.lit(since).cast("timestamp"))
    return reruns.update_check(reruns.SiteCheck.load(spark, saved_dir), fetched, snapshot, inputs.AS_OF).save(run_dir).contacts


def rerun_after_fetches(spark: SparkSession, base_dir: str, since: str = "2026-06-01 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """The site check as it stood at ``since``, brought up to date with the fetches after it.

    ``changed`` marks the contacts whose website or verification those fetches
    changed.  Both runs are saved; use :func:`updated_site_check` on the last
    one when more fetches arrive.
    """
    target = output_dir(spark, out_dir, "rerun_after_fetches")
    saved_site_check(spark, base_dir, f"{target}/saved", until=since)
    return updated_site_check(spark, base_dir, f"{target}/saved", f"{target}/updated", since).select(
        "source_order", "name", "company", *reruns.FOUND, "changed")
