"""Jobs on companies, websites and the fetch log.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables, and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.text import name_key
from contactflow.operators import companies, review, similar
from contactflow.plans import inputs
from contactflow.sources.sinks import output_dir
from contactflow.sources.tables import table_path


def clean_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact's company rewritten as its last dash segment without parentheses."""
    df = inputs.appearances(spark, base_dir, ["source_order", "company"])
    return companies.add_clean_company(df)


def guess_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slug, guessed site and guessed e-mail domain of every contact's cleaned company."""
    df = companies.add_clean_company(inputs.appearances(spark, base_dir, ["source_order", "company"]))
    return companies.add_slug_columns(df).select("source_order", "company_clean", "slug", "slug_url",
                                                 "email_domain")


def search_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A percent-encoded people-search link per contact."""
    df = inputs.appearances(spark, base_dir, ["source_order", "name", "company"])
    return df.withColumn("search_url", review.search_url(F.col("name"), F.col("company")))


def domain_dictionary_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct cleaned company with the domain of the first dictionary keyword it contains."""
    df = companies.add_clean_company(inputs.appearances(spark, base_dir, ["company"]))
    return companies.dictionary_domains(df, inputs.domain_rules(spark, base_dir))


def domain_rule_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dictionary rule: companies matched, won, and shadowed by an earlier rule."""
    df = companies.add_clean_company(inputs.appearances(spark, base_dir, ["company"]))
    return companies.rule_usage(df, inputs.domain_rules(spark, base_dir))


def company_aliases(spark: SparkSession, base_dir: str, least: float = 0.6) -> DataFrame:
    """Pairs of company spellings that share at least ``least`` of all their words."""
    return similar.company_aliases(inputs.appearances(spark, base_dir, ["company"]), least)


def page_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per requested URL: its earliest successful fetch, if any."""
    return companies.page_lookup(inputs.snapshot(spark, base_dir))


def resolve_website(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact with a company website, its source, origin note and confidence."""
    return companies.resolve_website(inputs.appearances(spark, base_dir), inputs.domain_rules(spark, base_dir),
                                     inputs.snapshot(spark, base_dir, with_html=False))


def site_fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: requested URLs by fetch outcome, and fetches."""
    return companies.site_fetch_health(inputs.snapshot(spark, base_dir, with_html=False))


def video_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video link: appearances, distinct speakers, and whether its page is live."""
    df = inputs.appearances(spark, base_dir, ["name", "video_url"])
    per_video = (df.where(F.col("video_url").isNotNull() & (F.col("video_url") != ""))
                 .groupBy("video_url")
                 .agg(F.count(F.lit(1)).alias("appearances"),
                      F.count_distinct(name_key(F.col("name"))).alias("speakers")))
    live = companies.url_liveness(inputs.snapshot(spark, base_dir, with_html=False)).select(
        F.col("url").alias("video_url"), F.col("live").alias("_live"))
    return (per_video.join(live, "video_url", "left")
            .select("video_url", F.col("appearances").cast("bigint"), F.col("speakers").cast("bigint"),
                    F.coalesce(F.col("_live"), F.lit(False)).alias("live")))


def fetch_log_monitor(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fetches per host and day, and how many succeeded, were throttled or failed.

    The fetch log is read as a stream: each call takes in what arrived since
    the last one with the same ``run_dir``, and goes on where a stopped one
    ended.  A fetch logged again counts once, however late.  The days of the
    fetches seen are kept under ``run_dir``, one short row each.
    """
    path = table_path(base_dir, "page_snapshot")
    target = output_dir(spark, run_dir, "fetch_log_monitor")
    # A pattern, as a stream reads a single file by a pattern only.
    log = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    fetches = log.dropDuplicates(["url", "attempt"]).select(
        companies.host_of("url").alias("host"), F.to_date("fetched_at").alias("day"), "status")
    (fetches.writeStream.format("parquet").option("checkpointLocation", f"{target}/progress")
     .trigger(availableNow=True).start(f"{target}/fetches").awaitTermination())
    status = F.col("status")
    throttled = status.isin(429, 503)
    return (spark.read.schema(fetches.schema).parquet(f"{target}/fetches").groupBy("host", "day")
            .agg(F.count("*").alias("fetches"), F.count_if(status == 200).alias("succeeded"),
                 F.count_if(throttled).alias("throttled"), F.count_if(status.isNull() | (status >= 400)).alias("failed")))
