"""Jobs on the contact table: title filters, keys, deduplication.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables, reads what it needs, and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import dedup, links, titles
from contactflow.plans.inputs import appearances, speaker_lines
from contactflow.sources import rawcsv
from contactflow.sources.sinks import output_dir, write_table


def senior_contacts_of(contacts: DataFrame) -> DataFrame:
    """Seniority filter, then one row per normalised name and company."""
    return dedup.dedup_best(titles.title_filter(contacts))


# --------------------------------------------------------------------------
# Registered jobs
# --------------------------------------------------------------------------

def title_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts whose title names a senior role by whole words."""
    return titles.title_filter(appearances(spark, base_dir))


def title_filter_narrow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact flagged by the narrow substring seniority test."""
    df = appearances(spark, base_dir, ["source_order", "title"])
    return titles.title_filter_narrow(df)


def name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name match key of every contact."""
    return dedup.add_name_key(appearances(spark, base_dir, ["source_order", "name"]))


def company_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company match key (first dash segment) of every contact."""
    return dedup.add_company_key(appearances(spark, base_dir, ["source_order", "company"]))


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of filled contact fields per row."""
    return dedup.completeness(appearances(spark, base_dir)).select("source_order", "filled")


def dedup_best(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most complete, then earliest, row per name key and company key (no title filter)."""
    return dedup.dedup_best(appearances(spark, base_dir))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per exact name and company."""
    return dedup.dedup_first(appearances(spark, base_dir))


def senior_contacts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct senior contacts; written as a stage table."""
    result = senior_contacts_of(appearances(spark, base_dir))
    target = output_dir(spark, out_dir, "senior_contacts")
    if target:
        write_table(result, f"{target}/senior_contacts")
        return spark.read.parquet(f"{target}/senior_contacts")
    return result


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of senior contacts merged by deduplication, with their survivor."""
    return dedup.duplicate_groups(titles.title_filter(appearances(spark, base_dir)))


def first_n(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` contacts with the lowest ``source_order`` (a top-n report)."""
    return appearances(spark, base_dir).orderBy(F.col("source_order")).limit(n)


def person_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which appearances belong to one person, in spite of other spellings and employers."""
    return links.person_identities(appearances(spark, base_dir))


def contact_list_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The list of distinct senior contacts with newly uploaded lines merged in; written."""
    uploaded = titles.title_filter(rawcsv.parse_lines(speaker_lines(spark, base_dir)))
    path = f"{output_dir(spark, out_dir, 'contact_list_update')}/contacts"
    write_table(dedup.update_list(senior_contacts_of(appearances(spark, base_dir)), uploaded), path)
    return spark.read.parquet(path)
