"""Input tables of the contact workflow, read with only the columns a job needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactflow.sources.tables import read_table

CONTACT_COLUMNS = ["source_order", "name", "title", "company", "video_url"]

#: Date stamped on overrides without a date and on site-check hits.
AS_OF = dt.date(2026, 7, 1)


def appearances(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "appearances", columns or CONTACT_COLUMNS)


def speaker_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "speaker_lines")


def uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "uploads", ["first_line", "file_name", "uploaded_at"])


def snapshot(spark: SparkSession, base_dir: str, with_html: bool = True) -> DataFrame:
    cols = ["url", "attempt", "status", "final_url", "fetched_at"] + (["html"] if with_html else [])
    return read_table(spark, base_dir, "page_snapshot", cols)


def overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_overrides")


def domain_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "domain_rules")


def preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "email_preferences")


def suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "public_suffixes")
