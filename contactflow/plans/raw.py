"""Jobs that load newly uploaded raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import companies, outages, uploads
from contactflow.operators.ordering import add_section
from contactflow.plans import inputs
from contactflow.sources import rawcsv
from contactflow.sources.sinks import materialize, output_dir, write_table


def csv_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines wider than the four-column header, with their field count."""
    return rawcsv.bad_rows(inputs.speaker_lines(spark, base_dir))


def csv_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide raw lines with the surplus field folded into the company."""
    return rawcsv.repaired_rows(inputs.speaker_lines(spark, base_dir))


def source_order_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based file-order number of every data line."""
    return rawcsv.source_order_numbering(inputs.speaker_lines(spark, base_dir))


def raw_contact_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered contact rows parsed from raw lines.

    The contact table and the wide lines (with their original text) are
    written under ``out_dir`` (default: a new folder under the shared
    checkpoint folder); the returned table is the one read back.
    """
    lines = inputs.speaker_lines(spark, base_dir)
    contacts = rawcsv.load_contacts(lines)
    target = output_dir(spark, out_dir, "raw_contact_load")
    if target:
        write_table(contacts, f"{target}/contacts")
        write_table(rawcsv.bad_rows(lines), f"{target}/wide_rows")
        return spark.read.parquet(f"{target}/contacts")
    return contacts


def uploaded_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts of all uploaded lines with their file's ``first_line``."""
    lines = rawcsv.parse_lines(inputs.speaker_lines(spark, base_dir)).select("line_no", *rawcsv.RAW_COLUMNS)
    return add_section(lines, "line_no", inputs.uploads(spark, base_dir), "first_line")


def upload_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contacts, distinct speakers and companies and title lengths of the last 30 days, per day with an upload.

    One profile per uploaded file is saved under ``out_dir``; the figures come from these alone.
    """
    path = f"{output_dir(spark, out_dir, 'upload_profiles')}/profiles"
    write_table(uploads.profiles(uploaded_contacts(spark, base_dir), inputs.uploads(spark, base_dir)), path)
    return uploads.merged_profiles(spark.read.parquet(path))


def title_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each contact's titles over all uploads with the time each was valid; written."""
    path = f"{output_dir(spark, out_dir, 'title_history')}/titles"
    write_table(uploads.title_history(uploaded_contacts(spark, base_dir), inputs.uploads(spark, base_dir)), path)
    return spark.read.parquet(path)


def site_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a host was down, and the uploaded contacts whose company site they hit."""
    found = outages.host_outages(inputs.snapshot(spark, base_dir, with_html=False))
    contacts = uploaded_contacts(spark, base_dir).groupBy("first_line", "company").agg(F.count("*").alias("n"))
    arrived = inputs.uploads(spark, base_dir).where(F.col("uploaded_at").isNotNull()).select("first_line", F.col("uploaded_at").cast("timestamp").alias("at"))
    named = materialize(companies.add_clean_company(contacts.join(arrived, "first_line").where(F.col("company").isNotNull())))
    sites = companies.add_slug_columns(companies.dictionary_domains(named, inputs.domain_rules(spark, base_dir))).select(
        "company_clean", companies.host_of(F.coalesce("mapped_url", "slug_url")).alias("host"))
    visits = named.join(sites, "company_clean").where(F.col("host").isNotNull()).groupBy("host", "at").agg(F.sum("n").alias("n"))
    return outages.affected(found, visits).select(
        "host", F.col("down_from").cast("timestamp_ntz").alias("down_from"), F.col("down_until").cast("timestamp_ntz").alias("down_until"), "fetches", "affected_contacts")
