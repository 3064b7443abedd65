"""Jobs from distinct senior contacts to enriched, scored and selected contacts.

The enrichment chain is: senior contacts, company website, review
overrides (keyed on the cleaned company), e-mail guesses.  Selection and the
quality report read its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.text import SPACED_DASH, clean_company
from contactflow.operators import companies, dedup, emails, quality, review, similar, titles
from contactflow.operators.ordering import add_section
from contactflow.plans import inputs
from contactflow.sources import rawcsv
from contactflow.sources.sinks import materialize, output_dir, write_csv, write_table
from contactflow.sources.tables import read_sheet

ENRICHED_COLUMNS = ["source_order", "name", "title", "company", "video_url", "website", "website_source",
                    "domain_note", "domain_confidence", "verified", "verification_source", "verified_at",
                    "email_1", "email_2", "email_confidence"]


def senior(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.dedup_best(titles.title_filter(inputs.appearances(spark, base_dir)))


def saved_senior(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`senior`, saved for steps that read the contacts and, apart from them, their companies."""
    return materialize(senior(spark, base_dir))


def websites_of(spark: SparkSession, base_dir: str, contacts: DataFrame) -> DataFrame:
    return companies.resolve_website(contacts, inputs.domain_rules(spark, base_dir),
                                     inputs.snapshot(spark, base_dir, with_html=False))


def company_table(spark: SparkSession, base_dir: str, contacts: DataFrame) -> DataFrame:
    """Website, e-mail domain and address patterns of each company text of ``contacts``."""
    sites = companies.company_table(contacts, inputs.domain_rules(spark, base_dir), inputs.snapshot(spark, base_dir, with_html=False))
    return emails.add_mail_facts(sites, inputs.suffixes(spark, base_dir), inputs.preferences(spark, base_dir))


def enrich(spark: SparkSession, base_dir: str, contacts: DataFrame, as_of=inputs.AS_OF,
           keep_work_columns: bool = False) -> DataFrame:
    """Website, override verification and e-mail guesses for ``contacts``, which meet their company's facts in one join."""
    resolved = companies.attach_companies(contacts, company_table(spark, base_dir, contacts))
    verified = review.override_apply(resolved, inputs.overrides(spark, base_dir), as_of)
    return emails.email_enrichment(verified, None, None, keep_work_columns=keep_work_columns)


def enriched(spark: SparkSession, base_dir: str, as_of=inputs.AS_OF) -> DataFrame:
    return enrich(spark, base_dir, saved_senior(spark, base_dir), as_of).select(*ENRICHED_COLUMNS)


# --------------------------------------------------------------------------
# E-mail jobs (over every appearance with a resolved website)
# --------------------------------------------------------------------------

def _resolved(spark, base_dir):
    return websites_of(spark, base_dir, inputs.appearances(spark, base_dir))


def _with_company(spark, base_dir):
    """Every appearance with its company's website, mail domain and address patterns, met in one join."""
    contacts = inputs.appearances(spark, base_dir)
    return companies.attach_companies(contacts, company_table(spark, base_dir, contacts))


def company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned company: its contacts, website, mail domain and preferred address patterns."""
    counts = materialize(inputs.appearances(spark, base_dir, ["company"]).groupBy("company").agg(F.count("*").alias("contacts")))
    table = company_table(spark, base_dir, counts).where(F.col("company").isNotNull())
    facts = ["company", "website", "domain_note", "domain_confidence", "email_domain", "patterns"]
    per_text = table.join(counts.withColumnRenamed("company", "_raw"), "_raw")
    # Equal companies have equal facts, whichever of their texts they are taken from.
    return per_text.groupBy("company").agg(F.sum("contacts").alias("contacts"), *[F.first(c).alias(c) for c in facts[1:]])


def split_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case ASCII first and last name of every contact."""
    df = inputs.appearances(spark, base_dir, ["source_order", "name"])
    return emails.add_name_parts(df)


def registered_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrable domain of each distinct resolved website."""
    return emails.registered_domains(_resolved(spark, base_dir).select("website"),
                                     inputs.suffixes(spark, base_dir))


def email_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five ordered, distinct, labelled address guesses per contact."""
    return emails.email_candidate_rows(emails.add_guesses(_with_company(spark, base_dir)))


def email_top_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two addresses per contact with candidates, preferred domain patterns first."""
    picked = emails.add_picks(emails.add_guesses(_with_company(spark, base_dir)))
    return picked.where(F.col("email_1").isNotNull()).select("source_order", "email_1", "email_2", "patterns_tried")


def email_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact with two guessed addresses and a confidence label."""
    return emails.email_enrichment(_with_company(spark, base_dir), None, None).select(
        "source_order", "name", "title", "company", "website", "website_source",
        "email_1", "email_2", "email_confidence")


def pattern_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Name, domain, picks and labels tried for every contact that got an address; written."""
    work = emails.email_enrichment(_with_company(spark, base_dir), None, None, keep_work_columns=True)
    audit = emails.pattern_audit(work)
    target = output_dir(spark, out_dir, "pattern_audit")
    if target:
        write_table(audit, f"{target}/pattern_audit")
        return spark.read.parquet(f"{target}/pattern_audit")
    return audit


# --------------------------------------------------------------------------
# Review jobs
# --------------------------------------------------------------------------

def override_apply(spark: SparkSession, base_dir: str, as_of=inputs.AS_OF) -> DataFrame:
    """Every appearance with its verification state from the review sheet."""
    return review.override_apply(inputs.appearances(spark, base_dir), inputs.overrides(spark, base_dir), as_of)


def override_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every review row; unmatched and ignored rows are written for follow-up."""
    audit = review.override_audit(inputs.overrides(spark, base_dir),
                                  inputs.appearances(spark, base_dir, ["name", "company"]))
    target = output_dir(spark, out_dir, "override_audit")
    if target:
        write_table(audit, f"{target}/override_audit")
        audit = spark.read.parquet(f"{target}/override_audit")
        write_table(audit.where(F.col("outcome").isin("unmatched", "ignored")), f"{target}/to_review")
    return audit


def review_suggestions(spark: SparkSession, base_dir: str, most: int = 2) -> DataFrame:
    """The closest contacts for every review that matches none, at most ``most`` edits away."""
    return similar.review_suggestions(inputs.overrides(spark, base_dir), inputs.appearances(spark, base_dir), most)


def review_sheet_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review sheet for each distinct senior contact; written as CSV in source order."""
    contacts = companies.add_clean_company(senior(spark, base_dir))
    sheet = review.review_sheet(contacts.withColumn("company", F.col("company_clean")))
    target = output_dir(spark, out_dir, "review_sheet")
    if target:
        write_csv(sheet, f"{target}/review_sheet", order_by="source_order")
    return sheet


def apply_review_sheet(contacts: DataFrame, path: str, as_of=inputs.AS_OF) -> DataFrame:
    """Verify contacts from a filled-in CSV review sheet; ``sheet_rows`` counts the sheet's rows for each."""
    filled = review.sheet_overrides(read_sheet(contacts.sparkSession, path))
    return review.sheet_rows(review.override_apply(contacts, filled, as_of), filled)


# --------------------------------------------------------------------------
# Selection and report jobs
# --------------------------------------------------------------------------

def enriched_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct senior contacts with website, override verification and e-mail guesses."""
    return enriched(spark, base_dir)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score from 0 to 10 of every enriched contact."""
    df = enriched(spark, base_dir)
    return df.select("source_order", quality.score(df).alias("score"))


def quality_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First selection tier of every enriched contact (null without an e-mail)."""
    df = enriched(spark, base_dir)
    return df.select("source_order", quality.tier(df).alias("tier"))


def shortlist_of(df: DataFrame, n: int = quality.DEFAULT_TARGET) -> DataFrame:
    return quality.tiered_top_n(df, n)


SHORTLIST_COLUMNS = ["source_order", "name", "title", "company", "website", "verified", "email_1", "email_2",
                     "tier", "score", "rank"]


def tiered_top_n(spark: SparkSession, base_dir: str, n: int = quality.DEFAULT_TARGET,
                 out_dir: str | None = None) -> DataFrame:
    """The shortlist: best ``n`` contacts tier by tier, in source order; written."""
    top = shortlist_of(enriched(spark, base_dir), n)
    result = top.select(*SHORTLIST_COLUMNS).orderBy("source_order")
    target = output_dir(spark, out_dir, "shortlist")
    if target:
        write_table(result, f"{target}/shortlist")
        result = spark.read.parquet(f"{target}/shortlist").orderBy("source_order")
    return result


def balanced_shortlist(spark: SparkSession, base_dir: str, per_company: int = 3, per_video: int = 1, per_tier: int = 200) -> DataFrame:
    """The best contacts while no company, video or tier takes more than its share."""
    scored = materialize(quality.add_tier_and_score(enriched(spark, base_dir)))
    return quality.balanced_shortlist(scored, per_company, per_video, per_tier).select(
        "source_order", "name", "company", "video_url", "tier", "score", "rank")


def exclude_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched contacts the shortlist did not choose, with tier and score."""
    scored = materialize(quality.add_tier_and_score(enriched(spark, base_dir)))
    chosen = shortlist_of(scored).select("source_order")
    return scored.join(chosen, "source_order", "left_anti").select("source_order", "tier", "score")


def tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortlisted contacts per tier, zeros included."""
    return quality.tier_counts(shortlist_of(enriched(spark, base_dir)))


def invalid_email_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed non-empty guessed addresses across all enriched contacts."""
    return quality.invalid_email_count(enriched(spark, base_dir))


def domain_mismatch_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched contacts whose first address's domain disagrees with the website."""
    return quality.domain_mismatch_count(enriched(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quality report as rows; written."""
    df = materialize(enriched(spark, base_dir))
    report = quality.quality_report(df, shortlist_of(df))
    target = output_dir(spark, out_dir, "quality_report")
    if target:
        write_table(report, f"{target}/quality_report")
        return spark.read.parquet(f"{target}/quality_report")
    return report


def company_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned company: contacts, and how many got a website, verification and an address."""
    df = enriched(spark, base_dir)
    return (df.groupBy("company")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
                 F.count("website").cast("bigint").alias("with_website"),
                 F.count_if(F.coalesce(F.col("verified"), F.lit(False))).cast("bigint").alias("verified"),
                 F.count("email_1").cast("bigint").alias("with_email"),
                 F.min("domain_note").alias("note")))


def stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows entering and leaving each stage of the contact run."""
    raw = inputs.appearances(spark, base_dir)
    kept = titles.title_filter(raw)
    df = materialize(enriched(spark, base_dir))
    top = shortlist_of(df)
    m = (raw.agg(F.count(F.lit(1)).alias("v")).select(F.lit("appearances").alias("k"), "v")
         .unionByName(kept.agg(F.count(F.lit(1)).alias("v")).select(F.lit("kept").alias("k"), "v"))
         .unionByName(df.agg(F.count(F.lit(1)).alias("v")).select(F.lit("senior").alias("k"), "v"))
         .unionByName(df.agg(F.count("website").alias("v")).select(F.lit("websites").alias("k"), "v"))
         .unionByName(df.agg(F.count_if(F.col("verified")).alias("v")).select(F.lit("verified").alias("k"), "v"))
         .unionByName(df.agg(F.count("email_1").alias("v")).select(F.lit("emails").alias("k"), "v"))
         .unionByName(top.agg(F.count(F.lit(1)).alias("v")).select(F.lit("selected").alias("k"), "v")))
    wide = m.groupBy().agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k) for k in
                             ("appearances", "kept", "senior", "websites", "verified", "emails", "selected")])
    return _funnel_rows(wide)


def _funnel_rows(wide: DataFrame, *keys: str) -> DataFrame:
    """One row per stage from a row of counts; ``keys`` are kept."""
    stages = [
        ("title_filter", 1, "appearances", "kept", None),
        ("dedup", 2, "kept", "senior", "removed"),
        ("website", 3, "senior", "senior", "websites"),
        ("overrides", 4, "senior", "senior", "verified"),
        ("emails", 5, "senior", "senior", "emails"),
        ("selection", 6, "senior", "selected", None),
    ]
    rows = []
    for name, pos, rin, rout, changed in stages:
        ch = (F.col("kept") - F.col("senior") if changed == "removed" else
              F.col(changed) if changed else F.lit(0))
        rows.append(F.struct(F.lit(name).alias("stage"), F.lit(pos).alias("stage_pos"),
                             F.col(rin).cast("bigint").alias("rows_in"), F.col(rout).cast("bigint").alias("rows_out"),
                             ch.cast("bigint").alias("changed")))
    return wide.select(*keys, F.explode(F.array(*rows)).alias("s")).select(
        *keys, "s.stage", F.col("s.stage_pos").cast("int").alias("stage_pos"), "s.rows_in", "s.rows_out", "s.changed")


def stage_funnel_per_upload(spark: SparkSession, base_dir: str, n: int = quality.DEFAULT_TARGET) -> DataFrame:
    """The stage funnel of every uploaded file, each taken as a run of its own."""
    uploads = inputs.uploads(spark, base_dir)
    lines = rawcsv.parse_lines(inputs.speaker_lines(spark, base_dir)).select(
        F.col("line_no").alias("source_order"), *rawcsv.RAW_COLUMNS)
    contacts = materialize(add_section(lines, "source_order", uploads, "first_line")
                           .withColumn("_kept", titles.is_senior_title("title")))
    people = dedup.dedup_best(contacts.where("_kept").drop("_kept"), within=("first_line",))
    done = enrich(spark, base_dir, people)
    before = contacts.groupBy("first_line").agg(F.count("*").alias("appearances"), F.count_if("_kept").alias("kept"))
    after = done.withColumn("_tier", quality.tier(done)).groupBy("first_line").agg(
        F.count("*").alias("senior"), F.count("website").alias("websites"), F.count_if("verified").alias("verified"),
        F.count("email_1").alias("emails"), F.least(F.count("_tier"), F.lit(n)).alias("selected"))
    counts = uploads.join(before, "first_line", "left").join(after, "first_line", "left").fillna(
        0, ["appearances", "kept", "senior", "websites", "verified", "emails", "selected"])
    return _funnel_rows(counts, "first_line", "file_name", "uploaded_at")


def repaired_rules_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded lines to senior contacts with e-mail guesses, under three gentler rules.

    The surplus field of a wide line belongs to the title, only dashes between
    spaces part a company's name, and the confidence follows the address pattern.
    """
    contacts = titles.title_filter(rawcsv.load_contacts(inputs.speaker_lines(spark, base_dir), surplus="title"))
    firm = F.coalesce(F.lower(clean_company("company", SPACED_DASH)), F.lit(""))
    resolved = companies.resolve_website(
        dedup.dedup_best(contacts, company=firm), inputs.domain_rules(spark, base_dir),
        inputs.snapshot(spark, base_dir, with_html=False), separator=SPACED_DASH)
    return emails.email_enrichment(resolved, inputs.suffixes(spark, base_dir), inputs.preferences(spark, base_dir),
                                   by_label=True).select(
        "source_order", "name", "title", "company", "website", "email_1", "email_2", "email_confidence")
