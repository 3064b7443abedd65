"""Jobs of the video-evidence branch and the final lists built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import companies, emails, evidence, lists, search
from contactflow.operators.titles import senior_narrow
from contactflow.plans import enrich, inputs, sites
from contactflow.sources.sinks import materialize, output_dir, write_table
from contactflow.sources.tables import read_saved


def _pages(spark, base_dir, of: DataFrame | None = None):
    """Fields of all live pages, or of those in the one column of ``of``."""
    fetches = inputs.snapshot(spark, base_dir)
    return evidence.video_pages(fetches if of is None else companies.fetches_of(fetches, of))


def page_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, description and publish date from the meta tags of every live page."""
    return evidence.page_meta(inputs.snapshot(spark, base_dir))


def page_jsonld(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meta-tag fields of every live page, gaps filled from JSON-LD video objects."""
    return evidence.page_jsonld(inputs.snapshot(spark, base_dir))


def publish_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written calendar date of each live page's publish date."""
    return _pages(spark, base_dir).select("url", "published_date")


def _contacts_with_pages(spark, base_dir):
    df = inputs.appearances(spark, base_dir)
    p = _pages(spark, base_dir, df.select("video_url"))
    return df.join(p, df["video_url"] == p["url"])


def token_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containment of each contact's name, title and company tokens in its video page's texts."""
    return evidence.add_token_matches(_contacts_with_pages(spark, base_dir)).select(
        "source_order", *evidence.MATCH_FLAGS)


def evidence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evidence score and label of each contact with a live video page."""
    return evidence.add_evidence_score(_contacts_with_pages(spark, base_dir)).select(
        "source_order", "evidence_score", "evidence")


def with_evidence(spark: SparkSession, base_dir: str, contacts: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Add the evidence of each contact's video page; only pages that contacts link to are read.

    ``saved`` is a saved table with the links of ``contacts``.
    """
    # Without it, all appearances' links hold those of the contacts, and cost no second run of the steps before.
    linked = inputs.appearances(spark, base_dir, ["video_url"]) if saved is None else saved.select("video_url")
    return evidence.video_evidence(contacts, _pages(spark, base_dir, linked))


def scored_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched contacts with all their columns plus the video evidence columns."""
    return with_evidence(spark, base_dir, enrich.enriched(spark, base_dir))


EVIDENCE_COLUMNS = ["source_order", "name", "company", "verified", "evidence_source", "evidence",
                    "evidence_score", "published"]
PICK_COLUMNS = ["source_order", "name", "company", "evidence_score", "published"]


def video_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched contact with video evidence source, score, label and publish date."""
    return scored_contacts(spark, base_dir).select(*EVIDENCE_COLUMNS)


def evidence_search(spark: SparkSession, base_dir: str, most: int = 3) -> DataFrame:
    """The video pages that best support contacts whose own video link is missing or dead."""
    # Saved, as the contacts' own pages and the pages to search are both read from it.
    pages = materialize(_pages(spark, base_dir))
    scored = evidence.video_evidence(enrich.enriched(spark, base_dir), pages)
    return search.evidence_search(scored.where((F.col("evidence_score") == 0) & senior_narrow("title")), pages, most)


def backfill_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senior contacts whose video link is refilled from the raw appearances."""
    contacts = enrich.senior(spark, base_dir).drop("video_url")
    raw = inputs.appearances(spark, base_dir, ["source_order", "name", "company", "video_url"])
    return evidence.backfill_video_url(contacts, raw).select("source_order", "name", "company", "video_url")


def evidence_eligible(spark: SparkSession, base_dir: str, min_score: int = evidence.MIN_SCORE) -> DataFrame:
    """Unverified contacts whose video evidence scores at least ``min_score``."""
    return evidence.evidence_eligible(scored_contacts(spark, base_dir), min_score).select(*PICK_COLUMNS)


def best_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best evidence row per company."""
    return evidence.best_per_company(evidence_eligible(spark, base_dir)).select(*PICK_COLUMNS)


def diverse_top_k(spark: SparkSession, base_dir: str, k: int = evidence.TOP_K) -> DataFrame:
    """The best ``k`` evidence picks, at most one per company."""
    return evidence.diverse_top_k(evidence_eligible(spark, base_dir), k).select(*PICK_COLUMNS, "rank")


def verified_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every enriched contact tagged verified or unverified; the parts are written as two tables."""
    parts = lists.verified_split(enrich.enriched(spark, base_dir))
    target = output_dir(spark, out_dir, "verified_split")
    if target:
        write_table(parts, f"{target}/parts")
        parts = spark.read.parquet(f"{target}/parts")
        write_table(parts.where(F.col("part") == "verified"), f"{target}/verified")
        write_table(parts.where(F.col("part") == "unverified"), f"{target}/unverified")
    return parts.select("source_order", "part")


def _verified_rows(df: DataFrame) -> DataFrame:
    return df.where(F.coalesce(F.col("verified"), F.lit(False)))


def label_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified contacts and evidence picks tagged with channel and percent confidence."""
    scored = materialize(scored_contacts(spark, base_dir))
    v = lists.label_verified(_verified_rows(scored))
    p = lists.label_picks(evidence.diverse_top_k(evidence.evidence_eligible(scored)))
    cols = ["source_order", "channel", F.col("evidence_label").alias("evidence"), "confidence_pct"]
    return v.select(*cols).unionByName(p.select(*cols))


def evidence_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All verified contacts followed by the evidence picks, labelled, with positions."""
    scored = materialize(scored_contacts(spark, base_dir))
    picks = evidence.diverse_top_k(evidence.evidence_eligible(scored))
    # Verified rows carry only their enriched columns; evidence columns are the picks'.
    verified = _verified_rows(scored).drop("evidence_score", "evidence", "evidence_source", "published")
    out = lists.evidence_union(verified, picks)
    return out.select("source_order", "name", "company", "channel", "confidence_pct", "evidence_score", "position")


def _merge_inputs(verified: DataFrame, picks: DataFrame):
    first = verified.withColumn("channel", F.lit("Website")).withColumn("_order", F.col("source_order"))
    second = picks.withColumn("channel", F.lit("OSINT")).withColumn("_order", F.col("rank").cast("bigint"))
    return first, second


def priority_merge(spark: SparkSession, base_dir: str, n: int = lists.MERGE_LIMIT) -> DataFrame:
    """Verified contacts then evidence picks, first row per exact name and company, first ``n``."""
    scored = materialize(scored_contacts(spark, base_dir))
    picks = evidence.diverse_top_k(evidence.evidence_eligible(scored))
    cols = ["source_order", "name", "company"]
    first, second = _merge_inputs(_verified_rows(scored).select(*cols), picks.select(*cols, "rank"))
    return lists.priority_merge(first, second, n).select("source_order", "name", "company", "channel", "position")


# --------------------------------------------------------------------------
# Evidence workflows over site-checked contacts
# --------------------------------------------------------------------------

def _checked_and_scored(spark, base_dir, deep=False):
    # Saved, as the mail domains, the video links and the contacts are all read from it.
    checked = materialize(sites.verified_contacts(spark, base_dir, deep))
    with_mail = emails.email_enrichment(checked, inputs.suffixes(spark, base_dir),
                                        inputs.preferences(spark, base_dir))
    return materialize(with_evidence(spark, base_dir, with_mail, checked))


def evidence_shortlist(spark: SparkSession, base_dir: str, deep: bool = False) -> DataFrame:
    """Site-checked verified contacts plus the 15 best video-evidence picks, labelled by channel."""
    scored = _checked_and_scored(spark, base_dir, deep)
    picks = evidence.diverse_top_k(evidence.evidence_eligible(scored))
    return lists.evidence_union(_verified_rows(scored), picks).orderBy("position")


def channel_lists(spark: SparkSession, base_dir: str, deep: bool = False, out_dir: str | None = None) -> DataFrame:
    """Verified contacts, top evidence picks, and scored-but-unverified contacts, tagged by ``list``.

    The three lists are also written as separate tables.
    """
    scored = _checked_and_scored(spark, base_dir, deep)
    target = output_dir(spark, out_dir, "channel_lists")
    if target:
        write_table(scored, f"{target}/scored")
        scored = spark.read.parquet(f"{target}/scored")
    verified = _verified_rows(scored).withColumn("list", F.lit("verified"))
    picks = evidence.diverse_top_k(evidence.evidence_eligible(scored)).withColumn("list", F.lit("picks"))
    unverified = (scored.where(~F.coalesce(F.col("verified"), F.lit(False))
                               & (F.col("evidence_source") == "YouTube"))
                  .withColumn("list", F.lit("scored_unverified")))
    if target:
        for name, part in (("verified", verified), ("picks", picks), ("scored_unverified", unverified)):
            write_table(part, f"{target}/{name}")
    return verified.unionByName(picks, allowMissingColumns=True).unionByName(unverified, allowMissingColumns=True)


def assembled_shortlist(spark: SparkSession, base_dir: str, deep: bool = False,
                        n: int = lists.MERGE_LIMIT) -> DataFrame:
    """Site-verified contacts then evidence picks, first row per exact name and company, ``n`` rows, fresh e-mails."""
    scored = _checked_and_scored(spark, base_dir, deep)
    picks = evidence.diverse_top_k(evidence.evidence_eligible(scored))
    keep = ["source_order", "name", "title", "company", "video_url", "website", "website_source",
            "verified", "verification_source", "verified_at", "evidence_score", "evidence"]
    first, second = _merge_inputs(_verified_rows(scored).select(*keep), picks.select(*keep, "rank"))
    merged = lists.priority_merge(first, second, n).drop("_order", "_list", "rank")
    return emails.email_enrichment(merged, inputs.suffixes(spark, base_dir), inputs.preferences(spark, base_dir))


def assemble_saved_lists(spark: SparkSession, base_dir: str, first: str, second: str,
                         n: int = lists.MERGE_LIMIT, out_dir: str | None = None) -> DataFrame:
    """Merge two saved lists into a final list of ``n`` contacts with fresh e-mail guesses; written.

    ``first`` and ``second`` are Parquet tables of enriched contacts with their
    ``position`` in the list.  Of rows with the same exact name and company the
    first stays, those of ``first`` before those of ``second``.
    """
    saved = []
    for path, channel in ((first, "Website"), (second, "OSINT")):
        df = read_saved(spark, path, ["position", "source_order", "name", "company", "website"], f"saved list {path}")
        saved.append(df.withColumnRenamed("position", "_order").withColumn("channel", F.lit(channel)))
    merged = emails.email_enrichment(lists.priority_merge(*saved, n), inputs.suffixes(spark, base_dir),
                                     inputs.preferences(spark, base_dir))
    path = f"{output_dir(spark, out_dir, 'saved_list_assembly')}/final_list"
    write_table(merged.select("position", "source_order", "name", "company", "website", "channel",
                              "email_1", "email_2", "email_confidence"), path)
    return spark.read.parquet(path)
