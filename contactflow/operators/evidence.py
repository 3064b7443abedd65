"""Video evidence: does a talk's page support a contact's name, role and company?

Video pages are reduced to three short texts (title, description, publish
date) where they are scanned, so page bodies never cross a shuffle; the
contact side meets them in one equi-join on the video link.  Scores come from
token containment tests written as array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.html import (first_json_field, jsonld_video_objects, meta_description,
                                        meta_published, meta_title)
from contactflow.functions.text import strip_ws, tokens
from contactflow.operators import companies
from contactflow.operators.titles import senior_narrow

#: Role words that count as a title mention in a description.
ROLE_WORDS = ("chief", "cmo", "cto", "cfo", "ceo", "vp", "svp", "evp", "founder")
#: Event words in a description, and in a page title.
EVENT_WORDS = ("webinar", "event", "summit", "conference", "keynote")
TITLE_EVENT_WORDS = ("webinar", "event", "summit", "conference")
#: Panel words in a description.
PANEL_WORDS = ("panel", "discussion")

#: (score, label) of each evidence outcome.
DESC_EXPLICIT = (90, "Description explicit: name + title + at + company")
DESC_NAME = (80, "Description: name + (company/title)")
DESC_EVENT = (70, "Branded event: company mentioned")
DESC_PANEL = (60, "Panel mention with company")
TITLE_NAME = (80, "Title: name + company")
TITLE_EVENT = (70, "Title: company-branded event")
INSUFFICIENT = (30, "Insufficient evidence")
VERIFIED = (100, "Already website-verified")

#: Default minimum score of an evidence pick, and number of picks.
MIN_SCORE = 60
TOP_K = 15

_ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"([T ]([01][0-9]|2[0-3])(:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?"
        r"([+-]([01][0-9]|2[0-3])(:?[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?)?)?$")


def page_meta_columns(html: Column) -> dict:
    """Meta-tag title, description and date of a page (nulls when absent)."""
    return {"page_title": meta_title(html), "description": meta_description(html),
            "published": meta_published(html)}


def page_fields_columns(html: Column) -> dict:
    """Meta-tag fields, each filled from JSON-LD ``VideoObject`` items when missing."""
    objs = jsonld_video_objects(html)
    meta = page_meta_columns(html)
    return {
        "page_title": F.coalesce(meta["page_title"], first_json_field(objs, "name")),
        "description": F.coalesce(meta["description"], first_json_field(objs, "description")),
        "published": F.coalesce(meta["published"], first_json_field(objs, "uploadDate")),
    }


def page_meta(snapshot: DataFrame) -> DataFrame:
    """``url, page_title, description, published`` from meta tags of live pages with a body."""
    return companies.live_pages(snapshot, page_meta_columns(F.col("html")))


def page_jsonld(snapshot: DataFrame) -> DataFrame:
    """Meta-tag fields filled from the page's JSON-LD video objects."""
    return companies.live_pages(snapshot, page_fields_columns(F.col("html")))


def publish_date(c: Column) -> Column:
    """The written calendar date of an ISO date or date-time; other text unchanged."""
    s = F.replace(c, F.lit("Z"), F.lit(""))
    valid = s.rlike(_ISO) & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring(s, 1, 10)).otherwise(c)


def video_pages(snapshot: DataFrame) -> DataFrame:
    """``url, page_title, description, published, published_date`` of every live video page."""
    return (page_jsonld(snapshot)
            .withColumn("published_date", publish_date(F.col("published"))))


def _all_in(needles: Column, hay: Column) -> Column:
    return F.size(F.array_except(needles, hay)) == 0


def _any_in(needles: Column, hay: Column) -> Column:
    return F.arrays_overlap(needles, hay)


def _has(words, hay: Column) -> Column:
    return F.arrays_overlap(F.array(*[F.lit(w) for w in words]), hay)


MATCH_FLAGS = ("name_in_desc", "company_in_desc", "title_in_desc",
               "name_in_title", "company_in_title", "title_in_title")


def add_token_matches(df: DataFrame, name: str = "name", title: str = "title", company: str = "company",
                      page_title: str = "page_title", description: str = "description") -> DataFrame:
    """Add token arrays (``_nt _tt _ct _dt _pt``) and the six containment flags.

    Token arrays are named columns so each is computed once per row and the
    flags refer to them, instead of repeating the regular expressions.
    """
    out = (df.withColumn("_nt", tokens(F.col(name))).withColumn("_tt", tokens(F.col(title)))
           .withColumn("_ct", tokens(F.col(company))).withColumn("_dt", tokens(F.col(description)))
           .withColumn("_pt", tokens(F.col(page_title))))
    nt, tt, ct, dt, pt = (F.col(c) for c in ("_nt", "_tt", "_ct", "_dt", "_pt"))
    return out.withColumns({
        "name_in_desc": _all_in(nt, dt), "company_in_desc": _all_in(ct, dt), "title_in_desc": _any_in(tt, dt),
        "name_in_title": _all_in(nt, pt), "company_in_title": _all_in(ct, pt), "title_in_title": _any_in(tt, pt),
    })


def add_evidence_score(df: DataFrame, name: str = "name", title: str = "title", company: str = "company",
                       page_title: str = "page_title", description: str = "description") -> DataFrame:
    """Add ``evidence_score`` and ``evidence`` (label): how well the page texts support the contact.

    Description tests come first and the explicit one ends the search; a page
    title can raise a lower score but leaves the description's label.
    """
    m = add_token_matches(df, name, title, company, page_title, description)
    dt, pt = F.col("_dt"), F.col("_pt")
    desc, ptitle = F.col(description), F.col(page_title)
    has_desc = F.coalesce(desc != "", F.lit(False))
    has_title = F.coalesce(ptitle != "", F.lit(False))
    at_word = F.coalesce(F.lower(desc).rlike(r"(?U)\bat\b"), F.lit(False))
    f = {k: F.col(k) for k in MATCH_FLAGS}
    m = m.withColumns({
        "_d90": has_desc & f["name_in_desc"] & f["company_in_desc"]
        & (_has(ROLE_WORDS, dt) | f["title_in_desc"]) & at_word,
        "_d80": has_desc & f["name_in_desc"] & (f["company_in_desc"] | f["title_in_desc"]),
        "_d70": has_desc & f["company_in_desc"] & _has(EVENT_WORDS, dt),
        "_d60": has_desc & _has(PANEL_WORDS, dt) & f["company_in_desc"],
        "_title_event": has_title & f["company_in_title"] & _has(TITLE_EVENT_WORDS, pt)
        & senior_narrow(F.col(title)),
        "_title_name": has_title & f["name_in_title"] & f["company_in_title"],
    })
    d80, d70, d60 = F.col("_d80"), F.col("_d70"), F.col("_d60")
    d_score = F.when(d80, DESC_NAME[0]).when(d70, DESC_EVENT[0]).when(d60, DESC_PANEL[0]).otherwise(0)
    d_label = F.when(d80, F.lit(DESC_NAME[1])).when(d70, F.lit(DESC_EVENT[1])).when(d60, F.lit(DESC_PANEL[1]))
    m = m.withColumns({"_ds": d_score, "_dl": d_label})
    t_open = F.col("_ds") < 80
    t80 = t_open & F.col("_title_name")
    t70 = t_open & F.col("_title_event")
    t_score = F.when(t80, TITLE_NAME[0]).when(t70, TITLE_EVENT[0]).otherwise(0)
    t_label = F.when(t80, F.lit(TITLE_NAME[1])).when(t70, F.lit(TITLE_EVENT[1]))
    best = F.greatest(F.col("_ds"), t_score)
    d90 = F.col("_d90")
    score = F.when(d90, DESC_EXPLICIT[0]).when(best == 0, INSUFFICIENT[0]).otherwise(best)
    label = (F.when(d90, F.lit(DESC_EXPLICIT[1])).when(best == 0, F.lit(INSUFFICIENT[1]))
             .otherwise(F.coalesce(F.col("_dl"), t_label)))
    temp = ["_nt", "_tt", "_ct", "_dt", "_pt", "_d90", "_d80", "_d70", "_d60", "_title_event", "_title_name",
            "_ds", "_dl", *MATCH_FLAGS]
    return (m.withColumn("evidence_score", score.cast("int")).withColumn("evidence", label)
            .drop(*[c for c in temp if c not in df.columns]))


def video_evidence(contacts: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``evidence_source``, ``evidence``, ``evidence_score`` and ``published`` to every contact.

    Verified contacts score 100 from the website check.  Contacts failing the
    narrow seniority test, without an ``http`` link, or whose page is not live
    with a body score 0.  The rest are scored from their video page.
    """
    cols = [c for c in contacts.columns if c not in ("evidence_source", "evidence", "evidence_score", "published")]
    p = pages.select(F.col("url").alias("_url"), F.col("page_title").alias("_ptitle"),
                     F.col("description").alias("_desc"), F.col("published_date").alias("_pub"))
    verified = F.coalesce(F.col("verified"), F.lit(False))
    scoreable = (senior_narrow(F.col("title")) & F.coalesce(F.col("video_url").startswith("http"), F.lit(False))
                 & F.col("_url").isNotNull())
    joined = (contacts.select(*cols).join(p, F.col("video_url") == F.col("_url"), "left")
              .withColumn("_scored", ~verified & scoreable))
    # Taking texts apart is the dearest step, so only those that a score depends on are looked at.
    texts = {"_name": "name", "_title": "title", "_company": "company", "_ptitle": "_ptitle", "_desc": "_desc"}
    scored = add_evidence_score(joined.withColumns({n: F.when(F.col("_scored"), F.col(c)) for n, c in texts.items()}),
                                "_name", "_title", "_company", "_ptitle", "_desc")
    # Unfolded from an array of one: a filter on the evidence then doesn't repeat the work that made it.
    return scored.select(*cols, F.inline(F.array(F.struct(
        F.when(verified, F.lit("Website")).when(F.col("_scored"), F.lit("YouTube")).alias("evidence_source"),
        F.when(verified, F.lit(VERIFIED[1])).when(F.col("_scored"), F.col("evidence")).alias("evidence"),
        F.when(verified, F.lit(VERIFIED[0])).when(F.col("_scored"), F.col("evidence_score")).otherwise(F.lit(0))
         .cast("int").alias("evidence_score"),
        F.when(F.col("_scored"), F.col("_pub")).alias("published")))))


def backfill_video_url(contacts: DataFrame, raw: DataFrame) -> DataFrame:
    """Fill ``video_url`` from the raw appearances by exact (name, company), earliest link per key.

    The raw side is first reduced to one row per key (a map-side-combined
    ``min`` over ``source_order``), so the join can never add rows.
    """
    links = (raw.where(F.col("video_url").isNotNull())
             .groupBy("name", "company")
             .agg(F.min(F.struct("source_order", "video_url")).alias("_v"))
             .select(F.col("name").alias("_n"), F.col("company").alias("_c"),
                     F.col("_v.video_url").alias("video_url")))
    base = contacts.drop("video_url") if "video_url" in contacts.columns else contacts
    joined = base.join(links, base["name"].eqNullSafe(links["_n"]) & base["company"].eqNullSafe(links["_c"]), "left")
    return joined.drop("_n", "_c")


def evidence_eligible(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Unverified rows whose evidence scores at least ``min_score``."""
    return scored.where(~F.coalesce(F.col("verified"), F.lit(False)) & (F.col("evidence_score") >= min_score))


def _pick_order():
    return [F.col("evidence_score").desc(), F.col("published").desc_nulls_last(), F.col("source_order").asc()]


def best_per_company(eligible: DataFrame) -> DataFrame:
    """The best row per trimmed, lower-cased company (a per-group top-1 window)."""
    key = F.lower(strip_ws(F.coalesce(F.col("company"), F.lit(""))))
    w = Window.partitionBy(key).orderBy(*_pick_order())
    return eligible.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def diverse_top_k(eligible: DataFrame, k: int = TOP_K) -> DataFrame:
    """The best ``k`` picks, at most one per company, with ``rank`` from 1."""
    best = best_per_company(eligible)
    top = best.orderBy(*_pick_order()).limit(k)
    # Numbering the at most k picks is a single small task.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_pick_order())).cast("int"))
