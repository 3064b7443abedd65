"""Candidate e-mail addresses from names and company websites.

Addresses are guesses built from a person's first and last name and the
company's registrable domain; they are never tested for delivery.  Domains
are worked out once per distinct website and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import first_name, last_name, name_tokens, worked_out_once
from contactflow.functions.urls import authority, host_lower

#: Address patterns for a person with both name parts, in order of preference.
BOTH_PARTS = (
    ("first.last@domain", lambda f, l: F.concat(f, F.lit("."), l)),
    ("flast@domain", lambda f, l: F.concat(F.substring(f, 1, 1), l)),
    ("firstlast@domain", lambda f, l: F.concat(f, l)),
    ("f.last@domain", lambda f, l: F.concat(F.substring(f, 1, 1), F.lit("."), l)),
    ("first_last@domain", lambda f, l: F.concat(f, F.lit("_"), l)),
)


CANDIDATES_TYPE = "array<struct<email:string,label:string>>"


def add_name_parts(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add lower-case ASCII ``first`` and ``last`` (``''`` when absent)."""
    toks = name_tokens(F.col(name_col))
    return (df.withColumn("_toks", toks)
              .withColumn("first", first_name(F.col("_toks")))
              .withColumn("last", last_name(F.col("_toks")))
              .drop("_toks"))


def registered_domains(websites: DataFrame, suffixes: DataFrame, website_col: str = "website") -> DataFrame:
    """One row per distinct website: its registrable domain.

    The host's dot-aligned tails are equi-joined to the suffix table and the
    longest match wins; the domain is the label before it plus the suffix.
    Without a label before a known suffix the authority with ``www.``
    removed is used, or null when empty.
    """
    sites = (websites.select(F.col(website_col).alias("website"))
             .where(F.col("website").isNotNull()).distinct()
             .withColumn("_labels", F.split(host_lower("website"), r"\."))
             .withColumn("_n", F.size("_labels")))
    tails = sites.select(
        "website", "_labels",
        F.posexplode(F.transform(
            F.sequence(F.lit(1), F.col("_n")),
            lambda i: F.array_join(F.slice(F.col("_labels"), i, F.col("_n") - i + 1), "."))).alias("_pos", "suffix"))
    best = (tails.join(suffixes.select(F.lower("suffix").alias("suffix")).distinct(), "suffix")
            .groupBy("website")
            .agg(F.min(F.struct("_pos", "suffix", "_labels")).alias("_m")))
    fallback = F.nullif(F.replace(authority(F.col("website")), F.lit("www."), F.lit("")), F.lit(""))
    domain = F.when(F.col("_m._pos") >= 1,
                    F.concat(F.element_at(F.col("_m._labels"), F.col("_m._pos").cast("int")),
                             F.lit("."), F.col("_m.suffix")))
    return (sites.select("website").join(best, "website", "left")
            .select("website", F.coalesce(domain, fallback).alias("domain")))


def candidate_array(first: Column, last: Column, domain: Column) -> Column:
    """Ordered, distinct ``array<struct<email, label>>`` of address guesses.

    Name parts are reduced to ``a-z0-9``; with both parts the five patterns of
    :data:`BOTH_PARTS` apply, with one part only ``first@`` or ``last@``.  A
    repeated address keeps its first position and label.
    """
    def bare(part: Column) -> Column:
        return F.regexp_replace(F.coalesce(part, F.lit("")), "[^a-z0-9]", "")

    def guesses(parts: Column) -> Column:
        f, l, at = parts["f"], parts["l"], parts["at"]

        def item(local, label):
            return F.struct(F.concat(local, at).alias("email"), F.lit(label).alias("label"))

        empty = F.array().cast(CANDIDATES_TYPE)
        return (F.when(at.isNull() | (at == "@"), empty)
                .when((f != "") & (l != ""), F.array(*[item(build(f, l), label) for label, build in BOTH_PARTS]))
                .when(l != "", F.array(item(l, "last@domain")))
                .when(f != "", F.array(item(f, "first@domain")))
                .otherwise(empty))

    def distinct(found: Column) -> Column:
        return worked_out_once(F.transform(found, lambda c: c["email"]), lambda emails: F.filter(
            found, lambda c, i: F.array_position(emails, c["email"]) == i + 1))

    parts = F.struct(bare(first).alias("f"), bare(last).alias("l"), F.concat(F.lit("@"), domain).alias("at"))
    return worked_out_once(worked_out_once(parts, guesses), distinct)


def pick_top_two(candidates: Column, preferred: Column) -> Column:
    """``struct(email_1, email_2, patterns_tried)`` from candidates and preferred labels.

    Preferred labels map, in order, to the candidate with that label (labels
    without a candidate are skipped, repeats kept); the remaining candidates
    follow in order.
    """
    pref = F.coalesce(preferred, F.array().cast("array<string>"))
    chosen = F.filter(
        F.transform(pref, lambda p: F.try_element_at(
            F.transform(F.filter(candidates, lambda c: c["label"] == p), lambda c: c["email"]), F.lit(1))),
        lambda e: e.isNotNull())
    ordered = worked_out_once(chosen, lambda first: F.concat(first, F.filter(
        F.transform(candidates, lambda c: c["email"]), lambda e: ~F.array_contains(first, e))))
    return worked_out_once(ordered, lambda emails: F.struct(
        F.try_element_at(emails, F.lit(1)).alias("email_1"),
        F.try_element_at(emails, F.lit(2)).alias("email_2"),
        F.array_join(F.transform(candidates, lambda c: c["label"]), " | ").alias("patterns_tried"),
    ))


def add_email_domain(df: DataFrame, suffixes: DataFrame, website_col: str = "website",
                     company_col: str = "company") -> DataFrame:
    """Add ``email_domain``: the website's registrable domain, else ``<slug>.com`` for a short company slug."""
    domains = registered_domains(df.select(website_col), suffixes, website_col)
    slug = F.regexp_replace(F.lower(F.col(company_col)), "[^a-z0-9]", "")
    guess = F.when(F.length(slug).between(3, 15), F.concat(slug, F.lit(".com")))
    joined = df.join(domains.withColumnRenamed("website", "_w").withColumnRenamed("domain", "_site_domain"),
                     F.col(website_col) == F.col("_w"), "left")
    return (joined.withColumn("email_domain", F.coalesce(F.col("_site_domain"), guess))
            .drop("_w", "_site_domain"))


def add_mail_facts(df: DataFrame, suffixes: DataFrame, preferences: DataFrame) -> DataFrame:
    """Add ``email_domain`` and the domain's preferred ``patterns`` (null without an entry) to rows with website and company."""
    prefs = preferences.select(F.col("domain").alias("_pd"), "patterns")
    return (add_email_domain(df.drop("email_domain", "patterns"), suffixes)
            .join(prefs, F.lower(F.col("email_domain")) == F.col("_pd"), "left").drop("_pd"))


def add_guesses(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``first``, ``last`` and the ``candidates`` array to rows with an ``email_domain``."""
    return add_name_parts(df, name_col).withColumn("candidates", candidate_array(F.col("first"), F.col("last"), F.col("email_domain")))


def add_candidates(df: DataFrame, suffixes: DataFrame, name_col: str = "name",
                   website_col: str = "website", company_col: str = "company") -> DataFrame:
    """Add ``first``, ``last``, ``email_domain`` and the ``candidates`` array."""
    return add_guesses(add_email_domain(df, suffixes, website_col, company_col), name_col)


def email_candidate_rows(with_candidates: DataFrame) -> DataFrame:
    """One row per contact and candidate address, ``pos`` from 1."""
    # The outer form, filtered afterwards: otherwise Spark makes all candidates a first time to drop empty arrays early.
    return with_candidates.select(
        "source_order",
        F.posexplode_outer("candidates").alias("pos", "c"),
    ).where(F.col("pos").isNotNull()).select("source_order", (F.col("pos") + 1).cast("int").alias("pos"),
             F.col("c.email").alias("email"), F.col("c.label").alias("label"))


def add_picks(with_candidates: DataFrame) -> DataFrame:
    """Add ``email_1``, ``email_2`` and ``patterns_tried``, the domain's preferred ``patterns`` first."""
    # Unfolded from an array of one: a filter on the picks then doesn't repeat the work that made them.
    pick = F.inline(F.array(pick_top_two(F.col("candidates"), F.col("patterns"))))
    return (with_candidates.drop("email_1", "email_2", "patterns_tried").select("*", pick)
            .withColumn("patterns_tried", F.when(F.size("candidates") > 0, F.col("patterns_tried")))
            .drop("patterns"))


def add_top_two(with_candidates: DataFrame, preferences: DataFrame) -> DataFrame:
    """Add ``email_1``, ``email_2`` and ``patterns_tried`` using per-domain preferred patterns."""
    prefs = preferences.select(F.col("domain").alias("_pd"), "patterns")
    return add_picks(with_candidates.join(prefs, F.lower(F.col("email_domain")) == F.col("_pd"), "left").drop("_pd"))


def email_confidence(email_1: Column) -> Column:
    """``high`` when the address literally contains ``first.last``, ``medium`` with an address, else ``low``."""
    return (F.when(F.contains(email_1, F.lit("first.last")), F.lit("high"))
            .when(email_1.isNotNull(), F.lit("medium"))
            .otherwise(F.lit("low")))


def confidence_by_label(email_1: Column, candidates: Column) -> Column:
    """``high`` for an address of the pattern ``first.last@domain``, ``medium`` for another one, else ``low``."""
    best = F.exists(candidates, lambda c: (c["email"] == email_1) & (c["label"] == BOTH_PARTS[0][0]))
    return F.when(email_1.isNull(), "low").when(best, "high").otherwise("medium")


def email_enrichment(df: DataFrame, suffixes: DataFrame | None, preferences: DataFrame | None,
                     keep_work_columns: bool = False, by_label: bool = False) -> DataFrame:
    """Add ``email_1``, ``email_2`` and ``email_confidence`` to every row; none is lost.

    The domain and its preferred patterns are looked up for each row, unless
    ``suffixes`` is None: then they came with the company (see :func:`add_mail_facts`).
    The confidence follows the address's text, or with ``by_label`` its pattern.

    With ``keep_work_columns`` the domain, name parts, candidates and tried
    patterns stay on the result (used by the pattern audit).
    """
    facts = () if suffixes is not None else ("email_domain", "patterns")
    cols = [c for c in df.columns if c not in ("email_1", "email_2", "email_confidence", *facts)]
    out = add_picks(add_guesses(df.select(*cols, *facts))) if facts else add_top_two(add_candidates(df.select(*cols), suffixes), preferences)
    first = F.col("email_1")
    out = out.withColumn("email_confidence",
                         confidence_by_label(first, F.col("candidates")) if by_label else email_confidence(first))
    if keep_work_columns:
        return out
    return out.select(*cols, "email_1", "email_2", "email_confidence")


def pattern_audit(enriched_with_work: DataFrame) -> DataFrame:
    """Rows that got an address: name, domain used, both picks and the labels tried."""
    return (enriched_with_work
            .where(F.col("email_1").isNotNull() | F.col("email_2").isNotNull())
            .select("source_order", "name", F.col("email_domain").alias("domain"),
                    "email_1", "email_2", "patterns_tried"))
