"""Companies to websites: cleaning, dictionary lookup, page liveness, resolution.

The web is a table here: instead of requesting URLs, jobs join against a log
of fetches (``page_snapshot``).  All per-company work is done once per
*distinct* cleaned company and joined back, so a firm that employs a large
share of all contacts costs one lookup, not one per contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import ANY_DASH, EN_DASH, clean_company, slug
from contactflow.sources.sinks import materialize

#: ``(note, confidence, source)`` of the two outcomes without a website.
NO_COMPANY = ("no_company_info", "low", "No company information available")
NOT_FOUND = ("not_found", "low", "Company website not found - manual research required")


def add_clean_company(df: DataFrame, company_col: str = "company", out: str = "company_clean") -> DataFrame:
    """Add the company's last dash segment without parenthesised parts (null when blank)."""
    return df.withColumn(out, clean_company(F.col(company_col)))


def add_slug_columns(df: DataFrame, clean_col: str = "company_clean") -> DataFrame:
    """Add ``slug``, the guessed site ``slug_url`` and the guessed ``email_domain``."""
    s = slug(F.col(clean_col))
    return (df.withColumn("slug", s)
              .withColumn("slug_url", F.when(F.length("slug") > 0,
                                             F.concat(F.lit("https://www."), F.col("slug"), F.lit(".com"))))
              .withColumn("email_domain", F.when(F.length("slug").between(3, 15),
                                                 F.concat(F.col("slug"), F.lit(".com")))))


def rule_matches(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (distinct company, rule) pair where the rule's keyword occurs in the lower-cased company.

    ``rules`` has ``priority, keyword, domain``.  Each company's substrings of
    the keywords' lengths are joined to the keywords, so the work grows with the
    companies' text and not with the dictionary.  An empty keyword occurs in
    every company.  Only the distinct keyword lengths come to the driver.
    """
    rules = rules.select("priority", "keyword", "domain").where(F.col("keyword").isNotNull())
    lengths = sorted(r[0] for r in rules.select(F.length("keyword")).distinct().collect())
    lowered = companies.withColumn("_lc", F.lower("company_clean"))

    def substrings(n: int):
        starts = F.when(F.length("_lc") >= n, F.sequence(F.lit(1), F.length("_lc") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(F.col("_lc"), i, n)) if n else F.array(F.lit(""))

    parts = F.flatten(F.array(*map(substrings, lengths))) if lengths else F.array().cast("array<string>")
    occurring = lowered.select("company_clean", F.explode(F.array_distinct(parts)).alias("keyword"))
    return occurring.join(rules, "keyword").select("company_clean", "priority", "keyword", "domain")


def dictionary_domains(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per distinct non-null ``company_clean``: the first matching rule's domain.

    The earliest rule (lowest ``priority``) wins, so short early keywords
    shadow later, longer ones.  Unmatched companies get nulls.
    """
    distinct = companies.select("company_clean").where(F.col("company_clean").isNotNull()).distinct()
    best = (rule_matches(distinct, rules)
            .groupBy("company_clean")
            .agg(F.min(F.struct("priority", "domain")).alias("_r")))
    return (distinct.join(best, "company_clean", "left")
            .select("company_clean",
                    F.col("_r.priority").alias("priority"),
                    F.col("_r.domain").alias("domain"),
                    F.when(F.col("_r.domain").isNotNull(),
                           F.concat(F.lit("https://"), F.col("_r.domain"))).alias("mapped_url")))


def rule_usage(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: companies it matches, companies it wins, and those it loses to an earlier rule."""
    distinct = companies.select("company_clean").where(F.col("company_clean").isNotNull()).distinct()
    matches = rule_matches(distinct, rules)
    winners = (matches.groupBy("company_clean").agg(F.min("priority").alias("priority"))
               .groupBy("priority").agg(F.count(F.lit(1)).alias("won")))
    matched = matches.groupBy("priority").agg(F.count(F.lit(1)).alias("matched"))
    return (rules.select("priority", "keyword")
            .join(matched, "priority", "left")
            .join(winners, "priority", "left")
            .select("priority", "keyword",
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    F.coalesce("won", F.lit(0)).cast("bigint").alias("won"))
            .withColumn("shadowed", F.col("matched") - F.col("won")))


def page_outcomes(snapshot: DataFrame, extra=None) -> DataFrame:
    """One row per requested URL: its earliest successful fetch, if any.

    A success is a status-200 row; the earliest is the lowest ``attempt``,
    then ``fetched_at``.  ``extra`` names columns derived from the success
    rows (for example page text computed from ``html`` before the shuffle),
    which are carried for the winning fetch.  Identical repeated rows collapse
    in the map-side partial aggregate.
    """
    extra = list(extra or [])
    carried = ["final_url"] + extra
    best = (snapshot.groupBy("url")
            .agg(F.min(F.when(F.col("status") == 200,
                              F.struct("attempt", "fetched_at", *carried))).alias("_b")))
    out = best.select(
        "url",
        F.col("_b").isNotNull().alias("live"),
        F.col("_b.attempt").alias("attempt"),
        *[F.col(f"_b.{c}").alias(c) for c in carried],
    )
    return out


def page_lookup(snapshot: DataFrame) -> DataFrame:
    """Earliest successful fetch per URL, with its body and whether the body is non-empty."""
    return (page_outcomes(snapshot.select("url", "attempt", "status", "final_url", "html", "fetched_at"),
                          extra=["html"])
            .withColumn("has_body", F.coalesce(F.col("html") != "", F.lit(False))))


def fetches_of(snapshot: DataFrame, urls: DataFrame) -> DataFrame:
    """The fetches of some URLs (the only column of ``urls``), chosen before any page is parsed."""
    return snapshot.join(urls.toDF("url").distinct(), "url", "left_semi")


def live_pages(snapshot: DataFrame, derive: dict) -> DataFrame:
    """Live pages with a non-empty body, with columns derived from ``html`` on the scan side.

    ``derive`` maps output names to Column expressions over ``html``; they are
    evaluated before the shuffle so only their (short) results move, never the
    page bodies.
    """
    ok = (snapshot.where(F.col("status") == 200)
          .select("url", "attempt", "fetched_at", "final_url",
                  (F.coalesce(F.col("html"), F.lit("")) != "").alias("has_body"),
                  *[F.when(F.coalesce(F.col("html"), F.lit("")) != "", expr).alias(name)
                    for name, expr in derive.items()]))
    best = ok.groupBy("url").agg(
        F.min(F.struct("attempt", "fetched_at", "has_body", *derive.keys())).alias("_b"))
    return (best.where(F.col("_b.has_body"))
            .select("url", *[F.col(f"_b.{n}").alias(n) for n in derive]))


def url_liveness(snapshot: DataFrame) -> DataFrame:
    """``url, live, attempt, final_url`` per requested URL (no page bodies)."""
    return page_outcomes(snapshot.select("url", "attempt", "status", "final_url", "fetched_at"))


def site_guesses(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """The two URLs at which each distinct non-null ``company_clean`` may have its website.

    ``mapped_url`` comes from the dictionary's first matching rule, ``slug_url``
    is ``https://www.<slug>.com``; either can be null.
    """
    named = add_slug_columns(companies.select("company_clean").where(F.col("company_clean").isNotNull()).distinct())
    best = (rule_matches(named.select("company_clean"), rules)
            .groupBy("company_clean")
            .agg(F.min(F.struct("priority", "domain")).alias("_r")))
    return (named.join(best, "company_clean", "left")
            .select("company_clean", F.when(F.col("_r.domain").isNotNull(),
                                            F.concat(F.lit("https://"), F.col("_r.domain"))).alias("mapped_url"), "slug_url"))


def live_sites(guesses: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The website of each company of :func:`site_guesses`.

    First case wins: no company information; the dictionary URL is live on
    the first attempt; it is live on a later attempt; the slug guess is live;
    not found.  Returns ``company_clean, requested`` (the URL that led to the
    website), ``website`` and ``domain_note``.
    """
    live = url_liveness(snapshot).where("live").select("url", "attempt", "final_url")
    m = live.select(F.col("url").alias("mapped_url"), F.col("attempt").alias("m_attempt"), F.col("final_url").alias("m_final"))
    s = live.select(F.col("url").alias("slug_url"), F.lit(True).alias("s_live"), F.col("final_url").alias("s_final"))
    per_company = guesses.join(m, "mapped_url", "left").join(s, "slug_url", "left")
    note = (F.when((F.col("company_clean") == "") | (F.col("company_clean") == EN_DASH), F.lit(NO_COMPANY[0]))
            .when(F.col("m_attempt") == 1, F.lit("mapped_known_domain"))
            .when(F.col("m_attempt").isNotNull(), F.lit("verified_from_mapping"))
            .when(F.col("s_live"), F.lit("verified_from_slug"))
            .otherwise(F.lit(NOT_FOUND[0])))

    def by_origin(mapped: str, guessed: str):
        return (F.when(F.col("domain_note").isin("mapped_known_domain", "verified_from_mapping"), F.col(mapped))
                .when(F.col("domain_note") == "verified_from_slug", F.col(guessed)))

    return per_company.withColumn("domain_note", note).select(
        "company_clean", by_origin("mapped_url", "slug_url").alias("requested"),
        by_origin("m_final", "s_final").alias("website"), "domain_note")


def company_sites(companies: DataFrame, rules: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The website of each distinct non-null ``company_clean`` (see :func:`live_sites`)."""
    return live_sites(site_guesses(companies, rules), snapshot)


def home_pages(contacts: DataFrame, rules: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The distinct URLs, as requested, by which the contacts' companies have a website."""
    names = materialize(contacts.select("company").distinct().select(clean_company(F.col("company")).alias("company_clean")))
    return company_sites(names, rules, snapshot).select("requested").where(F.col("requested").isNotNull()).distinct()


def company_table(contacts: DataFrame, rules: DataFrame, snapshot: DataFrame, company_col: str = "company",
                  separator: str = ANY_DASH) -> DataFrame:
    """What contacts need from their company, one row per distinct company text (null included).

    Returns the text as ``_raw``, the cleaned ``company``, ``website``, its
    ``website_source`` (the website again, or why there is none),
    ``domain_note`` and ``domain_confidence``.  Cleaning is done once per text,
    and the dictionary and the fetch log are asked once per cleaned company.
    """
    # Saved once: filters on the cleaned name (written here or inferred from the
    # joins below) would otherwise be pushed through the distinct and re-run the
    # cleaning rules on every contact row.
    raw = materialize(contacts.select(F.col(company_col).alias("_raw")).distinct()
                      .withColumn("company_clean", clean_company(F.col("_raw"), separator)))
    note = F.coalesce("domain_note", F.lit(NO_COMPANY[0]))
    return raw.join(company_sites(raw, rules, snapshot), "company_clean", "left").select(
        "_raw", F.col("company_clean").alias("company"), "website",
        F.when(note == NO_COMPANY[0], F.lit(NO_COMPANY[2])).when(note == NOT_FOUND[0], F.lit(NOT_FOUND[2]))
         .otherwise(F.col("website")).alias("website_source"),
        note.alias("domain_note"),
        F.when(note.isin("mapped_known_domain", "verified_from_mapping"), "high")
         .when(note == "verified_from_slug", "medium").otherwise("low").alias("domain_confidence"))


def attach_companies(contacts: DataFrame, table: DataFrame, company_col: str = "company") -> DataFrame:
    """Give each contact the columns of its company in ``table`` (see :func:`company_table`).

    The company text is replaced by its cleaned form.  A firm that holds a
    large share of all contacts is one row of the table, which AQE broadcasts,
    or else it splits the skewed side at run time.
    """
    facts = [c for c in table.columns if c not in ("_raw", "company")]
    kept = [c for c in contacts.columns if c not in facts]
    found = table.withColumnRenamed("company", "_clean")
    joined = contacts.select(*kept).join(found, F.col(company_col).eqNullSafe(F.col("_raw")), "left")
    return joined.select(*[F.col("_clean").alias(company_col) if c == company_col else c for c in kept], *facts)


def resolve_website(contacts: DataFrame, rules: DataFrame, snapshot: DataFrame,
                    company_col: str = "company", separator: str = ANY_DASH) -> DataFrame:
    """Give each contact a website, its source, an origin note and a confidence (see :func:`live_sites`)."""
    return attach_companies(contacts, company_table(contacts, rules, snapshot, company_col, separator), company_col)


def host_of(url_col) -> F.Column:
    """Lower-cased authority between ``://`` and the next ``/``, ``?`` or ``#``."""
    c = F.col(url_col) if isinstance(url_col, str) else url_col
    return F.lower(F.regexp_extract(c, r"^[^:/?#]*://([^/?#]*)", 1))


def site_fetch_health(snapshot: DataFrame) -> DataFrame:
    """Per host: requested URLs by outcome (live, live only on a retry, failed) and fetches.

    Two aggregation levels, both combined map-side: first per URL, then per
    host.  A URL and attempt identify a fetch (repeats are copies of it), so
    fetches are counted as distinct attempts and page bodies are never read.
    """
    per_url = (snapshot.select("url", "attempt", "status", "fetched_at")
               .groupBy("url")
               .agg(F.count_distinct("attempt").alias("_fetches"),
                    F.min(F.when(F.col("status") == 200,
                                 F.struct("attempt", "fetched_at"))).alias("_ok")))
    return (per_url.withColumn("host", host_of("url"))
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("urls"),
                 F.count("_ok").alias("live_urls"),
                 F.count_if(F.col("_ok.attempt") > 1).alias("retried_urls"),
                 F.count_if(F.col("_ok").isNull()).alias("failed_urls"),
                 F.sum("_fetches").alias("fetches"))
            .select("host", *[F.col(c).cast("bigint").alias(c) for c in
                              ("urls", "live_urls", "retried_urls", "failed_urls", "fetches")]))
