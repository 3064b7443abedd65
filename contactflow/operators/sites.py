"""Site check: verify contacts by finding their name on their company's web pages.

The crawl is replaced by joins over the fetch log.  For each distinct
website the visit list (seed pages, then same-host team links mined from the
seeds, cut at page budgets) depends only on the site, so it is computed once
per site with a running-sum window, never per contact.  Contacts then meet
the visited pages' text in one equi-join on the website; the first visited
page that mentions a contact verifies it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.html import anchors, page_text, text_segments
from contactflow.functions.text import is_blank
from contactflow.functions.urls import authority, origin, resolve, with_scheme
from contactflow.operators import companies
from contactflow.sources.sinks import materialize

#: Paths tried on every site after the site's own URL, in order.
SEED_PATHS = ("/about", "/about-us", "/company", "/team", "/our-team", "/leadership",
              "/leadership-team", "/executives", "/management", "/people")

#: Paths added in deep mode.
DEEP_SEED_PATHS = ("/who-we-are", "/about/company", "/about/leadership", "/company/leadership",
                   "/executive-team", "/management-team")

#: Anchor-text words that make a link worth following.
LINK_WORDS = ("about", "team", "leadership", "people", "management", "company", "executive", "board")


@dataclass(frozen=True)
class Budget:
    """Page budgets of one crawl mode."""

    seed_gate: int
    total_gate: int
    links_per_page: int


NORMAL = Budget(seed_gate=8, total_gate=12, links_per_page=5)
DEEP = Budget(seed_gate=12, total_gate=20, links_per_page=10)


def budget(deep: bool) -> Budget:
    return DEEP if deep else NORMAL


def seed_urls(websites: DataFrame, deep: bool = False, website_col: str = "website") -> DataFrame:
    """One row per distinct website and seed page: ``website, seed_pos, seed_url``."""
    paths = SEED_PATHS + (DEEP_SEED_PATHS if deep else ())
    sites = websites.select(F.col(website_col).alias("website")).where(F.col("website").isNotNull()).distinct()
    base = with_scheme(F.col("website"))
    seeds = F.array_distinct(F.array(base, *[F.concat(origin(base), F.lit(p)) for p in paths]))
    return sites.select("website", F.posexplode(seeds).alias("seed_pos", "seed_url")) \
        .withColumn("seed_pos", F.col("seed_pos").cast("int"))


def link_targets(url_col: str = "url", html_col: str = "html", limit: int | None = NORMAL.links_per_page,
                 words=LINK_WORDS):
    """Column: same-host targets of anchors whose text suggests a team page (the first ``limit``, or all)."""
    url = F.col(url_col)
    pattern = "|".join(words)
    resolved = F.transform(
        F.filter(anchors(F.col(html_col)), lambda a: a["href"] != ""),
        lambda a: F.struct(resolve(url, a["href"]).alias("target"), a["text"].alias("text")))
    kept = F.filter(resolved, lambda a: (authority(a["target"]) == authority(url))
                    & F.coalesce(a["text"].rlike(pattern), F.lit(False)))
    targets = F.array_distinct(F.transform(kept, lambda a: a["target"]))
    return targets if limit is None else F.slice(targets, 1, limit)


def page_links(snapshot: DataFrame, limit: int = NORMAL.links_per_page) -> DataFrame:
    """Edge table ``url, link_pos, target`` of live pages with a body (links mined before the shuffle)."""
    pages = companies.live_pages(snapshot, {"links": link_targets(limit=limit)})
    return (pages.select("url", F.posexplode("links").alias("link_pos", "target"))
            .withColumn("link_pos", (F.col("link_pos") + 1).cast("int")))


def page_texts(snapshot: DataFrame) -> DataFrame:
    """``url, text``: lower-case ASCII visible text of live pages with a body."""
    return companies.live_pages(snapshot, {"text": page_text(F.col("html"))})


def main_texts(snapshot: DataFrame, least_pages: int = 3) -> DataFrame:
    """``url, main_text`` of live pages with a body: their text without menus, footers and the like.

    A text node is shared when it stands on at least ``least_pages`` pages of
    its host and on more than half of them; pages with the same text count as
    one.  Few nodes of a host can be on half of its pages, so each host's list
    of them is short, however many pages it has.
    """
    pages = materialize(companies.live_pages(snapshot, {"segments": text_segments(F.col("html"))})
                        .withColumn("host", companies.host_of("url")))
    contents = pages.select("host", "segments").distinct()
    sizes = contents.groupBy("host").agg(F.count("*").alias("_pages"))
    common = (contents.select("host", F.explode(F.array_distinct("segments")).alias("segment"))
              .groupBy("host", "segment").agg(F.count("*").alias("_on")).where(F.col("_on") >= least_pages)
              .join(sizes, "host").where(F.col("_on") * 2 > F.col("_pages"))
              .groupBy("host").agg(F.collect_list("segment").alias("_shared")))
    own = F.filter("segments", lambda t: ~F.array_contains(F.coalesce("_shared", F.array().cast("array<string>")), t))
    return pages.join(common, "host", "left").select("url", F.array_join(own, " ").alias("main_text"))


def site_reach(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every url that links lead to from each start, and the fewest clicks it takes.

    ``starts`` has distinct ``start_url``, ``links`` distinct ``url, target``.
    The search goes one click further at a time from the urls found last, and
    never visits one twice, so it ends where cycles close.  Returns
    ``start_url, url, clicks``, the start itself included.
    """
    last = materialize(starts.select("start_url", F.col("start_url").alias("url"), F.lit(0).alias("clicks")))
    found, clicks = last, 0
    while not last.isEmpty():
        clicks += 1
        reached = last.join(links, "url").select("start_url", F.col("target").alias("url")).distinct()
        last = materialize(reached.join(found, ["start_url", "url"], "left_anti").withColumn("clicks", F.lit(clicks)))
        found = found.unionByName(last)
    return found


def visit_budget(seeds: DataFrame, links: DataFrame, deep: bool = False) -> DataFrame:
    """The visit list per website: seeds, each followed by its links, cut at the budgets.

    ``p`` is the running sum of ``1 + links`` over earlier seeds (a window per
    website over at most a few dozen seeds).  A seed is visited at ``p`` when
    ``p`` is below the seed gate; its link ``k`` at ``p + k`` when that is
    below the total gate.
    """
    b = budget(deep)
    n_links = links.groupBy("url").agg(F.max("link_pos").alias("_n"))
    w = (Window.partitionBy("website").orderBy("seed_pos")
         .rowsBetween(Window.unboundedPreceding, -1))
    s = (seeds.join(n_links, seeds["seed_url"] == n_links["url"], "left")
         .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
         .withColumn("p", F.coalesce(F.sum(1 + F.col("_n")).over(w), F.lit(0)))
         .where(F.col("p") < b.seed_gate)
         .select("website", "seed_url", "p"))
    seed_rows = s.select("website", F.col("p").cast("int").alias("visit_pos"),
                         F.col("seed_url").alias("url"), F.lit(True).alias("is_seed"))
    link_rows = (s.join(links, s["seed_url"] == links["url"])
                 .where(F.col("p") + F.col("link_pos") < b.total_gate)
                 .select("website", (F.col("p") + F.col("link_pos")).cast("int").alias("visit_pos"),
                         F.col("target").alias("url"), F.lit(False).alias("is_seed")))
    return seed_rows.unionByName(link_rows)


def mention(text, first, last):
    """True when the text names the person: ``first last``, ``last, first`` or a rare long surname."""
    both = (first != "") & (last != "")
    full = both & (F.contains(text, F.concat(first, F.lit(" "), last))
                   | F.contains(text, F.concat(last, F.lit(", "), first)))
    count = (F.length(text) - F.length(F.replace(text, last, F.lit("")))) / F.greatest(F.length(last), F.lit(1))
    rare = (F.length(last) > 4) & count.between(1, 5)
    return F.coalesce((text != "") & (full | rare), F.lit(False))


def name_mentions(contacts: DataFrame, visits: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per contact and visited page of its website: ``source_order, url, visit_pos, mentioned``.

    ``contacts`` carries ``source_order, website, first, last``.  Visits are
    joined to page text first (small: pages per site), then to contacts on
    the website, so each page's text is read once per site.
    """
    # A link can lead back to a seed; the earlier visit counts.
    visits = visits.groupBy("website", "url").agg(F.min("visit_pos").alias("visit_pos"))
    visit_text = visits.join(texts, "url", "left").select("website", "visit_pos", "url", "text")
    joined = contacts.select("source_order", "website", "first", "last").join(visit_text, "website")
    return joined.select("source_order", "url", "visit_pos",
                         mention(F.col("text"), F.col("first"), F.col("last")).alias("mentioned"))


def visit_list(seeds: DataFrame, snapshot: DataFrame, deep: bool = False) -> DataFrame:
    """:func:`visit_budget` with links read from the seed pages only; saved."""
    seeds = materialize(seeds)
    links = page_links(companies.fetches_of(snapshot, seeds.select("seed_url")), budget(deep).links_per_page)
    return materialize(visit_budget(seeds, materialize(links), deep))


def site_mentions(contacts: DataFrame, visits: DataFrame, snapshot: DataFrame, own_text: bool = False) -> DataFrame:
    """:func:`name_mentions` on the pages of each website's visit list, the only ones whose text is read.

    With ``own_text`` a name in a menu or footer that a host's pages share
    isn't a mention; that takes the text of all pages of the visited hosts.
    """
    if own_text:
        hosts = visits.select(companies.host_of("url").alias("_host")).distinct()
        pages = snapshot.withColumn("_host", companies.host_of("url")).join(hosts, "_host", "left_semi").drop("_host")
        return name_mentions(contacts, visits, main_texts(pages).withColumnRenamed("main_text", "text"))
    return name_mentions(contacts, visits, page_texts(companies.fetches_of(snapshot, visits.select("url"))))


def site_check_eligible(df: DataFrame) -> DataFrame:
    """Rows not yet verified that have a name and a website."""
    return df.where(~F.coalesce(F.col("verified"), F.lit(False))
                    & ~is_blank(F.col("name")) & ~is_blank(F.col("website")))


def site_verification(df: DataFrame, snapshot: DataFrame, as_of, deep: bool = False, own_text: bool = False,
                      visits: DataFrame | None = None) -> DataFrame:
    """Verify eligible contacts by the first visited page of their site that mentions them.

    A hit sets ``verified`` true, the page URL as ``verification_source`` and
    ``as_of`` as ``verified_at``; every other row passes unchanged.
    ``own_text`` leaves out text that a site's pages share.  ``visits`` is the
    :func:`visit_list` of the eligible rows' websites, made here when absent.
    """
    from contactflow.operators.emails import add_name_parts

    # Read for the visit lists, for the mentions and for the result.
    df = materialize(df)
    eligible = add_name_parts(site_check_eligible(df).select("source_order", "name", "website"))
    if visits is None:
        visits = visit_list(seed_urls(eligible, deep), snapshot, deep)
    hits = (site_mentions(eligible, visits, snapshot, own_text)
            .where("mentioned")
            .groupBy("source_order")
            .agg(F.min(F.struct("visit_pos", "url")).alias("_hit")))
    joined = df.join(hits, "source_order", "left")
    hit = F.col("_hit").isNotNull()
    cols = [c for c in df.columns]
    return joined.select(*[
        (F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "verified" else
         F.when(hit, F.col("_hit.url")).otherwise(F.col(c)).alias(c) if c == "verification_source" else
         F.when(hit, F.lit(as_of)).otherwise(F.col(c)).alias(c) if c == "verified_at" else
         F.col(c))
        for c in cols])
