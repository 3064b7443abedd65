"""Rule tests on small invented rows: every name, firm, host and page below is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactflow.functions.html import page_text
from contactflow.operators import companies, dedup, emails, evidence, quality, review, sites, titles
from contactflow.sources import rawcsv

CONTACT_SCHEMA = "source_order bigint, name string, title string, company string, video_url string"
SNAPSHOT_SCHEMA = ("url string, attempt int, status int, final_url string, html string, "
                   "fetched_at timestamp")
T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def _contacts(spark, rows):
    return spark.createDataFrame(rows, CONTACT_SCHEMA)


# --------------------------------------------------------------------------
# Raw CSV lines
# --------------------------------------------------------------------------

def test_ragged_lines_are_repaired_and_numbered(spark):
    lines = [
        (10, "Name,Title,Company,Youtube URL"),
        (11, "Ada Quill,CMO,Acme,u1"),
        (12, "Bo Marsh,VP, Cloud Unit,Acme,u2"),
        (13, "Cy Fenn,CTO,NaN,Acme,u3\r"),
        (14, ""),
        (15, "Di Roe,VP,A,B,C,u4"),
        (16, 'Ed Voss,"VP, Sales",Acme,u5'),
        (17, "Flo Tarn,CEO"),
        (18, '"Gus ""G"" Hale",CFO,,u7'),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r["line_no"]: r for r in rawcsv.load_contacts(df).collect()}
    assert sorted(r["source_order"] for r in got.values()) == list(range(7))
    assert got[11]["source_order"] == 0 and got[18]["source_order"] == 6
    assert (got[12]["company"], got[12]["video_url"], got[12]["wide"]) == ("Cloud Unit — Acme", "u2", True)
    assert (got[13]["company"], got[13]["video_url"]) == ("Acme", "u3")
    assert (got[15]["company"], got[15]["video_url"]) == ("A — B", "C")
    assert (got[16]["title"], got[16]["company"], got[16]["wide"]) == ("VP, Sales", "Acme", False)
    assert (got[17]["company"], got[17]["video_url"]) == (None, None)
    assert (got[18]["name"], got[18]["company"]) == ('Gus "G" Hale', None)
    bad = {r["line_no"]: r["fields"] for r in rawcsv.bad_rows(df).collect()}
    assert bad == {12: 5, 13: 5, 15: 6}


def test_numbering_ignores_partitioning(spark):
    lines = spark.createDataFrame([(i * 3, f"x{i},CMO,Acme,u") for i in range(500)], "line_no bigint, line string")
    a = rawcsv.source_order_numbering(lines.repartition(7)).collect()
    b = rawcsv.source_order_numbering(lines.coalesce(1)).collect()
    expect = {(i * 3, i - 1) for i in range(1, 500)}
    assert {(r["line_no"], r["source_order"]) for r in a} == expect
    assert {(r["line_no"], r["source_order"]) for r in b} == expect


# --------------------------------------------------------------------------
# Titles
# --------------------------------------------------------------------------

TITLES = [
    ("Chief Marketing Officer", True, True, 1),
    ("cmo", True, True, 1),
    ("Co-Founder & CEO", True, True, 1),
    ("VP of Sales", True, True, 0),
    ("Vice President", True, False, 1),
    ("Director of Internal Audit", True, False, 1),
    ("Head of Brand – Europe", True, False, 0),
    ("Former CEO", False, True, 1),
    ("CRO", False, False, 1),
    ("GVP Marketing", False, True, 0),
    ("CMO — Europe", False, True, 1),
    ("(Title not stated)", False, False, 0),
    ("Associate Director", False, False, 1),
    ("Ex-CEO", False, True, 1),
    (None, False, False, 0),
    ("   ", False, False, 0),
]


def test_title_rules(spark):
    rows = [(i, "Ada Quill", t, "Acme", None) for i, (t, *_rest) in enumerate(TITLES)]
    df = _contacts(spark, rows)
    kept = {r["source_order"] for r in titles.title_filter(df).collect()}
    narrow = {r["source_order"]: r["senior_narrow"] for r in titles.title_filter_narrow(df).collect()}
    bonus = {r["source_order"]: r["s"] for r in
             df.select("source_order", quality.score(df.select("source_order", "title")).alias("s")).collect()}
    for i, (t, p1, p2, point) in enumerate(TITLES):
        assert (i in kept) == p1, t
        assert narrow[i] == p2, t
        assert bonus[i] == point, t


# --------------------------------------------------------------------------
# Dedup
# --------------------------------------------------------------------------

def test_dedup_keeps_most_complete_then_earliest(spark):
    df = _contacts(spark, [
        (0, "Ada Quill", "CMO", "Acme", None),
        (1, "ADA QUILL", "CMO", "Acme - West", "u"),
        (2, "Ada Quill (JJ)", "CMO", "acme", "u"),
        (3, "Ada “JJ” Quill", "CMO", "Acme", "u"),
        (4, "Ada Quill", "CMO", "Cloud Unit — Acme", "u"),
        (5, "Ada Quill", "CMO", "Acme", ""),
    ])
    once = dedup.dedup_best(df)
    assert sorted(r["source_order"] for r in once.collect()) == [1, 3, 4]
    assert sorted(r["source_order"] for r in dedup.dedup_best(once).collect()) == [1, 3, 4]
    groups = dedup.duplicate_groups(df).collect()
    assert [(g["rows"], g["survivor_order"], g["removed"]) for g in groups] == [(4, 1, 3)]


def test_dedup_first_is_exact_and_null_safe(spark):
    df = _contacts(spark, [(0, None, "CMO", None, None), (1, None, "CMO", None, "u"),
                           (2, "a", "CMO", "", None), (3, "A", "CMO", "", None), (4, "a", "CMO", None, None)])
    assert sorted(r["source_order"] for r in dedup.dedup_first(df).collect()) == [0, 2, 3, 4]


# --------------------------------------------------------------------------
# Companies and websites
# --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([(1, "acme", "acme.example"), (2, "ox", "ox.example"),
                                  (3, "boxly", "boxly.example")], "priority int, keyword string, domain string")


@pytest.fixture(scope="module")
def snapshot(spark):
    return spark.createDataFrame([
        ("https://acme.example", 1, 200, "https://acme.example/", "<p>acme</p>", T0),
        ("https://ox.example", 1, 503, None, None, T0),
        ("https://ox.example", 2, 200, "https://ox.example/", "<p>ox</p>", T0),
        ("https://ox.example", 2, 200, "https://ox.example/", "<p>ox</p>", T0),
        ("https://www.zorvex9.com", 1, 200, "https://www.zorvex9.com", "", T0),
        ("https://www.hill.com", 1, 404, None, None, T0),
    ], SNAPSHOT_SCHEMA)


def test_resolve_website_outcomes(spark, rules, snapshot):
    names = ["Cloud Unit — Acme", "Boxly (Holdings)", "Zorvex 9", "Up-Hill", "—", "–", "(Company not stated)", None]
    df = _contacts(spark, [(i, "Ada Quill", "CMO", c, None) for i, c in enumerate(names)])
    got = {r["source_order"]: r for r in companies.resolve_website(df, rules, snapshot).collect()}
    expect = [
        ("Acme", "mapped_known_domain", "https://acme.example/", "high"),
        ("Boxly", "verified_from_mapping", "https://ox.example/", "high"),
        ("Zorvex 9", "verified_from_slug", "https://www.zorvex9.com", "medium"),
        ("Hill", "not_found", None, "low"),
        ("—", "not_found", None, "low"),
        ("–", "no_company_info", None, "low"),
        (None, "no_company_info", None, "low"),
        (None, "no_company_info", None, "low"),
    ]
    for i, (company, note, site, conf) in enumerate(expect):
        r = got[i]
        assert (r["company"], r["domain_note"], r["website"], r["domain_confidence"]) == (company, note, site, conf)
    assert got[5]["website_source"] == "No company information available"
    assert got[3]["website_source"] == "Company website not found - manual research required"
    assert got[0]["website_source"] == got[0]["website"]


def test_dictionary_matches_every_contained_keyword(spark, rules):
    comps = spark.createDataFrame([("Boxly",), ("Acme Ox",), ("Nothing",)], "company_clean string")
    found = {(r["company_clean"], r["priority"]) for r in companies.rule_matches(comps, rules).collect()}
    assert found == {(c, r["priority"]) for c in ("Boxly", "Acme Ox", "Nothing") for r in rules.collect() if r["keyword"] in c.lower()}


def test_page_lookup_takes_earliest_success(spark, snapshot):
    got = {r["url"]: r for r in companies.page_lookup(snapshot).collect()}
    assert (got["https://ox.example"]["live"], got["https://ox.example"]["attempt"]) == (True, 2)
    assert got["https://www.zorvex9.com"]["has_body"] is False
    assert (got["https://www.hill.com"]["live"], got["https://www.hill.com"]["attempt"]) == (False, None)
    assert len(got) == 4


# --------------------------------------------------------------------------
# Names and e-mails
# --------------------------------------------------------------------------

NAMES = [
    ("Ada Quill", "ada.quill", "aquill", 5),
    ("Zoé “Z” Marsh-Fenn III", "zoe.marshfenn", "zmarshfenn", 5),
    ("A Quill", "a.quill", "aquill", 3),
    ("Al Roe Jr.", "al.jr", "ajr", 5),
    ("Dr. Bo Voss", "dr.voss", "dvoss", 5),
    ("Cy O'Tarn", "cy.otarn", "cotarn", 5),
    ("D'Arcy O'Tarn", "dtarn", None, 1),
    ("—", None, None, 0),
    (None, None, None, 0),
    ("", None, None, 0),
]


def test_email_candidates_and_picks(spark):
    suffixes = spark.createDataFrame([(s,) for s in ("com", "net", "org", "example", "co.example")], "suffix string")
    prefs = spark.createDataFrame([("acme.example", ["flast@domain", "nope@domain", "flast@domain"])],
                                  "domain string, patterns array<string>")
    df = spark.createDataFrame([(i, n, "https://www.other.example/") for i, (n, *_r) in enumerate(NAMES)],
                               "source_order bigint, name string, website string").withColumn("company", F.lit("x"))
    out = {r["source_order"]: r for r in emails.add_candidates(df, suffixes).collect()}
    picked = {r["source_order"]: r for r in
              emails.add_top_two(emails.add_candidates(df, suffixes), prefs).collect()}
    for i, (_name, l1, l2, n) in enumerate(NAMES):
        assert len(out[i]["candidates"]) == n
        e1 = picked[i]["email_1"]
        e2 = picked[i]["email_2"]
        assert (e1.split("@")[0] if e1 else None, e2.split("@")[0] if e2 else None) == (l1, l2)
    preferred = spark.createDataFrame([(0, "Ada Quill", "https://acme.example", "x")],
                                      "source_order bigint, name string, website string, company string")
    r = emails.add_top_two(emails.add_candidates(preferred, suffixes), prefs).collect()[0]
    assert (r["email_1"], r["email_2"]) == ("aquill@acme.example", "aquill@acme.example")
    assert r["patterns_tried"].split(" | ")[0] == "first.last@domain"


def test_registered_domains(spark):
    suffixes = spark.createDataFrame([(s,) for s in ("com", "example", "co.example")], "suffix string")
    sites_df = spark.createDataFrame([("https://cloud.acme.example/",), ("https://www.acme.example:443/",),
                                      ("https://www.acme.co.example/",), ("https://www.localhost:8080/x",),
                                      ("https://example",)], "website string")
    got = {r["website"]: r["domain"] for r in emails.registered_domains(sites_df, suffixes).collect()}
    assert got == {"https://cloud.acme.example/": "acme.example", "https://www.acme.example:443/": "acme.example",
                   "https://www.acme.co.example/": "acme.co.example", "https://www.localhost:8080/x": "localhost:8080",
                   "https://example": "example"}


def test_email_domain_falls_back_to_short_slug(spark):
    suffixes = spark.createDataFrame([("com",)], "suffix string")
    df = spark.createDataFrame([(0, "Ada Quill", None, "Zorvex 9"), (1, "Ada Quill", None, "Ox"),
                                (2, "Ada Quill", None, None)],
                               "source_order bigint, name string, website string, company string")
    got = {r["source_order"]: r["email_domain"] for r in emails.add_email_domain(df, suffixes).collect()}
    assert got == {0: "zorvex9.com", 1: None, 2: None}


# --------------------------------------------------------------------------
# Review overrides
# --------------------------------------------------------------------------

def test_overrides(spark):
    contacts = _contacts(spark, [(0, "Ada Quill", "CMO", "Acme", None), (1, " ada quill ", "CMO", "ACME ", None),
                                 (2, "Bo Marsh", "CMO", "Acme", None), (3, "Cy Fenn", "CMO", "Acme", None)])
    sheet = spark.createDataFrame([
        (1, "ADA QUILL", "acme", " YES ", " https://p.example/ada ", dt.date(2026, 5, 1)),
        (2, "Ada Quill", "Acme", "true", "https://p.example/other", None),
        (3, "Bo Marsh", "Acme", "no", None, None),
        (4, "Cy Fenn", "Acme", "1", "", None),
        (5, "Nobody", "Acme", "y", None, None),
    ], "review_id bigint, name string, company string, verified string, verification_source string, "
       "verified_at date")
    got = {r["source_order"]: r for r in review.override_apply(contacts, sheet, dt.date(2026, 7, 1)).collect()}
    assert len(got) == 4
    assert (got[0]["verified"], got[0]["verification_source"], got[0]["verified_at"]) == (
        True, "https://p.example/ada", dt.date(2026, 5, 1))
    assert got[1]["verified"] is True
    assert (got[2]["verified"], got[2]["verified_at"]) == (False, None)
    assert (got[3]["verification_source"], got[3]["verified_at"]) == (None, dt.date(2026, 7, 1))
    audit = {r["review_id"]: (r["outcome"], r["matched_rows"]) for r in review.override_audit(sheet, contacts).collect()}
    assert audit == {1: ("applied", 2), 2: ("superseded", 2), 3: ("ignored", 1), 4: ("applied", 1),
                     5: ("unmatched", 0)}


def test_search_url_encoding(spark):
    df = _contacts(spark, [(0, "Zoé O'Tarn", "CMO", "A/B*C~, Inc", None)])
    url = df.select(review.search_url(F.col("name"), F.col("company")).alias("u")).first()["u"]
    assert url.endswith("keywords=Zo%C3%A9%20O%27Tarn%20A/B%2AC~%2C%20Inc")


# --------------------------------------------------------------------------
# Site check
# --------------------------------------------------------------------------

@pytest.mark.parametrize("first,last,text,expected", [
    ("ada", "quill", "meet ada quill", True),
    ("di", "roe", "roe, di", True),
    ("di", "roe", "ask roe", False),
    ("ada", "quill", "tranquillity", True),
    ("ada", "quill", "quill " * 6, False),
    ("ada", "", "ada", False),
    ("ada", "quill", "", False),
])
def test_mention(spark, first, last, text, expected):
    df = spark.createDataFrame([(first, last, text)], "first string, last string, text string")
    assert df.select(sites.mention(F.col("text"), F.col("first"), F.col("last")).alias("m")).first()["m"] is expected


def _visits(spark, links_per_seed):
    seeds = spark.createDataFrame([("https://s.example", i, f"https://s.example/p{i}") for i in range(11)],
                                  "website string, seed_pos int, seed_url string")
    rows = [(f"https://s.example/p{i}", k, f"https://s.example/p{i}/l{k}")
            for i, n in enumerate(links_per_seed) for k in range(1, n + 1)]
    links = spark.createDataFrame(rows, "url string, link_pos int, target string")
    return [(r["visit_pos"], r["url"], r["is_seed"]) for r in
            sites.visit_budget(seeds, links).orderBy("visit_pos").collect()]


def _loop_visits(links_per_seed, seed_gate=8, total_gate=12):
    """The visit list as a plain loop over seeds and links, written from the rules."""
    out, p = [], 0
    for i in range(11):
        n = links_per_seed[i] if i < len(links_per_seed) else 0
        if p < seed_gate:
            out.append((p, f"https://s.example/p{i}", True))
            out.extend((p + k, f"https://s.example/p{i}/l{k}", False) for k in range(1, n + 1) if p + k < total_gate)
        p += 1 + n
    return out


@pytest.mark.parametrize("links", [[], [5] * 11, [5, 0] * 6, [0] * 7 + [3, 3], [2, 2, 2, 2]])
def test_visit_budget_matches_loop(spark, links):
    got = _visits(spark, links)
    assert got == _loop_visits(links)


def test_page_links_and_text(spark):
    html = ('<html><head><style>p{}</style><script>var x="</p>";</script></head><body>'
            '<!-- Ada Hidden --><a href="/team">Our Team</a><a href="about">About us</a>'
            '<a href="https://other.example/team">Team</a><a href="/team">Team again</a>'
            '<a href=" ">Company</a><a href="//s.example:8080/board">Board</a>'
            '<a href="../people?x=1#top">People</a><p>Zoë &amp; Ada&nbsp;Quill &middot; &copy;</p></body></html>')
    snap = spark.createDataFrame([("https://s.example/a/b", 1, 200, "https://s.example/a/b", html, T0)],
                                 SNAPSHOT_SCHEMA)
    links = [r["target"] for r in sites.page_links(snap).orderBy("link_pos").collect()]
    assert links == ["https://s.example/team", "https://s.example/a/about", "https://s.example/people?x=1#top"]
    text = sites.page_texts(snap).first()["text"]
    assert "hidden" not in text and "</p>" not in text
    assert text.endswith("zoe & ada quill * (c)")


# --------------------------------------------------------------------------
# Selection
# --------------------------------------------------------------------------

def test_tiers_and_top_n(spark):
    rows = [
        (0, True, 2, True), (1, True, 1, True), (2, True, 2, False),
        (3, False, 2, True), (4, False, 2, False), (5, True, 0, True),
    ]
    data = [(i, "Ada Quill", "CMO", "Acme", "https://a.example" if site else None,
             "https://a.example" if site else None, v,
             "a@a.example" if n >= 1 else None, "b@a.example" if n == 2 else None) for i, v, n, site in rows]
    df = spark.createDataFrame(data, "source_order bigint, name string, title string, company string, "
                                     "website string, website_source string, verified boolean, "
                                     "email_1 string, email_2 string")
    scored = {r["source_order"]: (r["tier"], r["score"]) for r in quality.add_tier_and_score(df).collect()}
    assert scored == {0: ("strict", 10), 1: ("A", 8), 2: ("B", 6), 3: ("C", 7), 4: ("fallback", 3), 5: (None, 8)}
    top3 = quality.tiered_top_n(df, 3).collect()
    assert sorted((r["source_order"], r["rank"]) for r in top3) == [(0, 1), (1, 2), (2, 3)]
    top6 = quality.tiered_top_n(df, 6)
    assert top6.count() == 5
    report = {(r["section"], r["metric"]): r["value"] for r in quality.quality_report(df, top6, 6).collect()}
    assert report[("issues", "shortfall")] == 1 and report[("tiers", "C")] == 1
    with pytest.raises(ValueError):
        quality.tiered_top_n(df.drop("website_source"), 3)


# --------------------------------------------------------------------------
# Video evidence
# --------------------------------------------------------------------------

@pytest.mark.parametrize("desc,ptitle,score,label", [
    ("Ada Quill, CMO at Acme", "", 90, evidence.DESC_EXPLICIT[1]),
    ("Quill, Ada of Acme", "", 80, evidence.DESC_NAME[1]),
    ("Acme keynote", "", 70, evidence.DESC_EVENT[1]),
    ("Acme panel", "", 60, evidence.DESC_PANEL[1]),
    ("Acme panel", "Ada Quill, Acme", 80, evidence.DESC_PANEL[1]),
    ("", "Acme summit", 70, evidence.TITLE_EVENT[1]),
    ("", "Acme keynote", 30, evidence.INSUFFICIENT[1]),
])
def test_evidence_scores(spark, desc, ptitle, score, label):
    df = spark.createDataFrame([(0, "Ada Quill", "CMO", "Acme", ptitle, desc)],
                               "source_order bigint, name string, title string, company string, "
                               "page_title string, description string")
    r = evidence.add_evidence_score(df).first()
    assert (r["evidence_score"], r["evidence"]) == (score, label)


@pytest.mark.parametrize("raw,expected", [
    ("2025-02-14T20:00:00-08:00", "2025-02-14"), ("2025-02-14", "2025-02-14"),
    ("2025-02-14 20:00:00.5Z", "2025-02-14"), ("last week", "last week"), ("2025-02-30", "2025-02-30"),
    (None, None),
])
def test_publish_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "p string")
    assert df.select(evidence.publish_date(F.col("p")).alias("d")).first()["d"] == expected


def test_video_page_fields_from_meta_and_jsonld(spark):
    html = ('<meta content="x" property="og:title"><meta NAME="Description" content="Desc &amp; more">'
            '<script type="application/ld+json">{broken</script>'
            '<script type="application/ld+json">[{"@type":"Thing","name":"no"},'
            '{"@type":"VideoObject","name":"Talk","uploadDate":"2025-01-02T03:04:05Z"}, 3]</script>')
    snap = spark.createDataFrame([("https://v.example/1", 1, 200, "https://v.example/1", html, T0)],
                                 SNAPSHOT_SCHEMA)
    r = evidence.video_pages(snap).first()
    assert (r["page_title"], r["description"], r["published"], r["published_date"]) == (
        "Talk", "Desc &amp; more", "2025-01-02T03:04:05Z", "2025-01-02")
    assert evidence.page_meta(snap).first()["page_title"] is None


def test_page_text_function_folds_to_ascii(spark):
    df = spark.createDataFrame([("<p>Łucja   Ægir&nbsp;Søren “Oren”</p>",)], "h string")
    assert df.select(page_text(F.col("h")).alias("t")).first()["t"] == 'lucja aegir soren "oren"'


def test_numeric_references_are_decoded(spark):
    # Made-up page text with decimal, hex and typographic numeric references.
    df = spark.createDataFrame([("<p>Ren&#233;e O&#8217;Tarn &#x41;da &amp;#233; &#9731;</p>",)], "h string")
    # The snowman has no ASCII form, so folding drops it.
    assert df.select(page_text(F.col("h")).alias("t")).first()["t"] .rstrip() == "renee o'tarn ada &#233;"


def test_csv_fields_keep_empty_first_fields_and_long_quoted_ones(spark):
    long = "x" * 50_000 + '""' + "y,"
    lines = [(0, "Name,Title,Company,Youtube URL"), (1, ",CMO,Acme,u1"), (2, ",a,b,c,u5"), (3, f'"{long}",CMO,Acme,u1')]
    got = {r["line_no"]: r for r in rawcsv.parse_lines(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert (got[1]["name"], got[1]["title"], got[1]["company"], got[1]["video_url"]) == (None, "CMO", "Acme", "u1")
    assert got[2]["fields"] == 5 and got[2]["video_url"] == "u5"
    assert got[3]["name"] == long.replace('""', '"') and got[3]["fields"] == 4


def test_empty_keyword_matches_every_company(spark):
    from contactflow.operators import companies

    rules = spark.createDataFrame([(1, "acme", "acme.example"), (2, "", "rest.example"), (3, None, "none.example")],
                                  "priority int, keyword string, domain string")
    firms = spark.createDataFrame([("Acme Ltd",), ("Bolt",), ("a",)], "company_clean string")
    got = {r["company_clean"]: r["domain"] for r in companies.dictionary_domains(firms, rules).collect()}
    assert got == {"Acme Ltd": "acme.example", "Bolt": "rest.example", "a": "rest.example"}


def test_references_and_absolute_links(spark):
    from pyspark.sql import functions as F

    from contactflow.functions import html, urls

    row = spark.createDataFrame([("&ocirc;&euro;&#352;&#0233;&#x1F600;&amp;lt; &unknown; &#99999999999;",)], "t string").select(
        html.decode_entities("t"), urls.resolve(F.lit("https://a.example/b"), F.lit("https://s.example/x/../team?q#f")),
        urls.resolve(F.lit("https://a.example/b"), F.lit("//s.example/x/../team"))).first()
    assert tuple(row) == ("ô€Šé😀&lt; &unknown; &#99999999999;", "https://s.example/team?q#f", "https://s.example/team")


def test_a_page_linked_twice_and_preferences_in_two_cases_keep_one_row(spark):
    from pyspark.sql import functions as F

    from contactflow.operators import emails, sites

    people = spark.createDataFrame([(1, "w", "bo", "voss")], "source_order long, website string, first string, last string")
    visits = spark.createDataFrame([("w", 0, "u"), ("w", 3, "u")], "website string, visit_pos int, url string")
    texts = spark.createDataFrame([("u", "bo voss")], "url string, text string")
    assert [tuple(r) for r in sites.name_mentions(people, visits, texts).collect()] == [(1, "u", 0, True)]
    prefs = spark.createDataFrame([("acme.example", ["flast@domain"]), ("ACME.example", [])], "domain string, patterns array<string>")
    work = people.withColumn("email_domain", F.lit("Acme.example")).withColumn(
        "candidates", emails.candidate_array(F.col("first"), F.col("last"), F.col("email_domain")))
    assert emails.add_top_two(work, prefs).count() == 1


def test_local_folders_are_refused_on_several_machines():
    from types import SimpleNamespace

    from contactflow.session import shared_dir

    def session(master: str, folder: str):
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
                               conf=SimpleNamespace(get=lambda key, *default: default[0] if default else folder))

    assert shared_dir(session("local[4]", "file:/w/")) == "file:/w"
    assert shared_dir(session("yarn", "hdfs://n/w")) == "hdfs://n/w"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn", "file:/w"))
