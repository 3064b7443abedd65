"""Joins on near text and the page search against comparing everything with everything, on invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from contactflow.operators import evidence, search, similar
from contactflow.plans import evidence as plans
from contactflow.plans import inputs

CONTACT = "source_order long, name string, title string, company string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def mistyped(text: str, draw: random.Random, times: int) -> str:
    for _ in range(times):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "x", "é", "天"]) + text[at + draw.randrange(2):]
    return text


def test_suggestions_equal_brute_force(spark):
    draw = random.Random(1)
    names = ["Ada Kumi", "Bo", "Bó Li", "Marie-Claire Anders of the Northern Coast", "Vic Luse", "Vic Lusa", ""]
    firms = ["Acme Labs", "Acme Labz", "Hot Firm", "Hot Firm", "A very long company name that goes on and on Studio", None, "Unit — Acme Labs"]
    people = [(i, draw.choice(names[:-1]) if i else None, None, draw.choice(firms)) for i in range(60)]
    people += [(100 + i, mistyped(draw.choice(names[:-1]), draw, 1), None, draw.choice(firms)) for i in range(80)]
    reviews = [(i, mistyped(draw.choice(names), draw, draw.randrange(4)), None if i % 9 == 0 else mistyped(draw.choice(firms) or "", draw, draw.randrange(3)))
               for i in range(150)] + [(900, None, "Acme Labs"), (901, "Ada Kumi", "Acme (Holdings)-Acme Labs")]
    found = defaultdict(set)
    for r in similar.review_suggestions(spark.createDataFrame(reviews, "review_id long, name string, company string"),
                                        spark.createDataFrame(people, CONTACT)).collect():
        found[r["review_id"]].add((r["source_order"], r["name"], r["company"], r["distance"]))

    def keys(name, company):
        last = [p for p in re.split("[—–-]", company or "") if p.strip()][-1:] or [company or ""]
        squeezed = [" ".join(t.lower().split()) for t in (re.sub("[\"']", "", name or ""), re.sub(r"\([^)]*\)", "", last[0]))]
        return tuple(squeezed)

    first = {}
    for order, name, _, company in people:
        if keys(name, company)[0]:
            first.setdefault(keys(name, company), (order, name, company))
    exact = {tuple((x or "").strip().lower() for x in (n, c)) for _, n, _, c in people}
    expected = {}
    for review, name, company in reviews:
        if tuple((x or "").strip().lower() for x in (name, company)) in exact:
            continue
        mine = keys(name, company)
        near = {k: edits(mine[0], k[0]) + edits(mine[1], k[1]) for k in first} if mine[0] else {}
        least = min(near.values(), default=3)
        expected[review] = {(*first[k], d) for k, d in near.items() if d == least} if least <= 2 else {(None,) * 4}
    assert found == expected
    assert {d for rows in expected.values() for *_, d in rows} == {0, 1, 2, None}


def test_near_people_are_the_same_with_and_without_keys_of_names(spark, monkeypatch):
    # Acme has four people and Bolt two; repeated rows and people without a firm are compared like others.
    people = spark.createDataFrame([("ada kumi", "acme"), ("ada kumo", "acme"), ("vic luse", "acme"), ("", "acme"), ("ada kumi", "bolt"),
                                    ("ada kumi", "bolt"), ("bo", "")], "_name string, _firm string")
    wanted = spark.createDataFrame([("ada kum", "acme"), ("ada kumi", "bolts"), ("boo", ""), ("vic", "acme")], "_name string, _firm string")
    expected = {("ada kum", "acme", "ada kumi", "acme", 1), ("ada kum", "acme", "ada kumo", "acme", 1),
                ("ada kumi", "bolts", "ada kumi", "bolt", 1), ("boo", "", "bo", "", 1)}
    for few in (0, 3, 1000):
        monkeypatch.setattr(similar, "FEW_PEOPLE", few)
        assert sorted(tuple(r) for r in similar.near_people(wanted, people, 2).collect()) == sorted(expected)


def test_keys_of_near_people_are_not_broadcast(spark):
    people = spark.createDataFrame([("ada kumi", "acme labs"), ("vic luse", "acme labs")], "_name string, _firm string")
    pairs = similar.near_people(people, people, 2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_key" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
    assert {tuple(r) for r in pairs.collect()} == {(n, f, n, f, 0) for n, f in people.collect()}


def test_aliases_equal_brute_force(spark):
    draw = random.Random(2)
    words = ["labs", "labs", "labs", "group", "group", "unit", "acme", "bolt", "côte", "42", "zeta", "rho", "天气"]
    firms = [draw.choice(["", " "]) + draw.choice([" ", "-", ", ", " — "]).join(draw.choices(words, k=draw.randint(1, 7))) for _ in range(400)]
    firms += ["ACME Labs", "labs, acme", "—", "", None, "nan", "acme"]
    found = {(r["company_a"], r["company_b"]): (round(r["similarity"], 9), r["contacts_a"], r["contacts_b"])
             for r in similar.company_aliases(spark.createDataFrame([(f,) for f in firms], "company string")).collect()}
    counts = Counter(f.strip().lower() for f in firms if f is not None)
    sets = {f: set(re.findall(r"[^\W_]+", f)) for f in counts}
    expected = {}
    for a in counts:
        for b in counts:
            if a < b and sets[a] & sets[b] and (alike := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.6:
                expected[a, b] = (round(alike, 9), counts[a], counts[b])
    assert found == expected and len(found) > 100


def test_pages_found_equal_a_full_scan(spark):
    draw = random.Random(3)
    common, rare = ["at", "the", "labs", "webinar", "everywhere"], [f"w{i}" for i in range(60)]
    pages = [(f"https://v.example/{i:03}", " ".join(["everywhere", *draw.choices(common, k=2), *draw.choices(rare, k=3)]),
              draw.choice([None, "", " ".join(draw.choices(common + rare, k=4))])) for i in draw.sample(range(999), 250)] + [("https://v.example/none", None, "")]
    people = [(i, " ".join(draw.choices(rare + ["unseen"], k=2)), "CEO", " ".join(draw.choices(common, k=2))) for i in range(200)]
    people += [(500, None, None, None), (501, "unseen", "CEO", "everywhere"), (502, "at", "CEO", "labs")]
    found = search.evidence_search(spark.createDataFrame(people, CONTACT), spark.createDataFrame(pages, "url string, page_title string, description string")).collect()
    words = {u: set(re.findall("[a-z0-9]+", f"{t or ''} {d or ''}")) for u, t, d in pages if t or d}
    having = Counter(w for ws in words.values() for w in ws)
    expected = set()
    for order, name, _, company in people:
        asked = set(re.findall("[a-z0-9]+", f"{name or ''} {company or ''}"))
        rated = [(-round(sum(math.log(len(words) / having[w]) for w in sorted(asked & ws)), 6), u) for u, ws in words.items()]
        expected |= {(order, rank, u, -r) for rank, (r, u) in enumerate(sorted(rated)[:3], 1) if r < 0}
    assert {(r["source_order"], r["rank"], r["url"], r["relevance"]) for r in found} == expected
    assert {r["evidence_score"] for r in found} >= {30} and not {r["source_order"] for r in found} & {500, 501}


def test_page_search_keeps_repeated_contacts_and_skips_pages_without_url(spark):
    pages = [(f"https://v.example/{i}", f"Kumi talk{i}", "") for i in range(4)] + [(None, "Kumi talk", None), ("https://v.example/x", None, None)]
    people = [(1, "Ada Kumi", "CEO", None), (1, "Ada Kumi", "CEO", None), (None, "kumi", None, "Kumi"), (3, "", "CEO", None), (4, "talk2", "CEO", "Kumi")]
    pages.append(("https://v.example/y", "other", None))
    found = search.evidence_search(spark.createDataFrame(people, CONTACT), spark.createDataFrame(pages, "url string, page_title string, description string")).collect()
    first, both = round(math.log(6 / 5), 6), round(math.log(6 / 5) + math.log(6), 6)
    assert Counter((r["source_order"], r["rank"], r["url"][-1], r["relevance"]) for r in found) == {
        (1, 2, "0", first): 2, (1, 3, "1", first): 2, (None, 2, "0", first): 1, (None, 3, "1", first): 1, (4, 1, "2", both): 1, (4, 3, "0", first): 1}


def test_page_search_reads_page_bodies_once(spark, sf_small, monkeypatch):
    read, bodies = inputs.snapshot, []

    def counted(session, base_dir, with_html=True):
        bodies.extend([True] * with_html)
        return read(session, base_dir, with_html)

    monkeypatch.setattr(inputs, "snapshot", counted)
    plans.evidence_search(spark, sf_small)
    assert len(bodies) == 1


def test_the_search_counts_no_pages_for_single_words(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(search, "materialize", lambda df: saved.append(df) or df)
    terms = spark.createDataFrame([(1, [{"n": 2, "word": "ada", "weight": 0.5}])], "query long, terms array<struct<n:long,word:string,weight:double>>")
    pages = spark.createDataFrame([("https://v.example/1", ["ada"]), ("https://v.example/2", ["ada"])], "url string, on_page array<string>")
    assert search.promising_pages(terms, pages, 3).count() == 2
    lookups = next(df for df in saved if "bound" in df.columns)
    assert "Join" not in lookups._jdf.queryExecution().optimizedPlan().toString()


def test_lookups_read_short_lists_where_many_share_a_word(spark):
    def terms(*words):
        return [{"n": n, "word": w, "weight": math.log(400 / n)} for n, w in words]

    # A surname that half of the pages have, and a first name and a firm for every tenth and twentieth of them.
    pages = [(f"https://v.example/{i:03}", ["deba", f"first{i % 10}", f"firm{i % 20}"]) for i in range(200)]
    queries = [(q, terms((10, f"firm{q % 20}"), (20, f"first{q // 20}"), (200, "deba"))) for q in range(200)]
    found = search.promising_pages(spark.createDataFrame(queries, "query long, terms array<struct<n:long,word:string,weight:double>>"),
                                   spark.createDataFrame(pages, "url string, on_page array<string>"), 3).collect()
    assert len(found) < 200 * 2 * search.SHORT_LIST < 200 * 200
    for q, asked in queries:
        rated = [(-round(sum(t["weight"] for t in asked if t["word"] in words), 6), u) for u, words in pages]
        assert sorted({(-r["relevance"], r["url"]) for r in found if r["query"] == q})[:3] == sorted(rated)[:3]


def test_a_filter_on_evidence_does_not_repeat_the_scoring(spark):
    people = spark.createDataFrame([(1, "Ada Kumi", "CEO", "Acme", "http://v/1", False), (2, "Bo Voss", "CEO", "Acme", "http://v/1", True),
                                    (3, "Ada Kumi", "CEO", "Acme", "http://v/2", None), (4, "Ada Kumi", "Director", "Acme", "http://v/1", None)],
                                   f"{CONTACT}, video_url string, verified boolean")
    pages = spark.createDataFrame([("http://v/1", "", "Ada Kumi, CEO at Acme", "2026-01-02")], "url string, page_title string, description string, published_date string")
    scored = evidence.video_evidence(people, pages)
    assert {(r["source_order"], r["evidence_source"], r["evidence_score"], r["published"]) for r in scored.collect()} == {
        (1, "YouTube", 90, "2026-01-02"), (2, "Website", 100, None), (3, None, 0, None), (4, None, 0, None)}

    def extractions(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    assert extractions(evidence.evidence_eligible(scored)) == extractions(scored) > 0
