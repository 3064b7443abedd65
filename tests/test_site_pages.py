"""Main text, reach of links and company facts on small invented sites, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from contactflow.operators import sites

AT = dt.datetime(2026, 5, 1)
SNAPSHOT = "url string, attempt int, status int, final_url string, html string, fetched_at timestamp"


def fetched(pages: dict[str, str]) -> list[tuple]:
    return [(url, 1, 200, url, html, AT) for url, html in pages.items()]


def test_shared_text_is_left_out(spark):
    draw = random.Random(1)
    words = [f"node{i}" for i in range(9)]
    pages = {f"https://h{i % 6}.example/{i}": draw.choices(words[:3 + i % 6], k=draw.randint(0, 5)) for i in range(60)}
    pages["https://few.example/1"] = pages["https://few.example/2"] = ["only", "here"]
    html = {u: "<html><script>var a = '</p>hidden'</script>" + "".join(f"<p> {s.upper()}&nbsp;<b>\n</b></p><!-- x -->" for s in found) for u, found in pages.items()}
    html["https://h0.example/empty"], html["https://h1.example/blank"] = "", " <br>\0 "
    result = {r["url"]: r["main_text"] for r in sites.main_texts(spark.createDataFrame(fetched(html), SNAPSHOT)).collect()}
    pages["https://h1.example/blank"] = []
    by_host = defaultdict(set)
    for url, found in pages.items():
        by_host[url.split("/")[2]].add(tuple(found))

    def own(url: str) -> str:
        contents = by_host[url.split("/")[2]]
        on = Counter(s for c in contents for s in set(c))
        return " ".join(s for s in pages[url] if not (on[s] >= 3 and 2 * on[s] > len(contents)))

    assert result == {u: own(u) for u in pages}
    assert any(len(t.split()) < len(pages[u]) for u, t in result.items())


def test_a_name_in_a_shared_footer_verifies_nobody(spark):
    site, footer = "https://firm.example", "<footer>Contact: Ada Kumi</footer>"
    pages = {f"{site}{path}": f"<p>page {i}</p>{'<p>Our founder is Vic Luse</p>' if i == 2 else ''}{footer}"
             for i, path in enumerate(["", "/about", "/team", "/people"])}
    contacts = spark.createDataFrame([(1, "Ada Kumi", site), (2, "Vic Luse", site)], "source_order long, name string, website string").selectExpr(
        "*", "false as verified", "cast(null as string) as verification_source", "cast(null as date) as verified_at")
    snapshot = spark.createDataFrame(fetched(pages), SNAPSHOT)

    def verified(own_text: bool) -> dict:
        found = sites.site_verification(contacts, snapshot, dt.date(2026, 7, 1), own_text=own_text).collect()
        return {r["source_order"]: r["verification_source"] for r in found if r["verified"]}

    assert verified(False) == {1: site, 2: f"{site}/team"}
    assert verified(True) == {2: f"{site}/team"}


def test_reach_equals_a_plain_search_with_cycles(spark):
    draw = random.Random(4)
    links = {(draw.randrange(40), draw.randrange(44)) for _ in range(55)} | {(i, i + 1) for i in range(5)} | {(5, 0), (6, 6)}
    starts = [0, 6, 12, 43]
    found = {(r["start_url"], r["url"]): r["clicks"] for r in sites.site_reach(
        spark.createDataFrame([(f"u{s}",) for s in starts], "start_url string"),
        spark.createDataFrame([(f"u{a}", f"u{b}") for a, b in links], "url string, target string")).collect()}
    expected = {}
    for start in starts:
        clicks, last = {start: 0}, [start]
        while last:
            last = [b for b in {b for a, b in links if a in last} if b not in clicks]
            clicks |= {b: 1 + max(clicks.values()) for b in last}
        expected |= {(f"u{start}", f"u{b}"): n for b, n in clicks.items()}
    assert found == expected and max(found.values()) > 3
