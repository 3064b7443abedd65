"""Outages, upload profiles, title history and balanced selection against plain versions, on invented rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median_low

from pyspark.sql import functions as F

from contactflow.operators import outages, quality, uploads

START = dt.datetime(2026, 4, 1)


def test_outages_equal_a_plain_walk_through_the_log(spark):
    draw = random.Random(1)
    log = [(f"https://h{draw.randrange(3)}.example/{i // 2}", 1 + i % 2, draw.choice([200, 404, None, 429, 503, 500]),
            START + dt.timedelta(minutes=draw.randrange(400) * 7)) for i in range(500)]
    log += log[:40]
    visits = [(f"h{draw.randrange(4)}.example", START + dt.timedelta(minutes=draw.randrange(400) * 7), draw.randint(1, 5)) for _ in range(200)]
    found = outages.affected(outages.host_outages(spark.createDataFrame(log, "url string, attempt int, status int, fetched_at timestamp")),
                             spark.createDataFrame(visits, "host string, at timestamp, n long"))
    moments = defaultdict(list)
    for url, attempt, status, at in set(log):
        moments[url.split("/")[2], at].append(status is None or status == 429 or status >= 500)
    expected, running = [], None
    for (host, at), down in [*sorted(moments.items()), (("~", START), [False])]:
        if running and (host != running[0] or not all(down)):
            running[2] = at if host == running[0] else None
            expected.append(running)
            running = None
        if all(down):
            running = running or [host, at, None, 0]
            running[3] += len(down)
    for row in expected:
        row.append(sum(n for h, at, n in visits if h == row[0] and at >= row[1] and (row[2] is None or at < row[2])))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected)) and len(expected) > 30
    assert any(row[4] for row in expected)


def uploaded(draw: random.Random):
    files = [(i * 100, None if i == 7 else START + dt.timedelta(hours=draw.randrange(2000))) for i in range(40)]
    titles = ["CEO", "ceo ", "Head  of Brand", "Head of Brand", "Analyst", None, " ", "—", "(Title not stated)"]
    lines = [(first, first + k, draw.choice(["Ada Kumi", "ada kumi", "Bo", "'\"", None, f"P {draw.randrange(500)}"]), draw.choice(titles), draw.choice(["Acme", "acme-X", None]))
             for first, _ in files if first % 900 for k in range(draw.randrange(40))]
    return lines, files


LINES, FILES = "first_line long, line_no long, name string, title string, company string", "first_line long, uploaded_at timestamp_ntz"


def test_merged_profiles_stay_near_a_full_pass(spark):
    lines, files = uploaded(random.Random(2))
    saved = uploads.profiles(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES))
    found = {r["day"]: r for r in uploads.merged_profiles(saved).collect()}
    days = {first: at.date() for first, at in files if at}
    assert found.keys() == set(days.values())

    def key(text: str | None) -> str:
        return " ".join((text or "").lower().replace("'", "").replace('"', "").split())

    for day, r in found.items():
        now = {f for f, d in days.items() if dt.timedelta(0) <= day - d < dt.timedelta(30)}
        mine = [x for x in lines if x[0] in now]
        titles = sorted(len(t) for *_, t, _ in mine if t and t.strip())
        assert (r["uploads"], r["contacts"], r["untitled"]) == (len(now), len(mine), len(mine) - len(titles))
        people = len({key(x[2]) for x in mine} - {""})
        firms = len({key(x[4]).split("-")[0] for x in mine} - {""})
        assert abs(r["speakers"] - people) <= 0.05 * people and abs(r["companies"] - firms) <= 0.05 * firms
        assert r["title_length"] == (median_low(titles) if titles else None)


def test_title_history_equals_a_plain_walk(spark):
    lines, files = uploaded(random.Random(3))
    found = uploads.title_history(spark.createDataFrame(lines, LINES).repartition(3), spark.createDataFrame(files, FILES)).collect()
    arrived, last = dict(files), {}
    for first, number, name, title, company in sorted(lines, key=lambda x: x[1]):
        who = (" ".join((name or "").lower().replace("'", "").replace('"', "").split()), (company or "").lower().split("-")[0])
        if who[0] and title and title.strip() not in ("", "—", "(Title not stated)") and arrived[first]:
            last[who, arrived[first], first] = title
    periods = defaultdict(list)
    for (who, at, first), title in sorted(last.items()):
        if periods[who] and " ".join(periods[who][-1][1].lower().split()) == " ".join(title.lower().split()):
            periods[who][-1][3] += 1
        else:
            periods[who].append([first, title, at, 1])
    expected = {(*who, first, title, at, after[2] if after else None, n)
                for who, found in periods.items() for (first, title, at, n), after in zip(found, [*found[1:], None])}
    assert {(r["name_key"], r["company_key"], r["first_line"], r["title"], r["valid_from"], r["valid_to"], r["uploads"]) for r in found} == expected
    assert all(r["senior"] == (r["title"].strip() != "Analyst") for r in found) and len(found) == len(expected)


def test_balanced_selection_equals_a_plain_greedy_run(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["Hot", " hot ", None, "", *map(str, range(9))]), draw.choice([None, "none", *[f"http://v/{k}" for k in range(60)]]),
             draw.choice([*quality.TIERS, None]), draw.randint(0, 3)) for i in range(700)]
    scored = spark.createDataFrame(rows, "source_order long, company string, video_url string, tier string, score int")
    found = {r["source_order"]: r["rank"] for r in quality.balanced_shortlist(scored.repartition(4), per_tier=8).collect()}
    used, expected = Counter(), {}
    for i, company, video, tier, _ in sorted((r for r in rows if r[3]), key=lambda r: (quality.TIERS.index(r[3]), -r[4], r[0])):
        limits = [(("tier", tier), 8)]
        limits += [(("firm", company.strip().lower()), 3)] if company and company.strip() else []
        limits += [(("video", video), 1)] if video and video.startswith("http") else []
        if all(used[k] < most for k, most in limits):
            used.update(k for k, _ in limits)
            expected[i] = len(expected) + 1
    assert found == expected
