"""Updates of a saved site check against full runs, on small sites; all people, firms and pages are made up."""

from __future__ import annotations

import datetime as dt
import random

from contactflow.operators import reruns
from contactflow.plans import sites as jobs

SNAPSHOT = "url string, attempt int, status int, final_url string, html string, fetched_at timestamp"
AS_OF = dt.date(2026, 7, 1)
PEOPLE = [f"{first} {last}" for first in ("Ada", "Bo", "Cy") for last in ("Fennimore", "Kumisson", "Vossberg", "Rowan")]
FIRMS = ["Acme", "Bolt Works", "Unit - Corva", "Delta", None]


def made_up_fetches(seed: int) -> list[tuple]:
    """Fetches of a few pages of each firm, some failing, moved, or logged after their retry."""
    draw, rows = random.Random(seed), []
    for slug in ("acme", "boltworks", "corva", "delta"):
        for host in (f"https://www.{slug}.com", f"https://{slug}.example"):
            for path in ("", "/about", "/team", "/people", "/crew", "/board"):
                for attempt in range(1, draw.randint(2, 4)):
                    links = "".join(f"<a href='{p}'>our team</a>" for p in draw.sample(["/crew", "/board", "/people", "/gone"], 2))
                    body = f"<p>{' and '.join(draw.sample(PEOPLE, 2))}</p>{links}"
                    rows.append((host + path, attempt, draw.choice([200, 200, 200, 503]), draw.choice([host, f"https://{slug}.example"]) + path,
                                 body, dt.datetime(2026, 5, 1) + dt.timedelta(days=draw.randrange(60))))
    return rows


def found(contacts) -> dict:
    return {r["source_order"]: tuple(r[c] for c in ("name", "company", *reruns.FOUND)) for r in contacts.collect()}


def test_an_update_gives_what_a_full_run_gives(spark, tmp_path):
    people = [(i, PEOPLE[i % 12] if i % 11 else None, FIRMS[i % 5]) for i in range(60)]
    contacts = spark.createDataFrame(people, "source_order long, name string, company string")
    rules = spark.createDataFrame([(1, "acme", "acme.example"), (2, "delta", "delta.example")], "priority int, keyword string, domain string")
    sheet = spark.createDataFrame([(1, PEOPLE[5], "Acme", "yes")], "review_id long, name string, company string, verified string")
    rows = made_up_fetches(1)

    def fetches(first_day: int, end: int):
        start = dt.datetime(2026, 5, 1)
        return spark.createDataFrame([r for r in rows if first_day <= (r[5] - start).days < end], SNAPSHOT)

    run = reruns.first_check(contacts, rules, sheet, fetches(0, 15), AS_OF).save(f"{tmp_path}/first")
    moved = 0
    for step, (since, until) in enumerate([(15, 40), (40, 60), (40, 60)]):
        old = found(run.contacts)
        run = reruns.update_check(run, fetches(since, until), fetches(0, until), AS_OF).save(f"{tmp_path}/{step}")
        new = found(run.contacts)
        assert run.contacts.count() == len(people)
        changed = {r["source_order"] for r in run.contacts.where("changed").collect()}
        assert changed == {k for k in new if new[k] != old[k]}
        moved += sum(new[k][2] != old[k][2] for k in new)
    assert moved and not changed  # the last fetches came twice
    full = reruns.first_check(contacts, rules, sheet, fetches(0, 60), AS_OF)
    assert new == found(full.contacts) and any(v[4] for v in new.values())
    for table in ("guesses", "visits"):
        kept, made = (set(map(tuple, getattr(r, table).collect())) for r in (run, full))
        assert made <= kept  # lists of websites that no contact has any more may stay


def test_the_job_equals_the_deep_site_check(spark, sf_small):
    updated = jobs.rerun_after_fetches(spark, sf_small)
    assert found(updated) == found(jobs.deep_site_verification(spark, sf_small))
    assert 0 < updated.where("changed").count() < updated.count()
