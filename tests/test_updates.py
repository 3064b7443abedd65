"""List updates, identities, sheets and the fetch monitor on small rows; all people, firms and pages are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contactflow.functions.text import SPACED_DASH, clean_company
from contactflow.operators import dedup, emails, links, ordering, review
from contactflow.plans import enrich, evidence, websites
from contactflow.sources import rawcsv
from contactflow.sources.sinks import write_csv, write_table
from contactflow.sources.tables import MissingInputError, read_sheet

FIELDS = "name string, title string, company string, video_url string"


def test_list_update_keeps_replaces_and_adds(spark):
    old = spark.createDataFrame([(1, "Bo Voss", "CEO", "Acme", None), (2, "Di Roe", "CTO", "Acme", "u"), (3, None, "CFO", None, "")],
                                f"source_order long, {FIELDS}")
    new = spark.createDataFrame([(9, "BO VOSS", "CEO", "acme - west", "v"), (8, "bo voss", "CFO", "Acme", "w"), (7, "di roe", "CTO", "Acme", "x"),
                                 (6, "Cy Fenn", "VP", None, None)], f"line_no long, {FIELDS}")
    merged = dedup.update_list(old, new)
    got = {(r.source_order, r.line_no, r.name, r.change) for r in merged.collect()}
    assert got == {(1, 8, "bo voss", "replaced"), (2, None, "Di Roe", "kept"), (3, None, None, "kept"), (None, 6, "Cy Fenn", "added")}
    assert {r.change for r in dedup.update_list(merged.drop("line_no", "change"), new).collect()} == {"kept"}


def test_sections_match_a_plain_search(spark):
    rng = random.Random(5)
    rows, starts = rng.sample(range(400), 90), rng.sample(range(30, 400), 12)
    found = ordering.add_section(spark.createDataFrame([(r,) for r in rows], "k long"), "k",
                                 spark.createDataFrame([(s,) for s in starts], "start long"), "start", width=16)
    expected = {(r, max(s for s in starts if s <= r)) for r in rows if r >= min(starts)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_people_are_linked_through_firms_and_videos(spark):
    rows = [
        (1, "Bo Voss", None, "Acme", "http://v/1"), (2, "BO VOSS", None, "Unit — Acme", "http://v/2"),
        (3, "Bo Voss", None, "Bolt", "http://v/2"), (4, "Bo Voss", None, "nan", None), (5, "Bo Voss", None, "NaN", "none"),
        (6, "Di Roe", None, "Acme", "http://v/1"), (7, "Bo", None, "Acme", "http://v/1"), (8, None, None, None, None),
    ]
    found = links.person_identities(spark.createDataFrame(rows, f"source_order long, {FIELDS}"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), *((i, i, 1) for i in range(4, 9))}


def test_only_first_rows_are_linked_with_each_other(spark, monkeypatch):
    linked, real = [], links.components
    monkeypatch.setattr(links, "components", lambda df, *names: linked.append(df.count()) or real(df, *names))
    rows = [(i, "Ada Kumi", "CEO", "Acme Labs" if i < 40 else "Bolt Group", f"https://v.example/{i}") for i in range(80)]
    rows.append((80, "Ada Kumi", "CEO", "Bolt Group", "https://v.example/7"))
    found = links.person_identities(spark.createDataFrame(rows, f"source_order long, {FIELDS}"))
    assert {tuple(r) for r in found.collect()} == {(i, 0, 81) for i in range(81)}
    assert linked == [2]  # the first row at each firm, and the first with the video, all met by the last row


def test_a_sheet_survives_csv(spark, tmp_path):
    odd = ["a,b", 'say "hi"', "back\\", "two\nlines", "cr\r\nlf", " outer ", "é😀", '\\"', "#x", None]
    people = spark.createDataFrame(list(enumerate(odd)), "source_order long, name string").withColumn("company", F.col("name"))
    write_csv(people.withColumns({"verified": F.lit("yes"), "verified_at": F.lit(None).cast("date")}), f"{tmp_path}/s")
    sheet = review.sheet_overrides(read_sheet(spark, f"{tmp_path}/s"))
    assert sorted((r.review_id, r.name) for r in sheet.collect()) == list(enumerate(odd))
    applied = review.sheet_rows(review.override_apply(people, sheet, dt.date(2026, 7, 1)), sheet).collect()
    assert all(r.verified and r.sheet_rows == 1 and r.verified_at == dt.date(2026, 7, 1) for r in applied)
    write_csv(people.select("name", "company"), f"{tmp_path}/t")
    with pytest.raises(MissingInputError, match="verified"):
        read_sheet(spark, f"{tmp_path}/t")


def test_saved_lists_are_merged_in_order(spark, sf_small, tmp_path):
    kind = "position long, source_order long, name string, company string, website string"
    write_table(spark.createDataFrame([(4, 4, "Bo Voss", "Acme", "https://acme.example"), (2, 2, "Di Roe", None, None)], kind), f"{tmp_path}/a")
    write_table(spark.createDataFrame([(1, 9, "Cy Fenn", "Bolt", None), (2, 4, "Bo Voss", "Acme", None)], kind), f"{tmp_path}/b")
    final = evidence.assemble_saved_lists(spark, sf_small, f"{tmp_path}/a", f"{tmp_path}/b", out_dir=f"{tmp_path}/out")
    assert [(r.position, r.source_order, r.channel) for r in final.orderBy("position").collect()] == [
        (1, 2, "Website"), (2, 4, "Website"), (3, 9, "OSINT")]
    assert spark.read.parquet(f"{tmp_path}/out/final_list").where("email_1 like 'cy%bolt.com'").count() == 1
    with pytest.raises(MissingInputError, match="missing"):
        evidence.assemble_saved_lists(spark, sf_small, f"{tmp_path}/a", f"{tmp_path}/missing")


def test_fetch_monitor_resumes_and_counts_repeats_once(spark, tmp_path):
    def arrive(rows):
        df = spark.createDataFrame(rows, "url string, attempt int, status int, fetched_at timestamp_ntz")
        df.write.mode("append").parquet(f"{tmp_path}/page_snapshot.parquet")

    day, next_day = dt.datetime(2026, 4, 1, 23, 59), dt.datetime(2026, 4, 2)
    arrive([("http://A/x", 1, 503, day), ("http://a/x", 1, None, day), ("http://a/x", 2, 200, next_day)])
    assert websites.fetch_log_monitor(spark, str(tmp_path), f"{tmp_path}/run").count() == 2
    arrive([("http://A/x", 1, 503, day), ("http://a/y", 1, 301, day)])
    got = {tuple(r) for r in websites.fetch_log_monitor(spark, str(tmp_path), f"{tmp_path}/run").collect()}
    assert got == {("a", day.date(), 3, 0, 1, 2), ("a", next_day.date(), 1, 1, 0, 0)}


def test_gentler_rules(spark):
    firms = spark.createDataFrame([("Up-Hill",), ("Unit — Acme",), ("—",), ("(Company not stated)",)], "c string")
    assert [r[0] for r in firms.select(clean_company("c", SPACED_DASH)).collect()] == ["Up-Hill", "Acme", "—", None]
    lines = spark.createDataFrame([(0, "header"), (1, "Bo,VP, Sales ,Acme,u"), (2, "Di,VP,nan,Acme,u")], "line_no long, line string")
    assert [(r.title, r.company, r.video_url) for r in rawcsv.parse_lines(lines, surplus="title").orderBy("line_no").collect()] == [
        ("VP, Sales", "Acme", "u"), ("VP", "Acme", "u")]
    made = spark.range(1).select(emails.candidate_array(F.lit("bo"), F.lit("voss"), F.lit("a.example")).alias("c"))
    labels = [emails.confidence_by_label(F.lit(e), F.col("c")) for e in ("bo.voss@a.example", "bvoss@a.example")]
    assert tuple(made.select(*labels, emails.confidence_by_label(F.lit(None).cast("string"), F.col("c"))).first()) == ("high", "medium", "low")


def test_dropping_contacts_without_guesses_makes_no_guess_twice(spark):
    rows = [(1, "Bo Voss", "a.example", []), (2, "—", "a.example", None), (3, "Di", None, None)]
    guessed = emails.add_guesses(spark.createDataFrame(rows, "source_order long, name string, email_domain string, patterns array<string>"))
    picked = emails.add_picks(guessed)
    for found, rows_found in ((emails.email_candidate_rows(guessed), 5), (picked.where("email_1 is not null"), 1)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("first.last@domain") == 1
        assert found.count() == rows_found


def test_contacts_are_saved_before_their_companies_are_looked_up(spark, sf_small):
    done = enrich.enriched(spark, sf_small)
    assert done.inputFiles() and not [f for f in done.inputFiles() if "appearances.parquet" in f]
