"""The stages of the corpus pipeline on rows whose ids or languages are missing or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from contactflow.llm import mixing
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, source string, lang string"


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, prose(1, 80)), (None, prose(2, 80)), (7, prose(3, 80)), (7, prose(3, 80)), (7, prose(4, 80)),
            (9, prose(5, 80)), (8, prose(5, 80)), (None, prose(5, 80))]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(None, prose(1, 80)), (None, prose(2, 80)), (7, prose(3, 80)), (7, prose(4, 80)), (8, prose(5, 80))])


def test_mixing_takes_each_row_as_often_as_decided(spark):
    rows = [(i // 2, prose(i, 30), "a", "en") for i in range(40)] + [(None, prose(100 + i, 30), None, "en") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    decided = {(r["doc_id"], r["source"]): r["copies"] for r in mixing.mix(docs, [3, 1, 2]).where("doc_id is not null").collect()}
    taken = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert all(taken[i, t] == decided[i, s] for i, t, s, _ in rows if i is not None)
    unnamed = [taken[None, t] for i, t, _, _ in rows if i is None]
    assert sum(unnamed) > 0 and max(unnamed) <= 2


def test_documents_with_letters_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", "s", None), (2, "12 !?", "s", None), (3, None, "s", None), (4, "天气", "s", None)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_columns_of_any_name_keep_their_values(spark):
    names = ["copies", "fingerprint", "_id", "_copy", "_row", "_hash", "_found", "found", "row", "doc", "draw", "whole", "of", "s", "size", "target", "below", "a.b"]
    rows = [(i, prose(i, 60) if i else None, f"s{i % 2}", "en", 3, *[f"{n} {i}" for n in names]) for i in range(30)]
    fields = ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, f"{SCHEMA}, n_chars long, {fields}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, "")
        assert made.columns == docs.columns, name
        kept = made.collect()
        assert kept and all(r[n] == f"{n} {r['doc_id']}" for r in kept for n in names), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 30


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    texts = [prose(1, 200), prose(1, 200), prose(2, 150) + " write to nobody@mail.example", "12 34 !!", None, prose(3, 90)]
    rows = [(i, t, "s", "en" if i < 3 else None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, f"{SCHEMA}, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= {0, 2, 5} and packed
    places = {(r["sequence_id"], r["offset"]) for r in packed}
    assert len(places) == len(packed)
