"""The text queries over small tables that are written here: digests, held-out rows and sums."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import pytest

from contactflow.llm import pii, queries
from tests.llm.test_fill_middle import plain
from tests.llm.test_licenses import places
from tests.llm.test_operators import ODD, prose

#: Invented texts with licence lines, personal data of nobody, and a made-up insult.
TEXTS = ODD + [f"{prose(i, 30)} {x}" for i, x in enumerate(
    ["MIT License, Apache license", "GNU General Public License", "a.b@mail.example 10.1.2.3", "<P> marked", "you zorkwit"] * 40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base, draw = str(tmp_path_factory.mktemp("tables")), random.Random(3)
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    vectors = [(i, [draw.gauss(0, 1) for _ in range(8)] if i % 50 else None, i % 3 or None) for i in range(300)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{base}/embeddings.parquet")
    return base


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_licence_mentions(spark, folder):
    found = queries.license_mentions(spark, folder).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        count, at = places(TEXTS[r["doc_id"]])
        words = [w for w, _ in at]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (count, len(at), min(words, default=None), max(words, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}


def test_rearranged_texts(spark, folder):
    found = queries.rearranged_texts(spark, folder).collect()
    for r in found:
        *expected, output = plain(r["doc_id"], TEXTS[r["doc_id"]])
        assert [r["n"], r["form"], r["prefix_chars"], r["middle_chars"]] == expected
        assert (r["output_sha256"], r["restored_sha256"]) == (sha(output), sha(TEXTS[r["doc_id"]] or ""))
    assert len(found) == len(TEXTS)


def test_compressed_vectors(spark, folder):
    found = queries.compressed_vectors(spark, folder).collect()
    labels, sums = {i: i % 3 or None for i in range(300)}, Counter()
    for r in found:
        sums[labels[r["vec_id"]]] += r["error"]
    assert {r["vec_id"] for r in found} == {i for i in range(300) if i % 50}
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] and len(r["code"]) == 8 for r in found)
    assert len({r["codebooks_sha256"] for r in found}) == 1


def test_personal_data(spark, folder):
    found = queries.personal_data(spark, folder).collect()
    for r in found:
        base = pii.base_spans(TEXTS[r["doc_id"]] or "")
        assert r["base_sha256"] == sha(",".join(f"{k}:{a}:{b}" for k, a, b in base))
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(s[0] == k for s in base) for k in pii.KINDS]
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(r["spans"].split(","))
    assert sum(r["n_email"] for r in found) == 40


def test_labels_of_held_out_documents_change_no_score(spark, folder, tmp_path):
    results = []
    for flipped in (False, True):
        held = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))]
        labels = [(i, int("zorkwit" in (t or "")) ^ (flipped and held[i])) for i, t in enumerate(TEXTS)]
        base = f"{tmp_path}/{flipped}"
        spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
        results.append(queries.toxicity_scores(spark, base).orderBy("doc_id").collect())
    assert results[0] == results[1]
    assert [r["held_out"] for r in results[0]] == held
    assert all(r["predicted"] == int(r["score"] >= 0.7) == int("zorkwit" in (TEXTS[r["doc_id"]] or "")) for r in results[0])
