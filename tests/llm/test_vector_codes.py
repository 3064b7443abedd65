"""Codebooks and codes against plain rounds over all distances."""

from __future__ import annotations

import numpy as np
import pytest

from contactflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors from every distance, in Python's own whole numbers."""
    rows = np.floor(vectors.astype(float) * 1024).astype(int).astype(object).reshape(len(vectors), parts, -1)
    books = [rows[:entries, p].copy() for p in range(parts)]

    def distances(p):
        return ((rows[:, p][:, None] - books[p][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for p in range(parts):
            near = distances(p).argmin(axis=1)
            for k in set(near):
                mine = rows[near == k, p]
                books[p][k] = mine.sum(axis=0) // len(mine)
    final = [distances(p) for p in range(parts)]
    return np.array(books).tolist(), np.array([d.argmin(axis=1) for d in final]).T.tolist(), sum(d.min(axis=1) for d in final).tolist()


@pytest.mark.parametrize("clusters, width", [(5, 0.02), (40, 0.3), (1, 1.0)])
def test_codes_equal_plain_rounds(spark, clusters, width):
    draw = np.random.default_rng(clusters)
    vectors = (draw.standard_normal((clusters, 24))[draw.integers(0, clusters, 700)] + width * draw.standard_normal((700, 24))).astype(np.float32)
    vectors[100:160] = vectors[3]  # repeated rows: ties between entries, and some entries without any row
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors.tolist())]
    bad = [(1000, None, 1, ""), (1001, [None] + [1.0] * 23, 1, ""), (1002, [float("nan")] * 24, 1, ""), (1003, [float("inf")] * 24, None, "")]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(5)
    books = vector_codes.fit(table, parts=4, entries=128, rounds=3)
    found = vector_codes.encode(table, books).orderBy("vec_id").collect()
    entries, codes, errors = plain(vectors, 4, 128, 3)
    assert books.entries.tolist() == entries
    assert [r["codes"] for r in found] == codes and [r["error"] for r in found] == errors
    assert [r["vec_id"] for r in found] == list(range(700))


def test_nearest_prunes_to_the_same_entries():
    draw = np.random.default_rng(9)
    for size, count in ((1, 1), (33, 1), (500, 7), (700, 256)):
        rows, entries = draw.integers(-40, 40, (size, 3)), draw.integers(-40, 40, (count, 3))
        far = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        found, totals, counts = vector_codes.nearest(rows, entries)
        assert found.tolist() == far.argmin(axis=1).tolist()
        assert totals.sum(axis=0).tolist() == rows.sum(axis=0).tolist() and counts.sum() == size
        assert all(totals[k].tolist() == rows[found == k].sum(axis=0).tolist() for k in range(count))


def test_few_uneven_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "")], SCHEMA)
    books = vector_codes.fit(none)
    assert books.entries.size == 0 and vector_codes.encode(none, books).count() == 0
    uneven = spark.createDataFrame([(None, [1.0, 2.0], 1, ""), (5, [1.0], None, ""), (6, [], None, ""), (7, [0.5, 0.0, -3.0, 1.0, 9.0], 1, "")], SCHEMA)
    found = vector_codes.encode(uneven, vector_codes.fit(uneven)).collect()
    assert len(found) == 4 and all(r["error"] == 0 for r in found)
    empty = spark.createDataFrame([(1, [], 1, "")], SCHEMA)
    assert [r["codes"] for r in vector_codes.encode(empty, vector_codes.fit(empty)).collect()] == [[0, 0, 0, 0]]
    with pytest.raises(Exception, match="too large"):
        vector_codes.fit(spark.createDataFrame([(1, [1e30], 1, "")], SCHEMA))
