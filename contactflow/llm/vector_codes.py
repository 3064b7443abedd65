"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds on whole numbers, so every machine and
every partitioning gives the same ones.  Two trees meet in each search for the
nearest entries: one over a batch of parts, one over the entries.  Bounds on
the distance between two nodes rule out most combinations.  Where one entry is
left for a node, all its parts go there at once and its stored sum is added;
where several are left in a leaf, exact distances decide.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts in a leaf of the tree over them.
LEAF = 32


class Level(NamedTuple):
    """Nodes of equal depth: where each starts in the tree's order, the corners of its box, its rows' sum."""

    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


class Tree(NamedTuple):
    """Rows in an order in which those of each node stand together, and the levels from the root down."""

    order: np.ndarray
    levels: list[Level]


def grow(rows: np.ndarray, leaf: int) -> Tree:
    """Halve the rows along the widest side of each node until no node holds more than ``leaf``."""
    order, starts, levels = np.arange(len(rows)), np.zeros(1, np.int64), []
    while True:
        ordered, sizes = rows[order], np.diff(starts, append=len(rows))
        low, high, total = (f.reduceat(ordered, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        levels.append(Level(starts, low, high, total))
        if sizes.max() <= leaf:
            return Tree(order, levels)
        node = np.repeat(np.arange(len(starts)), sizes)
        widest = (high - low).argmax(axis=1)
        order = order[np.lexsort((ordered[np.arange(len(rows)), widest[node]], node))]
        starts = np.union1d(starts, (starts + (sizes + 1) // 2)[sizes > leaf])


def _below(nodes: np.ndarray, upper: Level, lower: Level) -> tuple[np.ndarray, np.ndarray]:
    """The children of ``nodes``: for each child the position of its parent in ``nodes``, and its number."""
    first = np.searchsorted(lower.starts, upper.starts)
    counts = np.diff(first, append=len(lower.starts))[nodes]
    parent = np.repeat(np.arange(len(nodes)), counts)
    return parent, first[nodes][parent] + np.arange(len(parent)) - (np.cumsum(counts) - counts)[parent]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each row (the lowest of equally near ones), and each entry's sum and number of rows."""
    if not rows.size:
        return np.zeros(len(rows), np.int64), np.zeros_like(entries), np.bincount(np.zeros(len(rows), np.int64), minlength=len(entries))
    parts, books = grow(rows, LEAF), grow(entries, 1)
    ordered, found = rows[parts.order], np.full(len(rows), -1)
    totals, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    part = book = np.zeros(1, np.int64)
    for depth in range(max(len(parts.levels), len(books.levels))):
        here, there = (t.levels[min(depth, len(t.levels) - 1)] for t in (parts, books))
        if depth:
            if depth < len(books.levels):
                parent, book = _below(book, books.levels[depth - 1], there)
                part = part[parent]
            if depth < len(parts.levels):
                parent, part = _below(part, parts.levels[depth - 1], here)
                book = book[parent]
            turn = np.argsort(part, kind="stable")
            part, book = part[turn], book[turn]
        # Squared distances between the nearest and between the farthest points of two boxes.
        ahead, behind = here.low[part] - there.high[book], there.low[book] - here.high[part]
        near = (np.maximum(np.maximum(ahead, behind), 0) ** 2).sum(axis=1)
        far = (np.minimum(ahead, behind) ** 2).sum(axis=1)
        new = np.diff(part, prepend=-1) != 0
        reach = np.minimum.reduceat(far, np.flatnonzero(new)) if len(part) else far
        close = near <= reach[np.cumsum(new) - 1]
        part, book = part[close], book[close]
        sizes = np.diff(there.starts, append=len(entries))
        sure = (np.bincount(part, minlength=len(here.starts))[part] == 1) & (sizes[book] == 1)
        ends = np.append(here.starts[1:], len(rows))
        entry = books.order[there.starts[book[sure]]]
        for start, end, k in zip(here.starts[part[sure]], ends[part[sure]], entry):
            found[start:end] = k
        np.add.at(totals, entry, here.total[part[sure]])
        np.add.at(counts, entry, (ends - here.starts)[part[sure]])
        part, book = part[~sure], book[~sure]
    unsure = found < 0
    # Whole numbers below 2 ** 53 are exact as doubles, whose products are much faster.
    exact = np.float64 if _squares(rows, entries) < 2 ** 53 else np.int64
    points, targets = ordered.astype(exact), entries.astype(exact)
    norms, bounds = (targets ** 2).sum(axis=1), np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    starts, ends = here.starts, np.append(here.starts[1:], len(rows))
    for low, high in zip(bounds, bounds[1:]):
        start, end = starts[part[low]], ends[part[low]]
        left = np.sort(books.order[book[low:high]])
        found[start:end] = left[(norms[left] - 2 * points[start:end] @ targets[left].T).argmin(axis=1)]
    np.add.at(totals, found[unsure], ordered[unsure])
    counts += np.bincount(found[unsure], minlength=len(entries))
    back = np.empty_like(found)
    back[parts.order] = found
    return back, totals, counts


def _squares(*tables: np.ndarray) -> int:
    """A bound on all squared distances, and on the terms they are computed from."""
    widest = max(int(np.abs(t).max(initial=0)) for t in tables)
    return 4 * max(1, tables[0].shape[1]) * widest ** 2


def whole_numbers(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    """Vectors times ``scale``, rounded down; missing components at the end are zero."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if _squares(values.reshape(-1, 1)) * size >= 2 ** 63:
        raise ValueError("a vector's components are too large for whole-number distances")
    rows = np.zeros((len(vectors), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


class Codebooks(NamedTuple):
    """Entries by part, entry and position, as whole numbers of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """The vectors' parts, by part, vector and position."""
        count, _, width = self.entries.shape
        return whole_numbers(vectors, self.scale, count * width).reshape(len(vectors), count, width).swapaxes(0, 1)

    def digest(self) -> str:
        """SHA-256 of all entries in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Learn codebooks from all usable vectors of ``vectors`` (vec_id, embedding).

    Each part's codebook starts from the vectors with the smallest vec_id (a
    null one comes last, and equal ones follow their components).  With fewer
    vectors than ``entries`` it has one entry for each, and none without any
    vector.  Shorter vectors count as filled up with zeros to the longest, and
    that to a length the parts share evenly.  Only the codebooks' sums come back from the tasks.
    """
    kept = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    width = -(-longest // parts)
    start = whole_numbers(first.column(0).combine_chunks(), scale, parts * width) if first.num_rows else np.zeros((0, parts * width), np.int64)
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, width).swapaxes(0, 1)), scale)
    if not start.size:
        return books

    def sums(batches):
        totals, counts = np.zeros_like(sent.value.entries), np.zeros(sent.value.entries.shape[:2], np.int64)
        for batch in batches:
            for k, rows in enumerate(sent.value.parts(batch.column("embedding")) if batch.num_rows else ()):
                _, total, count = nearest(rows, sent.value.entries[k])
                totals[k] += total
                counts[k] += count
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part), "entry": pa.array(entry), "n": pa.array(counts[part, entry]),
                                          "total": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})

    for _ in range(rounds):
        sent = vectors.sparkSession.sparkContext.broadcast(books)
        found = (kept.select("embedding").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect())
        moved = books.entries.copy()
        for r in found:
            moved[r["part"], r["entry"]] = np.array(r["total"], np.int64) // r["n"]
        books = Codebooks(moved, scale)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replace ``embedding`` in ``vectors`` by ``codes`` (array of entry numbers, one a part) and ``error``.

    ``error`` is the squared distance to the entries, summed over the parts.
    Rows without a usable vector are left out; other columns stay, but for those
    that have one of the two new names.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(books)
    coded = pa.struct([("codes", pa.list_(pa.int32())), ("error", pa.int64())])

    @F.arrow_udf("struct<codes: array<int>, error: long>")
    def code(embeddings: pa.Array) -> pa.Array:
        if not len(embeddings):
            return pa.array([], coded)
        codes, error = [], np.zeros(len(embeddings), np.int64)
        for rows, entries in zip(sent.value.parts(embeddings), sent.value.entries):
            found, _, _ = nearest(rows, entries)
            codes.append(found)
            error += ((rows - entries[found]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(list(np.stack(codes, axis=1).astype(np.int32)), pa.list_(pa.int32())), pa.array(error)], ["codes", "error"])

    others = [c for c in vectors.columns if c not in ("embedding", "codes", "error")]
    found = vectors.where(usable(F.col("embedding"))).select(F.struct(*others).alias("row"), code(F.col("embedding")).alias("coded"))
    return found.select("row.*", "coded.codes", "coded.error")
