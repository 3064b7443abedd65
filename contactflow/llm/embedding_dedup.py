"""Near-duplicate embeddings by randomised-rotation binary codes.

Each vector is turned by a random rotation and stored once in a short form: its
coordinates as bytes, whose signs are its binary code, and a correction factor.
With that factor the code gives an unbiased estimate of the inner product with
any other vector, and a bound on its error.  Short forms that share some leading
bits in one of several further rotations meet in a block; the number of these
tables follows from the recall asked for at the similarity threshold.  Whole
vectors are fetched only for those with a pair whose bound reaches the
threshold, and such pairs are computed exactly.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.blocks import deal_blocks
from contactflow.llm.components import join_roots
from contactflow.llm.storage import save
from contactflow.operators.links import components

#: Vectors that are compared with each other at once, and standard errors allowed to an estimate.
BLOCK, ERRORS = 4096, 4.0


@functools.lru_cache(maxsize=4)
def rotations(size: int, count: int, seed: int = 5) -> np.ndarray:
    """``count`` random rotations of ``size`` dimensions, the same on every machine."""
    draws = np.random.default_rng([seed, size]).standard_normal((count, size, size))
    return np.stack([np.linalg.qr(x)[0] for x in draws])


def tables_needed(bits: int, threshold: float, recall: float) -> int:
    """Rotations after which a pair at the threshold has shared its leading ``bits`` bits with probability ``recall``."""
    alike = (1 - math.acos(threshold) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - alike))) if alike < 1 else 1


def _unit(values: pa.Array) -> np.ndarray:
    rows = values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _signs(stored: np.ndarray) -> np.ndarray:
    """The binary codes, as unit vectors."""
    return np.where(stored > 0, 1.0, -1.0) / math.sqrt(stored.shape[1])


def short_forms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The turned unit vectors in bytes, the length of one step, and the inner product of each vector and its code."""
    turned = vectors @ rotations(vectors.shape[1], 1)[0].T
    step = np.abs(turned).max(axis=1) / 127
    stored = np.rint(turned / step[:, None]).astype(np.int8)
    return stored, step, np.maximum((_signs(stored) * turned).sum(axis=1), 1e-6)


def leading_bits(stored: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each short form and table an integer of the first ``bits`` signs after a further rotation.

    Rotations are rounded to whole numbers, whose sums are exact, so every task finds the same bits.
    """
    size = stored.shape[1]
    per_rotation = max(1, size // max(bits, 1))
    whole = np.rint(rotations(size, 1 + -(-tables // per_rotation))[1:] * 2 ** 30)
    turned = np.concatenate([stored.astype(np.float64) @ r.T for r in whole], axis=1) > 0
    starts = [t // per_rotation * size + t % per_rotation * bits for t in range(tables)]
    powers = 1 << np.arange(min(bits, size))
    return np.stack([turned[:, s:s + len(powers)] @ powers for s in starts], axis=1).astype(np.int32)


def possible_pairs(stored: np.ndarray, step: np.ndarray, factor: np.ndarray, threshold: float, left: np.ndarray, right: np.ndarray):
    """Yield positions, one from ``left`` and one from ``right``, of pairs whose cosine may reach the threshold.

    Pairs that the codes' bound lets through must also reach it by their bytes, up to what rounding can hide.
    """
    size = stored.shape[1]
    code = _signs(stored).astype(np.float32)
    rounding = math.sqrt(size) * step.max() / 2
    error = (ERRORS * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) + rounding) / factor + 1e-5
    turned = (stored * step[:, None]).astype(np.float32)
    least, others = threshold - rounding * (2 + rounding) - 1e-5, turned[right].T
    for low in range(0, len(left), 512):
        mine = left[low:low + 512]
        estimate = code[mine] @ others / factor[mine, None].astype(np.float32)
        a, b = np.nonzero(estimate >= (threshold - error[mine])[:, None])
        for k in range(0, len(a), 1 << 16):
            x, y = mine[a[k:k + (1 << 16)]], right[b[k:k + (1 << 16)]]
            near = np.einsum("ij,ij->i", turned[x], turned[y]) >= least
            yield x[near], y[near]


def _blocks(batches):
    """The rows of each block, from batches of whole blocks in any order."""
    if not (batches := [b for b in batches if b.num_rows]):
        return
    data = pa.Table.from_batches(batches).sort_by("block").combine_chunks()
    block = data.column("block").to_numpy()
    bounds = np.flatnonzero(np.diff(block, prepend=~block[0], append=~block[-1]))
    for low, high in zip(bounds, bounds[1:]):
        if high - low > 1:
            yield data.slice(low, high - low)


def _new_pairs(part: pa.Table, threshold: float, bits: int):
    """Yield the possible pairs of a block that no earlier table has brought together."""
    right, step, factor = (part.column(c).to_numpy() for c in ("right", "step", "factor"))
    stored = np.frombuffer(b"".join(part.column("stored").to_pylist()), np.int8).reshape(len(right), -1)
    table, across, every = part.column("table")[0].as_py(), part.column("across")[0].as_py(), np.arange(len(right))
    for a, b in possible_pairs(stored, step, factor, threshold, every[~right], every[right] if across else every):
        if not across:
            a, b = a[a < b], b[a < b]
        if table and len(a):
            some, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            keys = leading_bits(stored[some], bits, table)
            new = ~(keys[place[:len(a)]] == keys[place[len(a):]]).any(axis=1)
            a, b = a[new], b[new]
        if len(a):
            yield a, b


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999999) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns ``vec_id, n_links, component_id``, one row per input row: how many
    other vectors it is linked with directly, and the smallest vec_id that links
    reach.  Every reported link is exact; a pair right at the threshold is
    found with probability ``recall``, closer ones more surely, equal vectors
    always.  Null, zero and non-finite vectors have no link, and vectors of
    different length aren't compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    classes = save(rows.dropna().groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                   .withColumn("mark", F.xxhash64("embedding")), "vectors")  # tells vectors of one vec_id apart
    count = classes.count()
    bits = max(0, round(math.log2(max(1, count) / BLOCK)) + 1)
    tables = tables_needed(bits, threshold, recall)

    ident = classes.schema["vec_id"].dataType.simpleString()

    def shorten(batches):
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                stored, step, factor = short_forms(_unit(part.column("embedding")))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column("vec_id"), "mark": part.column("mark"), "stored": pa.array([r.tobytes() for r in stored], pa.binary()),
                    "step": step, "factor": factor, "keys": pa.array(list(leading_bits(stored, bits, tables)), pa.list_(pa.int32()))})

    def promising(batches):
        for part in _blocks(batches):
            found = np.zeros(part.num_rows, bool)
            for a, b in _new_pairs(part, threshold, bits):
                found[a] = found[b] = True
            yield from part.filter(pa.array(found)).to_batches()

    def compare(batches):
        for part in _blocks(batches):
            ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
            vectors = _unit(part.column("embedding").combine_chunks())
            links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in _new_pairs(part, threshold, bits):
                close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
                a, b = a[close], b[close]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                join_roots(roots, a, b)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids[some]), "b": pa.array(ids[roots[some]]), "links": pa.array(links[some])})

    short = save(classes.select("vec_id", "mark", "embedding").mapInArrow(
        shorten, f"vec_id {ident}, mark long, stored binary, step double, factor double, keys array<int>"), "vector_codes")
    keyed = (short.select("vec_id", "mark", "stored", "step", "factor", F.posexplode("keys").alias("table", "bits"))
             .withColumn("key", F.xxhash64("table", "bits", F.length("stored"))))
    tasks = max(classes.sparkSession.sparkContext.defaultParallelism, count * tables // (8 * BLOCK))
    dealt = deal_blocks(keyed, "key", F.col("vec_id"), BLOCK).drop("key", "bits").repartition(tasks, "block")
    left = save(dealt.mapInArrow(promising, dealt.schema), "possible_links")
    whole = left.join(classes, ["vec_id", "mark"]).repartition(tasks, "block")
    found = save(whole.mapInArrow(compare, f"a {ident}, b {ident}, links long"), "vector_links")
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = components(found)
    known = (classes.withColumnRenamed("vec_id", "rep").join(links, "rep", "left")
             .join(groups, F.col("rep") == F.col("node"), "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
