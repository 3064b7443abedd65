"""SimHash near-duplicates with pivot distance tables.

Two fingerprints within ``max_bits`` differing bits agree on at least
``BANDS - max_bits`` of ``BANDS`` bit bands, so comparing those that share such
a choice of bands finds every pair.  Each task keeps a table of Hamming
distances from its fingerprints to reference fingerprints: by the triangle
inequality two fingerprints whose distances to any reference differ by more
than ``max_bits`` can't be close.  What is left is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.llm.blocks import deal_blocks
from contactflow.llm.components import join_roots
from contactflow.llm.storage import save, send_fewer_rows
from contactflow.operators.links import components

#: Reference fingerprints, drawn once with a fixed seed.
PIVOTS = np.random.default_rng(11).integers(0, 1 << 63, 12, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bands beyond the allowed bits: pairs are looked for among those equal on this many bands.
EQUAL_BANDS = 2
#: Rows of one choice of bands compared in one block, and rows dealt to one task.
BLOCK, TASK = 2048, 200_000


def fingerprints(text: Column, words: int = 4) -> Column:
    """The 64-bit SimHash of each text as a long.

    ASCII letters are lower-cased and words end at ASCII white space.  Every
    run of ``words`` words, joined by spaces, casts the bits of its XXH64 (seed
    42); a bit is set if more than half of the runs have it.  A shorter text is
    one run; a null text or one without words gives 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.uint64)
        digest = xxhash.xxh64_intdigest
        for i, text in enumerate(texts):
            parts = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            if not parts:
                continue
            joined = b" ".join(parts)
            ends = np.cumsum([len(p) + 1 for p in parts])
            starts = np.concatenate([[0], ends[:-1]])
            runs = max(1, len(parts) - words + 1)
            last = ends[min(words, len(parts)) - 1:] - 1
            votes, hashes = np.zeros(64, np.int64), np.fromiter(
                (digest(joined[a:b], 42) for a, b in zip(starts[:runs].tolist(), last.tolist())), np.uint64, runs)
            for low in range(0, runs, 1 << 16):
                part = hashes[low:low + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
                votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            found[i] = np.packbits(votes * 2 > runs, bitorder="little").view("<u8")[0]
        return pa.array(found.view(np.int64))

    return simhash(text)


def near_pairs(prints: np.ndarray, block: np.ndarray, right: np.ndarray, across: np.ndarray, max_bits: int):
    """Yield positions of close fingerprints of equal block, in pieces; ``block`` is sorted."""
    tables = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8).T.copy()
    first = np.arange(len(prints) - 1)
    step = 1
    while len(first := first[first + step < len(prints)]) and len(first := first[block[first] == block[first + step]]):
        a, b = first, first + step
        meets = ~across[a] | (right[a] != right[b])
        a, b = a[meets], b[meets]
        for table in tables:
            near = np.abs(table[a] - table[b]) <= max_bits
            a, b = a[near], b[near]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        yield a[close], b[close]
        step += 1


def _band_keys(fingerprint: Column, max_bits: int) -> Column:
    """An array with one key for each choice of bands."""
    bands = max_bits + EQUAL_BANDS
    edges = [64 * i // bands for i in range(bands + 1)]
    part = [F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), *[part[k] for k in chosen])
                     for i, chosen in enumerate(combinations(range(bands), EQUAL_BANDS))])


def link_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Components of fingerprints that chains of at most ``max_bits`` differing bits connect.

    ``prints`` holds ``doc_id, fingerprint``; equal fingerprints are compared
    once, under their smallest document.  Returns ``fingerprint, component_id``
    (the component's smallest doc_id) for each distinct fingerprint.
    """
    classes = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).dropna(), "fingerprints")
    keyed = classes.withColumn("key", F.explode(_band_keys(F.col("fingerprint"), max_bits)))
    tasks = 1 + classes.count() * len(list(combinations(range(max_bits + EQUAL_BANDS), EQUAL_BANDS))) // TASK

    def link(batches):
        if not (batches := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(batches)
        block, prints_, right, across, ids = (table.column(c).to_numpy() for c in ("block", "fingerprint", "right", "across", "doc_id"))
        order = np.argsort(block, kind="stable")
        ids, roots = ids[order], np.arange(len(order))
        for a, b in near_pairs(prints_[order].view(np.uint64), block[order], right[order], across[order], max_bits):
            join_roots(roots, a, b)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.RecordBatch.from_pydict({"a": pa.array(ids[linked]), "b": pa.array(ids[roots[linked]])})

    dealt = (deal_blocks(keyed, "key", F.col("fingerprint"), BLOCK)
             .select("block", "fingerprint", "right", "across", F.col("doc_id").cast("long"))
             .repartition(max(tasks, classes.sparkSession.sparkContext.defaultParallelism), "block"))
    groups = components(dealt.mapInArrow(link, "a long, b long"))
    return (classes.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """Give every row of ``docs`` its fingerprint and near-duplicate group.

    Returns ``doc_id, fingerprint (long), component_id``, one row per input
    row.  A row with a null doc_id takes part under its text's other copies and
    gets their component, or null if it has none.
    """
    send_fewer_rows(docs.sparkSession)
    prints = save(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), words).alias("fingerprint")), "simhash")
    return (prints.join(link_groups(prints, max_bits), "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))
