"""Best-fit packing of token sequences by exact-complement hashing.

How pieces share sequences depends on their lengths alone, so the plan is made
from the count of each length: a table no longer than a sequence, whatever the
number of documents.  For the longest length left, the gap it leaves is looked
up among single lengths, sums of two and sums of three; a combination that
fills the gap exactly is used as often as its lengths are available.  What
fills no gap exactly is packed best-fit, longest first.  Spark then numbers the
pieces of each length and gives every piece the place the plan has for it.
"""

from __future__ import annotations

import struct
from collections import Counter
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contactflow.llm.storage import save, send_fewer_rows
from contactflow.llm.words import WordCache, word_tables

Pattern = tuple[int, list[tuple[int, int]]]  # sequences of this kind, and (length, pieces) in each

PIECES = "doc_id {doc_id}, piece int, start long, length long, ids binary, part int, place long"


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordCache:
    """Token ids of a word as little-endian unsigned 32-bit numbers, special tokens written in it included.

    The tokenizer must split at white space, lower-case, and spell letters as bytes.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    encoder = Tokenizer.from_file(tokenizer)
    model, spelling = encoder.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def one_token_run(low: str) -> bool:
        """Whether these are only Latin, Greek or Cyrillic letters, which the tokenizer neither splits nor changes.

        A capital sigma may have become a final one here, which the tokenizer never writes.
        """
        return low.isalpha() and max(low) < "\u0530" and "ς" not in low and is_normalized("NFC", low)

    def encode(word: str) -> bytes:
        low = word.lower()
        if low.isascii() and low.isalpha():
            ids = [t.id for t in model.tokenize(low)]
        elif low[-1:] in (".", ",") and low[:-1].isalpha():
            return cache[word[:-1]] + cache[word[-1]]
        elif one_token_run(low):
            ids = [t.id for t in model.tokenize(spelling.pre_tokenize_str(low)[0][0])]
        else:
            ids = encoder.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    cache = WordCache(encode)
    return cache


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each document with ``end_id``, and cut those above ``capacity``.

    ``tokenizer`` is a file of the tokenizers library whose tokens never hold
    white space; executors read it at that path.  Returns ``doc_id, piece,
    start, length, ids`` (little-endian unsigned 32-bit), and with ``part`` and
    ``place`` the number of the piece among those of its length and task.  A
    null text is empty and gives the end id alone.
    """
    send_fewer_rows(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), Counter()
        cache = word_ids(tokenizer)
        for batch in batches:
            names, done = batch.column("doc_id"), 0
            for table in word_tables(batch.column("text")):
                coded = [cache[w] for w in table.distinct.to_pylist()]
                sizes = np.array([len(c) // 4 for c in coded], np.int64)
                firsts = np.cumsum(sizes) - sizes
                counts = sizes[table.index]
                ends = np.concatenate([[0], np.cumsum(counts)])
                ids = np.frombuffer(b"".join(coded), "<u4")[
                    np.repeat(firsts[table.index] - ends[:-1], counts) + np.arange(ends[-1])]
                bounds, rows = ends[table.starts].tolist(), []
                for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    whole = ids[low:high].tobytes() + end
                    for piece, start in enumerate(range(0, len(whole), 4 * capacity)):
                        text = whole[start:start + 4 * capacity]
                        length = len(text) // 4
                        rows.append((done + k, piece, start // 4, length, text, part, seen[length]))
                        seen[length] += 1
                done += len(bounds) - 1
                owner, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(owner)), *map(pa.array, columns, kinds)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(doc_id=kind))


class _Gaps:
    """Finds up to three available lengths that fill a gap exactly."""

    def __init__(self, left: np.ndarray):
        self.left = left
        there = np.flatnonzero(left)
        #: For each sum of two lengths one of them, 0 if no two lengths give it.
        self.half = np.zeros(len(left), np.int64)
        for a in there:
            sums = a + there
            self.half[sums[sums < len(left)]] = a

    def _pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum; lengths only run out, so a sum found empty stays so."""
        a = int(self.half[total])
        if a and not self._free([a, total - a]):
            firsts = np.arange(1, total // 2 + 1)
            fits = (self.left[firsts] > 0) & (self.left[total - firsts] > (firsts * 2 == total))
            a = self.half[total] = firsts[fits.argmax()] if fits.any() else 0
        return (int(a), int(total - a)) if a else None

    def _free(self, lengths) -> int:
        return min(self.left[k] // n for k, n in Counter(lengths).items())

    def fill(self, gap: int) -> tuple[int, ...] | None:
        if self.left[gap] > 0:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        firsts = np.flatnonzero(self.left[:gap])[::-1]
        for a in firsts[self.half[gap - firsts] > 0]:
            pair = self._pair(gap - int(a))
            if pair and self._free([int(a), *pair]):
                return (int(a), *pair)
        return None


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Decide how lengths share sequences of at most ``capacity``, from how often each occurs."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[Pattern] = []
    rest: list[tuple[int, int]] = []
    gaps = _Gaps(left)
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            filling = gaps.fill(capacity - length) if length < capacity else ()
            left[length] += 1
            if filling is None:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            items = Counter([length, *filling])
            times = int(min(left[k] // n for k, n in items.items()))
            for k, n in items.items():
                left[k] -= n * times
            patterns.append((times, list(items.items())))
    return patterns + _best_fit(rest, capacity)


def _best_fit(rest: list[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Put (length, count), longest first, where the least room that suffices is left."""
    room: dict[int, list[Pattern]] = {}
    for length, count in rest:
        while count:
            fitting = [gap for gap in room if gap >= length]
            gap = min(fitting, default=capacity)
            each = min(gap // length, count)
            sequences, items = room[gap].pop() if fitting else (count // each, [])
            if fitting and not room[gap]:
                del room[gap]
            used = min(sequences, count // each)
            if used < sequences:
                room.setdefault(gap, []).append((sequences - used, items))
            room.setdefault(gap - each * length, []).append((used, [*items, (length, each)]))
            count -= used * each
    return [pattern for patterns in room.values() for pattern in patterns]


def assign(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``.

    ``pieces`` is a saved result of :func:`tokenized_pieces` (any of its
    columns may be gone but length, part and place).  Its pieces of one length
    are numbered across tasks from the tasks' counts, without sorting them.
    """
    counts = save(pieces.groupBy("length", "part").count(), "lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # One row for each length in each pattern: the numbers it serves, and where they go.
    served, table, sequence = Counter(), [], 0
    for sequences, items in plan(lengths, capacity):
        offset = 0
        for length, each in items:
            table.append((length, served[length], sequence, each, offset))
            served[length] += sequences * each
            offset += length * each
        sequence += sequences
    length, first, base, each, offset = np.array(sorted(table), np.int64).reshape(-1, 5).T
    keys = (length << 48) + first

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def seat(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = lengths.to_numpy(), numbers.to_numpy()
        row = np.searchsorted(keys, (size << 48) + number, side="right") - 1
        turn = number - first[row]
        return pa.StructArray.from_arrays(
            [pa.array(base[row] + turn // each[row]), pa.array(offset[row] + turn % each[row] * size)],
            ["sequence_id", "offset"])

    numbered = pieces.join(earlier, ["length", "part"])
    seated = numbered.withColumn("seat", seat(F.col("length"), F.col("place") + F.col("earlier")))
    return seated.select(*[c for c in pieces.columns if c not in ("part", "place")], "seat.*")
