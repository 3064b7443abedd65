"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look alike in other alphabets, accents and
digits written for letters all become plain letters.  An Aho-Corasick automaton
then finds every lexicon entry in one pass.  Entries inside an exception phrase
don't count.  The weights found, normalised by the text's length, are mapped to
a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.storage import save, send_fewer_rows

#: Characters of other alphabets that look like these letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ғ": "f", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ł": "l", "ø": "o",
}
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "|": "i"}
#: A one stands for i or l, so both fold to the same letter.
SAME = {"l": "i"}


class _Folding(dict):
    """What each character folds to, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        out = ""
        for c in unicodedata.normalize("NFKD", char.lower()):
            c = SUBSTITUTES.get(c, LOOKALIKES.get(c, c))
            if not unicodedata.combining(c):
                out += SAME.get(c, c) if c.isalpha() else " "
        return self.setdefault(code, out)


FOLDING = _Folding()
SHORT = 20


def fold(text: str) -> str:
    """Letters only, lower case and look-alikes folded, with a space for anything else and at both ends."""
    return f" {text.translate(FOLDING)} "


class Lexicon(NamedTuple):
    """Folded entries with weights (a space marks a word end), exception phrases, and how scores map to probabilities."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    levels: tuple[float, ...]
    chances: tuple[float, ...]


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    machine = ahocorasick.Automaton()
    for entry, weight in weights:
        machine.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        machine.add_word(phrase, (len(phrase), 0.0))
    machine.make_automaton()
    return machine


def matches(folded: str, weights: dict[str, float], exceptions: tuple[str, ...] = ()) -> list[tuple[int, int, float]]:
    """Entries found as (start, end, weight), without those that lie within an exception phrase."""
    if not weights:
        return []
    found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in _automaton(tuple(weights.items()), exceptions).iter(folded)]
    spared = [(a, b) for a, b, weight in found if not weight]
    return [m for m in found if m[2] and not any(a <= m[0] and m[1] <= b for a, b in spared)]


def level(folded: str, weights: dict[str, float], exceptions: tuple[str, ...] = ()) -> float:
    """Summed weights by the number of words; ``SHORT`` more words keep one entry in a short text from saying all."""
    total = sum(w for _, _, w in matches(folded, weights, exceptions))
    return total / (SHORT + len(folded.split())) if total else 0.0


def _terms(folded: str, shortest: int = 4, longest: int = 10) -> list[str]:
    """Beginnings of the text's different words, and those words with their end marked."""
    return [f" {w} "[:n] for w in set(folded.split()) for n in range(shortest + 1, min(len(w) + 1, longest) + 2)]


def _choose(terms: list[tuple[str, int, int]], toxic: int, clean: int, least: float) -> dict[str, float]:
    """Terms surely more frequent in toxic texts, with that log ratio (less 2.5 standard errors) as weight.

    Of terms that begin alike only the one that tells most about all texts is taken.
    """
    rated = []
    for term, a, c in terms:
        ratio = np.log((a + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
        weight = float(ratio - 2.5 * np.sqrt(1 / (a + 0.5) + 1 / (c + 0.5)))
        if weight >= least:
            rated.append((a * weight, len(term), term, weight))
    weights: dict[str, float] = {}
    begun: set[str] = set()
    for _, _, term, weight in sorted(rated, reverse=True):
        starts = {term[:n] for n in range(2, len(term) + 1)}
        if term not in begun and not starts & weights.keys():
            weights[term] = weight
            begun |= starts
    return weights


def fit(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), per_label: int = 4000, least: float = 0.7) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``per_label`` documents of each label are used, chosen by a hash of
    their id, so that only their texts are moved.  Exception phrases are the
    given ones and those pairs of neighbouring words around an entry that only
    clean texts hold.  Rows without text or label are not used; with no toxic
    text every score is 0.
    """
    send_fewer_rows(docs.sparkSession)
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    chosen = F.broadcast(usable.where(drawn < share))  # 2 * per_label rows or so
    sample = save(docs.select("doc_id", "text").dropna().join(chosen, "doc_id").select("text", "toxic").distinct(), "labelled")
    toxic, clean = (sample.where(F.col("toxic") == k).count() for k in (1, 0))
    given = tuple(fold(x) for x in exceptions)

    def count_terms(batches, known=None):
        for batch in batches:
            terms = Counter()
            for text in batch.column("text").to_pylist():
                found = _terms(fold(text))
                terms.update(found if known is None else filter(known.__contains__, found))
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "n": pa.array(terms.values(), pa.int64())})

    def count(label: int, known=None) -> DataFrame:
        counted = sample.where(F.col("toxic") == label).mapInArrow(lambda b: count_terms(b, known), "term string, n long")
        return counted.groupBy("term").agg(F.sum("n").alias("n"))

    # A term must occur once in a hundred toxic texts, which bounds how many come back.
    bad = dict(count(1).where(F.col("n") >= max(3, toxic // 100)).collect()) if toxic else {}
    good = dict(count(0, set(bad)).collect()) if bad else {}
    weights = _choose([(t, n, good.get(t, 0)) for t, n in bad.items()], toxic, clean, least)

    def around(batches):
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                folded = fold(text)
                for start, end, _ in matches(folded, weights, given):
                    stop = folded.find(" ", end - 1) + 1
                    before, after = folded[:start].rstrip().rfind(" "), folded.find(" ", stop) + 1
                    rows += [(phrase, label) for phrase in (folded[max(before, 0):stop], folded[start:after]) if len(phrase.split()) == 2]
            phrases, labels = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_pydict({"phrase": pa.array(phrases, pa.string()), "label": pa.array(labels, pa.int32())})

    spared = ()
    if weights:
        phrases = sample.mapInArrow(around, "phrase string, label int").groupBy("phrase").agg(
            F.sum("label").alias("bad"), F.count("*").alias("n"))
        spared = tuple(r["phrase"] for r in phrases.where((F.col("bad") == 0) & (F.col("n") >= 3)).collect())

    def levels(batches):
        for batch in batches:
            found = [level(fold(t), weights, given + spared) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"level": pa.array(found, pa.float64()), "toxic": batch.column("toxic")})

    rows = sample.mapInArrow(levels, "level double, toxic int").toPandas().sort_values("level")
    # The larger label counts as often as it does among all labelled rows.
    weight = np.where(rows["toxic"] == 1, sizes.get(1, 0) / max(1, toxic), sizes.get(0, 0) / max(1, clean))
    return Lexicon(weights, given + spared, *_calibrated(rows["level"].to_numpy(), rows["toxic"].to_numpy(), weight))


def _calibrated(levels: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The never-falling step function that fits the labels best, as points to interpolate between."""
    pools: list[list[float]] = []  # lowest level, highest level, weight, weight of label 1
    for value in np.unique(levels):
        here = levels == value
        pools.append([value, value, weight[here].sum(), (weight * labels)[here].sum()])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            low, high = pools[-2], pools.pop()
            low[1], low[2], low[3] = high[1], low[2] + high[2], low[3] + high[3]
    points = [(x, ones / size) for low, high, size, ones in pools for x in dict.fromkeys((low, high))]
    return tuple(float(x) for x, _ in points) or (0.0,), tuple(float(y) for _, y in points) or (0.0,)


def score(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    """The probability that each text is toxic; null and empty texts score as texts without any entry."""
    sent = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        weights, exceptions, at, chance = sent.value
        found = np.array([level(fold(t.as_py() or ""), weights, exceptions) for t in texts], float)
        # Above zero, a higher level always scores a little higher, also where the probability is the same.
        return pa.array(0.98 * np.interp(found, at, chance) + 0.02 * found / (1 + found))

    return toxicity(text)
