"""Language identification: multinomial naive Bayes over hashed character n-grams.

A language's model is one row of log probabilities over hashed n-grams of one
to three characters within words, word ends included.  The matrix has a fixed
width, so it is small enough to send to every task.  Texts are scored there
with numpy, each distinct word once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.storage import send_fewer_rows
from contactflow.llm.words import word_tables

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"
#: Bytes of text whose n-grams are held at once.
SLICE = 1 << 21


class LanguageModel(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # language x n-gram bucket


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of the words, and the position of the word that each belongs to."""
    text = " " + " ".join(words.to_pylist()).lower() + " "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gap = codes == 32
    word = np.cumsum(gap) - 1
    mixed, buckets, owners = np.zeros(len(codes), np.uint64), [], []
    inner = np.ones(len(codes), bool)  # no word end strictly inside the n-gram
    for n in range(1, LONGEST + 1):
        last = len(codes) - n + 1
        mixed = mixed[:last] * np.uint64(1_000_003) + codes[n - 1:] + np.uint64(1)
        if n > 2:
            inner = inner[:last] & ~gap[n - 2:n - 2 + last]
        keep = np.flatnonzero(inner[:last] & ~(gap[:last] & gap[n - 1:]))
        buckets.append(((mixed[keep] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64))
        owners.append(word[keep])
    return np.concatenate(buckets), np.concatenate(owners)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Learn from about ``per_language`` labelled texts of each language, chosen by a hash of the text.
    Copies of a text count once.

    Rows whose text or language is null are not used.  n-grams are counted by
    Spark; one row of counts per language and task comes back.  Without any
    usable row the model has no language.
    """
    send_fewer_rows(docs.sparkSession)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]) if sizes else None
    languages = sorted(sizes)
    place = {k: i for i, k in enumerate(languages)}

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            of_text = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            done = 0
            for table in word_tables(batch.column("text"), SLICE):
                texts = len(table.starts) - 1
                of_word = np.repeat(of_text[done:done + texts], np.diff(table.starts))
                done += texts
                buckets, owners = _grams(table.distinct)
                for k in np.unique(of_word):
                    times = np.bincount(table.index[of_word == k], minlength=len(table.distinct))
                    total[k] += np.bincount(buckets, times[owners], BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(languages), "counts": pa.array([x.tobytes() for x in total], pa.binary())})

    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
        for row in chosen.distinct().repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
            counts[place[row["lang"]]] += np.frombuffer(row["counts"], np.int64)
    smooth = counts + 0.5
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()) if languages else prior,
                         np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32))


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of the likeliest language of each text and its probability.

    The language is ``und`` and the probability 0 where the text is null or
    has no letter, or where the model knows no language.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def likeliest(texts: pa.Array) -> pa.Array:
        names, log_prior, log_prob = sent.value
        best, sure = [], []
        for table in word_tables(texts, SLICE):
            lettered = pc.match_substring_regex(table.distinct, r"\p{L}").to_numpy(zero_copy_only=False)
            known = table.per_text(lettered.astype(np.int64)) > 0
            if not names:
                known[:] = False
                score = np.zeros((len(known), 1))
            else:
                buckets, owners = _grams(table.distinct)
                of_words = np.stack([np.bincount(owners, row[buckets], len(table.distinct) + 1)[:len(table.distinct)]
                                     for row in log_prob], axis=1)
                score = table.per_text(of_words) + log_prior
            top = score.argmax(axis=1)
            chance = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
            best += [names[i] if k else UNDETERMINED for i, k in zip(top, known)]
            sure.append(np.where(known, chance, 0.0))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate([*sure, []]))],
                                          ["lang_pred", "score"])

    # Else a filter on the result would have Spark predict twice.
    return likeliest.asNondeterministic()(text)

