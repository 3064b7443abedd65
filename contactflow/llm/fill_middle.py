"""Fill-in-the-middle texts: a document's parts reordered so that a model learns to write what is missing.

One match of a repeated group covers the whole text and keeps the end of every
repetition, so it yields the number of units and both cuts at once.  Cuts fall
between words, never inside one.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import send_fewer_rows

#: A word with the white space before it, or white space that no word follows.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def cuts(text: Column, first: Column, second: Column) -> Column:
    """``struct<n, start, end>``: a text's units, and where its middle starts and ends in code points.

    ``first`` and ``second`` are non-negative draws; each falls on one of the
    n + 1 places between units by its remainder.
    """
    @F.arrow_udf("struct<n: long, start: long, end: long>")
    def places(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        found = []
        for value, *draws in zip(texts, firsts.to_pylist(), seconds.to_pylist()):
            ends = [0, *UNITS.fullmatch(value.as_py()).ends(1)]
            start, end = sorted(draw % len(ends) for draw in draws)
            found.append((len(ends) - 1, ends[start], ends[end]))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                          ["n", "start", "end"])

    return places(text, first, second)


def transform(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``rate`` percent of the texts of ``docs`` (doc_id, text).

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``, one row
    per input row.  Form ``psm`` is prefix, suffix, middle; ``spm``, taken by
    ``suffix_first`` percent of the rearranged texts, starts with the suffix.
    Other texts are ``plain`` and unchanged, as are empty ones and those that
    hold a marker already; they have no character counts.  A null text is
    empty.  Draws follow from the seed and doc_id alone, so rows that repeat a
    doc_id are drawn alike, and a null one counts as an empty text.
    """
    send_fewer_rows(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (draws[2] % 100 >= rate)
    drawn = docs.select("doc_id", text.alias("text")).select(
        "*", cuts(F.col("text"), draws[0], draws[1]).alias("cut"),
        F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    start, end = F.col("cut.start").cast("int"), F.col("cut.end").cast("int")
    prefix, middle = F.substring("text", F.lit(1), start), F.substring("text", start + 1, end - start)
    suffix = F.substring("text", end + 1, F.char_length("text"))
    moved = F.col("form") != "plain"
    return drawn.select(
        "doc_id", "cut.n", "form", F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.end") - F.col("cut.start")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`transform` gave this output and form."""
    def between(after: str, before: str) -> Column:
        return F.substring_index(F.substring_index(output, after, -1), before, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
