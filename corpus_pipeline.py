"""A corpus for language-model training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and is written as a table that the
next one reads, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import language, mixing, packing, pii, simhash
from contactflow.llm.queries import CAPACITY, tokenizer_file
from contactflow.llm.storage import save, send_fewer_rows


def whole(docs: DataFrame) -> Column:
    """A document's columns as one value, which no column that a stage adds can clash with."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language where it was missing.

    Null and empty texts go.  If no document has a language to learn from, all
    that have a letter stay, without one.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(whole(docs), language.predict(spark, model, F.col("text")).alias("found"))
    kept = found.where((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= 0.5))
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group by doc_id, null last.

    Rows are told apart by a number of their own, as a doc_id can be null or
    repeated.  Texts without a word, null ones included, are one group.
    """
    send_fewer_rows(spark)
    rows = save(docs.select(whole(docs), F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns]).alias("hash"), F.monotonically_increasing_id().alias("row"),
                            simhash.fingerprints(F.col("text"), words=4).alias("fingerprint")), "numbered")
    groups = simhash.link_groups(rows.select(F.col("row").alias("doc_id"), "fingerprint"), max_bits=4)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "hash", "row")
    first = (rows.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
             .groupBy("component_id").agg(F.min("first").alias("first")).select("first.row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew where they are counted; null and empty texts stay."""
    clean = docs.withColumn("text", pii.redacted(spark, pii.fit(docs), F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target sizes.

    Documents of one source that repeat a doc_id are drawn alike; those without
    one are drawn by their text.  Only the table of sources is joined, and each
    document's copies follow from its own row.
    """
    rates = mixing.rates(docs, weights=[3, 1, 2]).withColumnRenamed("source", "of")
    named = docs.select(whole(docs), "doc_id", "text", "source")
    drawn = named.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("doc", mixing.copies().alias("copies")).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of at most 4096 tokens.

    A null or empty text gives a piece of its own with the end id alone.
    """
    pieces = packing.tokenized_pieces(docs, tokenizer_file(), CAPACITY)
    return packing.assign(save(pieces, "pieces"), CAPACITY)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
