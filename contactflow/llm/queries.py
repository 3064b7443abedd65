"""The text operators applied to the tables of a folder: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import (embedding_dedup, fill_middle, language, licenses, mixing, packing, pii, simhash, token_counts,
                             toxicity, vector_codes, warc)
from contactflow.llm.storage import new_folder, save, send_fewer_rows

CAPACITY = 4096


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the labelled documents that aren't held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.fit(docs, _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(spark, lexicon, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9; the first of each group is kept."""
    found = embedding_dedup.near_duplicates(_table(spark, base_dir, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed formats, and all spans found."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.personal_data(spark, pii.fit(docs), F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many greedy word pieces each document has."""
    send_fewer_rows(spark)
    docs = _table(spark, base_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), tokenizer_file()).alias("n_tokens"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids go in sequences of at most 4096 tokens."""
    pieces = packing.tokenized_pieces(_table(spark, base_dir, "documents"), tokenizer_file(), CAPACITY)
    digested = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return packing.assign(save(digested, "pieces"), CAPACITY)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix of all sources half as large again as the corpus, with source weights 3, 1 and 2 in turn."""
    mixed = mixing.mix(_table(spark, base_dir, "documents"), weights=[3, 1, 2], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = _table(spark, base_dir, "pages")
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType.simpleString()
    return warc.read_archives(spark, path, kind, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the group of documents within four differing bits."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language.predict(spark, model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents name the MIT, Apache and GPL licences, and all licences they state."""
    docs = _table(spark, base_dir, "documents")
    found = docs.select("doc_id", licenses.scan(spark, F.col("text")).alias("found")).select("doc_id", "found.*")
    places = F.transform("names", lambda n: n["word"])
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("names", lambda n: n["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "permissive")


def rearranged_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents rearranged to be filled in, with digests of the output and of the text restored from it."""
    made = fill_middle.transform(_table(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors, and the summed error of each label."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors)
    coded = save(vector_codes.encode(vectors, books), "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
