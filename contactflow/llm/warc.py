"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; each record
is a frame of its own.  Spark's text writer stores the frames, so archives land
in any file system that Spark can reach and a failed task leaves nothing
behind.  The separator it puts after each frame is an empty skippable frame,
which Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contactflow.llm.storage import send_fewer_rows

#: Magic numbers of the dictionary's frame and of the empty frames between records.
DICTIONARY_MAGIC, SKIPPED_MAGIC = 0x184D2A5D, 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPED_MAGIC, 0).decode("ascii")
#: Payloads of fewer bytes are always stored whole.
LEAST_SHARED = 1000
VERSION = b"WARC/1.1"
#: Bytes given to the decoder at once.
PIECE = 1 << 13

RECORD = "page_id {page_id}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {page_id}, payload binary"


def train_dictionary(pages: DataFrame, size: int = 16 * 1024, most_pages: int = 1000, most_bytes: int = 20_000) -> bytes:
    """A compression dictionary from the beginnings of about ``most_pages`` bodies (html), chosen by hash; empty if they are too few."""
    bodies = pages.select(F.substring("html", 1, most_bytes).alias("html")).where("html <> ''")
    share = min(1.0, most_pages / max(1, bodies.count()))
    chosen = bodies.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    samples = sorted(r["html"].encode("utf-8") for r in chosen.toLocalIterator())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:  # the samples have nothing in common
        return b""


def with_roles(pages: DataFrame) -> DataFrame:
    """Say which record stores each payload: of equal ones that are long enough the one with the largest page_id.

    Adds to ``page_id, url, html`` the payload's length and SHA-1, and
    ``refers_to``, null for records with their own payload; the others' html
    becomes null.  Rows that repeat the storing row store the payload too.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", "html", F.octet_length(body).cast("long").alias("payload_bytes"),
                         F.sha1(body).alias("payload_digest"))
    keeper = (known.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy(F.col("payload_digest").alias("digest"))
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1"))
    refers_to = F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))
    return (known.join(keeper, F.col("payload_digest") == F.col("digest"), "left").withColumn("refers_to", refers_to)
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
                    "payload_bytes", "payload_digest", "refers_to"))


def encode_record(page_id, url: str | None, payload: bytes, payload_bytes: int, digest: str, refers_to) -> bytes:
    """One WARC record; line breaks in a URL would end its header, so they are percent-encoded."""
    revisit = refers_to is not None
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", target),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", str(payload_bytes)),
               ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(0 if revisit else len(payload)))]
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = b"\r\n".join([VERSION, *(f"{k}: {v}".encode("utf-8", "surrogatepass") for k, v in headers)])
    return head + b"\r\n\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """Read one record, and raise ``ValueError`` where its version, headers, length or digest are wrong."""
    head, split, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if version != VERSION or not split:
        raise ValueError(f"not a record of {VERSION.decode()}: {record[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "surrogatepass").partition(": ")
        if not colon:
            raise ValueError(f"header without a value: {line[:80]!r}")
        headers[name.lower()] = value
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content length is {length}, but {len(rest) - 4} bytes follow")
    payload, digest = rest[:length], headers["warc-payload-digest"].removeprefix("sha1:")
    own = headers["warc-type"] == "response"
    if own and (hashlib.sha1(payload).hexdigest() != digest or int(headers["warc-payload-length"]) != length):
        raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its digest")
    return {"page_id": _page(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
            "payload_bytes": int(headers["warc-payload-length"]), "payload_digest": digest, "record_type": headers["warc-type"],
            "refers_to": _page(headers["warc-refers-to"]) if "warc-refers-to" in headers else None,
            "payload": payload if own else None}


def _page(urn: str) -> int | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if value == "None" else int(value)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives under ``path``.

    Each task writes one archive, so archives are as large as the session's
    input splits or shuffled partitions.  A null body is empty, and a null URL
    is written as an empty one.
    """
    send_fewer_rows(pages.sparkSession)
    dictionary = train_dictionary(pages)

    def encode(batches):
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=True, write_content_size=True)
        if dictionary:
            yield pa.RecordBatch.from_pydict({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        for batch in batches:
            frames = [packer.compress(encode_record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8"),
                                                    r["payload_bytes"], r["payload_digest"], r["refers_to"]))
                      for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    (with_roles(pages).mapInArrow(encode, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


def read_records(archive: bytes) -> Iterator[dict]:
    """Decode the records of one archive, a frame each."""
    view, at, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == SKIPPED_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8:8 + size])))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:  # in pieces, as what follows a frame is copied
            if at == len(view):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(view[at:at + PIECE]))
            at = min(at + PIECE, len(view))
        at -= len(frame.unused_data)
        yield decode_record(b"".join(parts))


def read_archives(spark: SparkSession, path: str, page_id: str = "long", payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Revisits have a null payload; ``payload=False`` leaves all payloads out.
    Damaged archives raise an error that says what is wrong.
    """
    schema = StructType.fromDDL(RECORD.format(page_id=page_id))
    kind = to_arrow_schema(schema)

    def decode(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in read_records(archive.as_py()):
                    rows.append(record if payload else record | {"payload": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kind)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(decode, schema)
