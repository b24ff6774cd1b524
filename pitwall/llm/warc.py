"""Deduplicated WARC archives: pages with a payload seen before become revisit records.

Only headers (digest, length, page id) are grouped by payload digest, combined
on the map side, to choose the original of each payload. Pages then meet their
original in one join, which Spark splits when a digest is frequent. Archives
are written with Spark's text writer, so they go to any file system that Spark
can write and a lost task leaves nothing behind.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# The digits that Spark's conv() writes for base 32.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD_SCHEMA = ("page_id long, record_type string, payload_digest string, payload_bytes long, "
                 "refers_to long")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32: five hex digits make four base32 digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def resolve_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Each page with its payload, digest, length and the page it revisits.

    Takes ``page_id, url, html``; other columns are ignored and a null html is
    an empty payload. Of the pages with equal payloads of at least
    ``min_payload_bytes``, the largest page id is the original: its
    ``original_id`` is null, that of the others names it. Repeated rows of the
    original all stay originals. A page without an id never is an original
    unless no page with that payload has one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"payload_digest": sha1_base32(F.col("payload")),
                               "payload_bytes": F.octet_length("payload").cast("long")})
    originals = (pages.where(F.col("payload_bytes") >= min_payload_bytes)
                 .groupBy("payload_digest").agg(F.max("page_id").alias("original_id")))
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("original_id", F.when(~F.col("original_id").eqNullSafe(F.col("page_id")), F.col("original_id"))))


def record_text(date: str) -> Column:
    """The WARC record of a resolved page, without the blank lines that end it."""
    revisit = F.col("original_id").isNotNull()
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{RECORD_ID}"),
                                 F.col("original_id").cast("string"), F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))).cast("string"),
        F.lit("\r\n\r\n" + HTTP_HEAD))
    return F.when(revisit, head).otherwise(F.concat(head, F.col("payload").cast("string")))


def write_archives(pages: DataFrame, folder: str, min_payload_bytes: int = 0,
                   records_per_file: int = 5_000) -> None:
    """Write ``pages`` as gzip-compressed WARC files of at most ``records_per_file`` records."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (resolve_revisits(pages, min_payload_bytes).select(record_text(date).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive as (page id, type, digest, payload bytes, refers to).

    Bodies are taken by their stated length, never searched for separators.
    The digest and length of a response are those of the payload read.
    """
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            head[name.lower()] = value.strip().decode()
        body = stream.read(int(head[b"content-length"]))
        number = lambda name: int(text) if (text := head.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
        if head[b"warc-type"] == "revisit":
            yield (number(b"warc-record-id"), "revisit", head[b"warc-payload-digest"].removeprefix("sha1:"), None,
                   number(b"warc-refers-to"))
        else:
            payload = body[body.index(b"\r\n\r\n") + 4:]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield number(b"warc-record-id"), "response", digest, len(payload), None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``; revisits get the payload length of their original."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(f.split()[0], types[f.split()[1]]) for f in RECORD_SCHEMA.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse_archive(content.as_py()))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInArrow(parse, RECORD_SCHEMA)
    originals = (records.where("record_type = 'response'")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.max("payload_bytes").alias("original_bytes")))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))
