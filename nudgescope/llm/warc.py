"""WARC archives: write captures as linked records, read them back as one nested row per capture.

A capture is a transaction of three records: the response (or a revisit of an
equal payload), the request and the metadata of the fetch.  Request and metadata
name the response's record in ``WARC-Concurrent-To``; reading joins them by it.

Payloads are texts in UTF-8, so records are written by Spark's text writer with
the record end as line separator: an archive is a folder of gzipped WARC files.
Reading unpacks them bit by bit, follows ``Content-Length`` and never searches payloads.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm.tables import join_small, read_table

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 1500
# A revisit in the sense of the standard: its payload has the same digest as one stored before.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records are handed on once their contents take so many characters.
BATCH_CHARS = 8_000_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, target_uri string, refers_to string, "
                 "payload_digest string, content_type string, content string")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, 32 characters."""
    # Ten hexadecimal digits are eight digits to base 32, which SQL writes as 0-9 and A-V.
    group = lambda digest, i: F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
    digits = F.transform(F.array(F.sha1(text.cast("binary"))), lambda digest: F.concat(*[group(digest, i) for i in range(4)]))
    return F.translate(digits[0], "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(kind: str | Column, record_id: Column, content: Column, content_type: str, headers: dict[str, Column]) -> Column:
    """One record as text, without the end mark; headers without a value are left out."""
    lines = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id, **headers,
             "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(content).cast("string")}
    one_line = lambda value: F.regexp_replace(value, r"[\r\n]+", " ")
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *[
        F.concat(F.lit(f"{name}: "), one_line(value)) for name, value in lines.items()]), F.lit("\r\n\r\n"), content)


def find_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``payload_digest``, ``payload_bytes`` and ``original`` to pages of ``page_id``, ``url`` and ``html``.

    ``original`` has the smallest ``page_id`` with an equal payload of at least
    ``min_bytes`` bytes, and its ``url``, where that is another page.  A missing
    payload is an empty one; a page without an id is never an original.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("html")).withColumns(
        {"payload_digest": base32_sha1(F.col("html")), "payload_bytes": F.octet_length("html").cast("long")})
    # Only payloads that more than one page has take part in the join.
    originals = digested.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_small(digested, originals, "payload_digest").withColumn(
        "original", F.when(~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes three records for every row of ``page_id``, ``url`` and ``html`` to new WARC files below ``path``.

    A page whose payload another page with a smaller id has becomes a revisit,
    with no payload of its own.  Repeated rows become captures of their own.
    Records carry ``date``, by default the time of the call.
    """
    written = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = find_originals(pages, min_bytes)
    named = found.withColumn("capture", F.expr("uuid()"))
    urn = lambda part: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()") if part else F.col("capture"), F.lit(">"))
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.when(revisit, "").otherwise(F.col("html")))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id")),
                         F.concat(F.lit("payload-length: "), F.col("payload_bytes")),
                         F.concat(F.lit("original-page-id: "), F.col("original.page_id")))
    uri = {"WARC-Date": F.lit(written), "WARC-Target-URI": F.col("url")}
    linked = uri | {"WARC-Concurrent-To": urn(False)}
    records = F.array(
        _record(F.when(revisit, "revisit").otherwise("response"), urn(False), http, "application/http; msgtype=response",
                uri | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
                       "WARC-Profile": F.when(revisit, REVISIT_PROFILE), "WARC-Refers-To-Target-URI": F.col("original.url"),
                       "WARC-Refers-To-Date": F.when(revisit, written)}),
        _record("request", urn(True), F.lit("GET / HTTP/1.1\r\n\r\n"), "application/http; msgtype=request", linked),
        _record("metadata", urn(True), fields, "application/warc-fields", linked))
    (named.select(F.explode(records).alias("value")).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip"))


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of one unpacked WARC file, in order."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
        headers = {}
        while (line := archive.readline().decode("utf-8").rstrip("\r\n")):
            name, value = line.split(": ", 1)
            headers[name] = value
        content = archive.read(int(headers["Content-Length"])).decode("utf-8")
        archive.read(len(RECORD_END))
        yield {
            "record_id": headers["WARC-Record-ID"], "record_type": headers["WARC-Type"],
            "concurrent_to": headers.get("WARC-Concurrent-To"), "target_uri": headers.get("WARC-Target-URI"),
            "refers_to": headers.get("WARC-Refers-To-Target-URI"), "payload_digest": headers.get("WARC-Payload-Digest"),
            "content_type": headers.get("Content-Type"), "content": content,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path``."""
    columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in parse_records(gzip.open(io.BytesIO(archive))):
                    rows.append(record)
                    size += len(record["content"])
                    if size >= BATCH_CHARS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    Records are joined through ``concurrent_to``; a response or revisit is its
    capture's own head.  A part that is missing is null.  If several records
    claim one part, that with the smallest id is taken.
    """
    record = F.struct("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "content_type", "content")
    part = lambda *kinds: F.min_by(record, F.when(F.col("record_type").isin(*kinds), F.col("record_id")))
    some = lambda column, *kinds: F.when(F.max(F.col("record_type").isin(*kinds)), column)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        some(part("response", "revisit"), "response", "revisit").alias("response"),
        some(part("request"), "request").alias("request"), some(part("metadata"), "metadata").alias("metadata"))


def _field(content: Column, name: str) -> Column:
    """The value of a field of an ``application/warc-fields`` block, null where it has none."""
    return F.nullif(F.regexp_extract(content, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))


def read_pages(captures: DataFrame) -> DataFrame:
    """Per capture its page, the length and digest of the payload, and the page that a revisit refers to.

    ``payload_intact`` tells of responses whether the payload has the digest its record states.
    """
    metadata, http = F.col("metadata.content"), F.col("response.content")
    digest = F.substring_index("response.payload_digest", ":", -1)
    payload = F.substring(http, F.instr(http, RECORD_END) + len(RECORD_END), F.length(http))
    return captures.select(
        _field(metadata, "page-id").cast("long").alias("page_id"), _field(metadata, "payload-length").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        _field(metadata, "original-page-id").cast("long").alias("refers_to"),
        F.when(F.col("response.record_type") == "response", base32_sha1(payload) == digest).alias("payload_intact"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and reports every capture.

    The archive stays in the checkpoint folder, in a new folder for each call.
    """
    path = f"{spark.sparkContext.getCheckpointDir()}/warc-{uuid.uuid4().hex}"
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_pages(assemble_captures(read_records(spark, path)))
