"""Web archives: writing captures as WARC records, and assembling captures from records.

Records are plain WARC/1.1 text in gzip files, written and read by Spark's text source, so any
store that Spark reaches will do.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_path

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("response", "revisit", "resource")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in base32: every five hexadecimal digits are four base32 digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record without the empty lines that end it; null headers are left out."""
    return F.concat(
        F.lit(VERSION), F.concat_ws("\r\n", F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
                                    F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
                                    F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(END), block)


def write_captures(pages: DataFrame, captured_at: str) -> str:
    """Write ``pages`` (page_id, url, html) as request, response and metadata records; return the folder.

    Of pages with equal payloads the one with the lowest page_id is a response, the others are
    revisits of it without the payload.  A null html is an empty payload.  Rows that repeat the
    lowest page_id are all responses.  Rows without page_id revisit the others, and are
    responses if there are none.  Line breaks in a url are dropped.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                        payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    # Only payloads that occur again need a look-up, so this side is small, and a payload that very
    # many pages share is counted before it is shuffled.
    shared = rows.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull()))

    def record_id(kind: str, page_id: str = "page_id") -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(f":{kind}>"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    date, uri, owner = header("WARC-Date", F.lit(captured_at)), header("WARC-Target-URI", F.col("url")), \
        header("WARC-Concurrent-To", record_id("capture"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    request = _record("request", record_id("request"), [date, uri, owner, F.lit("Content-Type: application/http;msgtype=request")],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)))
    capture = _record(F.when(F.col("revisit"), "revisit").otherwise("response"), record_id("capture"), [
        date, uri, F.lit("Content-Type: application/http;msgtype=response"), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(F.col("revisit"), header("WARC-Refers-To", record_id("capture", "original")))],
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload").cast("string"))))
    metadata = _record("metadata", record_id("metadata"), [date, uri, owner, F.lit("Content-Type: application/warc-fields")],
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    folder = fresh_path(pages.sparkSession, "llm", "archives")
    rows.select(F.concat_ws(END, request, capture, metadata)).write.option("lineSep", END).option("compression", "gzip").text(folder)
    return folder


def _headers(lines: bytes) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for line in lines.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            out.setdefault(name.strip().lower(), []).append(value.strip())
    return out


def _parse(record: bytes) -> tuple | None:
    """The fields of one whole record that starts after its version line."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    get = lambda name: fields.get(name, [None])[0]
    block = block[:int(get("content-length"))]
    http_length = payload = None
    if get("warc-type") in CAPTURES:
        payload = block
        if (get("content-type") or "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            http_length = _headers(http).get("content-length", [None])[0]
    revisit = get("warc-type") == "revisit"
    digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None if revisit else \
        payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() or None
    size = (int(http_length) if http_length else None) if revisit else payload is not None and len(payload) or 0
    return (get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-date"), fields.get("warc-concurrent-to", []),
            get("warc-refers-to"), digest, size, None if revisit else payload, None if payload is not None else block)


RECORD = ("record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, block binary")


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole records from the pieces between version lines, which a payload may contain as well."""
    names = [c.split()[0] for c in RECORD.split(", ")]
    held, source = b"", None
    for batch in batches:
        out = []
        for path, piece in zip(batch["path"], batch["piece"], strict=True):
            record = piece if path != source or not held else held + VERSION.encode() + piece
            source, held = path, b""
            head, gap, block = record.partition(b"\r\n\r\n")
            length = _headers(head).get("content-length")
            if not record.strip():
                continue
            if not gap or not length or len(block) < int(length[0]):
                held = record
            else:
                out.append(_parse(record))
        yield pd.DataFrame(out, columns=names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip archives in ``folder``; a record that a file breaks off in is left out.

    gzip files are read from start to end by one task each, record by record.
    """
    pieces = spark.read.option("lineSep", VERSION).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInPandas(_records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response, revisit or resource record, with the records made together with it.

    Requests and metadata name their capture by its id as concurrent, or are named by it.  They
    are nested as ``request`` (block) and ``metadata`` (list of blocks), null and empty if there
    are none.  Of several requests the one with the lowest record id is taken.  Records of
    captures that are not in the archives are left out.
    """
    captures = records.where(F.col("type").isin(*CAPTURES))
    others = records.where("type in ('request', 'metadata')").select("record_id", "type", "concurrent_to", "block")
    named = others.select("record_id", "type", "block", F.explode("concurrent_to").alias("capture_id"))
    naming = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id")) \
        .join(others.drop("concurrent_to"), "record_id").select("record_id", "type", "block", "capture_id")
    together = named.union(naming).groupBy("capture_id").agg(
        F.min(F.when(F.col("type") == "request", F.struct("record_id", "block"))).alias("request"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "metadata", F.col("block")))).alias("metadata"))
    return captures.join(together, F.col("record_id") == F.col("capture_id"), "left").select(
        F.struct("record_id", "uri", "date").alias("capture"),
        F.struct("type", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response"),
        F.col("request.block").alias("request"), F.coalesce("metadata", F.array().cast("array<binary>")).alias("metadata"))
