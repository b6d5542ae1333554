import base64
import gzip
import hashlib
import os

from strata.llm.plans import archived_pages
from strata.llm.warc import assemble_captures, read_records, write_captures


def made_up_pages():
    """Invented pages, among them payloads that look like archive records."""
    texts = [None, "", "é\r\n\r\nx", "WARC/1.1\r\n", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
             "a" * 300_000, "\r\n\r\n", "same", "same", "same", "é\r\n\r\nx", "\n", "\r\n\r\nWARC/1.1\r\n\r\n"]
    return [(100 - i, f"http://example.org/{i}", t) for i, t in enumerate(texts)]


def test_pages_come_back_from_the_archives(spark, tmp_path):
    rows = made_up_pages()
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    expected = set()
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or ""))
        expected.add((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                      "response" if page_id == first else "revisit", None if page_id == first else first))
    found = archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_payloads_requests_and_odd_rows(spark):
    rows = [(1, "http://a", "x", 0), (1, "http://a", "x", 0), (None, None, "x", 0), (None, "http://b", "y", 0), (-5, "http://c\n", None, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    found = assemble_captures(read_records(spark, write_captures(pages, "2024-01-01T00:00:00Z"))).collect()
    assert sorted((r.response.type, b"-" if r.response.payload is None else bytes(r.response.payload)) for r in found) == [
        ("response", b""), ("response", b"x"), ("response", b"x"), ("response", b"y"), ("revisit", b"-")]
    assert all(bytes(r.request).startswith(b"GET ") for r in found)
    assert assemble_captures(read_records(spark, write_captures(pages.limit(0), ""))).collect() == []


def test_archives_of_other_programs(spark, tmp_path):
    """Binary payload, one gzip member per record, the response naming its request, and a cut-off end."""
    def record(kind, record_id, block, *headers):
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"Content-Length: {len(block)}", *headers]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    parts = [record("warcinfo", "<i>", b"software: x"), record("response", "<r>", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\r\n", http, "WARC-Concurrent-To: <q>"),
             record("request", "<q>", b"GET /"), record("metadata", "<m>", b"k: v", "WARC-Concurrent-To: <r>"), record("response", "<z>", b"lost")[:-6]]
    with open(os.path.join(tmp_path, "a.warc.gz"), "wb") as out:
        out.write(b"".join(map(gzip.compress, parts)))
    row, = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert (row.capture.record_id, bytes(row.response.payload), bytes(row.request), [bytes(m) for m in row.metadata]) == \
        ("<r>", b"\xff\x00\r\n", b"GET /", [b"k: v"])
