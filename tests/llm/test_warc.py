"""Archives read back exactly, whatever ranges they are cut into."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyarrow import fs

from tracewise.llm.warc import (archived_pages, list_archives, parse_record, read_archives, record_of, records_in,
                                storage, write_archives)

PAGES = [(1, "http://a/", "<p>é"), (7, "http://b/ c", "<p>é"), (3, None, "<p>é"), (4, "u", None), (5, "u", ""),
         (6, "x", "y" * 3_000_000), (8, "x", "\r\n\r\nWARC/1.1\r\n"), (None, "x", "<p>é"), (7, "d", "<p>é"),
         (None, "x", "alone")]


def expected(pages, least=0):
    holders = {}
    for i, _, html in pages:
        holders.setdefault(html or "", []).append(i)
    rows = []
    for i, _, html in pages:
        body = (html or "").encode()
        ids = [x for x in holders[html or ""] if x is not None]
        old = len(body) >= least and ids and i != max(ids)
        rows.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "revisit" if old else "response", max(ids) if old else None))
    return sorted(map(str, rows))


@pytest.mark.parametrize("range_bytes", [50, 1000, 1 << 25])
def test_round_trip(spark, range_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES],
                                  "page_id long, url string, html string, digest string")
    archives = write_archives(pages.coalesce(2))
    records = read_archives(archives, range_bytes=range_bytes).collect()
    got = [(int(r.record_id[9:]) if r.record_id[9:] else None, r.payload_bytes, r.payload_digest,
            r.record_type, r.refers_to and int(r.refers_to[9:])) for r in records]
    assert sorted(map(str, got)) == expected(PAGES)
    bodies = {r.payload_digest: r.payload for r in records if r.payload is not None}
    assert {b.decode() for b in bodies.values()} == {html or "" for _, _, html in PAGES}


def test_short_payloads_are_all_kept(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    types = {r.record_id: r.record_type for r in read_archives(write_archives(pages, min_revisit_bytes=3)).collect()}
    assert types == {"urn:page:1": "response", "urn:page:2": "response", "urn:page:3": "revisit",
                     "urn:page:4": "response"}
    assert read_archives(write_archives(pages.limit(0))).count() == 0


# Records as other writers make them, invented for the test: (type, header lines, block, expected payload).
CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
FOREIGN = [
    ("warcinfo", ["Content-Type: application/warc-fields"], b"software: x\r\n\r\n", b"software: x\r\n\r\n"),
    ("request", ["content-type:application/http; msgtype=request"], b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", b""),
    ("response", ["Content-Type: application/http", "warc-target-uri: <http://a/>"],
     CHUNKED + b"3\r\n<p>\r\nA;x=1\r\n0123456789\r\n0\r\n\r\n", b"<p>0123456789"),
    ("response", ["WARC-Payload-Digest: md5:00"], CHUNKED + b"<p>already whole", b"<p>already whole"),
    ("response", [], b"HTTP/1.0 200 OK\r\n\r\nno length", b"no length"),
    ("resource", ["Content-Type: text/html", "X-Folded: a", "  b: c"], b"<p>\xff", b"<p>\xff"),
    ("revisit", ["WARC-Payload-Digest: sha1:ABC"], b"", None),
]


@pytest.mark.parametrize("range_bytes", [60, 1 << 20])
def test_archives_of_other_writers(spark, tmp_path, range_bytes):
    members = []
    for n, (kind, lines, block, _) in enumerate(FOREIGN):
        length = [f"content-length: {len(block)}"] if n % 2 else []
        head = "\r\n".join(["WARC/1.0", f"Warc-Type: {kind}", f"WARC-RECORD-ID: <urn:{n}>", *lines, *length])
        members.append(gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    (tmp_path / "a b.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(list_archives(spark, str(tmp_path)), range_bytes=range_bytes).collect()
    got = {r.record_id: (r.record_type, r.payload and bytes(r.payload)) for r in rows}
    assert got == {f"urn:{n}": (kind, payload) for n, (kind, _, _, payload) in enumerate(FOREIGN)}
    assert len(rows) == len(FOREIGN)
    by_id = {r.record_id: r for r in rows}
    assert by_id["urn:2"].target_uri == "http://a/" and by_id["urn:2"].payload_bytes == 13
    assert by_id["urn:6"].payload_digest == "ABC" and by_id["urn:6"].payload_bytes is None


def test_changed_payloads_are_reported():
    record = gzip.decompress(record_of("urn:1", "u", b"<p>text", None))
    assert parse_record(record)["intact"] is True
    assert parse_record(record.replace(b"<p>text", b"<p>next"))["intact"] is False


def test_paths_as_spark_writes_them():
    assert storage("file:/a b/c")[1] == storage("file:///a b/c")[1] == "/a b/c"
    store, path = storage("s3a://bucket/x.warc.gz?region=us-east-1")
    assert store.type_name == "s3" and path == "bucket/x.warc.gz"


def test_false_magic_is_not_a_record(tmp_path):
    records = [record_of(f"urn:{i}", "u", bytes([31, 139, 8, i]) * 40, None) for i in range(9)]
    noise = gzip.compress(b"not a record") + b"\x1f\x8b\x08\0\0" + b"\x1f\x8b"
    path = tmp_path / "a.warc.gz"
    path.write_bytes(noise + b"".join(records[:5]) + noise + b"".join(records[5:]))
    size = path.stat().st_size
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        whole = list(records_in(file, 0, size))
        assert len(whole) == 9
        for step in (7, 100, 999):
            assert [r for s in range(0, size, step) for r in records_in(file, s, min(size, s + step))] == whole


@pytest.mark.parametrize("size", [100, 200_000])
def test_damaged_records_are_errors(tmp_path, size):
    # The payload is random and the damage is done on purpose.
    record = record_of("urn:1", "u", random.Random(3).randbytes(size), None)
    path = tmp_path / "a.warc.gz"
    for damaged in (record[:-20], record[:-6] + bytes([record[-6] ^ 1]) + record[-5:]):
        path.write_bytes(record + damaged)
        with fs.LocalFileSystem().open_input_file(str(path)) as file, pytest.raises(ValueError, match="damaged record"):
            list(records_in(file, 0, len(record + damaged)))


def test_whole_table(spark, tables):
    pages = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(str(tuple(r)) for r in archived_pages(spark, tables).collect()) == expected(pages)
