"""Writing pages to WARC archives, and reading archives of any size in parallel.

Every record is a gzip member of its own. A reading task gets a range of bytes,
looks for the first gzip magic in it whose member really starts with a WARC header,
and from there reads record after record. It owns the records that start in its
range, so ranges need to know nothing of each other. Archives of other writers are
read too if they compress record by record, as the format recommends.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read, stored, text_bytes
from tracewise.session import work_dir

MIN_REVISIT_BYTES = 0
RANGE_BYTES = 32 << 20
CHUNK = 1 << 15
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"  # what every record starts with
DATE = "1970-01-01T00:00:00Z"  # of records whose crawl time is not known
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, intact boolean")
ARROW_TYPES = {"payload_bytes": pa.int64(), "intact": pa.bool_(), "payload": pa.binary()}  # others are text
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record_of(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
              date: str = DATE) -> bytes:
    """A gzipped WARC record. One that refers to another leaves its payload out.

    The HTTP header inside states the payload's full length in both cases.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: f"%{ord(c[0]) & 255:02X}", url))
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join([*lines, "", ""]).encode()
    return b"".join([packer.compress(head), packer.compress(block), packer.compress(b"\r\n\r\n"),
                     packer.flush()])


def _write_task(folder: str):
    """Write a partition to one archive. Each attempt has its own file; only finished ones are listed."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = storage(folder)
        store.create_dir(base, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(4))):
                    record = record_of(*(v.as_py() for v in row))
                    out.write(record)
                    size += len(record)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})
    return task


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   folder: str | None = None) -> DataFrame:
    """Write one record per page; returns the archives as ``path`` and ``size``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id holds the payload and the others refer to it. Pages that share that id
    all hold it. A null payload counts as empty; a page without an id gets a record
    without a number. ``folder`` is a new folder in storage all executors reach, by
    default below the checkpoint folder.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    folder = folder or f"{work_dir(spark, 'warc')}/archives"
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        text_bytes(payload_col).alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only digests that occur more than once are looked up, and pages are joined rather than gathered
    # by digest, so the copies of one page can be split over tasks.
    repeated = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    urn = F.lit("urn:page:")
    refers = F.when(F.col("holder") != F.coalesce("id", F.col("holder") - 1),
                    F.concat(urn, F.col("holder").cast("string")))
    records = rows.join(repeated, "digest", "left").select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        "url", "payload", refers.alias("refers_to"))
    return stored(records.mapInArrow(_write_task(folder), "path string, size long"), "warc")


def member_at(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and where the member ends; None if there is none.

    A member that starts like a record but is damaged or cut off is an error.
    """
    unpacker, packed = zlib.decompressobj(31), file.read_at(CHUNK, at)
    try:
        parts = [unpacker.decompress(packed, len(VERSION))]
    except zlib.error:
        return None
    if parts[0] != VERSION:
        return None
    place, packed = at + len(packed), unpacker.unconsumed_tail
    try:
        parts.append(unpacker.decompress(packed))
        while not unpacker.eof:
            packed = file.read_at(CHUNK, place)
            if not packed:
                raise EOFError("the archive ends within the record")
            parts.append(unpacker.decompress(packed))
            place += len(packed)
    except (zlib.error, EOFError) as error:
        raise ValueError(f"damaged record at byte {at}: {error}") from error
    record = b"".join(parts)
    if b"\r\n\r\n" not in record:
        return None
    return record, place - len(unpacker.unused_data)


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start at ``start`` or later and before ``end``."""
    at = start
    while at < end:
        if found := member_at(file, at):
            yield found[0]
            at = found[1]
            continue
        # Not the start of a record: go on to the next magic, which may lie across two chunks.
        at += 1
        while at < end:
            chunk = file.read_at(CHUNK, at)
            if (offset := chunk.find(MAGIC)) >= 0:
                at += offset
                break
            at += max(1, len(chunk) - 2)


def header_fields(head: bytes) -> dict[str, str]:
    """The fields of a WARC or HTTP header by lower-case name; the first of a repeated name counts."""
    fields = {}
    for line in re.split(r"\r?\n(?![ \t])", head.decode("utf-8", "replace"))[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), value.strip())
    return fields


def unchunked(body: bytes) -> bytes | None:
    """An HTTP body sent in chunks, put together; None if it is not in chunks or cut off."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        start, at = size.end(), size.end() + int(size[1], 16)
        if start == at:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[start:at])
        at += 2
    return None


def digests(payload: bytes) -> tuple[str, str]:
    """SHA-1 in the two ways in which archives write it: base32 and hex, both in upper case."""
    digest = hashlib.sha1(payload).digest()
    return base64.b32encode(digest).decode(), digest.hex().upper()


def parse_record(record: bytes) -> dict:
    """What ``read_archives`` returns of a record, with its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    length = fields.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    kind = fields.get("warc-type", "").lower()
    http, stored_payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http") or block.startswith(b"HTTP/"):
        http_head, _, stored_payload = block.partition(b"\r\n\r\n")
        http = header_fields(http_head)
    algorithm, _, stated = fields.get("warc-payload-digest", "").upper().partition(":")
    stated = stated if algorithm == "SHA1" else None
    if kind == "revisit":
        length = http.get("content-length", "")
        payload, size, digest, intact = None, int(length) if length.isdecimal() else None, stated, None
    else:
        # Many crawlers keep the header of a body sent in chunks but store the body put together.
        chunked = "chunked" in http.get("transfer-encoding", "").lower()
        whole = unchunked(stored_payload) if chunked else None
        payload = stored_payload if whole is None else whole
        ways = digests(payload)
        size, digest = len(payload), ways[0]
        intact = stated and (stated in ways or whole is not None and stated in digests(stored_payload))
    refers = fields.get("warc-refers-to")
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "refers_to": refers and refers.strip("<>"),
            "target_uri": fields["warc-target-uri"].strip("<>") if "warc-target-uri" in fields else None,
            "payload_bytes": size, "payload_digest": digest, "intact": intact, "payload": payload}


def list_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The files under ``paths`` (folders or patterns) as ``path`` and ``size``; none is opened."""
    return spark.read.format("binaryFile").load(paths).select("path", F.col("length").alias("size"))


def read_archives(archives: DataFrame, with_payload: bool = True,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archives listed by ``path`` and ``size``, one row each.

    Records of all types come back, with the type in lower case. The payload is the body
    of an HTTP message, put together if it was sent in chunks, or else the record's
    whole block; it is binary, and null for records that refer to another one. Compressed
    pages stay compressed. ``payload_digest`` is the SHA-1 of the payload in base32, for
    a record without payload the stated one. ``intact`` tells whether a stated SHA-1 is
    that of the payload, and is null where none is stated. Missing header fields give nulls,
    a missing id or type an empty text.
    Archives are cut into ranges of ``range_bytes``, so a large one is read by many tasks.
    """
    schema = RECORDS + ", payload binary" * with_payload
    names = [field.split()[0] for field in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([(n, ARROW_TYPES.get(n, pa.string())) for n in names])
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = storage(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in(file, start, end):
                        parsed = parse_record(record)
                        rows.append({n: parsed[n] for n in names})
                        size += len(record) if with_payload else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest("size", F.lit(1).cast("long")) - 1,
                        F.lit(range_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"), "size").select(
        "path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(task, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    records = read_archives(write_archives(read(spark, tables_dir, "pages")), with_payload=False)
    number = {c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return records.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", number["refers_to"].alias("refers_to"))
