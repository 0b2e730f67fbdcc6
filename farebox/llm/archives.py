"""Web archives (WARC 1.1) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the dictionary of all its
other frames. Pages whose payload repeats that of another page are stored as
revisit records, which carry headers only.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.files import NewFile, open_file
from farebox.llm.tables import Steps, importable_on_workers, read_table

#: Magic numbers of the dictionary's skippable frame and of ordinary frames.
DICTIONARY_MAGIC, FRAME_MAGIC = b"\x5d\x2a\x4d\x18", b"\x28\xb5\x2f\xfd"

#: Payloads from this many bytes on are stored once.
REVISIT_BYTES = 1000

#: An archive is closed after the record that takes it to this size.
ARCHIVE_BYTES = 256_000_000

#: The dictionary is trained on the first 4 KB of at most 1,000 pages; it changes sizes, not contents.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 1_000, 4_096, 65_536

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """A record as read: WARC headers (lower-case names), HTTP headers and the payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {re.sub(r'[\r\n]+', ' ', str(value))}\r\n" for name, value in fields.items() if value is not None)
    return f"{first}\r\n{''.join(lines)}\r\n".encode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which leaves the payload out."""
    urn = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": urn(refers_to) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> Record:
    """Take a record apart; a wrong version, header, length or digest is an error."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, headers = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not found or not version.startswith("WARC/1.") or missing:
        raise ValueError(f"not a WARC record: {version[:40]!r}, without {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: Content-Length is {length}, the block has {len(rest) - 4} bytes")
    http, payload = {}, rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)[1]
    if headers["warc-type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers.get("warc-payload-digest", digest) != digest or int(http.get("content-length", len(payload))) != len(payload):
            raise ValueError(f"{headers['warc-record-id']}: the payload doesn't match its headers")
    return Record(headers, http, payload)


def dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary


def read_records(stream, piece: int = 1 << 20) -> Iterator[Record]:
    """The records of an open archive, one after another, in memory for one record.

    The dictionary may itself be compressed; an archive may also have none.
    """
    data = stream.read(8)
    dictionary = None
    if data[:4] == DICTIONARY_MAGIC:
        length = int.from_bytes(data[4:], "little")
        dictionary, data = stream.read(length), b""
        if len(dictionary) != length:
            raise ValueError("the archive ends within its dictionary")
        if dictionary[:4] == FRAME_MAGIC:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    shared = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    while data := data or stream.read(piece):
        frame, parts = shared.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(piece)
        yield parse_record(b"".join(parts))


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample; empty for tables too small to train on.

    A threshold on the pages' hashes leaves about twice ``SAMPLE_PAGES`` of them over all tasks, of which the first are taken.
    """
    draw = F.xxhash64("page_id", "url")
    share = min(1.0, 2 * SAMPLE_PAGES / max(1, pages.count()))
    drawn = pages.where(F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = drawn.where("html != ''").select(draw.alias("draw"), F.substring("html", 1, SAMPLE_CHARS).alias("html"))
    texts = [row.html.encode() for row in sample.orderBy("draw", "html").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes() if len(texts) >= 50 else b""
    except zstandard.ZstdError:  # samples too few or too alike
        return b""


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``, the page that a repeated payload was first stored for."""
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({"size": size, "digest": digest})
    copies = pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    joined = pages.join(copies.where("copies > 1").drop("copies"), ["digest", "size"], "left")
    return joined.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Plan the writing of ``pages`` (page_id, url, html) as archives below ``folder``.

    Returns ``path``, ``records`` and ``bytes`` of each archive; evaluating the
    rows writes the files. ``date`` is the crawl's time, for all records. Null
    html is an empty payload, a null url leaves its header out.
    """
    importable_on_workers(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        done, archive, path, records = [], None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                if archive is None:
                    path, records = f"{folder}/{TaskContext.get().partitionId():06d}-{len(done):03d}.warc.zst", 0
                    archive = NewFile(path)
                    if dictionary:
                        archive.write(dictionary_frame(dictionary))
                archive.write(compressor.compress(page_record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)))
                records += 1
                if archive.size >= ARCHIVE_BYTES:
                    archive.finish()
                    done.append((path, records, archive.size))
                    archive = None
        if archive is not None:
            archive.finish()
            done.append((path, records, archive.size))
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])

    return with_originals(pages).mapInArrow(write, "path string, records bigint, bytes bigint")


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of archives (column ``path``), an archive per task.

    Returns page_id, url, payload_bytes, payload_digest (hexadecimal SHA-1),
    record_type, refers_to and html, which is null for revisits.
    """
    importable_on_workers(archives.sparkSession)
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]
    )

    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_file(path) as stream:
                    for record in read_records(stream):
                        h, kind = record.headers, record.headers["warc-type"]
                        digest = base64.b32decode(h["warc-payload-digest"].removeprefix("sha1:")).hex()
                        html = record.payload.decode() if kind == "response" else None
                        rows.append((number(h["warc-record-id"]), h.get("warc-target-uri"), int(record.http["content-length"]), digest, kind, number(h.get("warc-refers-to")), html))
                        size += len(record.payload)
                        if size > 8_000_000 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    dealt = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return dealt.mapInArrow(read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, html string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the folder's ``pages`` and list the records that the archives hold."""
    steps = Steps(spark, "archives")
    written = steps.save(write_archives(read_table(spark, folder, "pages"), steps.path("warc")), "written")
    return read_archives(written).drop("html", "url")
