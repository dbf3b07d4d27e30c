"""Web pages as Zstandard-compressed WARC archives: writing, reading, validating.

An archive (``.warc.zst``) starts with a skippable frame that holds a
compression dictionary, followed by one Zstandard frame per record. The reader
loads the dictionary, decodes frame by frame, so memory holds one record at a
time, and checks version, mandatory headers, lengths and payload digest.

Of pages with equal content, that with the smallest id is a ``response`` record
and the others are ``revisit`` records that refer to it and store no body; pages
below ``MIN_SHARED_BYTES`` always keep their own.

Nulls and odd rows: null content is written as an empty payload, a null url as
the record's own id. Pages without an id are written, and come back without one.
Repeated rows are written each; with equal smallest ids each is a response.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared_files import create_file, open_file
from tessera.llm.tables import read_table
from tessera.session import materialize, scratch_path

MIN_SHARED_BYTES = 100
#: The skippable frame that holds a dictionary in front of a compressed archive.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Records of an archive that its dictionary is trained on, and their bytes at most.
TRAINING_RECORDS, TRAINING_BYTES = 300, 4_000_000
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 256_000_000
MANDATORY = ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length")


def _record_uri(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> str | None:
    return (uri or "").removeprefix("<urn:page:").removesuffix(">") or None


def format_record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but no body."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode()
    block = http if revisit else http + payload
    url = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]") if page["url"] else None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_uri(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url or _record_uri(page['page_id'])[1:-1]}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_uri(page['refers_to'])}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record, or a ``ValueError`` that says what is wrong with it."""
    head, separator, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not separator or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if missing := [h for h in MANDATORY if h not in headers]:
        raise ValueError(f"missing header {missing[0]}")
    if not rest.endswith(b"\r\n\r\n") or len(rest) - 4 != int(headers["Content-Length"]):
        raise ValueError("block length differs from Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if kind != "revisit":
        if len(payload) != length:
            raise ValueError("payload length differs from its HTTP header")
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("payload digest differs")
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": _page_id(headers.get("WARC-Refers-To")),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for ``records``; none if they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_archive(stream, records: Iterator[bytes]) -> int:
    """Write records until the archive is full; how many were written."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if len(first) >= TRAINING_RECORDS or size >= TRAINING_BYTES:
            break
    dictionary = train_dictionary(first)
    if dictionary:
        content = dictionary.as_bytes()
        stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    written = done = 0
    for record in chain(first, records):
        frame = compressor.compress(record)
        stream.write(frame)
        written += len(frame)
        done += 1
        if done >= len(first) and written >= ARCHIVE_BYTES:
            break
    return done


def read_frames(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The content of every frame after the dictionary."""
    left, dictionary = stream.read(8), None
    if len(left) == 8 and struct.unpack("<II", left)[0] == DICTIONARY_MAGIC:
        content = stream.read(struct.unpack("<II", left)[1])
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, left = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while left := left or stream.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (left := left or stream.read(chunk)):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(left))
            left = frame.unused_data
        yield b"".join(parts)


def with_shared_payloads(pages: DataFrame) -> DataFrame:
    """``(page_id, url, payload, payload_bytes, payload_digest, refers_to)`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Only contents that occur more
    than once are joined back, one row each.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    shared = (
        rows.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Written out, so that Spark can split a payload that very many pages share.
    shared = materialize(shared, "archives")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(shared, "payload_digest", "left").select(*rows.columns, refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all ``pages`` below ``folder``; ``(path, records)`` of each committed archive."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (format_record(page, date) for b in batches for s in _slices(b) for page in s)
        for record in records:
            path, stream = create_file(folder, ".warc.zst")
            with stream:
                done = write_archive(stream, chain([record], records))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [done]})

    return materialize(
        with_shared_payloads(pages).mapInArrow(write, "path string, records bigint"), "archives"
    )


def _slices(batch: pa.RecordBatch, size: int = 100) -> Iterator[list[dict]]:
    for k in range(0, batch.num_rows, size):
        yield batch.slice(k, size).to_pylist()


RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("page_id", pa.string()), ("url", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string()),
])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in the column ``path``.

    ``problem`` says what is wrong with a record, and is null for a valid one. A
    damaged frame ends its archive with such a row. Without ``payloads`` the
    content is checked but not returned.
    """

    def records(path: str) -> Iterator[dict]:
        with open_file(path) as stream:
            try:
                for frame in read_frames(stream):
                    try:
                        row = parse_record(frame)
                    except ValueError as error:
                        row = {"problem": str(error)}
                    if not payloads:
                        row["payload"] = None
                    yield row | {"path": path}
            except (ValueError, zstandard.ZstdError) as error:
                yield {"path": path, "problem": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            for row in records(path):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    ddl = """path string, page_id string, url string, record_type string, refers_to string,
        payload_bytes bigint, payload_digest string, payload binary, problem string"""
    files = max(1, archives.count())
    return archives.select("path").repartition(files, "path").mapInArrow(read, ddl)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to an archive, read the archives back, and report each record."""
    pages = read_table(spark, source_dir, "pages")
    archives = write_archives(pages, scratch_path(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "problem",
    )
