"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
digest. Readers select index rows with any Spark query and fetch only those records, with nearby
records coalesced into a single byte-range read. Unindexed archives, such as raw crawler output,
can be indexed in a single pass.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slumpcast.llm.columns import to_utf8_bytes
from slumpcast.operators.skew import skew_join
from slumpcast.sources import filesystem

ARCHIVE_BYTES = 2**30
RANGE_BYTES = 4 * 2**20
MAX_GAP_BYTES = 64 * 2**10
BATCH_BYTES = 8 * 2**20
INFLATE_BYTES = 16 * 2**10

NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_PAGE_TYPES = ("response", "revisit")

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {**_METADATA_FIELDS, "payload_bytes": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to ``archives/`` in a new ``folder`` and return its ``index/``.

    ``pages`` needs an integer ``page_id``, ``url`` and ``html``; other columns are ignored. The
    payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id is a ``response`` and the
    rest are ``revisit`` records. Null ids sort lowest, and pages tied for the highest id are all
    responses. Spaces and control characters in URLs are percent-encoded, and a null or empty URL
    becomes ``about:blank``.

    Files roll over once they reach ``archive_bytes``. Only files listed in the index are part of
    the output, so orphan files from failed tasks are harmless. Empty input yields an empty index.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
    )
    pages_with_refs = skew_join(payloads, originals.drop("pages"), ["content"]).select(
        "page_id",
        "url",
        "payload",
        F.nullif("original.page_id", "page_id").alias("refers_to"),
        F.col("original.url").alias("original_url"),
    )
    write_fn = partial(
        _write_partition,
        folder=filesystem.qualify_path(spark, f"{folder}/archives"),
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
    )
    return _write_index(pages_with_refs, write_fn, folder)


def index_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Index the ``*.warc.gz`` files under ``source`` into ``index/`` in a new ``folder``.

    Archives are left in place and referenced by URI. The index has one row per response or revisit
    record, including duplicates; request and metadata records contain no page and are skipped.
    ``page_id`` and ``refers_to`` are null unless :func:`write_archives` wrote the record. The
    index is empty if there are no archives. An archive that is truncated, or not compressed per
    record, fails the job.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    # Spark assigns files to tasks by size. The content column is pruned, so they are not loaded.
    files = reader.load(source, "binaryFile").select(
        F.col("_metadata.file_path").alias("file")
    )
    return _write_index(files, _index_files, folder)


def _write_index(df: DataFrame, index_fn: Callable, folder: str) -> DataFrame:
    schema = from_arrow_schema(INDEX_SCHEMA)
    df.mapInArrow(index_fn, schema).write.parquet(f"{folder}/index")
    return df.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def plan_byte_ranges(index_df: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Coalesce index rows into byte ranges with ``file``, ``start``, ``end`` and ``records``.

    Records at most ``max_gap`` bytes apart share a range if they start in the same
    ``RANGE_BYTES`` section of the file. Duplicate index rows are read only once.
    """
    offset = F.col("offset")
    end = F.col("offset") + F.col("length")
    offset_window = Window.partitionBy("file", "section").orderBy("offset")
    exceeds_gap = F.coalesce(
        offset - F.lag(end).over(offset_window) > max_gap, F.lit(False)
    )
    return (
        index_df.select(
            "file", "offset", "length", F.floor(offset / RANGE_BYTES).alias("section")
        )
        .distinct()
        .withColumn("apart", exceeds_gap)
        .withColumn("read", F.count_if("apart").over(offset_window))
        .groupBy("file", "section", "read")
        .agg(
            F.min(offset).alias("start"),
            F.max(end).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .drop("section", "read")
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records referenced by rows of a folder's index, returning ``RECORD_SCHEMA`` rows.

    All values come from the archives. A revisit has the size and digest of the full payload but a
    null ``payload``; any fields it omits are also null. Payloads are returned as sent, with any
    HTTP encoding intact. A corrupt record or a digest mismatch fails the job.
    """
    spark = index_df.sparkSession
    # Set the partition count explicitly: Spark cannot tell that each tiny row is megabytes of work.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = plan_byte_ranges(index_df, max_gap).repartition(
        n_partitions, "file", "start"
    )
    read_fn = partial(
        _read_ranges, folder=filesystem.qualify_path(spark, f"{folder}/archives")
    )
    return ranges.sortWithinPartitions("file", "start").mapInArrow(
        read_fn, from_arrow_schema(RECORD_SCHEMA)
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or NO_URL)


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _build_record(page: dict, record_id: uuid.UUID, date: str) -> tuple[dict, bytes]:
    """Return the index metadata and serialized WARC record for a page."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    metadata = _extract_metadata(
        {name.lower(): value for name, value in headers.items()}
    )
    return metadata, _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _extract_metadata(headers: dict) -> dict:
    page_id = headers.get("page-id")
    refers_to = headers.get("refers-to-page-id")
    digest = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers.get("warc-target-uri", NO_URL),
        "record_type": headers["warc-type"],
        "refers_to": None if refers_to is None else int(refers_to),
        "payload_digest": digest[1] if digest else None,
    }


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, path = fs.FileSystem.from_uri(folder)
    task = TaskContext.get()
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())

    def write_records() -> Iterator[tuple[dict, int]]:
        for file_idx, first_page in enumerate(pages):
            name = f"{task.partitionId():06d}-{task.taskAttemptId()}-{file_idx}.warc.gz"
            arrow_fs.create_dir(path)
            with arrow_fs.open_output_stream(
                f"{path}/{name}", None, buffer_size=2**20
            ) as archive:
                for page in chain([first_page], pages):
                    offset = archive.tell()
                    record_id = uuid.uuid5(
                        uuid.NAMESPACE_URL, f"{folder}/{name}#{offset}"
                    )
                    metadata, record = _build_record(page, record_id, date)
                    length = archive.write(
                        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP)
                    )
                    location = {"file": name, "offset": offset, "length": length}
                    yield metadata | location, length
                    if offset + length >= archive_bytes:
                        break

    return _to_record_batches(write_records(), INDEX_SCHEMA)


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple[dict, int]]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            for offset, length, record in _iter_gzip_members(uri):
                if _split_headers(record)[0].get("warc-type") in _PAGE_TYPES:
                    entry = _parse_record(record) | {
                        "file": uri,
                        "offset": offset,
                        "length": length,
                    }
                    yield {name: entry[name] for name in INDEX_SCHEMA.names}, length

    return _to_record_batches(iter_entries(), INDEX_SCHEMA)


def _iter_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, length and content, buffering one record at a time."""
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    with arrow_fs.open_input_stream(path, None, buffer_size=2**20) as archive:
        end, pending = 0, b""
        while pending := pending or archive.read(INFLATE_BYTES):
            offset, decompressor, record = end, zlib.decompressobj(_GZIP), bytearray()
            while not decompressor.eof:
                if not (chunk := pending or archive.read(INFLATE_BYTES)):
                    raise ValueError(f"{uri} is cut short in the record at {offset}")
                record += decompressor.decompress(chunk)
                pending = decompressor.unused_data
                end += len(chunk) - len(pending)
                if _has_trailing_bytes(record):
                    raise ValueError(f"{uri} is not compressed record by record")
            yield offset, end - offset, bytes(record)


def _has_trailing_bytes(data: bytearray) -> bool:
    """Return whether ``data`` extends past the end of its first WARC record."""
    if (header_end := data.find(_BLANK_LINE)) < 0:
        return False
    headers, _ = _split_headers(data[:header_end])
    return len(data) > header_end + int(headers["content-length"]) + 2 * len(
        _BLANK_LINE
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple[dict, int]]:
        ranges = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file, file_ranges in groupby(ranges, itemgetter("file")):
            arrow_fs, path = fs.FileSystem.from_uri(
                file if ":/" in file else f"{folder}/{file}"
            )
            with arrow_fs.open_input_file(path) as archive:
                for byte_range in file_ranges:
                    yield from _read_range(archive, byte_range)

    return _to_record_batches(iter_records(), RECORD_SCHEMA)


def _read_range(archive: pa.NativeFile, byte_range: dict) -> Iterator[tuple[dict, int]]:
    data = archive.read_at(byte_range["end"] - byte_range["start"], byte_range["start"])
    for location in byte_range["records"]:
        start = location["offset"] - byte_range["start"]
        record = zlib.decompress(data[start : start + location["length"]], _GZIP)
        yield _parse_record(record), len(record)


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    block = body[: int(headers["content-length"])]
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    parsed = _extract_metadata(headers)
    if record.startswith(b"WARC/1.0"):
        parsed["url"] = parsed["url"].strip("<>")
    if parsed["record_type"] == "revisit":
        size = http_headers.get("content-length", "")
        return parsed | {"payload_bytes": int(size) if size.isdecimal() else None}
    digest = _compute_digest(payload)
    # Crawlers disagree on whether a digest covers the framing of a chunked payload.
    if (
        parsed["payload_digest"] not in (None, digest)
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(f"the payload of {parsed['url']} does not match its digest")
    return parsed | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _to_record_batches(
    sized_rows: Iterator[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        buffered_bytes += size
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
