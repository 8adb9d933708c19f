"""Tests for indexing WARC archives that have no existing index. All records are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from slumpcast.llm import cli
from slumpcast.llm.queries import read_table
from slumpcast.llm.warc import index_archives, read_records, write_archives
from tests.support import collect_sorted

HTTP_OK_HEADERS = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\nX-Empty:\r\n\r\n"


def make_warc_record(record_type, url, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{url}>",
        *extra_headers,
    ]
    headers.append(f"CONTENT-LENGTH: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_rebuilt_index_matches_writer_index(spark, odd_corpus, tmp_path):
    writer_index = write_archives(
        read_table(spark, odd_corpus, "pages"), f"{tmp_path}/written"
    )
    rebuilt_index = index_archives(
        spark, f"{tmp_path}/written/archives", f"{tmp_path}/found"
    )
    assert (
        collect_sorted(rebuilt_index.drop("file"))
        == collect_sorted(writer_index.drop("file"))
        != []
    )


def test_reads_crawl_pages_through_generated_index(spark, tmp_path):
    large_payload = random.Random(0).randbytes(300_000)
    nested_record = make_warc_record(
        "response", "http://inner.example", HTTP_OK_HEADERS
    )
    digest_header = f"WARC-Payload-Digest: sha1:{digest(large_payload)}"
    records = [
        make_warc_record("warcinfo", "", b"software: none"),
        make_warc_record("request", "http://a.example", b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response",
            "http://a.example",
            HTTP_OK_HEADERS + large_payload,
            digest_header,
        ),
        make_warc_record("revisit", "http://b.example", b"", digest_header),
        make_warc_record(
            "response", "http://c.example", HTTP_OK_HEADERS + nested_record
        ),
        make_warc_record(
            "response",
            "http://d.example",
            HTTP_OK_HEADERS,
            "WARC-Payload-Digest: md5:00",
        ),
        make_warc_record("response", "dns:a.example", b"192.0.2.1"),
    ]
    segment_dir = tmp_path / "crawl" / "segment 1"
    segment_dir.mkdir(parents=True)
    (segment_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (segment_dir / "notes.txt").write_text("not an archive")

    assert cli.main(["index", f"{tmp_path}/crawl", f"{tmp_path}/out"]) == 0
    pages_df = read_records(
        spark.read.parquet(f"{tmp_path}/out/index"), f"{tmp_path}/out"
    )
    assert collect_sorted(
        pages_df, "url", "payload_digest", "payload_bytes", "payload"
    ) == [
        ("dns:a.example", digest(b"192.0.2.1"), 9, b"192.0.2.1"),
        ("http://a.example", digest(large_payload), len(large_payload), large_payload),
        ("http://b.example", digest(large_payload), None, None),
        ("http://c.example", digest(nested_record), len(nested_record), nested_record),
        ("http://d.example", digest(b""), 0, b""),
    ]


def test_empty_directory_yields_empty_index(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    assert index_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize("complaint", ["cut short", "not compressed record by record"])
def test_archive_without_range_read_support_is_rejected(spark, tmp_path, complaint):
    record = make_warc_record("response", "http://a.example", HTTP_OK_HEADERS + b"page")
    malformed = (
        gzip.compress(record)[:-9]
        if complaint == "cut short"
        else gzip.compress(record * 2)
    )
    (tmp_path / "a.warc.gz").write_bytes(malformed)
    with pytest.raises(Exception, match=f"a.warc.gz is {complaint}"):
        index_archives(spark, f"{tmp_path}/a.warc.gz", f"{tmp_path}/out")
