"""Tests for WARC round trips, library-independent parsing and compatibility with other crawlers.

All pages and records are synthetic, and some are deliberately corrupted.
"""

import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, table
from tierwright.llm import captures, jobs, warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, record_id, links=(), block=b"", extra=""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To: {link}" for link in links),
    ]
    lines += [f"WARC-Record-ID:\r\n\t{record_id}"] if record_id else []
    header = "\r\n".join([*lines, f"{extra}Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def run_archive_job(spark, tmp_path, rows):
    with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    return jobs.archive_pages(spark, str(tmp_path), f"{tmp_path}/archives")


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, as_if_large):
    body = generate_text(1, 50)
    other_body = generate_text(2, 50)
    boundary_body = "é" * 50
    nested_warc = (
        "\r\n" + record("response", "<inner>", block=b"x").decode() + "WARC/1."
    )
    pages = [
        ((9, "http://a.example/9", body), 3),
        ((3, "http://a.example/3#top", body), None),
        ((None, "http://a.example/none", body), 3),
        ((4, "http://a.example/4", other_body), None),
        ((4, "http://a.example/4", other_body), 4),
        ((5, None, None), None),
        ((6, "http://a.example/\r\n\r\nWARC/1.1 x", ""), None),
        ((7, "", "x" * 99), None),
        ((8, "", "x" * 99), None),
        ((10, "http://a.example/é", boundary_body), None),
        ((11, "http://a.example/é", boundary_body), 10),
        ((-12, "http://a.example/nested", nested_warc), None),
        ((13, "http://a.example/long", "long " * 3_400_000), None),
    ]
    expected = Counter()
    for (page_id, _, html), original_id in pages:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
            1,
        ] += 1
    result_df = run_archive_job(spark, tmp_path, [page for page, _ in pages])
    assert to_multiset(result_df) == expected


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    run_archive_job(
        spark,
        tmp_path,
        [(n, f"http://a.example/{n}", generate_text(n % 2, 40)) for n in range(5)],
    )
    type_counts = Counter()
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block[-4:] == b"\r\n\r\n"
            )
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert int(fields["Content-Length"]) == len(block) - 4
            assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
            type_counts[fields["WARC-Type"]] += 1
    assert type_counts == {"request": 5, "metadata": 5, "response": 2, "revisit": 3}


def test_empty_input_produces_no_rows(spark, tmp_path):
    assert run_archive_job(spark, tmp_path, []).count() == 0


def test_resolves_record_links_bidirectionally_and_across_files(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("response", "a", ["a-request"]),
        record("request", "b-request", ["b"]),
        record("metadata", "b-note", ["b-request", "b"]),
        record("request", "lost", ["nowhere"]),
        record("metadata", None, ["b"]),
        record("response", "b"),
    ]
    second_records = [
        record("request", "a-request"),
        record("metadata", "a-note", ["a-request"]),
        record("metadata", "a-note", ["a-request"]),
        record("metadata", "a-note-2", ["a-note"]),
        record("response", "b"),
        record("resource", "alone"),
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_records))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    captures_df = captures.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_columns = (
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(map(tuple, captures_df.select(*id_columns).collect())) == [
        ("a", "a", ["a-request"], ["a-note", "a-note-2"]),
        ("alone", "alone", [], []),
        ("b", "b", ["b-request"], ["b-note", None]),
        ("lost", None, ["lost"], []),
    ]


def test_oversized_capture_is_split_across_rows(spark):
    rows = [("r", "response", [])] + [(f"m{n}", "metadata", ["r"]) for n in range(500)]
    schema = "record_id string, record_type string, concurrent_to array<string>"
    records = table(spark, rows, schema)
    parts = captures.assemble_captures(
        records.withColumn("id", F.lit(1)), max_nested=50
    ).collect()
    assert [part.part for part in parts if part.response] == [0]
    assert sum(len(part.metadata) for part in parts) == 500
    assert max(len(part.metadata) for part in parts) < 100


@pytest.mark.parametrize("name", ["damaged.warc", "damaged.warc.gz"])
def test_reader_recovers_from_corrupt_records_without_data_loss(spark, tmp_path, name):
    payload = bytes(range(256))
    content_type = "Content-Type: application/http\r\n"
    valid = record(
        "response",
        "good",
        block=b"HTTP/1.1 200 OK\r\n\r\n" + payload,
        extra=content_type,
    )
    wrong_length = record("response", "bad", block=b"abc").replace(
        b"Length: 3", b"Length: 30"
    )
    parts = [b"junk", valid, wrong_length, valid, valid[:-20]]
    content = b"".join(parts)
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith("gz") else content
    )
    records = warc.read_records(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.payload for row in records] == [
        payload if p is valid else p for p in parts
    ]
    assert [row.error is None for row in records] == [part is valid for part in parts]
    assert (
        records[3].offset == len(b"".join(parts[:3]))
        and records[3].http_header == "HTTP/1.1 200 OK"
    )
