"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import collect_tuples
from wearline.llm.warc import read_archives, resolve_revisits, write_archives
from wearline.llm.warc_records import RangeScanner, encode_record
from wearline.operators.reshape import create_small_dataframe

DATE = "2025-03-01T00:00:00Z"


def pages(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def make_gzip_member(page_id, payload=b"text"):
    return encode_record(page_id, "http://example.com/", payload, None, DATE)


@pytest.mark.usefixtures("sharded")
@pytest.mark.parametrize("revisit_from_bytes", [0, 4])
def test_round_trip_stores_duplicates_as_revisits(spark, tmp_path, revisit_from_bytes):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(0, 50_000),
        *["copied"] * 90,
        "one",
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    output_dir = str(tmp_path / "web 100%")
    input_df = pages(spark, [*rows, *rows[:3], (None, None, "no id")])
    files_df = write_archives(input_df, output_dir, revisit_from_bytes)
    assert (
        sum(n_records for _, n_records in files_df.collect()) == len(rows)
        and files_df.count() > 1
    )

    payloads = [(html or "").encode() for html in bodies]
    expected = []
    for page_id, payload in enumerate(payloads):
        original_id = (
            payloads.index(payload) if len(payload) >= revisit_from_bytes else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    records_df = read_archives(spark, output_dir, range_bytes=1500)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_tuples(resolve_revisits(records_df), *columns) == expected
    responses = collect_tuples(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    assert all(payload == payloads[page_id] for page_id, payload in responses)


def test_archive_is_standard_gzip_and_prevents_url_header_injection(spark, tmp_path):
    rows = [(1, "http://example.com/é a\r\nWARC-Type: x", "<p>"), (2, None, "<p>")]
    write_archives(
        pages(spark, rows), str(tmp_path), captured_at=datetime(2025, 3, 1, tzinfo=UTC)
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"\r\nWARC-Type: ")
        == content.count(f"WARC-Date: {DATE}".encode())
        == 2
    )
    assert collect_tuples(read_archives(spark, str(tmp_path)), "url") == [
        ("about:blank",),
        ("http://example.com/é%20a%0D%0AWARC-Type:%20x",),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path))


def test_each_record_is_read_exactly_once_for_any_split_offset():
    content = b"".join(
        make_gzip_member(page_id, prose(page_id, 9).encode()) for page_id in range(3)
    )
    scanner = RangeScanner(pa.BufferReader(content))
    all_records = list(scanner.records(0, len(content)))
    assert [record.payload().decode() for record in all_records] == [
        prose(i, 9) for i in range(3)
    ]
    for offset in range(len(content)):
        assert [
            *scanner.records(0, offset),
            *scanner.records(offset, len(content)),
        ] == all_records


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_skips_corrupt_records_and_treats_nested_archive_as_payload(
    spark, tmp_path, range_bytes
):
    nested = b"\x1f\x8b\x08" * 40 + make_gzip_member(90) + make_gzip_member(91)
    uncompressed = gzip.compress(
        gzip.decompress(make_gzip_member(2, nested)), compresslevel=0
    )
    bad_crc = bytearray(make_gzip_member(92))
    bad_crc[-6] ^= 1
    wrong_length = gzip.compress(
        gzip.decompress(make_gzip_member(93)).replace(b"text\r\n", b"tex\r\n")
    )
    corrupt = [bad_crc, gzip.compress(b"no record"), wrong_length, bytes(20_000)]
    content = b"".join(
        [
            make_gzip_member(1),
            uncompressed,
            *corrupt,
            make_gzip_member(3),
            make_gzip_member(94)[:-9],
        ]
    )
    (tmp_path / "a.warc.gz").write_bytes(content)
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_archives(spark, str(tmp_path), range_bytes)
    assert collect_tuples(records_df, "page_id", "payload") == [
        (1, b"text"),
        (2, nested),
        (3, b"text"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    output_dir = str(tmp_path / "none")
    assert write_archives(pages(spark, []), output_dir).collect() == []
    assert resolve_revisits(read_archives(spark, output_dir)).collect() == []
