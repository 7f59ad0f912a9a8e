"""Test WARC round trips and splits at any byte offset. All pages and corruption are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from lendloom.llm import queries, queries_sql
from lendloom.llm.task_files import creating
from lendloom.llm.warc import read_warc, resolve_revisits, write_warc
from lendloom.llm.warc_members import (
    DamagedArchiveError,
    compress_record,
    read_members_in_range,
)
from tests.llm.made_up import LONG_TEXT, to_multiset, with_conflicting_columns
from tests.support import assert_same_table, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (9, "http://a.example/9", "é" * 50),
    (3, "http://a.example/é\r\nWARC-Type: revisit", "é" * 50),
    *[(page_id, "http://a.example/short", "x" * 99) for page_id in (4, 5)],
    *[(6, None, LONG_TEXT)] * 2,
    (None, "", LONG_TEXT),
    (7, "http://a.example/7", None),
    (8, "http://a.example/8", ""),
    (-1, "http://a.example/-1", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]


def record(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_byte_range(archive: bytes, size: int) -> list[bytes]:
    reader = pa.BufferReader(archive)
    splits = [
        (start, min(start + size, len(archive)))
        for start in range(0, len(archive), size)
    ]
    return [
        member.block
        for split in splits
        for member in read_members_in_range(reader, *split)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 97, 16_384, 70_000, 10**6])
def test_reads_each_record_once_despite_gzip_magic_and_nested_archives_in_payloads(
    size,
):
    rng = random.Random(9)
    nested = b"".join(record(rng.randbytes(4000)) for _ in range(20))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"x"),
        record(b"inner"),
        nested,
        record(b"z"),
    ]
    archive = b"".join(record(block, level=0) for block in blocks)
    assert record(b"inner") in archive
    assert read_blocks_by_byte_range(archive, size) == blocks


@pytest.mark.parametrize("size", [50, 1000, 10**6])
def test_corrupt_archive_raises_for_any_split_size(size):
    archive = b"".join(record(bytes([i]) * 200, level=0) for i in range(20))
    bit_flipped = archive[:3000] + bytes([archive[3000] ^ 1]) + archive[3001:]
    for corrupt_archive in (bit_flipped, archive[:-5], b"junk" + archive):
        with pytest.raises(DamagedArchiveError):
            read_blocks_by_byte_range(corrupt_archive, size)


def test_file_creation_is_atomic_and_idempotent(tmp_path):
    uri = (tmp_path / "part.warc.gz").as_uri()
    with pytest.raises(InterruptedError), creating(uri) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("part*"))
    for _ in range(2):
        with creating(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("part*")] == [b"whole"]


def test_edge_case_pages_round_trip_across_file_splits(spark, table, tmp_path):
    output_dir = tmp_path / "a%20b crawl"
    pages_df = with_conflicting_columns(table(EDGE_CASE_PAGES, PAGE_SCHEMA))
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    assert write_warc(
        pages_df.coalesce(2), str(output_dir), captured=captured_at
    ) == len(EDGE_CASE_PAGES)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n") == len(
        EDGE_CASE_PAGES
    )
    assert decompressed.count("é".encode() * 50) == 1

    rows = resolve_revisits(
        read_warc(spark, str(output_dir), split_bytes=50_000)
    ).collect()
    expected_payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert to_multiset(
        (row.page_id, bytes(row.payload)) for row in rows
    ) == to_multiset(expected_payloads)
    assert all(row.payload_bytes == len(row.payload) for row in rows)
    rows_by_page_id = {row.page_id: row for row in rows}
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == {9: 3, None: 6}
    assert rows_by_page_id[9].refers_to_record == rows_by_page_id[3].record_id
    assert rows_by_page_id[3].url == "http://a.example/%C3%A9%0D%0AWARC-Type:%20revisit"
    assert rows_by_page_id[6].url is None


def test_empty_input_produces_no_records(spark, table, tmp_path):
    assert write_warc(table([], PAGE_SCHEMA), str(tmp_path / "crawl")) == 0
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []


def test_query_matches_reference_sql_with_skewed_payloads(spark, tiny_folder, tmp_path):
    pages_df = spark.read.parquet(f"{tiny_folder}/pages.parquet")
    html_expr = (
        "CASE page_id % 3 WHEN 1 THEN repeat('same', 30) WHEN 2 THEN html END AS html"
    )
    pages_df.selectExpr("page_id", "url", html_expr).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = run_sql(str(tmp_path), queries_sql.WARC_ROUND_TRIP)
    assert_same_table(queries.warc_round_trip(spark, str(tmp_path)), expected)
