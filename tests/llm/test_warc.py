"""Archives: exact round trips, and what is saved from damage that is made up for the tests."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from codecs import BOM_UTF8
from itertools import chain, repeat

import duckdb
import pytest

from pledgebook.llm import queries, warc, warc_format
from pledgebook.llm.statements import ARCHIVED_PAGES_SQL
from pledgebook.llm.warc_format import CorruptRange, Record, recover_records
from tests.llm.corpus import make_prose, add_conflicting_columns
from tests.support import NOW, make_df, collect_sorted_tuples

PAYLOADS = [make_prose(60, seed).encode() for seed in range(6)]


def digest(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def record(page_id: int, payload: bytes, original_id: int | None = None) -> bytes:
    url = f"http://site.example/{page_id}"
    date = "2025-06-20T02:00:00Z"
    return warc.build_page_record(
        page_id, url, payload, digest(payload), original_id, date
    )


def pages(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("harm", ["flip", "cut", "insert"])
def test_recovery_loses_at_most_the_corrupted_record(pack, harm):
    rng = random.Random(harm)
    parts = [pack(record(*page)) for page in enumerate(PAYLOADS)]
    for _ in range(300):
        corrupt_idx = rng.randrange(len(parts))
        part = parts[corrupt_idx]
        offset = rng.randrange(1, len(parts[corrupt_idx]))
        tail = {
            "flip": bytes([part[offset] ^ 0x55]) + part[offset + 1 :],
            "cut": b"",
        }.get(harm, b"WARC/1.0\r\n\x1f\x8b\x08" + part[offset:])
        data = b"".join(
            [*parts[:corrupt_idx], part[:offset] + tail, *parts[corrupt_idx + 1 :]]
        )
        entries = list(recover_records(data))
        recovered = [entry.payload for entry in entries if isinstance(entry, Record)]
        assert recovered in (
            PAYLOADS,
            PAYLOADS[:corrupt_idx] + PAYLOADS[corrupt_idx + 1 :],
        )
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            len(data),
        ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 500])
def test_long_corrupt_ranges_are_split_independently_of_chunk_size(
    monkeypatch, chunk_bytes
):
    monkeypatch.setattr(warc_format, "MAX_GAP_BYTES", 100)
    first = record(0, PAYLOADS[0])
    second = gzip.compress(record(1, PAYLOADS[1]))
    for noise in (b"?" * size for size in range(185, 215)):
        data = noise + first + noise + second + noise
        chunks = (
            data[offset : offset + chunk_bytes]
            for offset in range(0, len(data), chunk_bytes)
        )
        entries = list(recover_records(chunks))
        gaps = [entry for entry in entries if isinstance(entry, CorruptRange)]
        assert entries == list(recover_records(data))
        assert [
            entry.payload for entry in entries if isinstance(entry, Record)
        ] == PAYLOADS[:2]
        assert b"".join(gap.content for gap in gaps) == noise * 3
        assert all(0 < len(gap.content) == gap.end - gap.start <= 100 for gap in gaps)


def test_peak_memory_is_bounded_for_large_corrupt_archive():
    valid_record = record(1, bytes(2**20))
    oversized_record = valid_record.replace(
        b"Content-Length: ", b"Content-Length: 9999", 1
    )
    chunks = chain(
        repeat(valid_record, 100),
        [oversized_record],
        repeat(bytes(2**20), 50),
        repeat(valid_record, 100),
    )
    tracemalloc.start()
    try:
        recovered_count = sum(
            isinstance(entry, Record) for entry in recover_records(chunks)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert recovered_count == 200 and peak_bytes < 32 * 2**20


def test_files_spanning_splits_and_batches_are_read_losslessly(spark, tmp_path):
    noise = bytes(random.Random(0).choices(b"\r\n\0\xff", k=100_000))
    uncompressed = record(1, noise) + noise + record(2, b"\n")
    compressed = (
        gzip.compress(record(3, noise), 0) + noise + gzip.compress(record(4, b""))
    )
    files = {
        "a.warc": uncompressed,
        "b.warc": uncompressed + b"\r",
        "c.warc.gz": compressed,
        "d.warc.gz": b"\n",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
        (tmp_path / f"marked-{name}").write_bytes(BOM_UTF8 + data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        entries_df = warc.read_archives(spark, str(tmp_path))
        actual = collect_sorted_tuples(entries_df, "path", "start", "end", "payload")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(path.rpartition("/")[2], *rest) for path, *rest in actual] == [
        (
            prefix + name,
            entry.start,
            entry.end,
            entry.content if isinstance(entry, CorruptRange) else entry.payload,
        )
        for prefix in ("", "marked-")
        for name, data in files.items()
        for entry in recover_records(data)
    ]


def test_record_nested_in_payload_is_not_parsed():
    [outer_record] = recover_records(record(1, record(2, b"inner")))
    assert outer_record.payload == record(2, b"inner")


def test_supports_folded_headers_base32_digests_and_whole_file_gzip():
    base32_digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
        b"Note: two\r\n lines\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    ) % base32_digest
    first, second = recover_records(
        gzip.compress(third_party_record + third_party_record.replace(b"abc", b"abd"))
    )
    assert (first.fields["note"], first.payload) == ("two lines", b"abc")
    assert isinstance(second, CorruptRange) and second.reason == "block digest mismatch"


def test_corrupt_ranges_are_quarantined_and_orphaned_revisit_has_no_payload(
    spark, tmp_path
):
    truncated = gzip.compress(record(1, PAYLOADS[1]))[:-9]
    valid_records = gzip.compress(record(2, PAYLOADS[1], 1)) + gzip.compress(
        record(3, b"")
    )
    (tmp_path / "a.warc.gz").write_bytes(truncated + valid_records)
    (tmp_path / "empty.warc").write_bytes(b"")
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        warc.quarantine(entries_df), "start", "end", "content"
    ) == [(0, len(truncated), truncated)]
    assert collect_sorted_tuples(warc.build_payload_index(entries_df)) == [
        (2, None, None, "revisit", None),
        (3, 0, digest(b""), "response", None),
    ]


def test_edge_case_pages_round_trip_through_valid_gzip_files(
    spark, tmp_path, without_broadcasts
):
    threshold_html = "é" * 50
    small_html = "x" * 99
    large_html = "\r\n\r\n\0" * 3_400_000
    html_by_id = {
        None: threshold_html,
        1: None,
        2: "",
        3: small_html,
        4: small_html,
        5: threshold_html,
        6: large_html,
    }
    html_by_id |= dict.fromkeys(range(7, 60), threshold_html)
    rows = [
        (page_id, None if page_id == 1 else "http://a b\r\nX: é", html)
        for page_id, html in html_by_id.items()
    ]
    pages_df = pages(spark, [*rows, rows[5]])
    warc.write_archives(pages_df, f"{tmp_path}/out", NOW, archive_bytes=2_000)

    def build_expected_row(page_id):
        payload = (html_by_id[page_id] or "").encode()
        is_revisit = html_by_id[page_id] == threshold_html and page_id != 5
        dedup_fields = ("revisit", 5) if is_revisit else ("response", None)
        return page_id, len(payload), digest(payload), *dedup_fields

    entries_df = warc.read_archives(spark, f"{tmp_path}/out")
    page_ids = [None, *sorted([*range(1, 60), 5])]
    assert collect_sorted_tuples(warc.build_payload_index(entries_df)) == list(
        map(build_expected_row, page_ids)
    )
    assert set(collect_sorted_tuples(entries_df, "url")) == {
        ("about:blank",),
        ("http://a%20b%0D%0AX:%20%C3%A9",),
    }
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ]
    assert len(archives) > 10 and sum(
        data.count(b"WARC/1.1\r\n") for data in archives
    ) == len(page_ids)


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/out", NOW)
    assert (
        collect_sorted_tuples(
            warc.build_payload_index(warc.read_archives(spark, f"{tmp_path}/out"))
        )
        == []
    )


def test_crawl_round_trip_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(str(sample / "pages.parquet")).create_view("pages")
    expected = sorted(connection.sql(ARCHIVED_PAGES_SQL).fetchall())
    assert (
        collect_sorted_tuples(queries.warc_round_trip(spark, str(sample))) == expected
    )
