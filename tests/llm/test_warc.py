"""All pages and archive corruption in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm import warc_records
from roomtide.llm.warc import read_archives, recover_archives, write_archives
from roomtide.llm.warc_records import (
    CorruptRange,
    WarcRecord,
    format_record,
    recover_records,
)
from tests.llm.corpus import create_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
PARAMETRIZE_COMPRESSION = pytest.mark.parametrize("level", [None, 6])


def make_record(record_id, level, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    return format_record(
        fields, generate_text(record_id, 40).encode() if block is None else block, level
    )


def recover_records_and_gaps(data, **options):
    items = list(recover_records(io.BytesIO(data), **options))
    spans = sorted({(item.start, item.end) for item in items})
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    record_ids = [
        item.fields["warc-record-id"] for item in items if isinstance(item, WarcRecord)
    ]
    return record_ids, [item for item in items if isinstance(item, CorruptRange)]


@PARAMETRIZE_COMPRESSION
def test_pages_round_trip_with_payload_deduplication(
    spark, tmp_path, level, either_join
):
    large, small = "é" * 50, "x" * 99
    nested = make_record(9, None).decode()
    rows = [
        (7, "http://a.example/7", large),
        (-3, "http://a.example/a b\r\nWARC-Type: fake", large),
        (-3, "http://a.example/again", large),
        (None, None, large),
        (2**63 - 1, "", small),
        (11, "http://ü.example/", small),
        (12, "u", None),
        (13, "u", ""),
        (14, "u", nested),
        (15, "u", "long " * 600_000),
    ]
    assert (
        write_archives(
            create_df(spark, rows, PAGES_SCHEMA),
            str(tmp_path / "a b"),
            gzip_level=level,
        )
        == 10
    )
    records = read_archives(spark, str(tmp_path / "a b")).collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != -3
        stored = ("revisit", -3, None) if is_revisit else ("response", None, payload)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *stored

    assert Counter(
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ) == Counter(build_expected_row(page_id, html) for page_id, _, html in rows)
    assert "http://a.example/a%20b%0D%0AWARC-Type:%20fake" in {r.url for r in records}


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_recovery_skips_corrupt_record_and_logs_its_byte_range(spark, tmp_path):
    pages = create_df(
        spark, [(n, "u", generate_text(n, 200)) for n in range(20)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages, str(tmp_path / "archives"))
    target = (
        read_archives(spark, str(tmp_path / "archives")).filter("page_id = 8").first()
    )
    (file,) = (tmp_path / "archives").iterdir()
    data = bytearray(file.read_bytes())
    data[target.offset + 100] ^= 0xFF
    file.write_bytes(data)

    records, gaps = recover_archives(spark, str(file.parent), str(tmp_path / "table"))
    assert sorted(row.page_id for row in records.collect()) == [
        n for n in range(20) if n != 8
    ]
    assert [gap[1:] for gap in gaps.collect()] == [
        (target.offset, target.length, "bad_gzip")
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (make_record(2, None).replace(b"ka", b"KA"), "bad_digest"),
        (make_record(2, None).replace(b"Length: 2", b"Length: 1"), "bad_length"),
        (make_record(2, None).replace(b"Length: ", b"Length: -"), "bad_length"),
        (make_record(2, None).replace(b"Length: ", b"Length: 999"), "truncated"),
        (make_record(2, None).replace(b"WARC-Date:", b"WARC-Date"), "bad_header"),
        (make_record(2, None)[:25], "bad_header"),
        (make_record(2, 6)[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"no record in here"), "no_record_start"),
        (random.Random(0).randbytes(30_000), "no_record_start"),
        (bytes(8190), "no_record_start"),
    ],
    ids=range(10),
)
@PARAMETRIZE_COMPRESSION
def test_each_check_quarantines_exactly_the_corrupt_bytes(damaged, reason, level):
    first = make_record(1, level)
    record_ids, gaps = recover_records_and_gaps(first + damaged + make_record(3, level))
    assert record_ids == ["1", "3"]
    assert gaps == [CorruptRange(len(first), len(first) + len(damaged), reason)]


@PARAMETRIZE_COMPRESSION
@settings(deadline=None)
@given(st.integers(0, 250), st.integers(0, 250), st.binary(max_size=20))
def test_corruption_in_one_record_does_not_affect_others(
    level, offset, n_removed, inserted
):
    middle = make_record(2, level)
    middle = middle[:offset] + inserted + middle[offset + n_removed :]
    record_ids, _ = recover_records_and_gaps(
        make_record(1, level) + middle + make_record(3, level) + make_record(4, level)
    )
    assert [record_ids[0], *record_ids[-2:]] == ["1", "3", "4"]


def test_handles_truncated_single_member_and_oversized_archives():
    assert recover_records_and_gaps(b"") == ([], [])
    assert (
        recover_records_and_gaps(make_record(1, 6) + make_record(2, 6)[:50])[1][
            0
        ].reason
        == "truncated"
    )
    assert recover_records_and_gaps(
        gzip.compress(make_record(1, None) + make_record(2, None))
    ) == (["1", "2"], [])
    record_ids, gaps = recover_records_and_gaps(
        make_record(1, 6, bytes(10**6)) + make_record(2, 6), max_bytes=10**4
    )
    assert (record_ids, [gap.reason for gap in gaps]) == (["2"], ["too_large"])


@pytest.fixture(params=[1000, 2**24])
def either_segment_size(request, monkeypatch):
    monkeypatch.setattr(warc_records, "_SEGMENT_BYTES", request.param, raising=False)


def test_size_limit_applies_to_records_not_gzip_members(either_segment_size):
    records = [
        make_record(n, None, bytes(10**5) if n == 7 else None) for n in range(600)
    ]
    record_ids, gaps = recover_records_and_gaps(
        gzip.compress(b"".join(records)), max_bytes=10**4
    )
    assert record_ids == [str(n) for n in range(600) if n != 7]
    assert [gap.reason for gap in gaps] == ["too_large"]


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_corruption_in_gzip_member(either_segment_size, level):
    content = b"".join(make_record(n, None) for n in range(600))
    member_record_ids = [*map(str, range(600))]
    compressor = zlib.compressobj(level, wbits=31)
    truncated = compressor.compress(content + b"WARC/1.1\r\n") + compressor.flush(
        zlib.Z_SYNC_FLUSH
    )
    for damaged, trailing_ids, reason in [
        (truncated, [], "truncated"),
        (truncated + b"\xff" + make_record(600, 6), ["600"], "bad_gzip"),
        (
            gzip.compress(content, level)[:-8] + bytes(8) + make_record(600, 6),
            ["600"],
            "bad_gzip",
        ),
    ]:
        record_ids, gaps = recover_records_and_gaps(damaged)
        assert (record_ids, [gap.reason for gap in gaps]) == (
            member_record_ids + trailing_ids,
            [reason],
        )


def test_recovers_records_without_digests_after_truncation_but_not_checksum_failure():
    content = b"".join(make_record(n, None) for n in range(3)).replace(
        b"Block-Digest", b"Note"
    )
    member = gzip.compress(content)
    assert recover_records_and_gaps(member[:-8])[0] == ["0", "1", "2"]
    assert recover_records_and_gaps(member[:-8] + bytes(8)) == (
        [],
        [CorruptRange(0, len(member), "bad_gzip")],
    )


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    (record,) = recover_records(
        io.BytesIO(
            b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
            b"Note: folded\r\n line\r\nWARC-Block-Digest: sha1:" + digest + b"\r\n"
            b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
        )
    )
    assert (record.block, record.fields["note"]) == (b"hello", "folded line")
