"""Test WARC round trips, revisit records and recovery from corrupt files."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from baudbook.llm.queries import archived_pages
from baudbook.llm.statements import ARCHIVED_PAGES_SQL
from baudbook.llm.warc import (
    PAGE_ID_HEADER,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.builders import table, write_collection
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES = [
    (5, "http://a.example/", "é" * 50),
    (2, "http://b.example/\r\nWARC-Type: forged", "é" * 50),
    (9, None, "é" * 50),
    (3, "http://c.example/", "x" * 99),
    (4, "http://c.example/", "x" * 99),
    (6, "http://d.example/", None),
    (7, "http://d.example/", ""),
    (8, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"),
    (1, "http://f.example/", generate_text(900_000, "long")),
]


def record(block, length=None, digest_of=None):
    digest = base64.b32encode(hashlib.sha1(digest_of or block).digest())
    headers = (
        b"WARC-Type: resource\r\nWARC-Block-Digest: sha1:%s\r\nNote: one\r\n two\r\n"
        % digest
    )
    headers += b"Content-Length: %d\r\n" % (length or len(block))
    return b"WARC/1.0\r\n%s\r\n%s\r\n\r\n" % (headers, block)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_with_digests_and_revisits(spark, tmp_path, at_scale, pages):
    data_dir = write_collection(tmp_path, pages=pages)
    assert_matches_sql(archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)


def test_sample_pages_round_trip(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )


def test_writes_one_gzip_member_per_record_and_rotates_files_at_size_limit(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    pages = [(n, "http://a.example/", generate_text(40, n)) for n in range(100)]
    write_archives(table(spark, "pages", pages), str(output_dir), file_bytes=1_000)
    members = []
    for path in output_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        assert len(remaining) < 2_000
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [member.count(b"WARC/1.1\r\n") for member in members] == [1] * 100
    payloads = read_archives(spark, str(output_dir)).selectExpr("string(payload)")
    assert_rows(payloads, [page[2:] for page in pages])


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, tmp_path):
    html = "y" * 100
    pages = table(spark, "pages", [(page_id, "u", html) for page_id in (None, 4, 4, 6)])
    write_archives(with_conflicting_columns(pages), str(tmp_path / "out"))
    records = resolve_revisits(read_archives(spark, str(tmp_path / "out")), ["payload"])
    actual_df = records.selectExpr(
        f"headers['{PAGE_ID_HEADER}']", "record_type", "string(original.payload)"
    )
    revisits = [(None, "revisit", html), ("6", "revisit", html)]
    assert_rows(actual_df, [("4", "response", None)] * 2 + revisits)


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # These records are synthetic and deliberately corrupted.
    random_bytes = random.Random(0).randbytes(100_000)
    wrong_checksum = gzip.compress(record(b"lost"))[:-8] + bytes(8)
    members = [
        (gzip.compress(record(b"first") + record(b"second")), ["ok", "ok"]),
        (gzip.compress(record(b"altered", digest_of=b"original")), ["bad_digest"]),
        (gzip.compress(record(random_bytes, length=3)), ["bad_framing"]),
        (gzip.compress(record(b"short", length=10**15)), ["bad_framing"]),
        (wrong_checksum, ["bad_gzip"]),
        (gzip.compress(record(random_bytes)), ["ok"]),
        (b"stray \x1f\x8b\x08 bytes", ["bad_gzip"]),
        (gzip.compress(record(b"last")), ["ok"]),
        (gzip.compress(record(random_bytes))[:50_000], ["truncated"]),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(member for member, _ in members))
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [row.status for row in rows] == [
        status for _, statuses in members for status in statuses
    ]
    valid_payloads = [row.payload for row in rows if row.status == "ok"]
    assert valid_payloads == [b"first", b"second", random_bytes, b"last"]
    assert (
        rows[2].member_offset == len(members[0][0])
        and rows[0].headers["note"] == "one two"
    )
