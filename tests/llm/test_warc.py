import gzip
import random
from base64 import b32encode
from hashlib import sha1, sha256

import pytest

from tests.llm.support import by_id, run_duckdb_query, add_conflicting_columns
from tests.support import assert_same_rows
from visitrisk.errors import InputError
from visitrisk.llm.queries import archive_round_trip, read_table
from visitrisk.llm.queries_sql import ARCHIVE_ROUND_TRIP
from visitrisk.llm.warc import read_archives, resolve_revisits, write_archives
from visitrisk.sources.literals import create_literal_df

# Synthetic pages, including a URL that attempts header injection and a body that resembles a WARC record.
PAGES = [
    (1, "https://a.test/", "é" * 500),
    (7, "https://a.test/ü x\r\nWARC-Type: revisit", "é" * 500),
    (3, None, "é" * 500),
    (4, "", "x" * 999),
    (5, "https://b.test/", "x" * 999),
    (6, "https://b.test/null", None),
    (2, "https://b.test/empty", ""),
    (
        8,
        "https://b.test/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    ),
    (9, "https://b.test/long", random.Random(0).randbytes(3_000_000).hex()),
]


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def make_gzip_member(block, length=None, kind="resource", **headers):
    fields = {
        "warc-type": kind,
        "Content-Length": len(block) if length is None else length,
    }
    fields |= {
        f"WARC-{name.replace('_', '-')}": value for name, value in headers.items()
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )


def test_sample_pages_round_trip_through_archives(spark, data_dir):
    expected = run_duckdb_query(
        ARCHIVE_ROUND_TRIP, pages=read_table(spark, data_dir, "pages")
    )
    assert_same_rows(archive_round_trip(spark, data_dir), expected)


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    edge_case_df = pages(spark, [*PAGES, PAGES[1], (None, "https://c.test/", "no id")])
    add_conflicting_columns(edge_case_df).write.parquet(f"{tmp_path}/pages.parquet")
    actual = archive_round_trip(spark, str(tmp_path))
    assert_same_rows(
        actual, run_duckdb_query(ARCHIVE_ROUND_TRIP, pages=pages(spark, PAGES))
    )
    assert {
        page_id: row.refers_to
        for page_id, row in by_id(actual).items()
        if row.refers_to
    } == {1: 7, 3: 7}


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    folder = tmp_path / "with blank"
    manifest = write_archives(pages(spark, PAGES), str(folder)).collect()
    assert sum(row.records for row in manifest) == len(PAGES)
    html = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    records = {
        int(row.headers["page-id"]): row
        for row in read_archives(spark, str(folder)).collect()
    }
    assert records.keys() == html.keys()
    for page_id, record in records.items():
        archive = (folder / record.archive.rpartition("/")[2]).read_bytes()
        content = gzip.decompress(archive[record.offset :][: record.compressed_bytes])
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert record.payload == (
            b"" if record.record_type == "revisit" else html[page_id]
        )
    assert (records[3].url, records[3].refers_to) == (
        "about:blank",
        records[7].record_id,
    )
    assert records[7].url == "https://a.test/%C3%BC%20x%0D%0AWARC-Type:%20revisit"
    with pytest.raises(InputError, match="new or empty folder"):
        write_archives(pages(spark, PAGES), str(folder))


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # These records are synthetic and deliberately corrupted.
    valid_digest = f"sha1:{b32encode(sha1(b'abc').digest()).decode()}"
    valid_member = make_gzip_member(
        b"abc",
        Block_Digest=valid_digest,
        Payload_Digest=f"SHA-256:{sha256(b'abc').hexdigest()}",
    )
    members = [
        (valid_member, None),
        (make_gzip_member(b"abd", Block_Digest=valid_digest), "block_digest"),
        (make_gzip_member(b"abd", Payload_Digest=valid_digest), "payload_digest"),
        (make_gzip_member(b"abc", length=2), "framing"),
        (make_gzip_member(b"abc", length=4), "framing"),
        (make_gzip_member(b"abc", length="many"), "framing"),
        (valid_member[:30] + b"\xff" * 8 + valid_member[38:], "gzip"),
        (make_gzip_member(b"", Block_Digest="unheard-of:1"), None),
        (make_gzip_member(b"0" * 100_000), "gzip"),
        (
            make_gzip_member(
                b"",
                kind="revisit",
                Refers_To="<urn:uuid:absent>",
                Payload_Digest=valid_digest,
            ),
            None,
        ),
        (valid_member[:-5], "gzip"),
    ]
    (tmp_path / "mixed.warc.gz").write_bytes(
        b"".join(content for content, _ in members)
    )
    records = read_archives(spark, str(tmp_path), max_record_bytes=50_000)
    actual = resolve_revisits(records, "payload").orderBy("offset").collect()
    assert [(row.compressed_bytes, row.fault) for row in actual] == [
        (len(m), fault) for m, fault in members
    ]
    assert (actual[0].original.payload, actual[9].original) == (b"abc", None)


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).collect() == []
