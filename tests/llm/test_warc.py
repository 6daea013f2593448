"""Tests for lossless WARC round trips and compatibility with standard readers. All pages are synthetic."""

import gzip
import re

import pytest

from tests.compare import assert_same_rows, query_duckdb
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from wardlake.llm import queries, warc
from wardlake.session import create_local_dataframe

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (1, "https://example.org/é", "é" * 50),
    (2, None, "é" * 50),
    (3, "https://example.org/a b\r\nWARC-Type: forged", "x" * 99),
    (4, "", "x" * 99),
    (5, "https://example.org/null", None),
    (6, "https://example.org/empty", ""),
    (
        7,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\r\n\r\n",
    ),
    (8, "https://example.org/long", "😀 long" * 700_000),
    (-9, "https://example.org/first", "é" * 50),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("an archive 100%25")
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, [*PAGES, PAGES[0], (None, "no id", "x")], SCHEMA)
    )
    warc.write_warc(pages_df, str(root), max_file_bytes=1200)
    return root


def test_payloads_round_trip(spark, archive):
    pages = collect_by_id(
        warc.read_pages(warc.read_index(spark, str(archive)), str(archive)), "page_id"
    )
    assert {n: page["payload"] for n, page in pages.items()} == {
        n: (html or "").encode() for n, _, html in PAGES
    }
    assert {
        n: page["refers_to"]
        for n, page in pages.items()
        if page["record_type"] == "revisit"
    } == {1: -9, 2: -9}
    assert pages[2]["target_uri"] == "about:blank"
    assert (
        pages[3]["target_uri"] == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"
    )


def test_resolves_revisit_when_response_is_filtered_out(spark, archive):
    selected_df = warc.read_index(spark, str(archive)).where("url IS NULL")
    assert warc.read_records(selected_df, str(archive)).select(
        "page_id", "payload"
    ).collect() == [(2, None)]
    resolved_df = warc.read_pages(selected_df, str(archive), size="length(payload)")
    assert resolved_df.select("page_id", "size").collect() == [(2, 100)]


def test_index_points_to_well_formed_records(spark, archive):
    entries = warc.read_index(spark, str(archive)).collect()
    assert len({entry.file for entry in entries}) > 1
    headers = {}
    for entry in entries:
        member = (archive / "records" / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        headers[entry.page_id] = fields = dict(
            re.findall("\r\n([^:]+): ([^\r]*)", header.decode())
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Payload-Digest"] == f"sha256:{entry.digest}"
    assert headers[1]["WARC-Refers-To"] == headers[-9]["WARC-Record-ID"]


def test_coalesces_nearby_byte_ranges():
    max_gap = warc.MAX_GAP_BYTES
    max_read = warc.MAX_READ_BYTES
    ranges = [
        (0, 10),
        (10 + max_gap, 10),
        (21 + 2 * max_gap, 10),
        (31 + 2 * max_gap, max_read),
    ]
    assert list(warc.coalesce_ranges(ranges)) == [ranges[:2], ranges[2:3], ranges[3:]]


def test_corrupt_record_raises_and_orphan_file_is_ignored(spark, tmp_path):
    index_df = warc.write_warc(
        create_local_dataframe(spark, PAGES[:1], SCHEMA), str(tmp_path)
    )
    [file] = (tmp_path / "records").glob("*.warc.gz")
    (tmp_path / "records/lost-attempt.warc.gz").write_bytes(file.read_bytes()[:-9])
    assert len(warc.read_records(index_df, str(tmp_path)).collect()) == 1
    file.write_bytes(file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="incorrect data check"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert (
        warc.read_pages(
            warc.write_warc(empty_df, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(empty_df, str(tmp_path))


def test_archived_pages_match_duckdb(spark, small_dir):
    assert_same_rows(
        queries.archived_pages(spark, small_dir),
        query_duckdb(small_dir, queries.ARCHIVED_PAGES_SQL),
    )
