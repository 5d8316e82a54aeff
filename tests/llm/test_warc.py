"""Byte-level tests for writing, normalising and reading WARC archives."""

import gzip
import json
import zlib

import pytest

from fundlake.errors import FundlakeError
from fundlake.llm import warc, warc_writer
from tests.comparing import tuples
from tests.llm.texts import VERY_LONG_TEXT

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n value\r\ncontent-length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


# The second block looks like a WARC record, and the third exceeds the read buffer size.
BLOCKS = [b"", record(b"inner"), bytes(range(256)) * 9000, b"last"]
WARC_BYTES = b"".join(map(record, BLOCKS))


@pytest.fixture
def folders(tmp_path):
    return tmp_path / "as delivered", tmp_path / "normalised 100%"


def normalise(spark, folders, archives):
    folders[0].mkdir()
    for name, content in archives.items():
        (folders[0] / f"{name}.warc.gz").write_bytes(content)
    report_df = warc.normalise_archives(spark, *map(str, folders))
    return {row.archive.partition("-")[0]: row for row in report_df.collect()}


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, folders):
    (report,) = normalise(spark, folders, {"whole": gzip.compress(WARC_BYTES)}).values()
    content = (folders[1] / report.archive).read_bytes()
    index_lines = (
        (folders[1] / f"{report.archive}{warc.INDEX_SUFFIX}").read_text().splitlines()
    )
    members = [
        content[entry["offset"] :][: entry["length"]]
        for entry in map(json.loads, index_lines)
    ]
    assert b"".join(members) == content and gzip.decompress(content) == WARC_BYTES
    assert [zlib.decompress(member, 31) for member in members] == list(
        map(record, BLOCKS)
    )

    index_subset_df = (
        warc.read_index(spark, str(folders[1]))
        .filter("offset > 0")
        .orderBy("offset", ascending=False)
    )
    records_df = warc.read_records(index_subset_df, str(folders[1])).selectExpr(
        "payload", "headers.note"
    )
    assert records_df.collect() == [(block, "folded value") for block in BLOCKS[:0:-1]]
    with pytest.raises(FundlakeError, match="exists already"):
        warc.normalise_archives(spark, *map(str, folders))


def test_reports_corruption_and_keeps_preceding_records(spark, folders):
    # Includes deliberately corrupted archives.
    archives = {
        "members": b"".join(gzip.compress(record(block)) for block in BLOCKS),
        "empty": gzip.compress(b""),
        "cut": gzip.compress(WARC_BYTES)[:2000],
        "short": gzip.compress(WARC_BYTES[:-6]),
        "trailing": gzip.compress(WARC_BYTES + b"junk"),
        "plain": b"not gzip",
    }
    actual = {
        name: (row.records, bool(row.damage))
        for name, row in normalise(spark, folders, archives).items()
    }
    assert [actual[name] for name in archives] == [
        (4, False),
        (0, False),
        (2, True),
        (3, True),
        (4, True),
        (0, True),
    ]
    assert (
        warc.read_records(
            warc.read_index(spark, str(folders[1])), str(folders[1])
        ).count()
        == 13
    )


def round_trip(pages_df, folders):
    streams_dir, archives_dir = map(str, folders)
    warc_writer.write_gzip_streams(
        warc_writer.build_page_records(pages_df), streams_dir
    )
    warc.normalise_archives(pages_df.sparkSession, streams_dir, archives_dir)
    records_df = warc.read_records(
        warc.read_index(pages_df.sparkSession, archives_dir), archives_dir
    )
    return warc.resolve_revisits(
        records_df.selectExpr("*", "int(headers['page-id']) AS page_id"), "page_id"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_pages_round_trip_with_large_duplicates_as_revisits(
    cluttered, folders, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fundlake.operators.frames.BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 500
    small_html = "\r\n\r\n" + "x" * 995
    pages = [
        (None, "u", large_html),
        (1, "u", large_html),
        (2, "u", large_html),
        (2, "u", large_html),
        (3, "u", small_html),
    ]
    pages += [
        (4, "a b\r\nPage-ID: 9", small_html),
        (5, None, None),
        (6, "", VERY_LONG_TEXT),
    ]
    records_df = round_trip(cluttered(pages, PAGES_SCHEMA), folders)
    select_exprs = (
        "page_id",
        "url",
        "string(payload)",
        "record_type",
        "original.page_id AS original",
    )
    assert tuples(records_df.selectExpr(*select_exprs)) == [
        (None, "u", "", "revisit", 2),
        (1, "u", "", "revisit", 2),
        *[(2, "u", large_html, "response", None)] * 2,
        (3, "u", small_html, "response", None),
        (4, "a%20b%0D%0APage-ID:%209", small_html, "response", None),
        (5, "about:blank", "", "response", None),
        (6, "", VERY_LONG_TEXT, "response", None),
    ]


def test_empty_input_produces_no_records(frame, folders):
    assert round_trip(frame([], PAGES_SCHEMA), folders).isEmpty()
