"""Tests for WARC round trips and corrupt record handling. All pages and faults are synthetic."""

import gzip
import random

from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm import queries, queries_sql, warc_format
from riskweave.llm.warc import WarcWriter, read_archives, resolve_revisits
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows, run_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def make_segmented_records(record_id, payload, segment_bytes=50, **overrides):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2001-02-03T04:05:06Z",
        "WARC-Target-URI": "http://example.org/",
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = overrides.get("block", warc_format.build_http_response(payload, 16))
    return list(warc_format.build_segmented_records(headers, block, segment_bytes))


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        warc_format.extract_http_payload(
            warc_format.build_http_response(payload, chunk_bytes)
        )
        == payload
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    body = b"A;name=value\r\n0123456789\r\n1\r\n!\r\n0\r\nExpires: never\r\n\r\n"
    assert warc_format.extract_http_payload(headers + body) == b"0123456789!"
    assert warc_format.extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body


def test_pages_round_trip_with_segments_across_files(spark, tmp_path):
    edge_case_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n😀"
    rows = [
        (1, "http://example.org/a b\r\nWARC-Type: x", edge_case_html),
        (2, None, generate_text(1, 20_000)),
    ]
    rows += [
        (3, "", None),
        (4, "", ""),
        (5, "", edge_case_html),
        (5, "", edge_case_html),
        (None, "", edge_case_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "content"
    )
    archive_dir = tmp_path / "archive"
    WarcWriter(segment_bytes=101, records_per_file=400, chunk_bytes=7).write(
        pages_df, str(archive_dir)
    )

    file_contents = [
        path.read_bytes() for path in archive_dir.glob("part-*") if path.stat().st_size
    ]
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\n")
        for content in file_contents
    )
    records_df = read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == [
        (None, edge_case_html.encode()),
        (2, rows[1][2].encode()),
        (4, b""),
        *[(5, edge_case_html.encode())] * 2,
    ]
    revisits_df = resolve_revisits(records_df).filter(
        "record_type = 'revisit' OR error IS NOT NULL"
    )
    assert collect_sorted_rows(
        revisits_df, "page_id", "refers_to", "payload_bytes", "url"
    ) == [
        (
            1,
            5,
            len(edge_case_html.encode()),
            "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        ),
        (3, 4, 0, ""),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(i, "", "ab"[: 1 + i // 2]) for i in range(4)], PAGES_SCHEMA
    )
    WarcWriter(min_revisit_bytes=2).write(pages_df, f"{tmp_path}/archive")
    records_df = read_archives(spark, f"{tmp_path}/archive")
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(2,)]


def test_reports_corruption_per_record(spark, tmp_path):
    payload = bytes(range(256))
    valid, missing_middle, missing_first, missing_last, bad_length = (
        make_segmented_records(record_id, payload)
        for record_id in ("sound", "gap", "headless", "endless", "short")
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    bad_framing = make_segmented_records(
        "framing", payload, block=warc_format.build_http_response(payload, 16)[:-9]
    )
    bad_digest = make_segmented_records(
        "digest", payload, 999, block=warc_format.build_http_response(b"other", 16)
    )
    records = [
        *valid,
        valid[2],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
    ]
    records += [*bad_length, *bad_framing, *bad_digest]
    random.Random(1).shuffle(records)
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + valid[1][:-20])
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))

    rows_by_id = {
        row.record_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert rows_by_id.pop(None).error.endswith(
        "one.warc: the archive ends inside a record"
    )
    assert {
        record_id: row.error or row.payload for record_id, row in rows_by_id.items()
    } == {
        "sound": payload,
        "gap": "segments are missing or differ",
        "headless": "segments are missing or differ",
        "endless": "the last segment is missing",
        "short": "the total length is wrong",
        "framing": "a chunk is not as long as it says",
        "digest": "the payload does not have its stated digest",
    }


def test_deduplicates_identical_segments_and_reports_conflicts(spark, tmp_path):
    payload = bytes(range(256))
    duplicates = make_segmented_records("copied", payload) * 100
    conflicting = make_segmented_records("forked", payload)
    for name in ("one", "two", "three"):
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join([*duplicates, *conflicting[1:]])
        )
    (tmp_path / "four.warc").write_bytes(
        conflicting[0] + make_segmented_records("forked", payload[::-1])[4]
    )

    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == [
        *[("copied", payload, None)] * 300,
        ("forked", None, "segments are missing or differ"),
    ]


def test_empty_input_round_trips(spark, tmp_path):
    WarcWriter().write(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/archive")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/archive")).collect() == []


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, small_tables)
    assert_same_table(queries.archived_pages(spark, small_tables), expected)
