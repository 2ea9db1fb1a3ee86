"""WARC read and write tests. All pages and archives, including the deliberately corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from fareloom.llm import queries
from fareloom.llm.queries_sql import ARCHIVED_RECORDS
from fareloom.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from fareloom.llm.warc_records import (
    CorruptRecordError,
    extract_http_payload,
    serialize_record,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    in_order,
    prose,
    run_duckdb_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    first_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}-{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(
        (first_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    duplicate_text = prose(1, 400)
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, warc_like_text]
    pages = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        (None, None, duplicate_text),
        (21, "u\r\nX: é", duplicate_text),
        *[(20, "u", duplicate_text)] * 2,
        (20, "v", duplicate_text),
    ]
    path = str(tmp_path / "archives")
    layout = ArchiveLayout(segment_bytes=1000, chunk_bytes=70, records_per_file=40)
    write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)), path, layout
    )

    rows = resolve_revisits(
        read_archives(spark, path), ["payload", "page_id"]
    ).collect()
    assert in_order(
        (row.page_id and int(row.page_id), row.original.payload) for row in rows
    ) == in_order((page_id, (text or "").encode()) for page_id, _, text in pages)
    assert in_order(
        (row.page_id, row.url, row.original.page_id)
        for row in rows
        if row.record_type == "revisit"
    ) == [
        (None, "about:blank", "20"),
        ("1", "http://a.example/1", "0"),
        ("20", "v", "20"),
        ("21", "u%0D%0AX:%20é", "20"),
    ]
    assert {row.problem for row in rows} == {None} and max(
        row.segments for row in rows
    ) > 3 * layout.records_per_file

    for file in (tmp_path / "archives").glob("part-*"):
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert (
            file.name.endswith(".warc.gz")
            and first_member.count(b"WARC-Record-ID") == 1
        )


def test_segments_are_reassembled_in_order_and_invalid_records_are_reported(
    spark, tmp_path
):
    bad_digest_headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "altered",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    records_a = [
        make_segment_record("whole", 3, b"ef", 6),
        make_segment_record("gap", 1, b"ab"),
        make_segment_record("short", 1, b"ab"),
    ]
    records_a += [
        make_segment_record("whole", 2, b"cd"),
        make_segment_record("forked", 1, b"a"),
        make_segment_record("unfinished", 1, b"ab"),
    ]
    records_b = [
        make_segment_record("whole", 2, b"cd"),
        make_segment_record("whole", 1, b"ab"),
        make_segment_record("gap", 3, b"ef", 6),
    ]
    records_b += [
        make_segment_record("short", 2, b"c", 4),
        make_segment_record("forked", 2, b"b", 2),
        make_segment_record("forked", 2, b"c", 2),
    ]
    records_a += [
        make_segment_record("orphan", 2, b"b", 2),
        serialize_record(bad_digest_headers, b"x"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_b)) + gzip.compress(records_a[0])[:30]
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        (None, None, "unreadable"),
        ("altered", b"x", "digest mismatch"),
        ("forked", None, "conflicting segments"),
        ("gap", None, "missing segment"),
        ("orphan", None, "missing segment"),
        ("short", None, "wrong total length"),
        ("unfinished", None, "missing segment"),
        ("whole", b"abcdef", None),
    ]


def test_payload_excludes_chunk_extensions_and_trailers():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0123\r\n6789\r\n1 \n!\n0\r\nExpires: never\r\n\r\n"
        )
        == b"0123\r\n6789!"
    )
    assert extract_http_payload(b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"zz\r\n", b"F" * 16 + b"\r\nab"],
)
def test_malformed_chunk_framing_raises(body):
    with pytest.raises(CorruptRecordError, match="framing"):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_sample_pages_match_reference_sql_and_payload_digests(spark, medium):
    pages_df = queries.read_table(spark, medium.folder, "pages")
    result = queries.archive_pages(spark, medium.folder).toArrow()
    assert_same_rows(
        result.drop_columns("payload_digest"),
        run_duckdb_sql(ARCHIVED_RECORDS, pages=pages_df),
    )
    assert {
        row["page_id"]: base64.b32decode(row["payload_digest"])
        for row in result.to_pylist()
    } == {
        page.page_id: hashlib.sha1(page.html.encode()).digest()
        for page in pages_df.collect()
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archive_pages(spark, str(tmp_path)).collect() == []
