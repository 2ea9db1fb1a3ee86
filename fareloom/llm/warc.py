"""Read and write WARC files, with support for revisit records, segmented records and chunked payloads."""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.llm.batches import SLICE_BYTES, iter_text_slices
from fareloom.llm.columns import join_lookup_table, text_or_empty
from fareloom.llm.warc_records import (
    CorruptRecordError,
    build_chunked_response,
    extract_http_payload,
    join_segments,
    payload_digest,
    read_records,
    serialize_record,
    parse_count,
)
from fareloom.operators.joins import join_by_key
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize

HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
SHA1_DIGEST = re.compile("sha1:([A-Z2-7]{32})", re.IGNORECASE)
GZIP_LEVEL, GZIP_WINDOW = 3, 31
ROW_OVERHEAD_BYTES = 500

HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
METADATA_SCHEMA = ", ".join(f"{name} string" for name in ("file", *HEADER_COLUMNS))
RECORD_SCHEMA = f"{METADATA_SCHEMA}, segments int, payload binary, problem string"
SEGMENT_SCHEMA = f"origin string, number bigint, total bigint, block binary, description struct<{METADATA_SCHEMA}>"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing pages as WARC records and files.

    A response larger than ``segment_bytes`` is split into segments, which limits each file to roughly
    ``segment_bytes * records_per_file`` bytes; a segmented record may span files. Only segmented records
    are shuffled on read, so choose a size that fits most pages. Payloads smaller than ``min_revisit_bytes``
    are never deduplicated.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4096
    records_per_file: int = 20_000
    min_revisit_bytes: int = 0


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]):02X}", url or NO_URL)


def _page_records(
    row: Mapping, payload: bytes, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    digest = payload_digest(payload)
    page = row["page"]
    original = row["original"]
    record_id = _record_id(page["id"], page["url"], digest, date)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": _target_uri(page["url"])}
    headers = {
        "WARC-Record-ID": record_id,
        **common_headers,
        "Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original and original != page:
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["id"], original["url"], digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record(
            {"WARC-Type": "revisit", **headers, **revisit_headers}, b""
        )
        return

    block = build_chunked_response(payload, layout.chunk_bytes)
    size = layout.segment_bytes
    response_headers = {
        "Content-Type": HTTP_RESPONSE,
        "WARC-Segment-Number": 1 if len(block) > size else None,
    }
    yield serialize_record(
        {"WARC-Type": "response", **headers, **response_headers}, block[:size]
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        segment_headers = {
            "WARC-Record-ID": _record_id(record_id, segment_number),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield serialize_record(
            {"WARC-Type": "continuation", **segment_headers, **common_headers},
            block[start : start + size],
        )


def _gzip_line(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte that the text writer adds as ``lineSep``.

    A member ends with its uncompressed length, whose last byte is zero below 16 MiB. For a larger record,
    an empty member is appended so that the output still ends in a zero byte.
    """
    member = zlib.compress(record, GZIP_LEVEL, GZIP_WINDOW)
    return (
        member + zlib.compress(b"", GZIP_LEVEL, GZIP_WINDOW) if member[-1] else member
    )[:-1]


def _encode_pages(
    batches: Iterator[pa.RecordBatch], date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    for batch, payloads in iter_text_slices(batches):
        pages = zip(batch.select(["page", "original"]).to_pylist(), payloads)
        lines = [
            _gzip_line(record)
            for row, payload in pages
            for record in _page_records(row, payload, date, layout)
        ]
        yield pa.record_batch({"line": lines})


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in the new directory ``path``, reading only id, URL and HTML.

    Payloads are deduplicated: the page with the smallest id is written as a response and the others as
    revisits of it. Null ids sort last and ties are broken by URL. Exact duplicate rows produce identical
    records. Null HTML becomes an empty payload, a null or empty URL is written as ``about:blank``, and
    spaces and control characters in a URL are percent-encoded. Empty input gives a directory with no records.

    Files are written through Spark's commit protocol, so any Spark-supported storage works and task
    retries leave no duplicates. ``captured_at`` defaults to the current time.
    """
    page_id = F.col(id_column)
    url = F.col(url_column).cast("string")
    page = F.struct(
        page_id.isNull().alias("unnumbered"), page_id.alias("id"), url.alias("url")
    )
    rows = pages.select(page.alias("page"), text_or_empty(html_column).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    by_payload = rows.where(F.octet_length("text") >= layout.min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_payload.agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    )
    duplicate_payloads = materialize(originals.where(F.col("pages") > 1).drop("pages"))

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(_encode_pages, date=date, layout=layout)
    lines = join_lookup_table(rows, duplicate_payloads, ["digest"]).mapInArrow(
        encode, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write.option(
        "maxRecordsPerFile", layout.records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    output_dir = StoragePath(pages.sparkSession, path)
    for name in output_dir.names("part-"):
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")


def _extract_metadata(path: str, headers: Mapping[str, str]) -> dict:
    metadata = {"file": path} | {
        column: headers.get(header) for column, header in HEADER_COLUMNS.items()
    }
    digest_match = SHA1_DIGEST.fullmatch(metadata["payload_digest"] or "")
    return metadata | {
        "payload_digest": digest_match[1].upper() if digest_match else None
    }


def _decode_record(metadata: Mapping, segments: Sequence[Mapping]) -> dict:
    """Decode a logical record into a row with its payload, reporting any error in ``problem``."""
    row = {**metadata, "segments": len(segments)}
    if metadata.get("record_type") == "revisit":
        return row
    try:
        block = join_segments(segments)
        is_http = (
            (metadata["content_type"] or "").lower().startswith("application/http")
        )
        payload = extract_http_payload(block) if is_http else block
    except CorruptRecordError as error:
        return row | {"problem": str(error)}
    digest = payload_digest(payload)
    problem = (
        None if metadata["payload_digest"] in (None, digest) else "digest mismatch"
    )
    return row | {"payload": payload, "payload_digest": digest, "problem": problem}


def _iter_raw_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict[str, str], bytes | None]]:
    """Yield ``(path, headers, block)`` for each record. A corrupt file ends with one entry whose block is None."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for headers, block in read_records(content.as_py()):
                    yield path, headers, block
            except CorruptRecordError:
                yield path, {}, None


def _iter_unsegmented_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path, headers, block in _iter_raw_records(files):
        if block is None:
            yield {"file": path, "problem": "unreadable"}
        elif "warc-segment-number" not in headers:
            yield _decode_record(
                _extract_metadata(path, headers),
                [{"number": 1, "total": len(block), "block": block}],
            )


def _iter_segments(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path, headers, block in _iter_raw_records(files):
        if "warc-segment-number" in headers:
            yield {
                "origin": headers.get(
                    "warc-segment-origin-id", headers.get("warc-record-id", path)
                ),
                "number": parse_count(headers["warc-segment-number"]) or 0,
                "total": parse_count(headers.get("warc-segment-total-length")),
                "block": block,
                "description": _extract_metadata(path, headers),
            }


def _reassemble_records(groups: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in groups:
        for scalar in batch.to_struct_array():
            group = scalar.as_py()
            row = _decode_record(
                group["description"] | {"record_id": group["origin"]}, group["segments"]
            )
            yield from (row for _ in range(max(group["copies"], 1)))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += ROW_OVERHEAD_BYTES + len(
            row.get("payload") or row.get("block") or b""
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per logical record.

    Each row has its source ``file``, the headers in ``HEADER_COLUMNS``, its number of ``segments`` and its
    ``payload`` without HTTP headers or chunk framing. Revisits have no payload; see ``resolve_revisits``.

    Segments may be spread across files in any order. They are grouped by origin id, sorted by number and
    validated against the total length; each group holds only one record. Duplicate continuation records
    are deduplicated, but a record that was written twice is returned twice.

    Corrupt records are never dropped silently. ``problem`` is null or one of ``missing segment``, ``conflicting
    segments``, ``wrong total length``, ``no HTTP header``, ``bad chunk framing``, ``digest mismatch``
    or, for the remainder of a corrupt file, ``unreadable``. Each file is loaded fully into task memory.
    """

    def map_batches(df: DataFrame, iter_rows, ddl: str) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        return df.mapInArrow(
            lambda batches: _to_record_batches(iter_rows(batches), schema), ddl
        )

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path", "content")
    by_origin = map_batches(files, _iter_segments, SEGMENT_SCHEMA).groupBy("origin")
    groups = by_origin.agg(
        F.min_by("description", "number").alias("description"),
        F.collect_set(F.struct("number", "total", "block")).alias("segments"),
        F.count_if(F.col("number") == 1).alias("copies"),
    )
    return map_batches(files, _iter_unsegmented_records, RECORD_SCHEMA).union(
        map_batches(groups, _reassemble_records, RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response that contains each record's payload.

    Non-revisit records resolve to themselves. A revisit whose response is missing from ``records`` resolves
    to null. The input is materialized once, so select only the required columns first.
    """
    materialized = materialize(records.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = materialized.where(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    revisits = materialized.where(is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("original").alias("original")
    )
    return non_revisits.union(
        join_by_key(
            revisits, originals.where(F.col("refers_to").isNotNull()), ["refers_to"]
        )
    )
