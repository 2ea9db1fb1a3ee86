"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
MAX_BLOCK_BYTES = 2**31

BLANK_LINE = re.compile(rb"\r?\n\r?\n")
CHUNKED = re.compile(rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n")


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or incomplete. The message gives the reason."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, without chunk sizes, chunk extensions or trailers."""
    separator = BLANK_LINE.search(message)
    if not separator:
        raise CorruptRecordError("no HTTP header")
    if not CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while size_line := CHUNK_SIZE.match(message, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        terminator = LINE_END.match(message, min(size_line.end() + size, len(message)))
        if not terminator:
            break
        chunks.append(message[size_line.end() : terminator.start()])
        offset = terminator.end()
    raise CorruptRecordError("bad chunk framing")


def join_segments(segments: Sequence[Mapping]) -> bytes:
    """Reassemble a record's block from deduplicated segments, each with ``number``, ``total`` and ``block`` keys."""
    ordered = sorted(segments, key=lambda segment: segment["number"])
    numbers = [segment["number"] for segment in ordered]
    if len(set(numbers)) < len(numbers):
        raise CorruptRecordError("conflicting segments")
    if numbers != list(range(1, len(numbers) + 1)) or ordered[-1]["total"] is None:
        raise CorruptRecordError("missing segment")
    block = b"".join(segment["block"] for segment in ordered)
    if len(block) != ordered[-1]["total"]:
        raise CorruptRecordError("wrong total length")
    return block


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def parse_count(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped file. Header names are lowercased."""
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
            size = parse_count(headers.get("content-length"))
            if (
                size is None
                or size > MAX_BLOCK_BYTES
                or len(block := stream.read(size)) < size
            ):
                raise CorruptRecordError("unreadable")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("unreadable") from error
