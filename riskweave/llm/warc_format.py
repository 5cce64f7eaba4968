"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class WarcError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as the field `WARC-Payload-Digest` has it after `sha1:`."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Build a deterministic record ID from the key parts, so task retries produce the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with a chunked HTML body, or headers only if `payload` is None."""
    header = _CRLF.join(
        [
            b"HTTP/1.1 200 OK",
            b"Content-Type: text/html; charset=utf-8",
            b"Transfer-Encoding: chunked",
            _CRLF,
        ]
    )
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP response body, stripping chunk sizes, chunk extensions and trailers."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise WarcError("not an HTTP response")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size := _parse_int(stream.readline().partition(b";")[0], 16, "chunk size"):
        chunks.append(stream.read(size))
        if stream.readline() not in (_CRLF, b"\n"):
            raise WarcError("a chunk is not as long as it says")
    return b"".join(chunks)


def build_segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too large."""
    starts = range(0, max(len(block), 1), segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        segment_fields = dict(fields)
        if segment_number > 1:
            segment_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
                "WARC-Date": fields["WARC-Date"],
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(starts) else None
                ),
            }
        segment = block[start : start + segment_bytes]
        segment_fields["WARC-Segment-Number"] = (
            segment_number if len(starts) > 1 else None
        )
        segment_fields["Content-Length"] = len(segment)
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in segment_fields.items()
            if value is not None
        )
        yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), segment)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record of a plain or gzip archive, with lowercase field names."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError("a record does not start with its version")
        fields = _read_fields(stream)
        length = _parse_int(fields.get("content-length", ""), 10, "Content-Length")
        if len(block := stream.read(length)) < length:
            raise WarcError("the archive ends inside a record")
        yield fields, block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _parse_int(text: str | bytes, base: int, field_name: str) -> int:
    try:
        if 0 <= (value := int(text, base)) < 2**31:
            return value
    except ValueError:
        pass
    raise WarcError(f"unreadable {field_name}")
