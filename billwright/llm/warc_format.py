"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# The profile that the standard prescribes for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps record fields to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = re.compile(rb"(?s)(HTTP/.*?(\n\r?\n|\Z))?")
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_record(record: dict) -> bytes:
    """Serialize a response (with payload) or a revisit (HTTP headers only) as a gzip member.

    Spaces and control characters in header values are percent-encoded. Null headers are omitted.
    """
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    headers = {header: record[field] for field, header in HEADERS.items()} | {
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{header}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for header, value in headers.items()
        if value is not None
    ]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        warc_header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def decode_archive(content: bytes) -> Iterator[dict]:
    """Yield responses and revisits from a plain or gzipped archive, skipping other record types.

    A response's digest and size are computed from its payload. A revisit's digest is taken from its
    header, provided it is SHA-256. Raises ``ValueError`` if the archive is corrupt.
    """
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode(errors="replace")
        content_length = int(headers.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        if _parse_sha256_header(headers, "warc-block-digest") not in (
            None,
            _sha256(block),
        ):
            raise ValueError(
                f"the record {headers.get('warc-record-id')} fails its digest"
            )

        record = {
            field: headers.get(header.lower()) for field, header in HEADERS.items()
        }
        record["page_id"] = record["page_id"] and int(record["page_id"])
        record["http_head"] = _HTTP_HEAD.match(block)[0]
        if record["record_type"] == "response":
            payload = block.removeprefix(record["http_head"])
            digest = _sha256(payload)
            yield record | dict(
                payload=payload, payload_bytes=len(payload), payload_digest=digest
            )
        elif record["record_type"] == "revisit":
            yield record | dict(
                payload_digest=_parse_sha256_header(headers, "warc-payload-digest")
            )


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _parse_sha256_header(headers: dict[str, str], name: str) -> str | None:
    """Return a header's SHA-256 digest as hex, or None. WARC writers use either hex or Base32."""
    algorithm, _, value = headers.get(name, "").lower().partition(":")
    if algorithm != "sha256":
        return None
    return (
        value
        if len(value) == 64
        else base64.b32decode(value.upper().ljust(56, "=")).hex()
    )
