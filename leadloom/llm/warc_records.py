"""Encode and decode individual WARC 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Source-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and payload. For HTTP, the payload is the raw message body."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], html: bytes) -> bytes:
    """Encode the HTTP response for ``html`` as a WARC record in a single gzip member.

    Revisit records omit the HTTP body. Fields set to ``None`` are skipped.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(html)
    )
    block = (
        http_headers + _BLANK_LINE + (b"" if fields["WARC-Type"] == "revisit" else html)
    )
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse an optionally gzipped WARC record. Raises ``ValueError`` if it is corrupt or truncated."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, wbits=zlib.MAX_WBITS | 16)
        except zlib.error as error:
            raise ValueError(f"The record cannot be unpacked: {error}") from error
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or "content-length" not in fields:
        raise ValueError("There is no WARC header")
    length = int(fields["content-length"])
    if not 0 <= length <= len(rest):
        raise ValueError(f"The record has {len(rest)} of its {length} bytes")
    block = rest[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(fields, block.partition(_BLANK_LINE)[2] if is_http else block)
