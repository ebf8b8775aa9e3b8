"""Encode and decode WARC 1.1 records and their CDXJ index lines."""

import hashlib
import json
import re
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """A page to archive. A revisit has no ``payload``; ``refers_to`` is the original page's ID."""

    page_id: int | None
    url: str | None
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None

    @property
    def target(self) -> str:
        """The target URI, percent-encoded so it is safe to use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def encode_record(capture: Capture, date: str, level: int) -> bytes:
    """Encode a WARC record as a standalone gzip member to allow random access."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (capture.payload or b"")
    warc_headers = {
        "WARC-Type": RESPONSE if capture.refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(capture.page_id, capture.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture.refers_to is not None:
        warc_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(
            capture.refers_to, capture.payload_digest
        )
        warc_headers["Refers-To-Page-ID"] = capture.refers_to
    return zlib.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE, level, _GZIP
    )


def decode_record(data: bytes) -> dict:
    """Decode a plain or gzipped record into its fields and payload. Raise ValueError if corrupt.

    The payload is the raw HTTP body. Revisit records have no payload, so the size and SHA-256 of
    the original payload are read from their headers, when present.
    """
    data = zlib.decompress(data, _GZIP) if data.startswith(_GZIP_MAGIC) else data
    warc_headers, body = _parse_headers(data)
    length = _parse_integer(warc_headers.get("content-length"))
    if not data.startswith(b"WARC/") or length is None or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:length]) if is_http else ({}, body[:length])
    )
    digest_match = re.fullmatch(
        "sha-?256:([0-9a-f]{64})", warc_headers.get("warc-payload-digest", "").lower()
    )
    if warc_headers.get("warc-type") == REVISIT:
        payload = None
        size = _parse_integer(http_headers.get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if (
            digest_match
            and digest_match[1] != digest
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError("a payload does not have its stated digest")
    return {
        "record_type": warc_headers.get("warc-type"),
        "url": warc_headers.get("warc-target-uri"),
        "page_id": _parse_integer(warc_headers.get("page-id")),
        "refers_to": _parse_integer(warc_headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "warc_headers": warc_headers,
        "http_headers": http_headers,
    }


def encode_index_line(
    capture: Capture, date: str, archive: str, offset: int, length: int
) -> str:
    """Build a CDXJ line from a sort key, a timestamp and the record's location as JSON."""
    host, _, path = capture.target.lower().partition("://")[2].partition("/")
    sort_key = ",".join(reversed(host.split("."))) + f")/{path}"
    location = {
        "url": capture.target,
        "filename": archive,
        "offset": offset,
        "length": length,
    }
    return f"{sort_key} {re.sub(r'[^0-9]', '', date)} {json.dumps(location)}\n"


def decode_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Parse a CDXJ line into (archive, offset, length), or None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    location = json.loads(line[line.index(b" {") :])
    return location["filename"], int(location["offset"]), int(location["length"])


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest}').urn}>"


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lower-case name, and the body. The start line is skipped."""
    header_block, _, body = data.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _parse_integer(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,19}", text) else None
