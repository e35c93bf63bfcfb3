"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Extension fields that store page ids from the source table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_DOUBLE_CRLF = b"\r\n\r\n"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the gzipped warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: doorstep\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str] | None,
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original`` (id, URL) is given."""
    digest = _labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original[0], digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(*original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original[0],
    }
    return _build_gzip_member(fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block.

    Raises ``ValueError`` if a record is corrupt or truncated.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _fields(b"".join(lines))
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("a record is cut short")
        digest = fields.get("warc-block-digest", "")
        if digest.startswith("sha1:") and digest != _labelled_digest(block):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into its header fields and payload."""
    header, _, payload = block.partition(_DOUBLE_CRLF)
    return _fields(header.partition(b"\r\n")[2]), payload


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.partition(":")[2]).hex()


def _fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in pairs if name}


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]),
        wbits=_GZIP_WBITS,
    )


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL for use in a header, or return a placeholder URN if it is missing."""
    return quote(url, safe=_URI_PUNCTUATION) if url else f"urn:page:{page_id}"
