"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed separately to allow byte-range reads."""

import zlib
from base64 import b32encode
from collections.abc import Mapping
from hashlib import sha1
from typing import NamedTuple

from hexloom.llm.zip_directory import ArchiveError

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
PAGE_ID_FIELD = "Hexloom-Page-ID"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_SIGNATURE = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. ``payload`` is the HTTP message body as archived, or ``None`` for a revisit record."""

    record_type: str | None
    record_id: str | None
    refers_to_record: str | None
    url: str | None
    date: str | None
    page_id: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC payload digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        _BLANK_LINE.join([header.encode(), block, b""]),
        zlib.Z_BEST_SPEED,
        GZIP_WINDOW_BITS,
    )


def parsed_record(stored: bytes) -> WarcRecord:
    """Parse one optionally gzipped record, validating its length and SHA-1 payload digest."""
    try:
        record = (
            zlib.decompress(stored, GZIP_WINDOW_BITS)
            if stored.startswith(_GZIP_SIGNATURE)
            else stored
        )
    except zlib.error as error:
        raise ArchiveError(f"A record cannot be decompressed: {error}") from error
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("A byte range does not hold a whole WARC record")

    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    http_header, payload = b"", body[: int(length)]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    # Skip chunked bodies: WARC writers disagree on whether the digest is computed before or after dechunking.
    can_verify = (
        record_type != "revisit" and digest and b"chunked" not in http_header.lower()
    )
    if (
        can_verify
        and (actual := payload_digest(payload)).lower() != digest.lower()
        and len(actual) == len(digest)
    ):
        raise ArchiveError(
            f"The payload of {fields.get('warc-record-id')} does not match its digest"
        )
    page_id = fields.get(PAGE_ID_FIELD.lower())
    header_values = map(
        fields.get, ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date")
    )
    return WarcRecord(
        record_type,
        *header_values,
        int(page_id) if page_id else None,
        digest,
        None if record_type == "revisit" else payload,
    )
