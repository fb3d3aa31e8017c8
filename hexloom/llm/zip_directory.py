"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts; unused fields are skipped.
_END_SIGNATURE = b"PK\x05\x06"
_END = struct.Struct("<4x6xHIIH")
_LOCATOR_SIGNATURE = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4x4xQ4x")
_END64_SIGNATURE = b"PK\x06\x06"
_END64 = struct.Struct("<4x28xQQQ")
_ENTRY_SIGNATURE = b"PK\x01\x02"
_ENTRY = struct.Struct("<4x4xHH4xIIIHHH8xI")
_LOCAL_SIGNATURE = b"PK\x03\x04"
_LOCAL = struct.Struct("<4x22xHH")
_EXTRA_HEADER = struct.Struct("<HH")
_ZIP64_EXTRA = 0x0001
_IN_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800

_BYTES_PER_CHUNK = 1 << 20


class ArchiveError(ValueError):
    """An archive or record is corrupt, or uses a format that cannot be read in place."""


class Member(NamedTuple):
    """An archive member's compression method, compressed size, local header offset and CRC-32."""

    method: int
    length: int
    header_offset: int
    crc: int


def read_range(source: pa.NativeFile, start: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at offset ``start``."""
    if start < 0 or start + length > source.size():
        raise ArchiveError(f"Bytes {start} to {start + length} lie outside the file")
    return source.read_at(length, start)


def _fields(
    data: bytes, signature: bytes, layout: struct.Struct, start: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, start) or len(data) < start + layout.size:
        raise ArchiveError(f"A ZIP record {signature!r} is missing or cut off")
    return layout.unpack_from(data, start)


def _locate_central_directory(source: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, length and offset."""
    length = min(source.size(), _LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = read_range(source, source.size() - length, length)
    # The archive comment may also contain the signature; the real end record is the one whose comment ends at EOF.
    end = max(0, length - _END.size + len(_END_SIGNATURE))
    while (end := tail.rfind(_END_SIGNATURE, 0, end)) >= 0:
        *directory_info, comment_length = _END.unpack_from(tail, end)
        if end + _END.size + comment_length != length:
            continue
        if end < _LOCATOR.size or not tail.startswith(
            _LOCATOR_SIGNATURE, end - _LOCATOR.size
        ):
            return tuple(directory_info)
        (offset,) = _LOCATOR.unpack_from(tail, end - _LOCATOR.size)
        return _fields(
            read_range(source, offset, _END64.size), _END64_SIGNATURE, _END64
        )
    raise ArchiveError("The file has no ZIP directory")


def _resolve_zip64_values(values: Iterable[int], extra: bytes) -> list[int]:
    """Resolve an entry's sizes and offset, reading those that exceed 32 bits from its ZIP64 extra field, in order."""
    zip64_values, position = [], 0
    while position + _EXTRA_HEADER.size <= len(extra):
        header_id, length = _EXTRA_HEADER.unpack_from(extra, position)
        position += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA:
            zip64_values = [
                int.from_bytes(extra[i : i + 8], "little")
                for i in range(position, position + length, 8)
            ]
        position += length
    return [
        zip64_values.pop(0) if value == _IN_ZIP64 and zip64_values else value
        for value in values
    ]


def members(source: pa.NativeFile) -> dict[str, Member]:
    """Return the central directory entries, keyed by file name."""
    count, length, offset = _locate_central_directory(source)
    directory = read_range(source, offset, length)
    position = 0
    entries = {}
    for _ in range(count):
        flags, method, crc, compressed_size, file_size, *lengths, header_offset = (
            _fields(directory, _ENTRY_SIGNATURE, _ENTRY, position)
        )
        name_start = position + _ENTRY.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset),
            directory[extra_start : extra_start + lengths[1]],
        )
        entries[name], position = Member(
            method, compressed_size, header_offset, crc
        ), name_start + sum(lengths)
    return entries


def content_offset(source: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its central directory entry."""
    header = read_range(source, member.header_offset, _LOCAL.size)
    return (
        member.header_offset
        + _LOCAL.size
        + sum(_fields(header, _LOCAL_SIGNATURE, _LOCAL))
    )


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    stream = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            stream = zlib.decompressobj(window_bits) if stream.eof else stream
            try:
                yield stream.decompress(chunk, _BYTES_PER_CHUNK)
            except zlib.error as error:
                raise ArchiveError(
                    f"A stream cannot be decompressed: {error}"
                ) from error
            chunk = stream.unused_data if stream.eof else stream.unconsumed_tail
    yield stream.flush()
    if not stream.eof:
        raise ArchiveError("A compressed stream is cut off")


def content(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks. The checksum is verified after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"Compression method {member.method} is not supported")
    start = content_offset(source, member)
    stop = start + member.length
    chunks = (
        read_range(source, offset, min(_BYTES_PER_CHUNK, stop - offset))
        for offset in range(start, stop, _BYTES_PER_CHUNK)
    )
    crc = 0
    for chunk in (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ArchiveError("A member does not match its checksum")
