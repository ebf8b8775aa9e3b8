"""Locate the members of a ZIP or ZIP64 file by reading only its directory records."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: a {self.signature!r} record is missing or cut off"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# ZIP record layouts. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\5\6", "<H4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\6\6", "<12xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\1\2", "<4xHH4xIIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\3\4", "<22xHH")
_MAX_COMMENT_LENGTH = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

_READ_CHUNK_BYTES = 1 << 18


class ZipMember(NamedTuple):
    """A ZIP entry with ``length`` bytes of data after its local header at ``header_offset``."""

    name: str
    method: int
    crc: int
    length: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the central directory's members. Raise ValueError for corrupt or unsupported files."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(num_entries):
        (
            flags,
            method,
            crc,
            length,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_HEADER.unpack(directory, pos)
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[pos + name_size : pos + name_size + extra_size]
        _, length, header_offset = _resolve_zip64_values(
            extra, [uncompressed_size, length, header_offset]
        )
        members.append(ZipMember(name, method, crc, length, header_offset))
        pos += name_size + extra_size + comment_size
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the member's data offset. Its local and central headers may differ in size."""
    header = file.read_at(_LOCAL_FILE_HEADER.size, member.header_offset)
    return (
        member.header_offset
        + _LOCAL_FILE_HEADER.size
        + sum(_LOCAL_FILE_HEADER.unpack(header))
    )


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported ZIP method {member.method}"
        )
    start, crc = get_data_offset(file, member), 0
    decode = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    for offset in range(0, member.length, _READ_CHUNK_BYTES):
        chunk = decode(
            file.read_at(min(_READ_CHUNK_BYTES, member.length - offset), start + offset)
        )
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"damaged ZIP file: {member.name} fails its checksum")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_pos = _find_end_record(tail)
    disk, num_entries, size, offset, _ = _EOCD.unpack(tail, eocd_pos)
    locator_pos = eocd_pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        (zip64_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
        disk, num_entries, size, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_offset)
        )
    if disk:
        raise ValueError("ZIP files in several parts are not supported")
    if offset + size > file.size():
        raise ValueError("damaged ZIP file: its directory lies beyond its end")
    return num_entries, size, offset


def _find_end_record(tail: bytes) -> int:
    """Return the position of the end of central directory (EOCD) record in ``tail``.

    The signature may also occur in the comment, so only accept a record whose comment ends at EOF.
    """
    pos = len(tail)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        trailing_size = len(tail) - pos - _EOCD.size
        if trailing_size >= 0 and _EOCD.unpack(tail, pos)[-1] == trailing_size:
            return pos
    raise ValueError("not a ZIP file, or one that was cut off")


def _resolve_zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{num_sentinels}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
