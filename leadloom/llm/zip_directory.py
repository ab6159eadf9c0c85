"""List the members of a ZIP or ZIP64 file by reading only its central directory."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED = 0
DEFLATED = 8

# ZIP record signatures and layouts. Unused fields are skipped.
_END_RECORD = (b"PK\x05\x06", struct.Struct("<4x8xIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<4x4xQ4x"))
_ZIP64_END_RECORD = (b"PK\x06\x06", struct.Struct("<4x36xQQ"))
_DIRECTORY_ENTRY = (b"PK\x01\x02", struct.Struct("<4x4xHH8xIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<4x22xHH"))
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG = 0x0001
_UTF8_FLAG = 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF


class ZipMember(NamedTuple):
    """A file within the archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. Reads the local header, whose length is not in the directory."""
        fixed_size = _LOCAL_HEADER[1].size
        name_length, extra_length = _unpack(
            _LOCAL_HEADER, file.read_at(fixed_size, self.header_offset)
        )
        return self.header_offset + fixed_size + name_length + extra_length


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries. Raises ``ValueError`` for a corrupt or encrypted file."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        flags, method, size, raw_size, *lengths, offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_pos = pos + _DIRECTORY_ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The member {name} is encrypted")
        _, size, offset = _resolve_zip64_values(
            [raw_size, size, offset], directory[extra_pos : extra_pos + lengths[1]]
        )
        yield ZipMember(name, method, size, offset)
        pos = name_pos + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    end_size = _END_RECORD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    pos = tail.rfind(_END_RECORD[0])
    while pos >= 0 and (
        pos + end_size > len(tail)
        or pos + end_size + _unpack(_END_RECORD, tail, pos)[2] != len(tail)
    ):
        pos = tail.rfind(_END_RECORD[0], 0, pos)
    if pos < 0:
        raise ValueError("There is no ZIP directory at the end of the file")
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (zip64_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack(
            _ZIP64_END_RECORD, file.read_at(_ZIP64_END_RECORD[1].size, zip64_offset)
        )
    return _unpack(_END_RECORD, tail, pos)[:2]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels in ``values`` with the values from the entry's ZIP64 extra field."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    raise ValueError("A directory entry lacks its ZIP64 field")


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ValueError(f"Expected a ZIP record with the signature {signature!r}")
    return layout.unpack_from(data, offset)
