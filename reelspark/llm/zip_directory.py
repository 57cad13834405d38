"""Locate and read ZIP members with range reads, using the central directory. Supports ZIP64."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Record signatures and struct formats from the ZIP specification. Unused fields are skipped as pad bytes (`x`).
_END_RECORD = b"PK\x05\x06", "<4s6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<4s28xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_UTF8_FLAG = 0x800
_LONGEST_COMMENT = 0xFFFF
STORED, DEFLATED = 0, 8

_READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A ZIP entry whose data, compressed with `method`, occupies `size` bytes from offset `start`."""

    name: str
    method: int
    start: int
    size: int


def _record_size(spec: tuple[bytes, str]) -> int:
    return struct.calcsize(spec[1])


def _unpack_fields(spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    if not data.startswith(spec[0], offset) or len(data) < offset + _record_size(spec):
        raise ValueError(f"The ZIP file is damaged: a record {spec[0]!r} is missing.")
    return struct.unpack_from(spec[1], data, offset)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset from the end record whose comment ends at EOF."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END_RECORD) + _LONGEST_COMMENT,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = tail.rfind(
        _END_RECORD[0], 0, max(len(tail) - _record_size(_END_RECORD) + 4, 0)
    )
    while eocd_offset >= 0 and eocd_offset + _record_size(_END_RECORD) + _unpack_fields(
        _END_RECORD, tail, eocd_offset
    )[-1] != len(tail):
        eocd_offset = tail.rfind(_END_RECORD[0], 0, eocd_offset)
    if eocd_offset < 0:
        raise ValueError("This is not a complete ZIP file.")
    locator_offset = eocd_offset - _record_size(_ZIP64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        return _unpack_fields(
            _ZIP64_END_RECORD,
            file.read_at(
                _record_size(_ZIP64_END_RECORD),
                *_unpack_fields(_ZIP64_LOCATOR, tail, locator_offset),
            ),
        )
    return _unpack_fields(_END_RECORD, tail, eocd_offset)[:3]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace overflow sentinels in `values` with the 64-bit values listed, in order, in the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    num_entries, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(num_entries):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack_fields(_CENTRAL_HEADER, directory, pos)
        )
        name_start = pos + _record_size(_CENTRAL_HEADER)
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        local_lengths = _unpack_fields(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
            compressed_size,
        )
        pos = name_start + sum(lengths)


def _decompress(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the non-empty lines of a stored or deflated member, reading 1 MiB at a time and gunzipping `.gz` files."""
    end = member.start + member.size
    chunks = (
        file.read_at(min(_READ_BYTES, end - pos), pos)
        for pos in range(member.start, end, _READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise ValueError(f"{member.name} is neither stored nor deflated.")
    partial_line = b""
    for chunk in (
        _decompress(chunks, 16 + zlib.MAX_WBITS)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(None, lines)
    if partial_line:
        yield partial_line
