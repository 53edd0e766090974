"""Byte-range reads of a ZIP file: its central directory, its members, or a slice of an uncompressed member.

Record layouts follow the ZIP specification (APPNOTE), including its ZIP64 extensions.
"""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8
GZIP_FORMAT, RAW_DEFLATE = 31, -15
READ_BYTES = 1 << 20
# Hadoop-style URI schemes of the file systems that PyArrow can open.
SUPPORTED_SCHEMES = (
    "abfs",
    "abfss",
    "file",
    "gs",
    "hdfs",
    "s3",
    "s3a",
    "s3n",
    "viewfs",
)


class _RecordFormat(NamedTuple):
    """A fixed-size ZIP record type: its signature and a ``struct`` format string that skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, buffer: bytes, offset: int = 0) -> tuple:
        if not buffer.startswith(self.signature, offset) or offset + self.size > len(
            buffer
        ):
            raise ValueError(
                f"The archive is damaged: a ZIP record {self.signature!r} is not where it should be."
            )
        return struct.unpack_from(self.layout, buffer, offset)


_END_OF_CENTRAL_DIR = _RecordFormat(b"PK\5\6", "<10xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\6\7", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordFormat(b"PK\6\6", "<32xQQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\1\2", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\3\4", "<26xHH")
_ZIP64_FIELD = 1
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_IS_ENCRYPTED, _HAS_UTF8_NAME = 1 << 0, 1 << 11


class ZipMember(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_size: int


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or an unescaped Hadoop-style URI to a file system and the path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def open_random_access(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_file_system(path)
    return fs.open_input_file(fs_path)


def members(file: pa.NativeFile) -> list[ZipMember]:
    """List the members in the central directory. Only the file's tail and the directory itself are read."""
    n_members, size, offset = _locate_central_directory(file)
    directory = read_exactly(file, offset, size)
    pos = 0
    entries = []
    for _ in range(n_members):
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_HEADER.fields(directory, pos)
        )
        name_start = pos + _CENTRAL_HEADER.size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _HAS_UTF8_NAME else "cp437"
        )
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"The ZIP member {name} is encrypted.")
        zip64_values = _parse_zip64_extra(directory[name_end : name_end + lengths[1]])
        _, stored_size, header_offset = (
            zip64_values.pop(0) if value == _SEE_ZIP64_FIELD and zip64_values else value
            for value in (uncompressed_size, stored_size, header_offset)
        )
        entries.append(ZipMember(name, method, header_offset, stored_size))
        pos = name_start + sum(lengths)
    return entries


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Read a member's data offset from its local header, whose extra fields may differ from the central directory's."""
    header = read_exactly(file, member.header_offset, _LOCAL_HEADER.size)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.fields(header))


def content(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The ZIP member {member.name} uses the unsupported compression method {member.method}."
        )
    start = read_data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        read_exactly(file, offset, min(READ_BYTES, end - offset))
        for offset in range(start, end, READ_BYTES)
    )
    return chunks if member.method == STORED else decompress_chunks(chunks, RAW_DEFLATE)


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise ValueError(f"The archive ends before byte {offset + size}.")
    return file.read_at(size, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIR.size + _LONGEST_COMMENT
    )
    tail = read_exactly(file, file.size() - tail_size, tail_size)
    # The signature may also occur inside the archive comment; the real record is the one whose comment ends at EOF.
    pos = max(len(tail) - _END_OF_CENTRAL_DIR.size + 1, 0)
    while (
        pos := tail.rfind(
            _END_OF_CENTRAL_DIR.signature,
            0,
            pos + len(_END_OF_CENTRAL_DIR.signature) - 1,
        )
    ) >= 0:
        n_members, size, offset, comment_length = _END_OF_CENTRAL_DIR.fields(tail, pos)
        if pos + _END_OF_CENTRAL_DIR.size + comment_length != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            (record_offset,) = _ZIP64_LOCATOR.fields(tail, locator_pos)
            return _ZIP64_END_OF_CENTRAL_DIR.fields(
                read_exactly(file, record_offset, _ZIP64_END_OF_CENTRAL_DIR.size)
            )
        return n_members, size, offset
    raise ValueError("The file has no ZIP directory; it may have been cut short.")


def _parse_zip64_extra(extra_fields: bytes) -> list[int]:
    pos = 0
    while pos + 4 <= len(extra_fields):
        header_id, size = struct.unpack_from("<HH", extra_fields, pos)
        if header_id == _ZIP64_FIELD:
            return list(struct.unpack_from(f"<{size // 8}Q", extra_fields, pos + 4))
        pos += 4 + size
    return []
