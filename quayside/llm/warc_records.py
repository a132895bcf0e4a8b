"""Encoding and parsing of WARC records (ISO 28500), used by the ``warc`` data source within tasks.

Each record is written as a gzip member whose header stores the member's length in the ``sl`` extra field,
following GNU Wget. This lets a reader seek past a record without decompressing it.
"""

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate, FEXTRA flag, no mtime, unknown OS, then a 12-byte extra field with 8 bytes of data.
_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_HEADER_BYTES = len(_MEMBER_PREFIX) + 8
_MEMBER_TRAILER_BYTES = 8
_MAX_LINE_BYTES = 1 << 24
_READ_AHEAD_BYTES = 1024
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated mid-record or contains data that is not a valid record."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as one gzip member. Control characters in headers are percent-encoded to prevent header injection."""
    fields = {
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        **headers,
        "Content-Length": str(len(block)),
    }
    lines = [
        _CONTROL_CHAR_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}"
        )
        for name, value in fields.items()
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II",
        _MEMBER_HEADER_BYTES + len(compressed) + _MEMBER_TRAILER_BYTES,
        len(record),
    )
    return (
        _MEMBER_PREFIX
        + lengths
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    A block that is not read before advancing to the next record is skipped: by seeking if the file is
    uncompressed or the gzip member declares its length, and otherwise by decompressing it in small chunks.
    """
    while True:
        start = file.tell()
        gzip_header = file.read(_MEMBER_HEADER_BYTES)
        if not (
            gzip_header[:4] == _MEMBER_PREFIX[:4]
            and gzip_header[10:-8] == _MEMBER_PREFIX[10:]
        ):
            break
        (member_size,) = struct.unpack_from("<I", gzip_header, len(_MEMBER_PREFIX))
        if member_size < _MEMBER_HEADER_BYTES + _MEMBER_TRAILER_BYTES:
            raise CorruptArchiveError(
                f"the member at byte {start} states an impossible length"
            )
        member = io.BufferedReader(_Inflater(file), _READ_AHEAD_BYTES)
        if headers := _read_headers(member):
            yield headers, _make_block_reader(member, headers)
        _checked_seek(file, start + member_size)

    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file) if gzip_header.startswith(_GZIP_MAGIC) else file
    )
    while headers := _read_headers(stream):
        block_end = stream.tell() + int(headers["content-length"])
        yield headers, _make_block_reader(stream, headers)
        _checked_seek(stream, block_end)


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. The head is None for non-HTTP blocks."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head_end = (
        match.end() if (match := _BLANK_LINE_PATTERN.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def labelled_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _Inflater(io.RawIOBase):
    """Lazily decompresses a single deflate stream as it is read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(len(buffer))
            if decompressed := self._state.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise CorruptArchiveError("the file ends within a gzip member")
        return 0


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers, or None at EOF. Folded lines are joined by spaces, repeated headers by commas."""
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
    headers, name = {}, None
    while (
        header_line := stream.readline(_MAX_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if header_line[0] in " \t" and name:
            headers[name] += f" {header_line.strip()}"
        else:
            name, _, value = header_line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return headers


def _make_block_reader(
    stream: BinaryIO, headers: Mapping[str, str]
) -> Callable[[], bytes]:
    def read_block() -> bytes:
        size = int(headers["content-length"])
        if len(block := stream.read(size)) < size:
            raise CorruptArchiveError("the file ends within a record")
        return block

    return read_block


def _checked_seek(stream: BinaryIO, position: int) -> None:
    """Seek to ``position`` and raise if it is past EOF, which ``seek`` alone does not detect."""
    if stream.tell() != position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise CorruptArchiveError("the file ends within a record")
