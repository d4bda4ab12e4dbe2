"""Read and write WARC records (ISO 28500), uncompressed or with one gzip member per record.

Members written by this module store their length in a gzip extra field, which other readers ignore. This lets us
skip a record with a seek. Without the field, the block is decompressed in small chunks and discarded.
"""

import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header declaring one extra field, "ML", which holds the member length in eight bytes.
_SIZED_MEMBER = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00" + b"ML\x08\x00"
)
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER) + 8

_BLANK_LINE = b"\r\n\r\n"
_HEADER_STEP = 1 << 10
_BLOCK_STEP = 1 << 16
_LONGEST_HEADER = 1 << 26


def format_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member. Line breaks in headers are percent-encoded to prevent header injection."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record) % 2**32
    )
    return _SIZED_MEMBER + struct.pack("<Q", _SIZED_HEADER_BYTES + len(body)) + body


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """Split an HTTP message into its head and de-chunked payload. Return `(None, block)` if it has no head."""
    head, separator, body = block.partition(_BLANK_LINE)
    if not separator:
        return None, block
    if "chunked" in _parse_header_fields(head).get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    return head.decode(errors="replace"), body


class RecordReader:
    """Record reader for a seekable file. After reading a record's headers, call `read_block` or `skip_block`."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        self._pending = b""
        self._inflater = self._member_start = self._member_end = None
        # File offset of the current record; None if it starts in the middle of a gzip member.
        self._record_start = None
        self._block_length = 0

    def headers_between(self, start: int, end: int) -> Iterator[dict[str, str]]:
        """Yield the headers of each record whose offset, or that of its gzip member, is in `[start, end)`.

        Contiguous splits covering a file yield each record exactly once. Each split finds its first record
        heuristically, and the previous split, which knows the true boundary, validates it. A false match on an
        archive nested in a payload therefore raises an error instead of silently producing wrong records.
        """
        first_offset = self._seeming_start(start, end) if start else 0
        if first_offset is None:
            return
        self._jump(first_offset)
        while (headers := self.next_headers()) is not None and (
            self._record_start or 0
        ) < end:
            yield headers
        next_offset = None if headers is None else self._record_start
        if self._seeming_start(end, self._size) != next_offset:
            raise ValueError(
                f"a payload after byte {end} looks like a record, so this file cannot be split there"
            )

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers keyed by lowercase name, or None at EOF. Raise ValueError if corrupt."""
        head = bytearray(self._pending.lstrip(b"\r\n"))
        search_start, prev_member_start, self._record_start = (
            0,
            self._member_start,
            None,
        )
        while (end := head.find(_BLANK_LINE, search_start)) < 0:
            chunk = self._more(_HEADER_STEP)
            if not head and self._member_start != prev_member_start:
                self._record_start = self._member_start
            if not chunk and not head:
                return None
            if not chunk or len(head) > _LONGEST_HEADER:
                raise ValueError("a record's header does not end")
            search_start = max(len(head) - len(_BLANK_LINE), 0)
            head += chunk if head else chunk.lstrip(b"\r\n")
        if not self._compressed:
            self._record_start = self._file.tell() - len(head)
        headers, self._pending = _parse_header_fields(head[:end]), bytes(
            head[end + len(_BLANK_LINE) :]
        )
        if (
            not head.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError("this is not the start of a WARC record")
        self._block_length = int(headers["content-length"])
        if self._block_length.bit_length() > 63:
            raise ValueError("the record's length is impossible")
        return headers

    def read_block(self) -> bytes:
        """Read the current record's content block. If it ends a gzip member, the member's checksum is verified."""
        block = b"".join(self._block_pieces())
        while self._inflater and not self._pending.strip(b"\r\n"):
            self._pending = self._inflate(_HEADER_STEP)
        return block

    def skip_block(self) -> None:
        """Skip the current record's content block, seeking past it when possible."""
        unbuffered_bytes = self._block_length - len(self._pending)
        if self._member_end is not None:
            self._jump(self._member_end)
        elif not self._compressed and unbuffered_bytes > 0:
            self._jump(self._file.tell() + unbuffered_bytes)
        else:
            for _ in self._block_pieces():
                pass

    def _jump(self, position: int) -> None:
        if position > self._size:
            raise ValueError("the file ends within a record")
        self._file.seek(position)
        self._pending, self._inflater, self._member_start = b"", None, None

    def _seeming_start(self, start: int, end: int) -> int | None:
        """Return the first offset in `[start, end)` at which record headers can be parsed, or None."""
        magic = _GZIP_MAGIC if self._compressed else b"WARC/"
        for position in range(start, end, _BLOCK_STEP):
            self._file.seek(position)
            window = self._file.read(min(_BLOCK_STEP, end - position) + len(magic) - 1)
            offset = -1
            while (offset := window.find(magic, offset + 1)) >= 0:
                self._jump(position + offset)
                with suppress(ValueError, zlib.error):
                    if self.next_headers() and self._record_start == position + offset:
                        return position + offset
        return None

    def _block_pieces(self):
        remaining = self._block_length
        while remaining > len(self._pending):
            yield self._pending
            remaining -= len(self._pending)
            self._pending = self._more(_BLOCK_STEP)
            if not self._pending:
                raise ValueError("the file ends within a record")
        last_chunk, self._pending = self._pending[:remaining], self._pending[remaining:]
        yield last_chunk

    def _more(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` of uncompressed content. The result is empty only at EOF."""
        if not self._compressed:
            return self._file.read(max_bytes)
        while self._inflater or self._open_member():
            if content := self._inflate(max_bytes):
                return content
        return b""

    def _inflate(self, max_bytes: int) -> bytes:
        deflated = self._inflater.unconsumed_tail or self._file.read(4 * _HEADER_STEP)
        content = self._inflater.decompress(deflated, max_bytes)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), 1)
            self._inflater = None
        elif not deflated and not content:
            raise ValueError("the file ends within a record")
        return content

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        self._file.seek(start)
        length = (
            int.from_bytes(header[len(_SIZED_MEMBER) :], "little")
            if header.startswith(_SIZED_MEMBER)
            else 0
        )
        self._member_start, self._member_end = start, start + length if length else None
        self._inflater = zlib.decompressobj(wbits=31) if header else None
        return bool(header)


def _parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines and comma-joining repeated fields."""
    fields = {}
    for line in (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if parsing fails, as some crawlers store it already decoded."""
    chunks, offset = [], 0
    try:
        while (
            size := int(
                body[offset : (end := body.index(b"\r\n", offset))].partition(b";")[0],
                16,
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            offset = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)
