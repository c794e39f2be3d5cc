"""Serialize and parse gzip-per-record WARC 1.1 files (ISO 28500), with splittable reads from any byte offset."""

import base64
import hashlib
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data, such as a nested archive, verbatim in blocks of at most this size.
MAX_STORED_BLOCK_BYTES = 65535
WINDOW_BYTES = 2**20
STEP_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Span(NamedTuple):
    """The byte range and records of a gzip member. Corrupt ranges and oversized members have no records."""

    start: int
    end: int
    records: list[Record]


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, adding the block's digest and length to the header."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_FORMAT
    )


def parse_records(content: bytes) -> list[Record]:
    """Parse ``content`` into records. Return an empty list if any part of it is malformed."""
    records, start = [], 0
    while start < len(content):
        header_end = content.find(BLANK_LINE, start)
        if header_end < 0 or not content.startswith(VERSION_PREFIX, start):
            return []
        unfolded = (
            content[start:header_end]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if (
            "warc-type" not in fields
            or not fields.get("content-length", "").isdecimal()
        ):
            return []
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(BLANK_LINE, block_end):
            return []
        records.append(Record(fields, content[block_start:block_end]))
        start = block_end + len(BLANK_LINE)
    return records


class Archive:
    """A splittable reader for a ``.warc.gz`` file that holds one gzip member in memory at a time."""

    def __init__(self, file: pa.NativeFile, max_member_bytes: int):
        self._file = file
        self._size = file.size()
        self._max_member_bytes = max_member_bytes
        self._window_start, self._window = 0, b""

    def spans(self, start: int, end: int) -> Iterator[Span]:
        """Yield a span for each member that starts in the byte range, reading each member in full.

        Strictly, a range is read from its first entry point (sync point) up to that of the next range. Ranges that
        partition a file therefore assign every byte to exactly one span, regardless of the split boundaries. After
        corrupt data, reading resumes at the next valid member.
        """
        offset = self._first(self._is_entry_point, start, end) if start else 0
        if offset >= end:
            return
        while offset < end or not self._is_entry_point(offset):
            span = self._member(offset) or Span(
                offset, self._first(self._member, offset + 1, self._size), []
            )
            yield span
            offset = span.end

    def _first(self, is_valid: Callable[[int], object], start: int, end: int) -> int:
        """Return the first gzip magic offset in the range that passes ``is_valid``, or ``end`` if there is none."""
        for chunk_start in range(start, end, STEP_BYTES):
            chunk = self._read(
                chunk_start, min(STEP_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
                if is_valid(chunk_start + match_index):
                    return chunk_start + match_index
        return end

    def _is_entry_point(self, start: int) -> bool:
        """Check that consecutive valid members run from ``start`` to EOF, or too far to be a nested archive."""
        offset = start
        while offset < self._size and offset - start <= MAX_STORED_BLOCK_BYTES:
            if not (member := self._member(offset)):
                return False
            offset = member.end
        return True

    def _member(self, start: int) -> Span | None:
        """Read the gzip member at ``start``. Return None if it is missing, corrupt or holds incomplete records."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, STEP_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if len(content) <= self._max_member_bytes:
                content += decompressed
            if not compressed or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
            offset += len(compressed)
        end = offset - len(decompressor.unused_data)
        if len(content) > self._max_member_bytes:
            return Span(start, end, [])
        records = parse_records(bytes(content))
        return Span(start, end, records) if records else None

    def _read(self, start: int, num_bytes: int) -> bytes:
        end = min(start + num_bytes, self._size)
        if (
            start < end
            and not self._window_start
            <= start
            < end
            <= self._window_start + len(self._window)
        ):
            self._window_start, self._window = start, self._file.read_at(
                min(WINDOW_BYTES, self._size - start), start
            )
        return self._window[start - self._window_start : end - self._window_start]
