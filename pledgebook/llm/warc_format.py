"""WARC (ISO 28500) record serialization and a reader that recovers from corrupt data."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

GZIP_WBITS = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Headers, blocks and decompressed gzip members over these limits are treated as corrupt.
MAX_HEADER_BYTES = 2**22
MAX_RECORD_BYTES = 2**30
# Longer corrupt regions are reported as multiple consecutive ranges.
MAX_GAP_BYTES = 2**22

_VERSION = re.compile(rb"WARC/\d\.\d{1,7}\r\n")
_HEADER_END = re.compile(BLANK_LINE)
_RESYNC_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION.pattern)
_MAX_MARKER_LENGTH = 16
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"([\w-]+):([^\r\n]*)")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_DECOMPRESS_CHUNK_SIZE = 2**13


class Record(NamedTuple):
    """A validated WARC record and its byte range in the source file."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        is_http |= self.fields["warc-type"] == "response" and self.block.startswith(
            b"HTTP/"
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error at the start of the corruption.

    Inside an intact gzip member, ``content`` is decompressed and the range covers the whole member.
    """

    start: int
    end: int
    reason: str
    content: bytes


class _CorruptRecordError(Exception):
    pass


class _StreamBuffer:
    """A lazily filled sliding buffer that begins at ``start`` and uses absolute stream offsets."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.start = 0

    def reach(self, end: int) -> int:
        """Buffer up to ``end`` and return that offset, or the end of the stream if it is earlier."""
        while self.start + len(self._held) < end:
            if (chunk := next(self._chunks, None)) is None:
                return self.start + len(self._held)
            self._held += chunk
        return end

    def take(self, start: int, size: int) -> bytes:
        end = self.reach(start + size)
        return bytes(memoryview(self._held)[start - self.start : end - self.start])

    def find(self, pattern: re.Pattern[bytes], start: int, limit: int) -> int:
        """Return the offset of the next match, capped at ``limit`` or the end of the stream."""
        end = self.reach(limit + _MAX_MARKER_LENGTH)
        match = pattern.search(self._held, start - self.start, end - self.start)
        return min(self.start + match.start() if match else end, limit)

    def release(self, end: int) -> None:
        del self._held[: end - self.start]
        self.start = end

    def give_up(self, end: int, reason: str) -> CorruptRange:
        corrupt_range = CorruptRange(
            self.start, end, reason, self.take(self.start, end - self.start)
        )
        self.release(end)
        return corrupt_range


def compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and length. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def recover_records(
    archive: bytes | Iterable[bytes],
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records of a plain or gzipped archive and the corrupt ranges between them.

    After a validation error, the reader resyncs at the next gzip member or version line that parses.
    Every input byte belongs to a record or a corrupt range. The archive may be split into chunks at
    arbitrary offsets; only the current record and a few megabytes around it are kept in memory.
    """
    window = _StreamBuffer([archive] if isinstance(archive, bytes) else archive)
    position, reason = 0, None
    while window.reach(position + 1) > position:
        try:
            read = (
                _read_gzip_member
                if window.take(position, len(GZIP_MAGIC)) == GZIP_MAGIC
                else _read_record
            )
            results, end = read(window, position)
        except _CorruptRecordError as error:
            reason, limit = reason or str(error), window.start + MAX_GAP_BYTES
            position = window.find(_RESYNC_PATTERN, position + 1, limit)
            if position == limit:
                yield window.give_up(position, reason)
            continue
        if position > window.start:
            yield window.give_up(position, reason)
        window.release(end)
        yield from results
        position, reason = end, None
    if position > window.start:
        yield window.give_up(position, reason)


def _read_gzip_member(
    window: _StreamBuffer, start: int
) -> tuple[list[Record | CorruptRange], int]:
    """Return a gzip member's parsed items, each with the member's byte range, and its end offset."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = []
    size = 0
    position = start
    while not decompressor.eof:
        chunk = window.take(position, _DECOMPRESS_CHUNK_SIZE)
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        position = position + len(chunk)
        size = size + len(parts[-1])
        if size > MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized gzip member")
    end = position - len(decompressor.unused_data)
    if size and not _VERSION.match(_StreamBuffer(parts).take(0, _MAX_MARKER_LENGTH)):
        raise _CorruptRecordError("no version line")
    return [
        result._replace(start=start, end=end) for result in recover_records(parts)
    ], end


def _read_record(window: _StreamBuffer, start: int) -> tuple[list[Record], int]:
    version = _VERSION.match(window.take(start, _MAX_MARKER_LENGTH))
    if not version:
        raise _CorruptRecordError("no version line")
    header_end = window.find(_HEADER_END, start, start + MAX_HEADER_BYTES)
    if window.take(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("unterminated header")
    header = window.take(start, header_end - start)
    fields = _parse_header_fields(header[version.end() :].decode(errors="replace"))
    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("oversized block")
    if window.take(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("block does not end at its length")
    block = window.take(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest mismatch")
    end = block_start + length + len(BLANK_LINE)
    return [Record(start, end, fields, block)], end


def _parse_header_fields(header: str) -> dict[str, str]:
    """Parse fields, keyed by lowercase name. A duplicate mandatory field indicates merged headers."""
    fields = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", header).split("\r\n"):
        field = _HEADER_FIELD_PATTERN.fullmatch(line)
        if (
            not field
            or (name := field[1].lower()) in _MANDATORY_FIELDS
            and name in fields
        ):
            raise _CorruptRecordError("malformed header")
        fields[name] = field[2].strip()
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,15}", fields["content-length"]
    ):
        raise _CorruptRecordError("missing or invalid mandatory field")
    return fields


def _digest_matches(label: str, block: bytes) -> bool:
    """Return whether a hex or Base32 digest matches the block. Unknown algorithms always pass."""
    algorithm, _, expected = label.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
