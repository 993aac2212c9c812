"""Serialize WARC records to bytes and recover valid records from corrupt archives."""

import base64
import hashlib
import io
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import BinaryIO

# Safely below Spark's size limit for a single value. Larger records are logged as corrupt ranges.
MAX_RECORD_BYTES = 2**30
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_ANY_START = re.compile(re.escape(_GZIP_START) + b"|" + _VERSION_LINE.pattern)
_LONGEST_START = len(b"WARC/0.17\r\n")
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.DOTALL)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13
# Gzip members are decompressed in segments of about this size. Only a few are cached in memory.
_SEGMENT_BYTES = 2**24
_HELD_SEGMENTS = 3


@dataclass(frozen=True)
class WarcRecord:
    """A validated record and its byte range in the archive (or that of its gzip member)."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """An archive byte range with no valid record, and the first validation check it failed."""

    start: int
    end: int
    reason: str


class _CorruptionError(Exception):
    """Raised when validation fails. The message is the reason code."""


class _GzipMember(io.RawIOBase):
    """A seekable view of a gzip member's decompressed content.

    ``size`` counts the decompressed bytes up to the member's ``end``, or up to the error recorded
    in ``damage``. An initial pass checkpoints the decompressor state before each segment, so
    reading from any position only requires decompressing one segment again.
    """

    def __init__(self, stream: BinaryIO, start: int) -> None:
        self._stream = stream
        self._position = 0
        self._marks = []
        self._held = {}
        self.size, self.end, self.damage = 0, start, None
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while not (decompressor.eof or self.damage):
            self._marks.append((self.size, self.end, decompressor.copy()))
            content, self.damage = self._inflate(len(self._marks) - 1, decompressor)
            self.size += len(content)
            self.end = stream.tell() - len(decompressor.unused_data)

    def content(self) -> BinaryIO:
        """Return the decompressed bytes as a buffered stream."""
        return (
            io.BytesIO(self._held[0])
            if len(self._marks) == 1
            else io.BufferedReader(self)
        )

    def source_of(self, position: int) -> int:
        """Return the archive offset of the last byte needed to decompress byte ``position``."""
        number = self._segment_of(position)
        decompressed_size, offset, _ = self._marks[number]
        for chunk in self._bytewise(number):
            if (decompressed_size := decompressed_size + len(chunk)) > position:
                break
            offset += 1
        return offset

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (0, self._position, self.size)[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        number = self._segment_of(self._position)
        segment_start, _, decompressor = self._marks[number]
        if number not in self._held:
            self._inflate(number, decompressor.copy())
        data = memoryview(self._held[number])[self._position - segment_start :][
            : len(buffer)
        ]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _segment_of(self, position: int) -> int:
        return (
            bisect_right(self._marks, position, key=lambda checkpoint: checkpoint[0])
            - 1
        )

    def _inflate(
        self, number: int, decompressor: "zlib._Decompress"
    ) -> tuple[bytes, str | None]:
        self._stream.seek(self._marks[number][1])
        content, error = io.BytesIO(), None
        try:
            while not decompressor.eof and content.tell() < _SEGMENT_BYTES:
                if not (compressed := self._stream.read(_READ_BYTES)):
                    error = "truncated"
                    break
                content.write(decompressor.decompress(compressed))
        except zlib.error:
            # The failed call discards its partial output, so recover it one byte at a time.
            content, error = io.BytesIO(), "bad_gzip"
            content.writelines(self._bytewise(number))
        if len(self._held) == _HELD_SEGMENTS:
            del self._held[next(iter(self._held))]
        self._held[number] = content.getvalue()
        return self._held[number], error

    def _bytewise(self, number: int) -> Iterator[bytes]:
        """Yield the output of each compressed byte from a segment's start until EOF or an error."""
        _, offset, decompressor = self._marks[number]
        decompressor = decompressor.copy()
        self._stream.seek(offset)
        with suppress(zlib.error):
            while not decompressor.eof and (byte := self._stream.read(1)):
                yield decompressor.decompress(byte)


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a WARC 1.1 record, omitting null fields and adding the block digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def recover_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in order.

    After a validation failure, scanning resumes at the next byte and continues to the next gzip
    member or version line that passes all checks. Every byte of the archive belongs to a record or
    a corrupt range. ``max_bytes`` limits the size of a record, not of a gzip member: only one
    record and a few decompressed segments are held in memory.

    For a truncated or corrupt member, valid records before the error are recovered. Gzip may
    detect corruption long after it occurs, so records in a corrupt member are accepted only if a
    block digest verifies them. If a corrupt member is a single record, that record is rejected.
    """
    return _scan_records(stream, max_bytes, _ANY_START)


def _scan_records(
    stream: BinaryIO, max_bytes: int, start_pattern: re.Pattern
) -> Iterator[WarcRecord | CorruptRange]:
    size = stream.seek(0, io.SEEK_END)
    position = 0
    corrupt_range = None
    while position < size:
        stream.seek(position)
        start_match = start_pattern.match(stream.read(_LONGEST_START))
        try:
            if start_match is None:
                raise _CorruptionError("no_record_start")
            if start_match[0] == _GZIP_START:
                items = _read_member(stream, position, max_bytes)
            else:
                items = [_read_record(stream, position, size, max_bytes)]
            for item in items:
                if corrupt_range:
                    yield replace(corrupt_range, end=position)
                yield item
                position, corrupt_range = item.end, None
        except _CorruptionError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_next_start(stream, position + 1, size, start_pattern)
    if corrupt_range:
        yield corrupt_range


def _find_next_start(
    stream: BinaryIO, position: int, size: int, start_pattern: re.Pattern
) -> int:
    for chunk_start in range(position, size, _READ_BYTES):
        stream.seek(chunk_start)
        start_match = start_pattern.search(stream.read(_READ_BYTES + _LONGEST_START))
        if start_match and start_match.start() < _READ_BYTES:
            return chunk_start + start_match.start()
    return size


def _read_member(
    stream: BinaryIO, start: int, max_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield a gzip member's records and corrupt ranges.

    Errors in the member itself are raised after its last valid record.
    """
    member = _GzipMember(stream, start)
    content = member.content()
    end = member.end
    valid_bytes = member.size

    def iter_items() -> Iterator[WarcRecord | CorruptRange]:
        for item in _scan_records(content, max_bytes, _VERSION_LINE):
            if member.damage == "bad_gzip" and isinstance(item, WarcRecord):
                algorithm, _ = _split_digest(item.fields.get("warc-block-digest", ""))
                if algorithm not in _DIGESTS or item.end - item.start == member.size:
                    item = CorruptRange(item.start, item.end, member.damage)
            yield item

    if member.damage:
        valid_bytes = max(
            (item.end for item in iter_items() if isinstance(item, WarcRecord)),
            default=0,
        )
    if not valid_bytes:
        raise _CorruptionError(member.damage or "no_record_start")
    if member.damage:
        end = member.source_of(valid_bytes - 1)
    for item in iter_items():
        if isinstance(item, CorruptRange) and item.end - item.start == member.size:
            raise _CorruptionError(item.reason)
        yield replace(item, start=start, end=end)
        if item.end == valid_bytes and member.damage:
            raise _CorruptionError(member.damage)


def _read_record(stream: BinaryIO, start: int, size: int, max_bytes: int) -> WarcRecord:
    stream.seek(start)
    stream.readline()
    fields = _read_header_fields(stream, start + _MAX_HEADER_BYTES)
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptionError("bad_header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptionError("bad_length")

    length = int(fields["content-length"])
    block_start = stream.tell()
    end = block_start + length + 4
    if end > size:
        raise _CorruptionError("truncated")
    stream.seek(end - 4)
    if stream.read(4) != b"\r\n\r\n":
        raise _CorruptionError("bad_length")
    if length > max_bytes:
        raise _CorruptionError("too_large")
    stream.seek(block_start)
    block = stream.read(length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptionError("bad_digest")
    return WarcRecord(start, end, fields, block)


def _read_header_fields(stream: BinaryIO, limit: int) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, None
    while (line := stream.readline(max(limit - stream.tell(), 0))) != b"\r\n":
        text = line.decode(errors="replace")
        if not text.endswith("\r\n"):
            raise _CorruptionError("bad_header")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t\r\n")
        elif field_match := _FIELD.fullmatch(text):
            name = field_match[1].lower()
            # A truncated header runs into the next record's header, producing a duplicate field.
            if name in fields and name in _REQUIRED_FIELDS:
                raise _CorruptionError("bad_header")
            fields[name] = field_match[2].strip(" \t\r\n")
        else:
            raise _CorruptionError("bad_header")
    return fields


def _split_digest(labelled_digest: str) -> tuple[str, str]:
    algorithm, _, digest = labelled_digest.lower().partition(":")
    return algorithm.replace("-", ""), digest


def _digest_matches(labelled_digest: str, data: bytes) -> bool:
    """Verify a hex or Base32 digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, expected = _split_digest(labelled_digest)
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
