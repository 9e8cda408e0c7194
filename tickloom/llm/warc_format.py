"""Serialize and parse compressed WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_CHUNK_BYTES = 1 << 14
_MAX_LINE_BYTES = 1 << 20
_COMPRESSION_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


@dataclass
class Record:
    """A record parsed from the gzip member at ``offset``. Header names are lowercase; ``fault`` is None if valid."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def build_header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def compute_digest(data: bytes) -> str:
    """Compute a digest in the conventional WARC format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest into its algorithm and value. Raise ValueError for any other format."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record into one gzip member, adding the block's length and digest to the header ``fields``."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        build_header_block("WARC/1.1", fields) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order, holding one in memory at a time.

    Corrupt data yields a record with ``fault`` set, and reading resumes at the next gzip member.
    """
    offset = 0
    while file.seek(offset) == offset and file.read(1):
        member = _GzipMemberReader(file, offset)
        try:
            yield from _read_member_records(
                io.BufferedReader(member, _CHUNK_BYTES), offset
            )
            offset = member.end
        except (zlib.error, EOFError) as error:
            yield Record(
                offset, fault="truncated" if isinstance(error, EOFError) else "bad_gzip"
            )
            offset = _find_next_member(file, offset + 1)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        file.seek(offset)

    @property
    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise EOFError
        return 0


def _read_member_records(stream: io.BufferedReader, offset: int) -> Iterator[Record]:
    while version := stream.readline(_MAX_LINE_BYTES):
        headers = _read_fields(stream) if version.startswith(b"WARC/") else {}
        length = parse_content_length(headers)
        block = _read_up_to(stream, length or 0)
        if len(block) != length or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            while stream.read(_CHUNK_BYTES):
                pass
            yield Record(offset, headers, fault="bad_framing")
            return
        # Peek to trigger gzip checksum validation, so a corrupt record fails before it is yielded.
        stream.peek(1)
        yield _verify_record(Record(offset, headers), block)


def parse_content_length(headers: Mapping[str, str]) -> int | None:
    """Return Content-Length as an integer, or None if it is missing or invalid."""
    length = headers.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _verify_record(record: Record, block: bytes) -> Record:
    """Parse any HTTP header and verify the digests. A revisit's payload digest refers to the original record."""
    body = io.BytesIO(block)
    if record.headers.get("content-type", "").startswith("application/http"):
        body.readline()
        record.http_headers = _read_fields(body)
    if record.headers.get("warc-type") != "revisit":
        record.payload = body.read()
    if not _digest_matches(record.headers.get("warc-block-digest"), block):
        record.fault = "bad_block_digest"
    elif not _digest_matches(record.headers.get("warc-payload-digest"), record.payload):
        record.fault = "bad_payload_digest"
    return record


def _digest_matches(expected_digest: str | None, data: bytes | None) -> bool:
    if expected_digest is None:
        return True
    try:
        algorithm, value = parse_digest(expected_digest)
        return data is None or hashlib.new(algorithm, data).digest() == value
    except (ValueError, TypeError):
        return False


def _find_next_member(file: BinaryIO, offset: int) -> int:
    """Return the offset of the next candidate gzip header, or the end of the file if there is none."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(chunk) < _CHUNK_BYTES:
            return offset + len(chunk)
        offset += _CHUNK_BYTES - len(_GZIP_MAGIC) + 1
