"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_LINE_BYTES = 1 << 24
_RECORD_END = b"\r\n\r\n"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when a malformed record at ``offset`` prevents reading the rest of an archive."""

    def __init__(self, reason: str, offset: int = 0) -> None:
        super().__init__(reason)
        self.offset = offset


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names. Its content block is ``http_head + payload``."""

    offset: int
    headers: dict[str, str]
    http_head: bytes
    payload: bytes

    def digest_fault(self) -> str | None:
        """Return an error message for the first digest mismatch, or None if there is none.

        The payload digest of a revisit record is skipped because its payload is stored elsewhere.
        """
        parts_to_verify = {"block": self.http_head + self.payload}
        if self.headers.get("warc-type") != "revisit":
            parts_to_verify["payload"] = self.payload
        for part, data in parts_to_verify.items():
            declared_digest = self.headers.get(f"warc-{part}-digest")
            if declared_digest and not _digest_matches(declared_digest, data):
                return f"the {part} does not have the digest {declared_digest}"
        return None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def gzip_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding content length and block digest headers."""
    computed_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **computed_headers}.items()
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    record = f"WARC/1.1\r\n{fields}\r\n".encode() + block + _RECORD_END
    return compressor.compress(record) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in file order, holding only one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.start_next():
        offset = reader.offset
        try:
            record = _parse_record(io.BufferedReader(_GzipMemberStream(reader)), offset)
        except (WarcError, zlib.error) as error:
            raise WarcError(str(error), offset) from error
        yield record


class _GzipMemberReader:
    """Incrementally decompresses a multi-member gzip file, stopping at each member boundary."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream, self._pending = stream, b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def start_next(self) -> bool:
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._pending = self._pending or self._stream.read(_CHUNK_BYTES)
        return bool(self._pending)

    def inflate(self, max_bytes: int) -> bytes:
        inflater, data = self._inflater, b""
        while not (data or inflater.eof):
            compressed = self._pending or self._stream.read(_CHUNK_BYTES)
            data = inflater.decompress(compressed, max_bytes)
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.offset += len(compressed) - len(self._pending)
            if not (compressed or data or inflater.eof):
                raise WarcError("the file ends within a gzip member")
        return data


class _GzipMemberStream(io.RawIOBase):
    """A read-only file-like view of the current gzip member."""

    def __init__(self, reader: _GzipMemberReader) -> None:
        self._members = reader

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._members.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _parse_record(member: BinaryIO, offset: int) -> Record:
    if not member.readline(_MAX_HEADER_LINE_BYTES).startswith(b"WARC/"):
        raise WarcError("a member does not begin with a WARC version")
    headers = _parse_headers(member)
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise WarcError("a record has no valid Content-Length")
    # Read in chunks so a bad Content-Length cannot allocate more than the member's actual size.
    chunks = []
    remaining_bytes = int(headers["content-length"])
    while chunk := member.read(min(remaining_bytes, _CHUNK_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise WarcError("a member does not end where its Content-Length says")

    block, header_size = b"".join(chunks), 0
    if headers.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEADER_END_PATTERN.search(block)
        header_size = header_end.end() if header_end else len(block)
    return Record(offset, headers, block[:header_size], block[header_size:])


def _parse_headers(member: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := member.readline(_MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip(" \t")
        else:
            raise WarcError("a header line has no name")
    return headers


def _digest_matches(declared_digest: str, data: bytes) -> bool:
    algorithm, _, value = declared_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
