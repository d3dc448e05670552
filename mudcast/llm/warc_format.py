"""The bytes of single WARC records (ISO 28500), as tasks write and read them."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, headers map<string, string>, http_head string, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
READ_CHUNK_BYTES = 1 << 24
INFLATE_CHUNK_BYTES = 1 << 13


def digest(data: bytes) -> str:
    """The SHA-1 of ``data`` in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def escape_uri(url: str) -> str:
    """``url`` with the characters escaped that would break a header line."""
    return UNSAFE_URI_CHAR_PATTERN.sub(lambda found: quote(found[0]), url)


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member. Most records are tiny, and setting up large tables would be their main cost."""
    stream = zlib.compressobj(
        1, wbits=31, memLevel=min(max(len(data).bit_length() - 6, 1), 8)
    )
    return stream.compress(data) + stream.flush()


def gzip_record(headers: dict[str, Any], block: bytes) -> bytes:
    """One record as a gzip member of its own. Headers whose value is None are left out."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip_member(b"".join((head, block, b"\r\n\r\n")))


class _GzipMemberReader(io.RawIOBase):
    """The bytes inside a row of gzip members. Damage raises only after all before it has been read."""

    def __init__(self, content: bytes):
        self.source = io.BytesIO(content)
        self.pending = b""
        self.member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self.pending or self.source.read(INFLATE_CHUNK_BYTES)
        ) or self.member:
            member = self.member or zlib.decompressobj(wbits=31)
            data = member.decompress(compressed, len(buffer))
            self.pending, self.member = (
                (member.unused_data, None)
                if member.eof
                else (member.unconsumed_tail, member)
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and self.member:
                raise EOFError("the file ends inside a gzip member")
        return 0


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """The headers by lower-case name; the values of a repeated or folded one are joined by spaces."""
    headers, name = {}, ""
    for raw in stream:
        line = raw.decode(errors="replace").rstrip("\r\n")
        if not line:
            return headers
        if line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        value = line.strip(" \t")
        headers[name] = f"{headers[name]} {value}" if headers.get(name) else value
    raise EOFError("the file ends inside a header")


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read in steps, so that a false length cannot claim more memory than the file has bytes."""
    parts = []
    while length:
        parts.append(stream.read(min(length, READ_CHUNK_BYTES)))
        if not parts[-1]:
            raise EOFError("the file ends inside a record")
        length -= len(parts[-1])
    return b"".join(parts)


def _record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, *body = BLANK_LINE_PATTERN.split(block, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    return {
        "record_id": headers.pop("warc-record-id", None),
        "record_type": headers.pop("warc-type", None),
        "target_uri": headers.pop("warc-target-uri", None),
        "date": headers.pop("warc-date", None),
        "concurrent_to": headers.pop("warc-concurrent-to", "").split(),
        "refers_to": headers.pop("warc-refers-to", None),
        "headers": headers,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }


def parse_records(content: bytes) -> Iterator[dict[str, Any]]:
    """The records of a plain or gzipped archive. Each damaged stretch gives one record with only an ``error``."""
    stream = (
        io.BufferedReader(_GzipMemberReader(content), 1 << 16)
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    lost = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                headers = _read_headers(stream)
                length = headers.pop("content-length", "")
                lost = not (length.isdecimal() and len(length) < 20)
                yield (
                    {"error": "no valid length"}
                    if lost
                    else _record(headers, _read_block(stream, int(length)))
                )
            elif line.strip() and not lost:
                lost = True
                yield {"error": "bytes outside any record"}
    except (EOFError, zlib.error) as error:
        yield {"error": str(error)}
