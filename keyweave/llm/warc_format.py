"""Streaming serialization and parsing of WARC 1.1 records."""

import gzip
import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
# Without a limit, an entire corrupt archive could be read into memory as a single header.
_MAX_HEADER_BYTES = 16 << 20


def write_record(
    out: BinaryIO, headers: Mapping[str, str], block_bytes: int, chunks: Iterable[bytes]
) -> None:
    """Write a record as a separate gzip member, streaming its content block chunk by chunk.

    Control and non-ASCII characters in header values are percent-encoded.
    """
    fields = {**headers, "Content-Length": str(block_bytes)}
    lines = [
        f"{name}: {quote(value, string.punctuation + ' ')}"
        for name, value in fields.items()
    ]
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    out.write(
        compressor.compress("\r\n".join(["WARC/1.1", *lines]).encode() + _RECORD_END)
    )
    written = 0
    for chunk in chunks:
        out.write(compressor.compress(chunk))
        written += len(chunk)
    if written != block_bytes:
        record_id = headers.get("WARC-Record-ID")
        raise ValueError(
            f"record {record_id} has {written} bytes instead of {block_bytes}"
        )
    out.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield payload chunks from a plain or gzipped archive, at least one per record.

    Each chunk includes its record's headers (lowercase names) and the cumulative SHA-256 of the
    payload. A corrupt or truncated archive raises ``ValueError`` or ``EOFError``.
    """
    stream = io.BufferedReader(archive, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while first_line := stream.readline(_MAX_HEADER_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {first_line[:40]!r}")
        headers = _parse_fields(_read_head(stream, _MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"record {headers.get('warc-record-id')} states no length")
        content_length = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").startswith("application/http"):
            http_head = _read_head(stream, min(content_length, _MAX_HEADER_BYTES))
        for chunk in _iter_payload_chunks(
            stream, content_length - len(http_head), chunk_bytes
        ):
            yield {"headers": headers, "http_head": http_head, **chunk}


def _iter_payload_chunks(
    stream: BinaryIO, payload_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha256()
    for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        read_size = min(chunk_bytes, payload_bytes - offset)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "running_bytes": offset + read_size,
            "running_digest": digest.hexdigest(),
            "is_last": offset + read_size == payload_bytes,
        }


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_fields(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in fields if colon}
