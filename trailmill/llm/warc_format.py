"""Framing for WARC records (ISO 28500), their enclosing gzip members and the HTTP messages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"

# Every gzip member starts with the magic bytes. Files are streamed in chunks delimited by the usual method and flags.
_GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_DELIMITER = b"\x08\x00"

_RECORD_START = b"WARC/"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + CRLF
        + CRLF
    )


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into header fields (lowercase keys) and body, skipping the first line."""
    end = _HEADER_END.search(message)
    header, body = (
        (message[: end.start()], message[end.end() :]) if end else (message, b"")
    )
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\n")[
            1:
        ]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }, body


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return (
        int(fields[name]) if re.fullmatch("[0-9]{1,18}", fields.get(name, "")) else None
    )


def decompress_members(chunks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Decompress a file's gzip members. On corrupt or truncated data, yield None and resume at the next member.

    Every chunk ends with GZIP_DELIMITER, so the last one has two extra bytes that are not in the file.
    """
    decompressor, is_resyncing = None, False
    for data in chunks:
        while data:
            if decompressor is None:
                skipped, magic, rest = data.partition(_GZIP_MAGIC)
                if skipped.strip(GZIP_DELIMITER) and not is_resyncing:
                    is_resyncing = True
                    yield None
                if not magic:
                    break
                decompressor = zlib.decompressobj(wbits=31)
                data = magic + rest
            try:
                yield decompressor.decompress(data)
                decompressor, data, is_resyncing = (
                    (None, decompressor.unused_data, False)
                    if decompressor.eof
                    else (decompressor, b"", is_resyncing)
                )
            except zlib.error:
                decompressor, data, is_resyncing = None, data[1:], True
                yield None
    if decompressor:
        yield None


def parse_records(
    chunks: Iterable[bytes | None],
) -> Iterator[tuple[bytes, dict[str, str], bytes | None]]:
    """Yield each record's raw header, fields and block. The block is None if it is incomplete or data was lost.

    Content-Length determines where a record ends, regardless of what its block contains.
    """
    buffer, header, fields = bytearray(), None, {}
    for data in chunks:
        if data is None:
            yield header or bytes(buffer.lstrip()), fields, None
            buffer, header, fields = bytearray(), None, {}
            continue
        buffer += data
        while True:
            if header is None:
                start = buffer.find(_RECORD_START)
                del buffer[: start if start >= 0 else -len(_RECORD_START)]
                if start < 0 or not (end := _HEADER_END.search(buffer)):
                    break
                header = bytes(buffer[: end.end()])
                fields = parse_header(header)[0]
                del buffer[: len(header)]
            length = parse_int_field(fields, "content-length")
            if length is not None and len(buffer) < length + len(CRLF):
                break
            yield header, fields, None if length is None else bytes(buffer[:length])
            del buffer[: length or 0]
            header, fields = None, {}
    if header or buffer.startswith(_RECORD_START):
        yield header or bytes(buffer), fields, None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, or return None if it is malformed. Chunk extensions and trailers are skipped."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, start + size)):
            return None
        chunks.append(body[start : start + size])
        position = line_end.end()
    return None
