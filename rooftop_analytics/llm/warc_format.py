"""The layout of a WARC 1.1 record (ISO 28500), for reading and writing inside tasks."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class DamagedArchiveError(ValueError):
    """The bytes are not a sequence of whole WARC records."""


class RecordHeader(NamedTuple):
    """A record's version line and fields: as they were written, and by lower-case name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_length(self) -> int:
        length = self.fields.get("content-length", "")
        if not (length.isascii() and length.isdigit()):
            raise DamagedArchiveError(f"a record's Content-Length is {length!r}")
        return int(length)


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """A whole record, leaving out the fields that are None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def escape_uri(url: str) -> str:
    """A URL with blanks and control characters escaped, so that it cannot break out of its field."""
    return _UNSAFE_IN_URI.sub(lambda character: quote(character[0]), url)


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read up to the next record's block, passing over the blank lines before it. None at the stream's end."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchiveError(f"a record starts with {line[:20]!r}")

    raw, fields, name = bytearray(line), {}, None
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise DamagedArchiveError("a record's fields do not end")
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            label, _, value = line.partition(b":")
            name = label.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return RecordHeader(bytes(raw + line), fields)


def read_block(stream: BinaryIO, head: RecordHeader) -> Iterator[bytes]:
    """The block that follows ``head``, in chunks, so that a record need not fit in memory."""
    remaining = head.block_length
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise DamagedArchiveError(f"the last record lacks {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def extract_payload(head: RecordHeader, block: bytes) -> bytes:
    """The body, if the block is an HTTP message, and else all of the block."""
    is_http = head.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
