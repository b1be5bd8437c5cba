"""Encode WARC 1.1 records (ISO 28500) as gzip members, and scan byte ranges for them."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

# The gzip magic number followed by the compression method byte (deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension field that links a record to its source row.
PAGE_ID_HEADER = "Wearline-Page-ID"

_COMPRESSION_LEVEL = 4
_INFLATE_BYTES = 16 << 10
_READ_BYTES = 4 << 20


class Record(NamedTuple):
    """A WARC record with its start and end file offsets. Keys of ``fields`` are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{date}').urn}>"


def encode_record(
    page_id: int, url: str | None, payload: bytes, original_id: int | None, date: str
) -> bytes:
    """Encode a page as one gzip member: a response, or a revisit of ``original_id`` if given."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (payload if original_id is None else b"")
    target_uri = re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, date)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


class RangeScanner:
    """Reads WARC records from any file offset, buffering only a few megabytes and one record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held, self._held_from = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the valid records that start in the range, even if they extend past ``end``."""
        while start < min(end, self._size):
            chunk = self._read(start, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1)
            magic_offset = chunk.find(_GZIP_MAGIC)
            if magic_offset:
                start += magic_offset if magic_offset > 0 else _INFLATE_BYTES
            elif record := self._record_at(start):
                yield record
                start = record.end
            else:
                start += 1

    def _read(self, start: int, length: int) -> bytes:
        buffer_end = self._held_from + len(self._held)
        if start < self._held_from or min(start + length, self._size) > buffer_end:
            self._held_from = start
            self._held = self._file.read_at(min(_READ_BYTES, self._size - start), start)
        return self._held[start - self._held_from : start - self._held_from + length]

    def _record_at(self, start: int) -> Record | None:
        """Parse the record at ``start``; return None if its checksum, version or length is invalid."""
        decompressor, content, end = zlib.decompressobj(_GZIP_WBITS), bytearray(), start
        while not decompressor.eof:
            compressed = self._read(end, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            end += len(compressed) - len(decompressor.unused_data)
            if not compressed or not any(
                v.startswith(content[: len(v)]) for v in _VERSION_LINES
            ):
                return None
        header, _, body = bytes(content).partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        split_lines = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
        content_length = fields.get("content-length", "")
        if "warc-type" not in fields or not re.fullmatch("[0-9]{1,18}", content_length):
            return None
        block = body[: int(content_length)]
        trailer = body[int(content_length) :]
        return Record(start, end, fields, block) if trailer == _BLANK_LINE else None
