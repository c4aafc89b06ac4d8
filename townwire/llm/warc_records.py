"""Byte-level helpers for ``.warc.gz`` files, where each record is a separate gzip member."""

import base64
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

BLANK_LINE = b"\r\n\r\n"
# Custom header field for the page ID. The WARC standard lets readers ignore unknown fields.
PAGE_ID_FIELD = "WARC-Page-ID"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SCAN_BYTES = 2**14
_MAX_HEAD_BYTES = 2**24


def compress(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member, ensuring the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed length and decompressed head, in bounded memory."""
    position, buffer = 0, b""
    while buffer := buffer or file.read(_SCAN_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        while not decompressor.eof:
            if not (chunk := buffer or file.read(_SCAN_BYTES)):
                raise EOFError(f"The record at byte {offset} is cut off.")
            content = decompressor.decompress(chunk)
            buffer = decompressor.unused_data
            position += len(chunk) - len(buffer)
            if len(head) < _MAX_HEAD_BYTES and BLANK_LINE not in head:
                head += content
        if head:
            yield offset, position - offset, head


def fetch_records(
    file: BinaryIO, offsets: np.ndarray, lengths: np.ndarray, max_gap: int
) -> Iterator[bytes]:
    """Yield the decompressed records at ``offsets``, which must be in ascending order.

    Reads are coalesced for records at most ``max_gap`` bytes apart.
    """
    ends = offsets + lengths
    split_indices = np.flatnonzero(offsets[1:] - ends[:-1] > max_gap) + 1
    for starts, stops in zip(
        np.split(offsets, split_indices), np.split(ends, split_indices)
    ):
        file.seek(base_offset := int(starts[0]))
        content = memoryview(file.read(int(stops[-1]) - base_offset))
        for start, stop in zip(
            (starts - base_offset).tolist(), (stops - base_offset).tolist()
        ):
            yield zlib.decompress(content[start:stop], _GZIP_WBITS)


def parse(record: bytes) -> tuple[dict[str, object], bytes]:
    """Parse a WARC record into its header metadata and payload, stripping any HTTP headers."""
    header, _, rest = record.partition(BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"No WARC record starts with {version[:20]!r}.")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    block = rest[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get(PAGE_ID_FIELD.lower())
    metadata = {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "digest": _sha1_to_hex(fields.get("warc-payload-digest", "")),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
    }
    return metadata, block.partition(BLANK_LINE)[2] if is_http else block


def _sha1_to_hex(digest: str) -> str | None:
    """Normalize a base32 or hex ``sha1:`` digest to hex. Return None for other algorithms."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
