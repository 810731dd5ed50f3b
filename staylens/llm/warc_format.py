"""Serialize and parse WARC 1.1 records and their Zstandard archives.

An archive may begin with a skippable frame containing a dictionary, which may itself be compressed.
Each record is then one Zstandard frame. Other skippable frames are extensions and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Magic numbers of the Zstandard format. Skippable frames differ in the lowest four bits.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

_DICTIONARY_BYTES = 64 * 2**10
_TRAINING_BYTES = 2**20
_MAX_DICTIONARY_BYTES = 8 * 2**20
# Decompress in small chunks, so each expands to at most 128 MB at the maximum compression ratio.
_STEP_BYTES = 4096

_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting fields that are ``None``."""
    fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields, keyed by lowercase name, and its block."""
    header, separator, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not separator or version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the frame does not start with a WARC header")
    matches = [_FIELD.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchiveError("a header line is no field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the header lacks {', '.join(missing)}")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError("WARC-Date is no date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or not re.fullmatch(
        f"0*{len(block)}", fields["content-length"]
    ):
        raise CorruptArchiveError("the record does not end where Content-Length says")
    verify_digest(block, fields.get("warc-block-digest"))
    return fields, block


def parse_digest(digest_field: str) -> tuple[str, bytes]:
    """Parse a Base32 or Base16 digest field into its algorithm and value."""
    algorithm, _, encoded = digest_field.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    try:
        if (
            len(encoded) == 2 * hashlib.new(algorithm).digest_size
            and "=" not in encoded
        ):
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError:
        raise CorruptArchiveError(f"the digest {digest_field} is unreadable") from None


def verify_digest(content: bytes, digest_field: str | None) -> None:
    if digest_field:
        algorithm, expected = parse_digest(digest_field)
        if hashlib.new(algorithm, content).digest() != expected:
            raise CorruptArchiveError("a digest does not match the content")


def skippable_header(n_bytes: int) -> bytes:
    """Return a frame header that tells readers to skip the next ``n_bytes``."""
    return struct.pack(_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, n_bytes)


def compress_records(records: Sequence[bytes]) -> bytes:
    """Compress records into an archive, training a dictionary on a 1 MB sample if data suffices."""
    stride = 1 + sum(map(len, records)) // _TRAINING_BYTES
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, records[::stride], k=200, d=8
        )
        compressed = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            struct.pack(_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed))
            + compressed
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the first frame in ``data`` and return its content and compressed length."""
    stream = decompressor.decompressobj()
    content = bytearray()
    for start in range(0, len(data), _STEP_BYTES):
        chunk = data[start : start + _STEP_BYTES]
        content += stream.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"a frame holds more than {max_bytes} bytes")
        if stream.eof:
            return bytes(content), start + len(chunk) - len(stream.unused_data)
    raise CorruptArchiveError("the archive ends inside a frame")


def read_frames(archive: bytes, max_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record's frame."""
    data = memoryview(archive).cast("B")
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while offset < len(data):
            magic, size = struct.unpack_from(_HEADER_FORMAT, data, offset)
            if magic & ~0xF != _SKIPPABLE_FRAME_MAGIC:
                content, length = _decode_frame(decompressor, data[offset:], max_bytes)
                yield offset, length, content
            elif offset + (length := _HEADER_BYTES + size) > len(data):
                raise CorruptArchiveError("the archive ends inside a skippable frame")
            elif magic == _DICTIONARY_FRAME_MAGIC:
                content = data[offset + _HEADER_BYTES : offset + length]
                if content[:4] == zstandard.FRAME_HEADER:
                    default_decompressor = zstandard.ZstdDecompressor()
                    content, _ = _decode_frame(
                        default_decompressor, content, _MAX_DICTIONARY_BYTES
                    )
                dictionary = zstandard.ZstdCompressionDict(bytes(content))
                decompressor = zstandard.ZstdDecompressor(dictionary)
            offset += length
    except (zstandard.ZstdError, struct.error) as error:
        raise CorruptArchiveError(
            f"the frame at byte {offset} cannot be decoded: {error}"
        ) from None
