"""Serialization and parsing of WARC 1.1 records (ISO 28500) and Zstandard-compressed archives.

An archive is a sequence of frames (RFC 8878): a skippable frame containing the dictionary, followed
by one frame per record, so that each record can be decoded independently of the others.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames, the dictionary frame and skippable frames.
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
# Header fields required on every record, and additional ones required by record type.
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):[ \t]*(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A record's header ``fields`` by lowercase name, and its ``payload`` (None for revisits)."""

    fields: dict[str, str]
    payload: bytes | None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    length = fields["content-length"]
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != _BLANK_LINE:
        raise WarcError(f"the block does not end after its Content-Length of {length}")
    payload = block = body[: int(length)]
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] == "revisit":
        return Record(fields, None)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    version, _, lines = header.partition(b"\r\n")
    if version not in _VERSIONS:
        raise WarcError(f"a record starts with {version[:20]!r}")
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"the header line {line[:40]!r} is no field")
        name = field_match[1].lower()
        value = field_match[2].rstrip(" \t")
        if name in fields and name in _MANDATORY_FIELDS:
            raise WarcError(f"the field {name} is repeated")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in _MANDATORY_FIELDS + _MANDATORY_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise WarcError(f"the field {name} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError(f"{fields['warc-date']!r} is no date")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise WarcError(f"the {name} does not match")


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return an archive's leading skippable frame, or empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


class ArchiveReader:
    """Streaming reader that buffers one frame at a time and rejects frames over ``max_bytes``."""

    def __init__(self, stream: BinaryIO, max_bytes: int) -> None:
        self._stream, self._max_bytes = stream, max_bytes
        self._decoder = zstandard.ZstdDecompressor()
        self.offset = 0
        if stream.read(4) == struct.pack("<I", DICTIONARY_MAGIC):
            dictionary = self._read(self._number(4))
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = self.decode(dictionary)
            try:
                zstd_dict = zstandard.ZstdCompressionDict(dictionary)
                self._decoder = zstandard.ZstdDecompressor(zstd_dict)
            except zstandard.ZstdError as error:
                raise WarcError(f"the dictionary cannot be loaded: {error}") from error

    def frames(self, start: int = 0, end: float = math.inf) -> Iterator[bytes]:
        """Yield record frames starting in ``[start, end)``, setting ``offset`` to each start."""
        self._stream.seek(start)
        self.offset = start
        while self.offset < end and (magic_bytes := self._stream.read(4)):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                frame = self._rest_of_frame(bytearray(magic_bytes))
                yield frame
                self.offset += len(frame)
            elif magic in SKIPPABLE_MAGICS:
                self.offset += 8 + len(self._read(self._number(4)))
            else:
                raise WarcError("no frame starts here")

    def decode(self, frame: bytes) -> bytes:
        """Decompress one frame, validating its dictionary, size and checksum."""
        try:
            self._check_size(zstandard.frame_content_size(frame))
            return self._decoder.decompress(
                frame, self._max_bytes, allow_extra_data=False
            )
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame cannot be decoded: {error}") from error

    def _rest_of_frame(self, frame: bytearray) -> bytes:
        """Read to the frame's end via block headers, so corrupt data cannot hide the next frame."""
        frame += self._read(1)
        frame += self._read(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last, has_checksum = False, frame[4] & 4
        while not is_last:
            frame += self._read(3)
            header = int.from_bytes(frame[-3:], "little")
            is_last = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            frame += self._read(1 if block_type == _RUN_LENGTH_BLOCK else block_size)
            self._check_size(len(frame))
        return bytes(frame + self._read(4 if has_checksum else 0))

    def _number(self, n_bytes: int) -> int:
        return int.from_bytes(self._read(n_bytes), "little")

    def _read(self, n_bytes: int) -> bytes:
        self._check_size(n_bytes)
        if len(data := self._stream.read(n_bytes)) < n_bytes:
            raise WarcError("the archive ends inside a frame")
        return data

    def _check_size(self, n_bytes: int) -> None:
        if n_bytes > self._max_bytes:
            raise WarcError(f"a frame holds more than {self._max_bytes} bytes")
