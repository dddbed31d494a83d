"""Read ARC files (versions 1 and 2), and read and write WARC records, one record at a time."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from earshot.llm.files import open_file

GZIP_MAGIC = b"\x1f\x8b"

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the IP address and date.
_COMMON_FIELDS_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>[0-9A-Fa-f.:]++|-) (?P<date>\d{8,17}+) (?P<content_type>.{0,256}?)"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS_PATTERN
        + rb" (?P<result_code>\d++|-) (?P<checksum>\S++) (?P<location>\S++)"
        rb" (?P<offset>\d++|-) (?P<filename>\S++) (?P<length>\d{1,18})\r?\n"
    ),
}
_VERSION_BLOCK_PREFIX = b"filedesc:"
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# Cap each read so that an unterminated line or an incorrect declared length cannot trigger a huge read request.
_MAX_READ_BYTES = 16 << 20


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the trailing blank line) and payload.

    A non-HTTP block is treated entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


@contextmanager
def open_archive(path: str, stored_at: int = 0) -> Iterator[BinaryIO]:
    """Open an archive at byte offset ``stored_at``, decompressing whole-file or per-record gzip if present."""
    with open_file(path) as source:
        source.seek(stored_at)
        stream = io.BufferedReader(source, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record at ``offset`` in the uncompressed ``archive``, with derived WARC metadata."""

    archive: str
    offset: int
    fields: Mapping[str, bytes]
    captured_at: datetime
    block: bytes

    @cached_property
    def record_id(self) -> str:
        """A deterministic ID that is stable across conversions of the archive."""
        name = f"{self.archive}#{self.offset} {self.captured_at} {self.target_uri}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @cached_property
    def target_uri(self) -> str:
        return quote_from_bytes(self.fields["url"], _URI_SAFE_CHARS)

    @property
    def record_type(self) -> str:
        if self.fields["url"].startswith(_VERSION_BLOCK_PREFIX):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"

    @property
    def warc_date(self) -> str:
        return self.captured_at.isoformat().replace("+00:00", "Z")

    @property
    def version(self) -> int:
        return 2 if "checksum" in self.fields else 1

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


class ArcReader:
    """Read records from an ARC stream using their declared lengths. Each version block sets the later header format.

    Lines that are not valid headers, including those with an invalid date, are skipped and counted in
    ``skipped_bytes``. If the compressed data is corrupt, reading stops and ``is_complete`` is set to False.
    For a stream that begins mid-archive, pass its ``start`` offset and ARC ``version``. Reading stops at ``end``.
    """

    def __init__(
        self,
        stream: BinaryIO,
        archive: str,
        start: int = 0,
        end: int | None = None,
        version: int = 1,
    ):
        self._stream, self._archive = stream, archive
        self._start = start
        self._end = end
        self._version = version
        self.skipped_bytes, self.is_complete = 0, True

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.is_complete = False

    def _records(self) -> Iterator[ArcRecord]:
        version, offset = self._version, self._start
        while offset != self._end and (line := self._stream.readline(_MAX_READ_BYTES)):
            is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
            # The version 1 pattern also matches the first line of a version 2 file and captures its length field.
            header = _ARC_HEADER_PATTERNS[1 if is_version_block else version].fullmatch(
                line
            )
            captured_at = header and _parse_capture_time(header["date"])
            block = b""
            if captured_at:
                block = _read_block(self._stream, int(header["length"]))
                if is_version_block:
                    version = 2 if block.startswith(b"2 ") else 1
                    header = _ARC_HEADER_PATTERNS[version].fullmatch(line) or header
                record = ArcRecord(
                    self._archive, offset, header.groupdict(), captured_at, block
                )
                self.is_complete = not record.is_truncated
                yield record
            elif line.strip():
                self.skipped_bytes += len(line)
            offset += len(line) + len(block)


def to_warc(record: ArcRecord, original: Mapping[str, str] | None = None) -> bytes:
    """Serialize an ARC record as WARC 1.1.

    If ``original`` is given, return a revisit record that references it and omits the duplicate payload.
    """
    http_headers, payload = split_http_response(record.block)
    block = http_headers if original else record.block
    present_fields = {
        name: value for name, value in record.fields.items() if value != b"-"
    }
    arc_fields = {
        name: quote_from_bytes(value, f"{_URI_SAFE_CHARS} ")
        for name, value in present_fields.items()
    }
    is_capture = record.record_type != "warcinfo"
    warc_headers = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.warc_date,
        "WARC-Target-URI": is_capture and record.target_uri,
        "WARC-IP-Address": is_capture
        and arc_fields.get("ip") not in ("0", "0.0.0.0")
        and arc_fields.get("ip"),
        "WARC-Payload-Digest": is_capture and sha1_digest(payload),
        "WARC-Block-Digest": sha1_digest(block),
        "WARC-Truncated": record.is_truncated and "unspecified",
        "ARC-Result-Code": arc_fields.get("result_code"),
        "ARC-Checksum": arc_fields.get("checksum"),
        "ARC-Location": arc_fields.get("location"),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_headers
            else _normalize_media_type(arc_fields.get("content_type", ""))
        ),
        "Content-Length": str(len(block)),
    }
    if original:
        warc_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        warc_headers["WARC-Refers-To"] = original["record_id"]
        warc_headers["WARC-Refers-To-Target-URI"] = original["target_uri"]
        warc_headers["WARC-Refers-To-Date"] = original["warc_date"]
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in warc_headers.items() if value
    )
    return b"".join((f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"))


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each WARC record, with lowercase header names. Raise on malformed records."""
    while line := stream.readline(_MAX_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record can't start with {line[:40]!r}.")
        headers, name = {}, ""
        while (
            header_line := stream.readline(_MAX_READ_BYTES)
            .decode(errors="replace")
            .rstrip()
        ):
            if header_line[0] in " \t" and name:
                headers[name] += f" {header_line.lstrip()}"
            else:
                raw_name, _, value = header_line.partition(":")
                name = raw_name.lower()
                headers[name] = value.lstrip()
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(
            block := _read_block(stream, int(length))
        ) < int(length):
            raise ValueError(
                f"The WARC record {headers.get('warc-record-id')} doesn't have its declared length."
            )
        yield headers, block


def _read_block(stream: BinaryIO, length: int) -> bytes:
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_capture_time(digits: bytes) -> datetime | None:
    """Parse a 14-digit ARC timestamp, right-padding shorter values with zeros and truncating fractional seconds."""
    padded = digits.ljust(14, b"0")
    try:
        return datetime(
            int(padded[:4]),
            *(int(padded[start : start + 2]) for start in range(4, 14, 2)),
            tzinfo=UTC,
        )
    except ValueError:
        return None


def _normalize_media_type(content_type: str) -> str:
    return content_type if "/" in content_type else "application/octet-stream"
