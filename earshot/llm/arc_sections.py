"""Split a large ARC file at record boundaries into sections that tasks can read independently.

A payload can contain anything, even another archive, so record boundaries cannot be found by pattern matching. They
require a sequential scan that follows the declared lengths from the start of the file. The scan does no hashing or
compression, so it is a small part of the total cost.
"""

import io
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from earshot.llm.archive_formats import GZIP_MAGIC, ArcReader, open_archive
from earshot.llm.files import open_file

SECTION_SCHEMA = "file string, stored_at long, start long, end long, version int"

# Deflate's maximum compression ratio is about 1000:1, so this bounds the size of each decompressed chunk.
_COMPRESSED_CHUNK_BYTES = 16 << 10


class ArcSection(NamedTuple):
    """The records of ``file`` in the uncompressed byte range ``[start, end)``.

    ``stored_at`` is the on-disk byte offset of the first record.
    """

    file: str
    stored_at: int = 0
    start: int = 0
    end: int | None = None
    version: int = 1

    @contextmanager
    def reader(self, root: str) -> Iterator[ArcReader]:
        with open_archive(f"{root}/{self.file}", self.stored_at) as stream:
            yield ArcReader(stream, self.file, self.start, self.end, self.version)


def iter_sections(root: str, file: str, section_bytes: int) -> Iterator[ArcSection]:
    """Yield sections of at least ``section_bytes`` on disk, then the remainder, including any corrupt compressed data.

    A gzipped file is split only where a record starts a gzip member, as every record does in crawler output.
    """
    section = ArcSection(file)
    with open_file(f"{root}/{file}") as source:
        stream = io.BufferedReader(source, 1 << 20)
        gzip_reader = (
            _GzipMemberReader(stream) if stream.peek(2).startswith(GZIP_MAGIC) else None
        )
        for record in ArcReader(
            io.BufferedReader(gzip_reader) if gzip_reader else stream, file
        ):
            file_offset = (
                gzip_reader.stored_at(record.offset) if gzip_reader else record.offset
            )
            if file_offset and file_offset - section.stored_at >= section_bytes:
                yield section._replace(end=record.offset)
                section = ArcSection(
                    file, file_offset, record.offset, None, record.version
                )
    yield section


class _GzipMemberReader(io.RawIOBase):
    """A reader for concatenated gzip members that, unlike ``gzip``, tracks each member's on-disk offset."""

    def __init__(self, packed: BinaryIO):
        self._chunks = self._unpacked(packed)
        self._pending = memoryview(b"")
        self._starts: deque[tuple[int, int]] = deque()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._pending = self._pending or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._pending))
        buffer[:size], self._pending = self._pending[:size], self._pending[size:]
        return size

    def stored_at(self, offset: int) -> int | None:
        """Return the on-disk offset of the member that starts at the uncompressed ``offset``, if there is one.

        Offsets must be requested in ascending order.
        """
        while self._starts and self._starts[0][0] < offset:
            self._starts.popleft()
        return (
            self._starts[0][1]
            if self._starts and self._starts[0][0] == offset
            else None
        )

    def _unpacked(self, packed: BinaryIO) -> Iterator[bytes]:
        decompressor, offset = None, 0
        while data := (decompressor and decompressor.unused_data) or packed.read(
            _COMPRESSED_CHUNK_BYTES
        ):
            if not decompressor or decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
                self._starts.append((offset, packed.tell() - len(data)))
            if chunk := decompressor.decompress(data):
                offset += len(chunk)
                yield chunk
        if not decompressor.eof:
            raise EOFError("The last gzip member is cut short.")
