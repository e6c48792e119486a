"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard reader can read the whole file.
"""

import struct
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table's frame and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"  # magic, payload size
_ENTRY = "<II"  # compressed size, decompressed size
_FOOTER = "<IBI"  # frame count, flags, magic
_HAS_CHECKSUMS = 0x80


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its tables and headers."""


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self.written = 0
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._frame)
        self._frame += record
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self.written += len(compressed)
            self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - struct.calcsize(_FOOTER)
        footer = self._read(footer_offset, struct.calcsize(_FOOTER))
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise CorruptArchiveError("the file does not end with a seek table")
        entry_format = _ENTRY + "4x" * bool(flags & _HAS_CHECKSUMS)
        size = num_frames * struct.calcsize(entry_format)
        entries = list(
            struct.iter_unpack(entry_format, self._read(footer_offset - size, size))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._sizes = [decompressed_size for _, decompressed_size in entries]

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._starts[index : index + 2]
        compressed = self._read(start, end - start)
        try:
            return self._decompressor.decompress(compressed, self._sizes[index])
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(f"frame {index}: {error}") from error

    def frames(self) -> Iterator[bytes]:
        """Iterate over all decompressed frames in order."""
        return map(self.frame, range(len(self._sizes)))

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptArchiveError("the file is too short for its seek table")
        self._source.seek(start)
        return self._source.read(size)
