"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts defined by the format specification.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or a frame does not match its seek table entry."""


class SeekableWriter:
    """Appends compressed frames to an open file. Call `finish` to write the seek table."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file, self._entries = file, []
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> int:
        """Write `content` as an independent frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        table = b"".join([*self._entries, footer])
        self._file.write(struct.pack(_TABLE_HEADER, _TABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Random-access reader that loads only the seek table and requested frames of an open file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        table_end = file.seek(0, 2) - struct.calcsize(_FOOTER)
        if table_end < 0:
            raise CorruptFileError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, struct.calcsize(_FOOTER))
        )
        table_size = n_frames * struct.calcsize(_ENTRY)
        if (magic, flags) != (_FOOTER_MAGIC, _HAS_CHECKSUMS) or table_size > table_end:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table = self._read(table_end - table_size, table_size)
        self._entries = list(struct.iter_unpack(_ENTRY, table))
        self._offsets = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame after verifying its size and checksum."""
        compressed_size, size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._offsets[index], compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
