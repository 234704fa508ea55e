"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table and file metadata are skippable frames, so any zstd tool can decompress the file.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from mailscope.llm import arrays

# Magic numbers and layouts of the format. All integers are little-endian.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, content size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic

_BYTES_PER_READ = 2**22


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class FrameWriter:
    """Appends frames to a stream. The file is not readable until ``finish`` is called."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` and its checksum, followed by the seek table."""
        self._write(
            _pack_skippable_frame(
                _METADATA_MAGIC, metadata + xxhash.xxh64_digest(metadata)
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))


class FrameReader:
    """Loads the seek table and metadata from the end of a file, then reads frames on demand."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        size = file.seek(0, 2)
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_end = size - _FOOTER.size
        table = self._read(table_end - n_frames * _ENTRY.size, table_end)
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._offsets = arrays.lengths_to_offsets(compressed_sizes)
        self.content_offsets = arrays.lengths_to_offsets(content_sizes[:-1])
        payload = self._read(
            self._offsets[-2] + _SKIPPABLE_HEADER.size, self._offsets[-1]
        )
        self.metadata = payload[:-8]
        if xxhash.xxh64_digest(self.metadata) != payload[-8:]:
            raise CorruptFileError("the metadata does not match its checksum")

    def frames(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield frame indices and verified contents for each read. ``indices`` must be ascending."""
        decompressor = zstandard.ZstdDecompressor()
        gaps = indices - np.arange(len(indices))
        blocks = self._offsets[indices] // _BYTES_PER_READ
        for run in np.split(indices, np.flatnonzero(arrays.is_run_start(gaps, blocks)))[
            1:
        ]:
            bounds = self._offsets[run[0] : run[-1] + 2].tolist()
            compressed = self._read(bounds[0], bounds[-1])
            contents = []
            for index, start, end in zip(run, bounds, bounds[1:]):
                try:
                    content = decompressor.decompress(
                        compressed[start - bounds[0] : end - bounds[0]]
                    )
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"frame {index} cannot be decompressed"
                    ) from error
                if _checksum(content) != self._checksums[index]:
                    raise CorruptFileError(f"frame {index} does not match its checksum")
                contents.append(content)
            yield run, contents

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(start)
        return self._file.read(end - start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
