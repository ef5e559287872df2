"""File format for token ids: fixed-size blocks, each split into separately compressed planes.

Layout, all little-endian::

    chunks   one zstandard frame per plane of each block, least significant plane first
    index    uint64 offset of every frame, followed by the end offset of the last frame
    footer   uint64 id count, uint32 ids per block, uint8 bytes per id, uint8 bits per plane, "IDPL"
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from cartreel.llm.planes import (
    to_bit_planes,
    to_byte_planes,
    from_bit_planes,
    from_byte_planes,
)

_FOOTER_FORMAT = "<QIBB4s"
_MAGIC = b"IDPL"


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout for token ids. ``plane_bits`` is 8 for byte planes and 1 for bit planes."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Unsupported layout: {self}")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits


class PlaneWriter:
    """Appends token ids to a stream, buffering less than one block between writes."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout) -> None:
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.zeros(0, layout.dtype)
        self._index = [0]

    def write(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(self._layout.dtype)])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index and the footer."""
        if len(self._pending):
            self._write_block()
        layout = self._layout
        footer = (
            self.count,
            layout.block_ids,
            layout.id_bytes,
            layout.plane_bits,
            _MAGIC,
        )
        self._stream.write(
            np.array(self._index, "<u8").tobytes()
            + struct.pack(_FOOTER_FORMAT, *footer)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in (
            to_bit_planes(block)
            if self._layout.plane_bits == 1
            else to_byte_planes(block)
        ):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the blocks that overlap it."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(source.size() - footer_bytes, 0)
        footer = source.read_at(footer_bytes, footer_offset)
        if not footer.endswith(_MAGIC):
            raise ValueError("Not a complete file of token ids")
        self.count, *layout, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._source = source
        self._layout = PlaneLayout(*layout)
        index_bytes = 8 * (
            -(-self.count // self._layout.block_ids) * self._layout.planes + 1
        )
        self._index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<u8"
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"No ids {start} to {stop} in a file of {self.count}")
        block_size = self._layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        ids = np.concatenate([np.zeros(0, self._layout.dtype), *blocks])
        return ids[start % block_size :][: stop - start]

    def _block(self, block_idx: int) -> np.ndarray:
        layout = self._layout
        bounds = self._index[block_idx * layout.planes :][: layout.planes + 1].tolist()
        chunk = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        frames = (
            chunk[start - bounds[0] : stop - bounds[0]]
            for start, stop in pairwise(bounds)
        )
        planes = np.frombuffer(b"".join(map(zstandard.decompress, frames)), np.uint8)
        if layout.plane_bits == 8:
            return from_byte_planes(planes, layout.dtype)
        count = min(layout.block_ids, self.count - block_idx * layout.block_ids)
        return from_bit_planes(planes, layout.dtype, count)
