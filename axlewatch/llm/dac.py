"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 1 holds every value's first
chunk, level 2 the second chunk of those that need one, and so on. A continuation bitmap per level
marks values with more chunks, and the rank of a set bit is that value's position in the next level.

The binary layout is the number of levels, then each level's chunk width and count, then each
level's packed chunks, bitmap and rank directory (the cumulative popcount before each 512-bit
block). The last level has only chunks. Header and directory entries are little-endian 64-bit
integers; bits are packed least significant first.
"""

from collections.abc import Callable
from functools import cache

import numpy as np

from axlewatch.llm.batches import lengths_to_offsets, sliding_uint64

RANK_BITS = 512

# Reads `size` bytes starting at `offset`.
ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray) -> bytes:
    values = values.astype("<u4", copy=False)
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        if level < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[
                : len(bitmap) : RANK_BITS // 8
            ]
            sections += [bitmap.tobytes(), ranks.astype("<u8").tobytes()]
            values = values[has_next_chunk] >> width
    return b"".join([np.array(header, "<u8").tobytes(), *sections])


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimise encoded size, including bitmaps and directories."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]

    @cache
    def find_best_widths(low: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts_by_bit[low] * (n_bits - low), (n_bits - low,))]
        for high in range(low + 1, n_bits):
            tail_cost, tail_widths = find_best_widths(high)
            level_cost = counts_by_bit[low] * (high - low + 1 + 64 / RANK_BITS)
            candidates.append((level_cost + tail_cost, (high - low, *tail_widths)))
        return min(candidates)

    return find_best_widths(0)[1]


class CodeReader:
    """Random-access reader for a sequence encoded at `offset`. Reads only the bytes it needs."""

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        n_levels = int(self._array(offset, 1, "<u8")[0])
        offset += 8
        level_headers = self._array(offset, 2 * n_levels, "<u8").reshape(-1, 2).tolist()
        offset += 16 * n_levels
        self._count = level_headers[0][1]
        self._levels = []
        for width, count in level_headers:
            bitmap_offset = offset + -(-count * width // 8)
            rank_offset = bitmap_offset + -(-count // 8)
            self._levels.append((width, offset, bitmap_offset, rank_offset))
            offset = rank_offset + 8 * -(-count // RANK_BITS)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is outside the {self._count} numbers")
        return self._from_level(0, start, stop)

    def _from_level(self, level: int, start: int, stop: int) -> np.ndarray:
        width, chunk_offset, bitmap_offset, rank_offset = self._levels[level]
        first_byte = start * width // 8
        packed = self._array(
            chunk_offset + first_byte, -(-stop * width // 8) - first_byte, np.uint8
        )
        bit = np.arange(start * width % 8, stop * width - 8 * first_byte, width)
        values = (
            sliding_uint64(packed)[bit >> 3] >> (bit & 7).astype(np.uint8)
            & (1 << width) - 1
        )
        values = values.astype(np.uint32)
        if level + 1 < len(self._levels):
            block, skip_bits = divmod(start, RANK_BITS)
            n_bits = skip_bits + stop - start
            bitmap = self._array(
                bitmap_offset + block * RANK_BITS // 8, -(-n_bits // 8), np.uint8
            )
            flags = np.unpackbits(bitmap, count=n_bits, bitorder="little").view(bool)
            continued_idx = np.flatnonzero(flags[skip_bits:])
            if len(continued_idx):
                rank = int(self._array(rank_offset + 8 * block, 1, "<u8")[0]) + int(
                    flags[:skip_bits].sum()
                )
                values[continued_idx] |= (
                    self._from_level(level + 1, rank, rank + len(continued_idx))
                    << width
                )
        return values

    def _array(self, offset: int, count: int, dtype) -> np.ndarray:
        return np.frombuffer(
            self._read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )


def _pack_bits(values: np.ndarray, width: int, batch_size: int = 1 << 16) -> bytes:
    """Pack the lowest `width` bits of each value into a contiguous byte string."""
    batches = (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )
    bits = (
        np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 32)
        for batch in batches
    )
    return b"".join(
        np.packbits(batch[:, :width], bitorder="little").tobytes() for batch in bits
    )
