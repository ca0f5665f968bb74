"""The Theil-Sen slope of one vehicle's daily series, computed inside a task."""

from collections.abc import Iterator

import numpy as np

_SLOPES_PER_BLOCK = 1 << 20
_RADIX_BITS = 16
_SIGN_BIT = np.uint64(1 << 63)


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """The median of the slopes between any two points. `x` must be strictly ascending.

    It is selected among the actual slopes, so it is exact for any length and any values. They are
    produced a block at a time: memory is bounded, and time grows with the square of the days.
    """
    count = len(x) * (len(x) - 1) // 2
    middle_ranks = {(count - 1) // 2, count // 2}
    return float(np.mean([_slope_at_rank(x, y, rank, count) for rank in middle_ranks]))


def _slope_at_rank(x: np.ndarray, y: np.ndarray, rank: int, candidates: int) -> float:
    """Radix selection: fix the leading bits of the answer until its candidates fit in a block."""
    prefix, open_bits = 0, 64
    while candidates > _SLOPES_PER_BLOCK and open_bits:
        counts = np.zeros(1 << _RADIX_BITS, np.int64)
        for slopes in _iter_slopes_with_prefix(x, y, prefix, open_bits):
            digits = (_to_sortable_uint(slopes) >> open_bits - _RADIX_BITS).astype(
                np.uint16
            )
            counts += np.bincount(digits, minlength=len(counts))
        digit = int(np.searchsorted(np.cumsum(counts), rank, "right"))
        rank = rank - counts[:digit].sum()
        candidates = counts[digit]
        prefix = prefix << _RADIX_BITS | digit
        open_bits = open_bits - _RADIX_BITS
    blocks = _iter_slopes_with_prefix(x, y, prefix, open_bits)
    if not open_bits:
        return next(slopes[0] for slopes in blocks if len(slopes))
    return np.partition(np.concatenate(list(blocks)), rank)[rank]


def _iter_slopes_with_prefix(
    x: np.ndarray, y: np.ndarray, prefix: int, open_bits: int
) -> Iterator[np.ndarray]:
    step = max(1, _SLOPES_PER_BLOCK // len(x))
    for first in range(0, len(x), step):
        days = x[first:] - x[first : first + step, None]
        slopes = (y[first:] - y[first : first + step, None])[days > 0] / days[days > 0]
        yield slopes[_to_sortable_uint(slopes) >> open_bits == prefix]


def _to_sortable_uint(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers that sort as the doubles do."""
    bits = values.view(np.uint64)
    return np.where(bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT)
