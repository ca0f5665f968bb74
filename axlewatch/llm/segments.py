"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower `total_before`, or -1 if none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, score) for the best segment and, recursively, the best on each side."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    steps = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    for i, total_before, total_after in steps:
        start, prev_idx = i, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < total_before:
                if prev.total_after >= total_after:
                    break
                start = prev.start
                total_before = prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, i + 1, total_before, total_after, prev_idx))
    return [
        (seg.start, seg.end, seg.total_after - seg.total_before) for seg in candidates
    ]
