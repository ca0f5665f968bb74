"""Front coding, merging and duplicate detection for sorted runs of suffixes.

The merge uses the LCP-aware (longest common prefix) loser tree of Bingmann, Eberle and Sanders
(2017).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# (LCP length with the previous suffix, suffix, left context, corpus location id). The left
# context holds the bytes preceding the suffix, in reverse order.
Entry = tuple[int, bytes, bytes, int]

_CODEC = "zstd"
_EXHAUSTED: Entry = (-1, b"", b"", -1)


def common_prefix_length(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the common prefix length, assuming the first `known_lcp` bytes already match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (difference.bit_length() + 7) // 8


def encode_run(suffixes: Sequence[bytes], left_contexts: Sequence[bytes]) -> bytes:
    """Front-code sorted suffixes and compress them together with their left contexts."""
    lcps = [common_prefix_length(*pair) for pair in pairwise([b"", *suffixes])]
    tails = [suffix[lcp:] for suffix, lcp in zip(suffixes, lcps)]
    lengths = np.array(
        [lcps, list(map(len, tails)), list(map(len, left_contexts))], "<u2"
    )
    body = b"".join([lengths.tobytes(), *tails, *left_contexts])
    header = np.array([len(suffixes), len(body)], "<u4").tobytes()
    return header + pa.compress(body, _CODEC, asbytes=True)


def decode_run(run: bytes, start_id: int) -> Iterator[Entry]:
    """Decode a run into entries, assigning sequential location ids from `start_id`."""
    count, size = np.frombuffer(run, "<u4", 2).tolist()
    body = pa.decompress(run[8:], size, _CODEC, asbytes=True)
    lcps, tail_lens, context_lens = (
        np.frombuffer(body, "<u2", 3 * count).reshape(3, -1).tolist()
    )
    suffix = b""
    tail_offset = 6 * count
    context_offset = 6 * count + sum(tail_lens)
    for location_id, (lcp, tail_len, context_len) in enumerate(
        zip(lcps, tail_lens, context_lens), start_id
    ):
        suffix = suffix[:lcp] + body[tail_offset : tail_offset + tail_len]
        yield lcp, suffix, body[context_offset : context_offset + context_len][
            ::-1
        ], location_id
        tail_offset += tail_len
        context_offset += context_len


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, yielding each entry with its LCP length against the previous suffix.

    Each tree node stores the loser of its comparison and the loser's LCP length with the winner.
    The suffix with the longer LCP against the last output sorts first, so bytes are compared only
    on a tie, and then only past the common prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers, lcps = [-1] * n_runs, [0] * n_runs

    def sift_up(candidate: int) -> tuple[int, int] | None:
        lcp = heads[candidate][0]
        node = (candidate + n_runs) >> 1
        while node:
            stored, stored_lcp = losers[node], lcps[node]
            if stored < 0:
                losers[node], lcps[node] = candidate, lcp
                return None
            if stored_lcp > lcp:
                losers[node], lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    stored,
                    stored_lcp,
                )
            elif stored_lcp == lcp >= 0:
                candidate_suffix = heads[candidate][1]
                stored_suffix = heads[stored][1]
                pos = lcp
                if candidate_suffix[pos : pos + 1] == stored_suffix[pos : pos + 1]:
                    lcps[node] = pos = common_prefix_length(
                        candidate_suffix, stored_suffix, pos
                    )
                if stored_suffix[pos : pos + 1] < candidate_suffix[pos : pos + 1]:
                    losers[node], candidate = candidate, stored
            node >>= 1
        return candidate, lcp

    winner, lcp = -1, -1
    for candidate in range(n_runs):
        winner, lcp = sift_up(candidate) or (winner, lcp)
    while lcp >= 0:
        yield lcp, *heads[winner][1:]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner)


def find_repeats(
    entries: Iterable[Entry], key_bytes: int, min_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield (location id, bytes before, bytes after) for matches of at least `min_bytes`.

    `entries` must be sorted. Suffixes with an LCP of at least `key_bytes` are merged into groups
    bottom-up, longest LCP first. Each group is kept sorted by left context, so an entry's longest
    leftward match is with an adjacent entry and no other pairs need to be compared.
    """
    group_stack: list[tuple[int, list]] = []

    def merge_groups(min_lcp: int) -> Iterator[tuple[int, ...]]:
        while len(group_stack) > 1 and group_stack[-1][0] >= min_lcp:
            n_right, group = group_stack.pop()
            prev_lcp, prev_group = group_stack.pop()
            smaller, larger = (
                (group, prev_group)
                if len(group) <= len(prev_group)
                else (prev_group, group)
            )
            for member in smaller:
                left_context, location_id = member
                index = bisect_left(larger, member)
                for adjacent_context, adjacent_id in larger[
                    max(index - 1, 0) : index + 1
                ]:
                    n_left = common_prefix_length(left_context, adjacent_context)
                    if n_left + n_right >= min_bytes:
                        yield location_id, n_left, n_right
                        yield adjacent_id, n_left, n_right
                larger.insert(index, member)
            group_stack.append((prev_lcp, larger))

    for lcp, _, left_context, location_id in entries:
        if len(group_stack) > 1:
            yield from merge_groups(lcp)
        if lcp < key_bytes:
            group_stack.clear()
        group_stack.append((lcp, [(left_context, location_id)]))
    yield from merge_groups(0)
