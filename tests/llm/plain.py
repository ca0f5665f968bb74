"""Unoptimized reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash

from tests.llm.corpus import lower, split_words


class ContextTree:
    """Context-tree weighting, implemented directly from its recursive definition."""

    def __init__(self, texts, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for node, bit in self.decisions(text):
                for length in range(1, depth + 2):
                    self.counts[node[:length]][bit] += 1
                    self.children[node[: length - 1]].add(node[:length])
        self.log_weighted = cache(self.log_weighted)

    def decisions(self, text):
        data = b"\n" * self.depth + " ".join(split_words(lower(text))).encode() + b"\n"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_pos in range(8):
                yield (bits[:bit_pos], *reversed(data[pos - self.depth : pos])), int(
                    bits[bit_pos]
                )

    def log_weighted(self, node, leaf=None, bit=None) -> float:
        """Return the weighted log probability at `node`, with an extra `bit` at `leaf` if given."""
        zeros, ones = self.counts.get(node, (0, 0))
        zeros, ones = zeros + (bit == 0), ones + (bit == 1)
        log_estimate = sum(
            math.log(n + 0.5) for count in (zeros, ones) for n in range(count)
        )
        log_estimate -= math.lgamma(zeros + ones + 1)
        if len(node) > self.depth:
            return log_estimate
        path_child = leaf and leaf[: len(node) + 1]
        log_children = sum(
            self.log_weighted(child) for child in self.children[node] - {path_child}
        )
        log_children += self.log_weighted(path_child, leaf, bit) if leaf else 0
        return np.logaddexp(log_estimate, log_children) - math.log(2)

    def score(self, text) -> float:
        log_probs = [
            self.log_weighted(leaf[:1], leaf, bit) - self.log_weighted(leaf[:1])
            for leaf, bit in self.decisions(text)
        ]
        return sum(log_probs) / math.log(10)


def simhash(text) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {}
    for start in set(nodes):
        if start not in components:
            component, stack = {start}, [start]
            while stack:
                node = stack.pop()
                unvisited = {
                    other for other in nodes if has_edge(node, other)
                } - component
                component |= unvisited
                stack += unvisited
            components |= dict.fromkeys(component, component)
    return components


def remove_duplicate_substrings(
    texts, size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]

    def hash_windows(text: bytes) -> list[int]:
        return [
            xxhash.xxh3_128_intdigest(text[n : n + size])
            for n in range(len(text) - size + 1)
        ]

    hash_counts = Counter(digest for text in texts for digest in hash_windows(text))
    results = []
    for text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for offset, digest in enumerate(hash_windows(text)):
            if hash_counts[digest] > 1:
                is_duplicate[offset : offset + size] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes))
    return results
