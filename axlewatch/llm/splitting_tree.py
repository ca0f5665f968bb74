"""Distribute per-source block quotas across shards as a global random shuffle would.

A binary tree over the shards splits the quotas at each node by a multivariate hypergeometric draw.
Sources are grouped into *bands* so that no task has to hold all of them. Each node splits the band
totals first and then the sources within each band, which gives the same distribution as a single
draw over all sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Band = tuple[int, np.ndarray]


@dataclass(frozen=True)
class SplittingTree:
    """Splits quotas across shards. Draws are seeded per node, so they agree across tasks."""

    band_totals: np.ndarray
    shards: int
    seed: int

    def draws(self, band: Band, shard_range: range) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (shard, allocation) for each shard in `shard_range` that draws from `band`.

        `band` is a (band id, source quotas) pair. An allocation has three rows: the source indices
        within the band, the first draw index for each source, and the draw counts. Only ancestors
        of the requested shards are visited, each once and with only the sources allocated to it.
        """
        band_id, quotas = band
        total = int(self.band_totals.sum())

        def descend(low: int, high: int, totals: np.ndarray, allocation: np.ndarray):
            sources, starts, counts = allocation = allocation[:, allocation[2] > 0]
            if not len(sources) or high <= shard_range.start or low >= shard_range.stop:
                return
            if high - low == 1:
                yield low, allocation
                return
            mid = (low + high) // 2
            left_capacity = total * mid // self.shards - total * low // self.shards
            left_totals = self._random(0, low, high).multivariate_hypergeometric(
                totals, left_capacity
            )
            band_rng = self._random(1 + band_id, low, high)
            left_counts = band_rng.multivariate_hypergeometric(
                counts, int(left_totals[band_id])
            )
            yield from descend(
                low, mid, left_totals, np.stack((sources, starts, left_counts))
            )
            right_allocation = np.stack(
                (sources, starts + left_counts, counts - left_counts)
            )
            yield from descend(mid, high, totals - left_totals, right_allocation)

        root_allocation = np.stack(
            (np.arange(len(quotas)), np.zeros_like(quotas), quotas)
        )
        return descend(0, self.shards, self.band_totals, root_allocation)

    def blocks(
        self, band: Band, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard, source indices, block indices) for each shard returned by `draws`.

        Draws are mapped to blocks by a per-source affine permutation, which is sufficient when the
        blocks are already in random order.
        """
        band_id, quotas = band
        moduli = np.maximum(quotas, 1)
        strides, offsets = self._random(1 + band_id, 0, 0).integers(
            0, moduli, (2, len(moduli))
        )
        while (not_coprime := np.gcd(strides, moduli) != 1).any():
            strides += not_coprime
        for shard, (sources, starts, counts) in self.draws(band, shard_range):
            source = np.repeat(sources, counts)
            draw = np.arange(len(source)) + np.repeat(
                starts + counts - np.cumsum(counts), counts
            )
            yield shard, source, (draw * strides[source] + offsets[source]) % moduli[
                source
            ]

    def _random(self, *node_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *node_key])
