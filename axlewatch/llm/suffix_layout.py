"""Suffix selection and partition planning for substring deduplication.

A *window* is `min_bytes` consecutive bytes of one document. Its *anchor* is its minimizer, the
position with the lowest hash, so equal windows have the same anchor and the same *key*, the bytes
starting at the anchor. It is therefore enough to sort the suffixes at anchors, about one position
in 85, each with its *stretch*: the surrounding text covered by its windows.

Keys from a small sample of the text determine the range boundaries and identify sources of skew:

- A *common* stretch is a known duplicate, so its occurrences do not need to be sorted.
- A *hot* key occurs in many different stretches and is split by content. Its windows are bisected
  by start offset. The windows in each half overlap in more bytes, which form a longer key.

Sampling only affects how work is distributed, never which duplicates are found.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    length,
    pmod,
    substring,
    xxhash64,
)

from axlewatch.llm.batches import (
    sliding_uint64,
    flatten_binary_array,
    fibonacci_hash,
    split_text_batches,
)
from axlewatch.llm.frames import shuffle_partitions, materialize_parquet
from axlewatch.llm.text import index_array
from axlewatch.runtime import materialize

# Maximum number of common stretches, and of hot keys, sent to tasks per splitting round.
MOST_FREQUENT = 50_000

_KEY_BYTES = 32
_SCAN_BYTES = 1 << 16
_SAMPLE_BYTES_PER_RANGE = 1 << 15
_SAMPLED_KEYS_PER_RANGE = 128
_MAX_RANGES = 1024
_HOT_SAMPLES = 48
_SAMPLED_ANCHOR_SCHEMA = (
    "key binary, stretch binary, lowest long, highest long, count long"
)

# (text, first, last, lowest, highest). `first` and `last` bound the start offsets of the windows
# that the suffix represents. `lowest` and `highest` bound those that any suffix with the same key
# could represent. The key is the intersection of the latter windows.
Anchor = tuple[bytes, int, int, int, int]


@dataclass(frozen=True)
class Layout:
    """Suffix partitioning plan. Ranges too large for one task are hashed by key into `stripes`."""

    min_bytes: int
    common: frozenset[bytes] = frozenset()
    hot_keys: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    stripes: int = 1

    @property
    def key_bytes(self) -> int:
        return max(8, min(_KEY_BYTES, self.min_bytes // 2))

    @property
    def parts(self) -> int:
        return (len(self.splitters) + 1) * self.stripes

    def stretch_of(self, anchor: Anchor) -> bytes:
        """Return the bytes spanned by the anchor's windows."""
        text, first, last, _, _ = anchor
        return text[first : last + self.min_bytes]

    def key_of(self, anchor: Anchor) -> bytes:
        text, _, _, lowest, highest = anchor
        return text[highest : lowest + self.min_bytes]

    def part_of(self, key: bytes) -> int:
        return (
            bisect_right(self.splitters, key) * self.stripes + crc32(key) % self.stripes
        )

    def split(self, anchor: Anchor) -> Iterator[Anchor]:
        """Recursively bisect the anchor while its key is hot and its stretch is not common."""
        if (
            self.key_of(anchor) not in self.hot_keys
            or self.stretch_of(anchor) in self.common
        ):
            yield anchor
        else:
            for sub_anchor in _split_anchor(anchor):
                yield from self.split(sub_anchor)

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Anchor]]:
        """Yield (document index, anchor) pairs from a buffer of concatenated documents."""
        text = data.tobytes()
        max_key_offset = self.min_bytes - self.key_bytes
        scan_start = 0
        n_windows = len(data) - self.min_bytes + 1
        while scan_start < n_windows:
            scan_end = min(scan_start + _SCAN_BYTES + max_key_offset + 1, n_windows)
            minimizers = _find_minimizers(
                data[scan_start : scan_end + self.min_bytes], max_key_offset + 1
            )
            positions = scan_start + minimizers[: scan_end - scan_start]
            if scan_end < n_windows:
                # The last anchor may also belong to later windows, so defer it to the next scan.
                scan_end = scan_start + int(np.searchsorted(positions, positions[-1]))
            starts = np.arange(scan_start, scan_end)
            rows = np.searchsorted(offsets, starts, "right") - 1
            within_doc = np.flatnonzero(starts + self.min_bytes <= offsets[rows + 1])
            starts = starts[within_doc]
            rows = rows[within_doc]
            positions = positions[within_doc]
            is_first = np.diff(positions, prepend=-1) != 0
            is_last = np.diff(positions, append=-1) != 0
            records = np.column_stack(
                (rows[is_first], starts[is_first], starts[is_last], positions[is_first])
            )
            for row, first, last, pos in records.tolist():
                yield row, (text, first, last, pos - max_key_offset, pos)
            scan_start = scan_end


def _split_anchor(anchor: Anchor) -> Iterator[Anchor]:
    text, first, last, lowest, highest = anchor
    middle = (lowest + highest) // 2
    if first <= middle:
        yield text, first, min(last, middle), lowest, middle
    if last > middle:
        yield text, max(first, middle + 1), last, middle + 1, highest


def _find_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost position of the lowest 8-byte hash in each `width`-position window."""
    position_mask = np.uint64(0xFFFFFFFF)
    minima = fibonacci_hash(sliding_uint64(data)) & ~position_mask | np.arange(
        len(data), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & position_mask).astype(np.int64)


def plan_layout(texts: DataFrame, min_bytes: int, range_bytes: int) -> Layout:
    """Plan a layout for the binary `text` column, with about `range_bytes` per partition."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    n_partitions = max(shuffle_partitions(texts), total_bytes // range_bytes)
    sample = _sample_text_chunks(
        texts, 10 * min_bytes, n_partitions * _SAMPLE_BYTES_PER_RANGE / total_bytes
    )

    def collect_frequent(counts: DataFrame) -> frozenset[bytes]:
        frequent = counts.where(col("count") >= _HOT_SAMPLES).orderBy(
            desc("count"), counts[0]
        )
        return frozenset(value for value, _ in frequent.limit(MOST_FREQUENT).collect())

    layout = Layout(min_bytes)
    total_count = F.sum("count").alias("count")
    anchors, keys = (
        sample.mapInArrow(
            partial(_extract_sample_anchors, layout), _SAMPLED_ANCHOR_SCHEMA
        ),
        None,
    )
    while True:
        anchors = materialize(
            anchors.groupBy("key", "stretch", "lowest", "highest").agg(total_count)
        )
        common = collect_frequent(anchors.select("stretch", "count"))
        rare_anchors = anchors.where(col("count") < _HOT_SAMPLES)
        hot_keys = collect_frequent(
            rare_anchors.where("lowest < highest").groupBy("key").agg(total_count)
        )
        layout = replace(
            layout, common=layout.common | common, hot_keys=layout.hot_keys | hot_keys
        )
        keys = (
            rare_anchors.select("key")
            if keys is None
            else keys.union(rare_anchors.select("key"))
        )
        if not hot_keys:
            break
        anchors = rare_anchors.mapInArrow(
            partial(_split_hot_anchors, layout), _SAMPLED_ANCHOR_SCHEMA
        )

    modulus = 1 + keys.count() // (_MAX_RANGES * _SAMPLED_KEYS_PER_RANGE)
    sorted_keys = sorted(
        row.key for row in keys.where(xxhash64("key") % modulus == 0).collect()
    )
    n_ranges = max(1, min(n_partitions, len(sorted_keys) // _SAMPLED_KEYS_PER_RANGE))
    splitters = tuple(
        sorted_keys[len(sorted_keys) * n // n_ranges] for n in range(1, n_ranges)
    )
    return replace(layout, splitters=splitters, stripes=-(-n_partitions // n_ranges))


def _sample_text_chunks(
    texts: DataFrame, chunk_bytes: int, fraction: float
) -> DataFrame:
    """Sample `fraction` of all text chunks.

    Chunks do not overlap, so a substring that appears twice in the sample is a true duplicate.
    """

    def is_sampled(chunk_index: Column) -> Column:
        return pmod(xxhash64("text_key", chunk_index), 1 << 53) < fraction * 2.0**53

    chunk_indices = F.filter(
        index_array(ceil(length("text") / chunk_bytes)), is_sampled
    )
    chunk = substring("text", col("piece") * chunk_bytes + 1, chunk_bytes).alias("text")
    return materialize_parquet(
        texts.withColumn("piece", explode(chunk_indices)).select(chunk), "suffix-sample"
    )


def _extract_sample_anchors(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SCAN_BYTES):
        anchors = layout.anchors(*flatten_binary_array(batch["text"]))
        yield from _anchors_to_batches(layout, [(anchor, 1) for _, anchor in anchors])


def _split_hot_anchors(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_counts = [
            (sub_anchor, count)
            for key, stretch, lowest, highest, count in zip(*batch.to_pydict().values())
            if key in layout.hot_keys
            for sub_anchor in _split_anchor(
                (stretch, 0, len(stretch) - layout.min_bytes, lowest, highest)
            )
        ]
        yield from _anchors_to_batches(layout, anchor_counts)


def _anchors_to_batches(
    layout: Layout, anchor_counts: list[tuple[Anchor, int]]
) -> Iterator[pa.RecordBatch]:
    """Serialize anchors as self-contained rows, with offsets relative to each anchor's stretch."""
    rows = [
        {
            "key": layout.key_of(anchor),
            "stretch": layout.stretch_of(anchor),
            "lowest": anchor[3] - anchor[1],
            "highest": anchor[4] - anchor[1],
            "count": count,
        }
        for anchor, count in anchor_counts
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
