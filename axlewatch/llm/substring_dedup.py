"""Exact substring deduplication of a corpus using a distributed suffix sort.

1. `suffix_layout` selects the suffixes needed to detect every duplicate and range-partitions them.
2. Each task sorts its suffixes into bounded runs and emits them front-coded, per range partition.
   Duplicate suffixes within a run are resolved map-side and shuffled only once.
3. Each range partition merges its runs with a loser tree and finds duplicates from common prefixes.
4. Duplicate spans are joined to their documents and removed. Other documents are not shuffled.

Every duplicate is found, and matching compares bytes rather than hashes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, length, lit, struct

from axlewatch.llm.batches import flatten_binary_array, split_text_batches
from axlewatch.llm.frames import shuffle_partitions, with_membership
from axlewatch.llm.suffix_layout import Anchor, Layout, plan_layout
from axlewatch.llm.suffix_runs import decode_run, encode_run, merge_runs, find_repeats
from axlewatch.llm.text import doc_id, text_key, utf8
from axlewatch.runtime import dataframe_from_rows, materialize

MIN_BYTES = 200
RANGE_BYTES = 8 << 20

_RUN_SUFFIXES = 100_000
_RUN_SCHEMA = "part int, run binary, places binary, settled binary"
_SPAN_COLUMNS = ("owner", "text_key", "start", "end")
_SPANS_TYPE = "array<struct<start:long,end:long>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Remove duplicate substrings from each document.

    Returns one row per document with `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs at
    another position, in the same document or a different one. All occurrences are removed, so
    duplicate rows lose their text unless it is shorter than `min_bytes`. Spans are maximal, sorted,
    half-open [`start`, `end`) and may split a multi-byte character. `range_bytes` sets the
    approximate amount of text whose suffixes go into one merge; it does not affect the result.
    """
    if not 8 <= min_bytes < 1 << 15:
        raise ValueError("min_bytes must be from 8 to 32767")
    owner = coalesce(doc_id(), lit(0)).alias("owner")
    texts = docs.select(doc_id(), owner, text_key(), utf8())
    layout = plan_layout(texts, min_bytes, range_bytes)
    keyed_texts = texts.drop("doc_id")
    # One extra copy of a known duplicate does not change the result. These placeholder rows do
    # not belong to any document.
    placeholders = [
        {"owner": 0, "text_key": 0, "text": text} for text in sorted(layout.common)
    ]
    common_texts = dataframe_from_rows(
        docs.sparkSession, keyed_texts.schema, placeholders
    )
    spans = materialize(
        _build_sorted_runs(keyed_texts, layout)
        .union(_build_sorted_runs(common_texts, replace(layout, common=frozenset())))
        .repartitionById(shuffle_partitions(docs), "part")
        .groupBy("part")
        .applyInArrow(
            lambda runs: _merge_range(layout, runs),
            ", ".join(f"{c} long" for c in _SPAN_COLUMNS),
        )
        .where("text_key != 0 OR owner != 0")
        .groupBy("owner", "text_key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )

    flagged_texts = with_membership(
        texts, "touched", col("text_key"), spans.select("text_key")
    )
    unchanged_docs = flagged_texts.where("NOT touched").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        array().cast(_SPANS_TYPE).alias("spans"),
        col("text").alias("kept"),
    )
    deduplicated_docs = (
        flagged_texts.where("touched")
        .join(spans.hint("merge"), ["owner", "text_key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
        )
    )
    return unchanged_docs.union(deduplicated_docs)


def _build_sorted_runs(texts: DataFrame, layout: Layout) -> DataFrame:
    # Sort for determinism, so a retried task produces the same runs as its first attempt.
    return texts.sortWithinPartitions("text_key").mapInArrow(
        partial(_generate_run_batches, layout), _RUN_SCHEMA
    )


def _generate_run_batches(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _RunBuffer(layout)
    for batch in split_text_batches(batches):
        data, offsets = flatten_binary_array(batch["text"])
        docs = list(
            zip(
                batch["owner"].to_pylist(),
                batch["text_key"].to_pylist(),
                offsets.tolist(),
            )
        )
        for doc_index, anchor in layout.anchors(data, offsets):
            buffer.add(anchor, *docs[doc_index])
            if buffer.size >= _RUN_SUFFIXES:
                yield buffer.as_batch()
                buffer = _RunBuffer(layout)
    if buffer.size:
        yield buffer.as_batch()


class _RunBuffer:
    """Buffers a task's suffixes by range partition, along with duplicate spans found map-side."""

    def __init__(self, layout: Layout):
        self.size = 0
        self._layout = layout
        self._by_part = defaultdict(list)
        self._first_spans = {}
        self._settled = []

    def add(self, anchor: Anchor, owner: int, key: int, doc_offset: int) -> None:
        layout = self._layout

        def to_span(segment: Anchor) -> tuple[int, int, int, int]:
            return (
                owner,
                key,
                segment[1] - doc_offset,
                segment[2] + layout.min_bytes - doc_offset,
            )

        span = to_span(anchor)
        first_span = self._first_spans.setdefault(layout.stretch_of(anchor), span)
        if first_span is not span:
            self._settled += first_span, span
            self.size += 1
            return
        for sub_anchor in layout.split(anchor):
            _, first, _, _, pos = sub_anchor
            stretch = layout.stretch_of(sub_anchor)
            if stretch in layout.common:
                self._settled.append(to_span(sub_anchor))
            else:
                entry = (
                    stretch[pos - first :],
                    stretch[: pos - first],
                    (owner, key, pos - doc_offset),
                )
                self._by_part[layout.part_of(layout.key_of(sub_anchor))].append(entry)
            self.size += 1

    def as_batch(self) -> pa.RecordBatch:
        """Return one sorted-run row per range partition, with duplicate spans spread evenly."""
        duplicate_spans = _merge_spans(np.array(self._settled, np.int64).reshape(-1, 4))
        by_part = self._by_part or {crc32(duplicate_spans) % self._layout.parts: []}
        rows = []
        for entries, spans in zip(
            by_part.values(), np.array_split(duplicate_spans, len(by_part))
        ):
            suffixes, left_contexts, locations = (
                zip(*sorted(entries)) if entries else ((), (), ())
            )
            location_bytes = np.array(locations, np.int64).tobytes()
            rows.append(
                (encode_run(suffixes, left_contexts), location_bytes, spans.tobytes())
            )
        blobs = [pa.array(column, pa.binary()) for column in zip(*rows)]
        partition_ids = pa.array(list(by_part), pa.int32())
        return pa.record_batch(
            [partition_ids, *blobs], ["part", "run", "places", "settled"]
        )


def _merge_range(layout: Layout, runs: pa.Table) -> pa.Table:
    def decode_column(name: str, width: int) -> list[np.ndarray]:
        return [
            np.frombuffer(blob.as_buffer(), np.int64).reshape(-1, width)
            for blob in runs[name]
        ]

    locations = decode_column("places", 3)
    offsets = np.cumsum([0, *map(len, locations)]).tolist()
    merged = merge_runs(
        [decode_run(run.as_buffer(), n) for run, n in zip(runs["run"], offsets)]
    )
    matches = find_repeats(merged, layout.key_bytes, layout.min_bytes)
    location_ids, n_left, n_right = (
        np.fromiter(matches, np.dtype((np.int64, 3))).reshape(-1, 3).T
    )
    owner, key, pos = np.concatenate(locations)[location_ids].T
    matched_spans = np.column_stack((owner, key, pos - n_left, pos + n_right))
    spans = _merge_spans(np.concatenate([matched_spans, *decode_column("settled", 4)]))
    return pa.table(dict(zip(_SPAN_COLUMNS, spans.T)))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (owner, text key, start, end) spans within each text."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[2::-1])]
    is_new_text = np.concatenate(
        ([True], (spans[1:, :2] != spans[:-1, :2]).any(axis=1))
    )
    text_offsets = np.cumsum(is_new_text) << 32
    max_ends = np.maximum.accumulate(spans[:, 3] + text_offsets)
    first_rows = np.flatnonzero(
        spans[:, 2] + text_offsets > np.concatenate(([-1], max_ends[:-1]))
    )
    return np.column_stack(
        (spans[first_rows, :3], np.maximum.reduceat(spans[:, 3], first_rows))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans = []
        deduplicated_texts = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            endpoints = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in spans or ()
            ):
                if endpoints and start <= endpoints[-1]:
                    endpoints[-1] = max(endpoints[-1], end)
                else:
                    endpoints += [start, end]
            removed_spans.append(list(zip(endpoints[::2], endpoints[1::2])))
            retained_spans = zip([0, *endpoints[1::2]], [*endpoints[::2], len(text)])
            deduplicated_texts.append(
                b"".join(text[start:end] for start, end in retained_spans)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, spans_type),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
