"""NumPy views of the Arrow batches that a task receives.

Values from multiple documents are concatenated into one flat array. An `offsets` array holds the
start offset of each document, followed by the end offset of the last one.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about `block_bytes` of `text` each."""
    for batch in batches:
        if len(batch):
            _, offsets = flatten_binary_array(batch["text"])
            split_points = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
            for start, end in pairwise([0, *split_points, len(batch)]):
                yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, which must not contain nulls."""
    _, offset_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, which must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offset_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sum_per_document(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Sum each document's values, returning zero for empty documents."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal true runs in `mask`, split at document boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing to uint64 values. The high output bits depend on all input bits."""
    return values * np.uint64(0x9E3779B97F4A7C15)
