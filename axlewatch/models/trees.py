"""The two NumPy steps of an Isolation Forest that run inside tasks: growing and scoring.

The algorithm is that of Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Trees are passed
around as an Arrow list of nodes per tree, which is also how they are stored.
"""

import numpy as np
import pyarrow as pa

EULER_GAMMA = 0.5772156649

_LEAF = -1
# Path lengths are added as fixed-point integers, so equal paths give exactly equal scores.
_FIXED_POINT_SCALE = 2.0**40
_WORD_BITS = 64
_LEAVES_PER_INDEX = 8192
_ROWS_PER_CHUNK = 1024


def average_path_length(rows: np.ndarray | int) -> np.ndarray:
    """How many more splits it would take, on average, to isolate one of that many rows."""
    n = np.maximum(rows, 2).astype(np.float64)
    harmonic = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(np.greater(rows, 2), harmonic, np.subtract(rows, 1.0))


def build_trees(
    points: np.ndarray, samples: np.ndarray, rng: np.random.Generator
) -> tuple[pa.ListArray, pa.ListArray]:
    """Grow one tree on each row of `samples`, which holds positions in `points`.

    Returns each tree's nodes and, for all those nodes in turn, the positions that reached them.
    All trees advance a level at a time; `members` lists the open nodes' rows back to back.
    """
    tree_count, sample_size = samples.shape
    depth_limit = (sample_size - 1).bit_length()
    members, sizes = samples.ravel(), np.full(tree_count, sample_size)
    tree_no = np.arange(tree_count)
    node_no = np.ones(tree_count, np.int32)
    levels = []
    while len(sizes):
        values = points.take(members, axis=0)
        starts = np.cumsum(sizes) - sizes
        lows = np.minimum.reduceat(values, starts)
        highs = np.maximum.reduceat(values, starts)
        varies = lows < highs
        inner = varies.any(axis=1) & (len(levels) < depth_limit)
        feature = np.where(varies, rng.random(varies.shape), -1).argmax(axis=1)
        chosen = np.arange(len(sizes)), feature
        low = lows[chosen]
        high = highs[chosen]
        share = rng.random(len(sizes))
        split = np.clip(low * (1 - share) + high * share, low, np.nextafter(high, low))
        levels.append(
            (tree_no, node_no, np.where(inner, feature, _LEAF), split, sizes, members)
        )

        right = values[np.arange(len(members)), feature.repeat(sizes)] > split.repeat(
            sizes
        )
        moving = inner.repeat(sizes)
        right_sizes = np.add.reduceat(right, starts, dtype=np.int64)[inner]
        members = np.concatenate(
            [members.compress(moving & side) for side in (~right, right)]
        )
        sizes = np.concatenate([sizes[inner] - right_sizes, right_sizes])
        node_no = np.concatenate([2 * node_no[inner], 2 * node_no[inner] + 1])
        tree_no = np.tile(tree_no[inner], 2)

    tree_no, node_no, feature, split, sizes, members = map(np.concatenate, zip(*levels))
    leaf = feature == _LEAF
    columns = {
        "node_no": pa.array(node_no, pa.int32()),
        "feature": pa.array(feature, pa.int32(), mask=leaf),
        "split_value": pa.array(split, mask=leaf),
        "row_count": pa.array(sizes, pa.int32()),
    }
    order = np.lexsort((node_no, tree_no))
    nodes = pa.StructArray.from_arrays(columns.values(), list(columns)).take(order)
    return _to_list_array(np.bincount(tree_no), nodes), _to_list_array(
        sizes, pa.array(members)
    ).take(order)


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def serialize_forest(trees: pa.ListArray) -> bytes:
    """A forest as compressed bytes, which take a fraction of the room of its nodes in a row."""
    batch = pa.record_batch([trees], ["nodes"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_forest(packed: bytes) -> pa.ListArray:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()["nodes"]


class ForestScorer:
    """Isolation scores for one forest. Pickles as its nodes and indexes them on first use."""

    def __init__(self, trees: pa.ListArray, sample_size: int):
        self._trees = trees
        self._scale = (
            _FIXED_POINT_SCALE * len(trees) * float(average_path_length(sample_size))
        )
        self._indexes = None

    def __call__(self, points: np.ndarray) -> np.ndarray:
        if self._indexes is None:
            # An index grows with the square of its leaves, so a large forest gets several.
            nodes_per_tree = len(self._trees.flatten()) / len(self._trees)
            step = max(1, int(2 * _LEAVES_PER_INDEX / nodes_per_tree))
            self._indexes = [
                _LeafIndex(self._trees.slice(first, step), points.shape[1])
                for first in range(0, len(self._trees), step)
            ]
        return np.exp2(
            -sum(index.path_lengths(points) for index in self._indexes) / self._scale
        )


class _LeafIndex:
    """Finds a row's leaf in every tree at once, without walking the trees.

    The split values cut each feature's axis into cells, and each leaf covers a run of cells on
    every axis. With one bit per leaf, the AND of a row's cells leaves one bit per tree. The idea
    follows Lucchese et al., "QuickScorer" (SIGIR 2015).
    """

    def __init__(self, trees: pa.ListArray, features: int):
        nodes = trees.flatten()
        tree_no = np.arange(len(trees)).repeat(trees.value_lengths().to_numpy())
        node_no = nodes.field("node_no").to_numpy().astype(np.int64)
        feature = nodes.field("feature").fill_null(_LEAF).to_numpy()
        split = nodes.field("split_value").fill_null(0.0).to_numpy()
        leaves = np.flatnonzero(feature == _LEAF)

        self._cuts = []
        first_cell_right = np.zeros(len(nodes), np.int64)
        for axis in range(features):
            cuts, places = np.unique(split[feature == axis], return_inverse=True)
            self._cuts.append(cuts)
            first_cell_right[feature == axis] = places + 1

        keys = tree_no << 32 | node_no
        by_key = np.argsort(keys, kind="stable")
        parents = by_key[np.searchsorted(keys[by_key], tree_no << 32 | node_no >> 1)]
        depth = np.frexp(node_no)[1] - 1
        # Per node and axis, the cell past its last and its first: a child narrows one of the two.
        bounds = np.zeros((len(nodes), features, 2), np.int64)
        bounds[:, :, 0] = [len(cuts) + 1 for cuts in self._cuts]
        for level in range(1, depth.max() + 1):
            child = np.flatnonzero(depth == level)
            parent = parents[child]
            end, first = bounds[parent, feature[parent]].T
            bounds[child] = bounds[parent]
            border = np.clip(first_cell_right[parent], first, end)
            bounds[child, feature[parent], node_no[child] & 1] = border

        # Every tree starts on a new word, so no word has two bits set for one row.
        leaf_counts = np.bincount(tree_no[leaves])
        padding = -leaf_counts % _WORD_BITS
        slots = np.arange(len(leaves)) + (np.cumsum(padding) - padding).repeat(
            leaf_counts
        )
        word, bit = np.divmod(slots, _WORD_BITS)
        words = word[-1] + 1
        flag = np.uint64(1) << bit.astype(np.uint64)

        self._covers = []
        for axis, cuts in enumerate(self._cuts):
            cover = np.zeros((len(cuts) + 2, words), np.uint64)
            for edge in bounds[leaves, axis].T:
                np.bitwise_xor.at(cover.reshape(-1), edge * words + word, flag)
            self._covers.append(np.bitwise_xor.accumulate(cover, out=cover))

        row_counts = nodes.field("row_count").to_numpy()[leaves]
        self._lengths = np.zeros((words, _WORD_BITS + 1), np.int64)
        self._lengths[word, bit] = np.rint(
            (depth[leaves] + average_path_length(row_counts)) * _FIXED_POINT_SCALE
        )

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Each row's path lengths, summed over the trees, in fixed point."""
        cells = [
            np.searchsorted(cuts, axis) for cuts, axis in zip(self._cuts, points.T)
        ]
        word_starts = np.arange(0, self._lengths.size, _WORD_BITS + 1)
        totals = np.empty(len(points), np.int64)
        for first in range(0, len(points), _ROWS_PER_CHUNK):
            rows = slice(first, first + _ROWS_PER_CHUNK)
            hits = self._covers[0].take(cells[0][rows], axis=0)
            for cover, cell in zip(self._covers[1:], cells[1:]):
                hits &= cover.take(cell[rows], axis=0)
            # This is the position of a word's one bit, or 64 (a length of zero) if it has none.
            bit = np.bitwise_count(hits - np.uint64(1))
            totals[rows] = self._lengths.take(word_starts + bit).sum(axis=1)
        return totals
