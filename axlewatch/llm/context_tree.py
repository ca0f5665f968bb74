"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is modelled as eight binary decisions. Each *branch* (the bit prefix of the current byte)
has its own context tree over the preceding bytes. Every node computes a Krichevsky-Trofimov (KT)
estimate from its counts and averages it with the product of its children's probabilities. A
decision's probability is the mixture of the estimates along its path, each weighted by the
posterior probability that the node is a leaf of the true model.

The trees stay distributed and are split at depth 3. Deeper levels are partitioned by subtree, each
with at most 256^(depth - 2) n-grams. Upper levels are partitioned by branch, each at most 256^2
nodes wide.

An n-gram is encoded as a little-endian integer, with the oldest byte lowest and the predicted byte
highest. A node id replaces the predicted byte with the branch, so its parent is `node >> 8`.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, shiftright, xxhash64

from axlewatch.llm.batches import sliding_uint64, flatten_binary_array, list_array
from axlewatch.llm.frames import shuffle_partitions, materialize_parquet
from axlewatch.llm.unit_counts import UnitSplitter, split_lowercase_words

DEPTH = 5
_SPLIT_DEPTH = b"\n"

_CUT = 3
_GRAMS_PER_TASK = 50_000


def byte_ngrams(depth: int) -> UnitSplitter:
    """Return a splitter that emits each byte of a text with the `depth` bytes before it.

    Text is normalised to lowercase words joined by single spaces and terminated by a newline
    (`_SPLIT_DEPTH`), which also pads the context before the first byte.
    """
    if not _CUT <= depth <= 6:
        raise ValueError(f"depth must be from {_CUT} to 6")

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = pc.binary_join(list_array(*split_lowercase_words(texts)), b" ")
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(
                _SPLIT_DEPTH * depth, normalised, _SPLIT_DEPTH, b""
            )
        )
        is_complete = np.ones(len(data), bool)
        is_complete[offsets[1:, None] - np.arange(1, depth + 1)] = False
        ngrams = (sliding_uint64(data) & np.uint64(256 ** (depth + 1) - 1))[is_complete]
        return pa.array(ngrams.view(np.int64)), offsets - depth * np.arange(
            len(offsets)
        )

    return UnitSplitter("long", split)


def compute_ctw_scores(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's `score`, the log10 probability of its last byte given its context.

    The model is fitted on `n_train` and not updated during scoring. Unseen contexts do not
    contribute.
    """
    n_tasks = max(shuffle_partitions(counts), counts.count() // _GRAMS_PER_TASK)

    def group_by_subtree(df: DataFrame, column: str, skip_bytes: int):
        subtree = shiftright(column, 8 * skip_bytes) % 256**_CUT
        return df.withColumn("task", pmod(xxhash64(subtree), n_tasks)).groupBy("task")

    def compute_subtree_roots(ngrams: pa.Table) -> pa.Table:
        roots = _levels(_build_leaves(ngrams, depth)[0], depth - _CUT)[-1]
        return pa.table(
            {
                "node": roots.nodes,
                "zeros": roots.zeros,
                "ones": roots.ones,
                "log_p": roots.weighted,
            }
        )

    def score_ngrams(ngrams: pa.Table, root_states: pa.Table) -> pa.Table:
        leaves, leaf_idx, bits = _build_leaves(ngrams, depth)
        root_states = root_states.sort_by("node")
        initial_state = (
            root_states["chance"].to_numpy(),
            root_states["undecided"].to_numpy(),
        )
        levels = _levels(leaves, depth - _CUT)
        prob, remaining_weight = _mix_level_probabilities(levels, *initial_state)
        prob_one = (prob + remaining_weight * leaves.estimate)[leaf_idx]
        score = np.log10(np.where(bits, prob_one, 1 - prob_one)).sum(axis=0)
        return pa.table(
            {"unit": ngrams["unit"], "n_all": ngrams["n_all"], "score": score}
        )

    grouped_ngrams = group_by_subtree(counts, "unit", depth - _CUT)
    schema = "node long, zeros double, ones double, log_p double"
    roots = materialize_parquet(
        grouped_ngrams.applyInArrow(compute_subtree_roots, schema), "context-roots"
    )
    roots = roots.withColumn("parent", shiftright("node", 8))
    parent_states = (
        roots.groupBy("parent")
        .agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "log_p")])
        .withColumn("branch", shiftright("parent", 8 * (_CUT - 1)))
        .groupBy("branch")
        .applyInArrow(
            _weight_top_levels, "parent long, chance double, undecided double"
        )
    )
    root_states = roots.join(parent_states.hint("merge"), "parent").select(
        "node", "chance", "undecided"
    )
    cogrouped = grouped_ngrams.cogroup(group_by_subtree(root_states, "node", 0))
    return materialize_parquet(
        cogrouped.applyInArrow(score_ngrams, "unit long, n_all long, score double"),
        "grams",
    )


@dataclass
class _Level:
    """The sorted nodes at one tree depth. Sequence probabilities are stored as natural logs."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    children: np.ndarray | None = None

    def __post_init__(self):
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        self.weighted = np.logaddexp(
            log_kt, log_kt if self.children is None else self.children
        )
        self.ends_here = np.exp(log_kt - self.weighted)
        self.weighted -= math.log(2)
        self.estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        self.opens_parent = np.diff(self.nodes >> 8, prepend=-1) != 0

    def parents(self) -> "_Level":
        starts = np.flatnonzero(self.opens_parent)
        sums = [
            np.add.reduceat(stat, starts)
            for stat in (self.zeros, self.ones, self.weighted)
        ]
        return _Level(self.nodes[starts] >> 8, *sums)


def _build_leaves(
    ngrams: pa.Table, depth: int
) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the leaf level, plus the leaf index and bit for each n-gram's eight decisions."""
    byte, context = np.divmod(ngrams["unit"].to_numpy(), 256**depth)
    bits_left = np.arange(8, 0, -1)[:, None]
    bits = (byte >> (bits_left - 1)) & 1
    branch = (byte + 256) >> bits_left
    nodes, leaf_idx = np.unique(branch * 256**depth + context, return_inverse=True)
    n_train = ngrams["n_train"].to_numpy()
    counts = [
        np.bincount(leaf_idx.ravel(), (n_train * (bits == bit)).ravel())
        for bit in (0, 1)
    ]
    return _Level(nodes, *counts), leaf_idx.reshape(bits.shape), bits


def _levels(deepest: _Level, n_parent_levels: int) -> list[_Level]:
    levels = [deepest]
    for _ in range(n_parent_levels):
        levels.append(levels[-1].parents())
    return levels


def _mix_level_probabilities(
    levels: list[_Level], prob, remaining_weight
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the levels top-down, accumulating the weighted probability of a 1 bit.

    `remaining_weight` is the posterior weight left for deeper nodes.
    """
    for level in reversed(levels):
        if level is not levels[-1]:
            parent_idx = np.cumsum(level.opens_parent) - 1
            prob = prob[parent_idx]
            remaining_weight = remaining_weight[parent_idx]
        prob = prob + remaining_weight * level.ends_here * level.estimate
        remaining_weight = remaining_weight * (1 - level.ends_here)
    return prob, remaining_weight


def _weight_top_levels(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("parent")
    deepest = _Level(
        *(nodes[name].to_numpy() for name in ("parent", "zeros", "ones", "log_p"))
    )
    prob, remaining_weight = _mix_level_probabilities(
        _levels(deepest, _CUT - 1), 0.0, 1.0
    )
    return pa.table(
        {"parent": deepest.nodes, "chance": prob, "undecided": remaining_weight}
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]
