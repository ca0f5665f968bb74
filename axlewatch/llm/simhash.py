"""Near-duplicate detection using SimHash, BK-trees and connected components.

Fingerprints are deduplicated first, so all copies map to one node. The 64 bits are split into
blocks; two fingerprints within the Hamming radius differ in at most `radius` blocks. For each
combination of the remaining blocks, fingerprints that match on them form a *cell* (a candidate
bucket), so every edge falls within some cell. Each cell is indexed by a BK-tree. Oversized cells
are subdivided in the same way on their unmasked bits. Cells that remain oversized are sharded, with
one tree per shard, and those trees are broadcast to the cell's other shards. No edges are missed
and no candidate list is truncated.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from axlewatch.llm.batches import flatten_list_array, list_array, sum_per_document
from axlewatch.llm.bk_tree import build_trees, search_trees
from axlewatch.llm.components import find_component_roots
from axlewatch.llm.frames import skew_aware_join, shuffle_partitions, with_membership
from axlewatch.llm.text import (
    ascii_lower,
    text_or_empty,
    shingle_hashes,
    words,
    wrap_documents,
)
from axlewatch.operators.relational import (
    broadcast_if_small,
    lookup,
    with_computed_columns,
)
from axlewatch.runtime import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SHARD_NODES = 4096

_TARGET_CELL_NODES = 64
_REFINEMENTS = 2
_HASH_BATCH_SIZE = 1 << 16


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_nodes: int = SHARD_NODES,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint`, `component_id` and `component_size` per document.

    A fingerprint bit is set if it is set in more than half the hashes of the text's
    ASCII-lowercased word shingles. A text with no words has fingerprint 0. Documents are connected
    if their Hamming distance is at most `radius`. `component_id` is the minimum id in the connected
    component, and is null only if all of its ids are null. `shard_nodes` limits the tree size and
    does not affect the result.
    """
    return _assign_components(
        wrap_documents(docs), shingle_words, radius, shard_nodes
    ).select(
        "identity.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_nodes: int = SHARD_NODES,
) -> DataFrame:
    """Keep the row with the minimum id in each `simhash_groups` component, with all columns."""
    df = wrap_documents(docs)
    duplicate_groups = materialize(
        _assign_components(df, shingle_words, radius, shard_nodes)
        .where("component_size > 1")
        .select("identity", "keeper")
    )
    row_key = col("identity.row_key")
    df = with_membership(df, "contested", row_key, duplicate_groups.select(row_key))
    ids_to_drop = (
        duplicate_groups.where("identity != keeper").select("identity").distinct()
    )
    canonical_df = (
        df.where("contested")
        .dropDuplicates(["identity"])
        .join(ids_to_drop.hint("merge"), "identity", "left_anti")
    )
    return df.where("NOT contested").select("row.*").union(canonical_df.select("row.*"))


def find_hamming_edges(
    fingerprints: DataFrame, n_nodes: int, radius: int, shard_nodes: int
) -> DataFrame:
    """Return edges among `n_nodes` distinct `fingerprint` values.

    The edges produce the same connected components as all pairs within Hamming distance `radius`.
    """
    masks = _build_cell_masks(n_nodes, radius)
    n_bundles = max(
        4 * shuffle_partitions(fingerprints), n_nodes * len(masks) // shard_nodes
    )
    cell = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    nodes, next_masks = fingerprints, lit(masks)
    for _ in range(_REFINEMENTS + 1):
        mask_col = explode(next_masks.cast("array<long>")).alias("mask")
        nodes = nodes.select("fingerprint", mask_col).withColumn("cell", cell)
        oversized = materialize(
            nodes.groupBy("cell").count().where(col("count") > shard_nodes)
        )
        n_oversized_cells, n_oversized_nodes = oversized.agg(
            count("*"), F.sum("count")
        ).first()
        nodes = nodes.join(
            broadcast_if_small(oversized, n_oversized_cells), "cell", "left"
        )
        if not n_oversized_cells:
            break
        refined = {mask: _widen_mask(mask, radius + 1, radius) for mask in masks}
        masks = [mask for child_masks in refined.values() for mask in child_masks]
        next_masks = when(isnull("count"), F.array("mask")).otherwise(
            lookup(refined, "mask")
        )

    # Small cells are grouped into single-shard bundles; an oversized cell gets its own
    # multi-shard bundle.
    bundle = when(isnull("count"), pmod("cell", n_bundles)).otherwise(col("cell"))
    shard = pmod(xxhash64("fingerprint"), ceil(col("count") / shard_nodes))
    trees = materialize(
        nodes.select(
            "cell", "fingerprint", bundle.alias("bundle"), shard.alias("shard")
        )
        .groupBy("bundle", "shard")
        .applyInArrow(
            _grow,
            "bundle long, shard long, cells array<long>, prints array<long>, parents array<long>",
        )
    )

    probe_cols = col("cells").alias("probe_cells"), col("prints").alias("probes")
    searches = trees.select("*", *probe_cols)
    if n_oversized_cells:
        earlier_shard = explode(sequence(lit(0), col("shard") - 1)).alias("shard")
        probes = trees.where("shard > 0").select("bundle", earlier_shard, *probe_cols)
        sharded_trees = broadcast_if_small(
            trees.where(isnotnull("shard")), n_oversized_nodes
        )
        searches = searches.unionByName(probes.join(sharded_trees, ["bundle", "shard"]))
    return searches.mapInArrow(
        partial(_search_neighbours, radius), "one long, other long"
    )


def _assign_components(
    df: DataFrame, shingle_words: int, radius: int, shard_nodes: int
) -> DataFrame:
    fingerprints = materialize(
        with_computed_columns(
            df.select("identity", "row.text"), words=words(ascii_lower(text_or_empty()))
        )
        .select("identity", shingle_hashes(col("words"), shingle_words).alias("hashes"))
        .select(
            "identity", arrow_udf(_majority_bits, "long")("hashes").alias("fingerprint")
        )
    )
    sort_key = struct(isnull("identity.doc_id").alias("nameless"), "identity")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    n_nodes, n_docs = nodes.agg(count("*"), coalesce(F.sum("copies"), lit(0))).first()

    roots = find_component_roots(
        find_hamming_edges(nodes, n_nodes, radius, shard_nodes)
    )
    nodes_with_roots = materialize(
        nodes.join(
            roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    components = nodes_with_roots.groupBy("root").agg(
        count("*").alias("n_rows"),
        F.sum("copies").alias("component_size"),
        F.min("first")["identity"].alias("keeper"),
    )
    assignments = skew_aware_join(nodes_with_roots, components, "root", n_nodes).select(
        "fingerprint", col("copies").alias("n_rows"), "component_size", "keeper"
    )
    return skew_aware_join(
        fingerprints, materialize(assignments), "fingerprint", n_docs
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    values, offsets = flatten_list_array(hashes)
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for start in range(0, len(values), _HASH_BATCH_SIZE):
        chunk = values[start : start + _HASH_BATCH_SIZE].astype("<i8")
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        low, high = np.searchsorted(offsets, [start + 1, start + len(chunk)])
        chunk_offsets = np.clip(offsets[low - 1 : high + 1] - start, 0, len(chunk))
        bit_counts[low - 1 : high] += sum_per_document(bits, chunk_offsets, np.int32)
    majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _build_cell_masks(n_nodes: int, radius: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within `radius` match on at least one.

    More blocks produce more and wider masks, which keeps cells small as the corpus grows.
    """
    if not 0 <= radius <= 16:
        raise ValueError("radius must be from 0 to 16")
    n_blocks = radius + 1
    while n_nodes > _TARGET_CELL_NODES * 2 ** (64 * (n_blocks - radius) / n_blocks):
        n_blocks += 1
    return _widen_mask(0, n_blocks, radius)


def _widen_mask(mask: int, n_blocks: int, radius: int) -> list[int]:
    """Split the unset bits into blocks and extend `mask` with each choice of all but `radius`."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    block_masks = [sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]
    extensions = [
        sum(subset) for subset in combinations(block_masks, n_blocks - radius)
    ]
    return (np.array(extensions, np.uint64).view(np.int64) | mask).tolist()


def _grow(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by([("cell", "ascending"), ("fingerprint", "ascending")])
    cells = nodes["cell"].to_numpy()
    fingerprints = nodes["fingerprint"].to_numpy()
    arrays = {
        "cells": cells,
        "prints": fingerprints,
        "parents": build_trees(cells, fingerprints),
    }
    list_cols = {
        name: list_array(array, [0, len(array)]) for name, array in arrays.items()
    }
    return pa.table(
        {"bundle": nodes["bundle"][:1], "shard": nodes["shard"][:1], **list_cols}
    )


def _search_neighbours(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each search, yield edges from fingerprints to the minimum of their local component."""
    columns = ("cells", "prints", "parents", "probe_cells", "probes")
    for batch in batches:
        for row in zip(*[batch[name] for name in columns]):
            cells, fingerprints, parents, probe_cells, probes = (
                field.values.to_numpy() for field in row
            )
            unique, inverse = np.unique(
                np.concatenate((fingerprints, probes)), return_inverse=True
            )
            roots = np.arange(len(unique))
            for probe, node in search_trees(
                cells, fingerprints, parents, probe_cells, probes, radius
            ):
                roots = _merge_components(
                    roots, inverse[node], inverse[len(fingerprints) + probe]
                )
            non_root = roots != np.arange(len(unique))
            yield pa.record_batch(
                {"one": unique[non_root], "other": unique[roots[non_root]]}
            )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
