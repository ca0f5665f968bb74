import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from axlewatch.llm.bk_tree import build_trees, search_trees
from axlewatch.llm.components import find_component_roots
from axlewatch.llm.queries import documents, simhash_components
from axlewatch.llm.simhash import (
    _build_cell_masks,
    drop_near_duplicates,
    find_hamming_edges,
)
from tests.llm import plain
from tests.llm.corpus import read_table
from tests.support import assert_same_rows, collect_records, collect_tuples

ALL_BITS = 2**64 - 1


def near(one: int, other: int, radius: int = 3) -> bool:
    return ((one ^ other) & ALL_BITS).bit_count() <= radius


def compute_reference_groups(rows: list[dict]) -> list[dict]:
    fingerprints = [plain.simhash(row["text"]) for row in rows]
    components = plain.find_connected_components(fingerprints, near)
    groups = []
    for row, fp in zip(rows, fingerprints):
        ids = [
            other_row["doc_id"]
            for other_row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp]
        ]
        groups.append(
            {
                "doc_id": row["doc_id"],
                "fingerprint": f"{fp:016x}",
                "component_id": min(set(ids) - {None}, default=None),
                "component_size": len(ids),
            }
        )
    return groups


def test_groups_match_brute_force_pairwise_comparison(spark, any_corpus):
    actual = simhash_components(spark, any_corpus).toArrow()
    expected = compute_reference_groups(read_table(any_corpus))
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_deduplication_keeps_one_unchanged_row_per_group(spark, odd_corpus):
    rows = read_table(odd_corpus)
    groups = compute_reference_groups(rows)
    deduplicated_rows = collect_records(
        drop_near_duplicates(documents(spark, odd_corpus))
    )
    assert len(deduplicated_rows) == round(
        sum(1 / group["component_size"] for group in groups)
    )
    assert all(
        groups[rows.index(row)]["component_id"] == row["doc_id"]
        for row in deduplicated_rows
    )


@pytest.mark.parametrize("shard_nodes", [5, 4096])
def test_edges_preserve_connectivity_for_skewed_cells_and_chains(spark, shard_nodes):
    rng = random.Random(5)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 60, 2), 5)) for _ in range(300)
    }
    chain = {-1 << 3 * n for n in range(20)}
    fingerprints = sorted(
        dense_cluster | chain | {rng.getrandbits(63) for _ in range(99)}
    )
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots = find_component_roots(
        find_hamming_edges(df, len(fingerprints), 3, shard_nodes)
    )
    components = plain.find_connected_components(fingerprints, near)
    assert collect_tuples(roots) == [
        (fp, min(components[fp])) for fp in fingerprints if fp != min(components[fp])
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(200), 200)
    star_edges = [(2000, leaf) for leaf in range(1000, 1300)]
    edges = [*zip(path, path[1:]), *star_edges, (7, 7), (5000, 5000)]
    roots = find_component_roots(spark.createDataFrame(edges, "one long, other long"))
    expected_star_roots = [(node, 1000) for node in (*range(1001, 1300), 2000)]
    assert (
        collect_tuples(roots)
        == [(node, 0) for node in range(1, 200)] + expected_star_roots
    )


NODES = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-40, 300)), min_size=1, max_size=60
)


@given(NODES, NODES, st.integers(0, 4))
def test_bk_tree_search_finds_exactly_the_nodes_within_radius(nodes, probes, radius):
    cells, fingerprints = np.array(nodes).T
    batches = search_trees(
        cells,
        fingerprints,
        build_trees(cells, fingerprints),
        *np.array(probes).T,
        radius,
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (probe_index, node_index)
        for probe_index, (probe_cell, probe) in enumerate(probes)
        for node_index, (cell, node) in enumerate(nodes)
        if cell == probe_cell and near(probe, node, radius)
    ]


@given(st.sampled_from([10, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=3))
def test_near_duplicate_fingerprints_share_a_cell_at_any_corpus_size(
    corpus_size, flipped_bits
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in _build_cell_masks(corpus_size, 3)
    )
