import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.pandas.types import to_arrow_type

from axlewatch.models.sampling import sample_indices
from axlewatch.models.trees import ForestScorer, build_trees
from axlewatch.schemas import NODE, TREE
from tests import textbook_forest

VALUES = st.sampled_from([0.0, 1.0, np.nextafter(1, 2)]) | st.floats(-1e308, 1e308)


def to_arrow_trees(*trees) -> pa.ListArray:
    nodes = [[dict(zip(NODE.names, node)) for node in tree] for tree in trees]
    return pa.array(nodes, to_arrow_type(TREE["nodes"].dataType))


def test_scores_match_hand_computed_path_lengths():
    tree = [(3, 2, 100.0, 3), (1, 0, 5.0, 8), (2, None, None, 5)]
    tree += [(7, None, None, 1), (6, None, None, 2)]
    points = np.array([[5.0, 0, 0], [5.1, 0, 100], [5.1, 0, 101]])
    path_lengths = np.array([1 + textbook_forest.average_path_length(5), 3, 2])
    expected = 2 ** (-path_lengths / textbook_forest.average_path_length(8))
    assert ForestScorer(to_arrow_trees(tree), 8)(points) == pytest.approx(
        expected, rel=1e-12
    )


def test_scorer_handles_single_leaf_trees_and_unreachable_branches():
    unreachable_branch_tree = [(1, 1, 5.0, 4), (2, 1, 9.0, 3), (3, None, None, 1)]
    unreachable_branch_tree += [(4, None, None, 2), (5, None, None, 1)]
    trees = to_arrow_trees([(1, None, None, 4)], unreachable_branch_tree)
    points = np.array([[0, value, 0] for value in (4.0, 7.0, 10.0)])
    expected = textbook_forest.compute_anomaly_scores(trees.to_pylist(), points)
    assert ForestScorer(trees, 4)(points) == pytest.approx(expected, rel=1e-12)


@settings(max_examples=60, deadline=None, database=None)
@given(arrays(float, st.tuples(st.integers(2, 40), st.integers(1, 4)), elements=VALUES))
def test_finite_inputs_produce_valid_trees_and_match_reference_scores(points):
    rng = np.random.default_rng(0)
    trees, _ = build_trees(
        points, sample_indices(np.arange(len(points)), 5, len(points), rng), rng
    )
    for tree in trees.to_pylist():
        leaf_sizes = [node["row_count"] for node in tree if node["feature"] is None]
        assert min(leaf_sizes) > 0 and sum(leaf_sizes) == len(points)
    expected = textbook_forest.compute_anomaly_scores(trees.to_pylist(), points)
    assert ForestScorer(trees, len(points))(points) == pytest.approx(
        expected, rel=1e-11
    )


def test_large_forest_is_scored_in_chunks():
    rng = np.random.default_rng(1)
    points = rng.random((2500, 3))
    trees, _ = build_trees(points, sample_indices(np.arange(2500), 60, 2048, rng), rng)
    assert len(trees.flatten()) > 30_000
    expected = textbook_forest.compute_anomaly_scores(trees.to_pylist(), points)
    assert ForestScorer(trees, 2048)(points) == pytest.approx(expected, rel=1e-11)
