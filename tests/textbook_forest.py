"""A naive reference Isolation Forest used to validate the library's implementation."""

import math

import numpy as np


def average_path_length(n_samples: int) -> float:
    if n_samples <= 2:
        return n_samples - 1.0
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def fit_forest(data: np.ndarray, seed: int, trees: int = 100) -> list[list[dict]]:
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(data))

    def build_tree(rows: np.ndarray, node_no: int, remaining_depth: int) -> list[dict]:
        node = {
            "node_no": node_no,
            "feature": None,
            "split_value": None,
            "row_count": len(rows),
        }
        candidate_features = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0))
        if not remaining_depth or not len(candidate_features):
            return [node]
        feature = int(rng.choice(candidate_features))
        split_value = float(rng.uniform(rows[:, feature].min(), rows[:, feature].max()))
        left_mask = rows[:, feature] <= split_value
        return [
            {**node, "feature": feature, "split_value": split_value},
            *build_tree(rows[left_mask], 2 * node_no, remaining_depth - 1),
            *build_tree(rows[~left_mask], 2 * node_no + 1, remaining_depth - 1),
        ]

    max_depth = math.ceil(math.log2(sample_size))
    return [
        build_tree(rng.choice(data, sample_size, replace=False), 1, max_depth)
        for _ in range(trees)
    ]


def compute_anomaly_scores(forest: list[list[dict]], data: np.ndarray) -> np.ndarray:
    path_lengths = np.zeros(len(data))

    def accumulate_path_lengths(
        nodes: dict, node_no: int, indices: np.ndarray, depth: int
    ) -> None:
        node = nodes[node_no]
        if node["feature"] is None:
            path_lengths[indices] += depth + average_path_length(node["row_count"])
            return
        left_mask = data[indices, node["feature"]] <= node["split_value"]
        accumulate_path_lengths(nodes, 2 * node_no, indices[left_mask], depth + 1)
        accumulate_path_lengths(nodes, 2 * node_no + 1, indices[~left_mask], depth + 1)

    trees = [{node["node_no"]: node for node in tree} for tree in forest]
    for nodes in trees:
        accumulate_path_lengths(nodes, 1, np.arange(len(data)), 0)
    return 2 ** (
        -path_lengths / len(trees) / average_path_length(trees[0][1]["row_count"])
    )


def fit_and_score(
    train_data: np.ndarray, test_data: np.ndarray | None = None
) -> np.ndarray:
    """Fit a forest and score `test_data` (default: `train_data`). Many trees reduce variance."""
    forest = fit_forest(train_data, seed=0, trees=300)
    return compute_anomaly_scores(
        forest, train_data if test_data is None else test_data
    )
