import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit, when

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.models.errors import InsufficientDataError
from axlewatch.models.forest import IsolationForest
from axlewatch.plans.training import forest_fit
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import FEATURES, MEASURES
from axlewatch.sources.dataset import FleetData
from tests import textbook_forest
from tests.support import (
    NAN,
    assert_same_rows,
    collect_matrix,
    collect_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return FleetData(spark, data_dir).features.read()


@pytest.fixture(scope="module")
def model(features):
    return IsolationForest().fit(features)


def get_tree_nodes(model) -> list:
    return model.trees.sort_by("tree_no")["nodes"].to_pylist()


def create_features_df(spark, *feature_rows):
    rows = [
        {"id": row_id, **dict(zip(MEASURES, row))}
        for row_id, row in enumerate(feature_rows)
    ]
    return dataframe_from_rows(spark, FEATURES, rows)


def test_scores_are_close_to_reference_forest_and_threshold_is_exact(features, model):
    scored = collect_matrix(
        model.transform(features.where(has_finite_inputs())),
        *MEASURES,
        "isolation_score",
    )
    points, scores = scored[:, :3], scored[:, 3]
    assert scores == pytest.approx(
        textbook_forest.compute_anomaly_scores(get_tree_nodes(model), points), rel=1e-11
    )
    assert model.getThreshold() == pytest.approx(np.quantile(scores, 0.95), rel=1e-12)
    assert np.abs(scores - textbook_forest.fit_and_score(points)).mean() < 0.02


def test_predictions_for_outlier_inlier_and_invalid_rows(spark, model):
    rows = [(110.0, 4.5, 5800), (90.0, 1.8, 2800)]
    rows += [(NAN, 1.0, 1), (1.0, math.inf, 1), (1.0, 1.0, None)]
    predictions_df = model.transform(create_features_df(spark, *rows))
    assert collect_tuples(predictions_df, "id", "anomaly", "prediction") == [
        (0, True, -1),
        (1, False, 1),
        *[(row_id, None, None) for row_id in (2, 3, 4)],
    ]


def test_fit_depends_on_seed_but_not_row_order_labels_or_task_retries(features, model):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task is lost halfway")

    shuffled_df = features.withColumn("is_anomaly", lit(0)).repartition(3, "rpm")
    refitted_model = IsolationForest().fit(
        shuffled_df.mapInArrow(fail_first_attempt, shuffled_df.schema)
    )
    assert (get_tree_nodes(refitted_model), refitted_model.getThreshold()) == (
        get_tree_nodes(model),
        model.getThreshold(),
    )
    assert get_tree_nodes(IsolationForest(seed=1).fit(features)) != get_tree_nodes(
        model
    )


def test_fit_transform_matches_fit_then_transform(features, model):
    fitted_model, predictions_df = IsolationForest().fit_transform(features, "id")
    assert fitted_model.getThreshold() == model.getThreshold()
    expected_df = model.transform(features.where(has_finite_inputs()))
    assert_same_rows(predictions_df, expected_df.select(predictions_df.columns))


def test_duplicate_rows_are_sampled_proportionally(spark):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id")).cast("double")
    df = spark.range(90_000).select(value.alias("value"))
    trees = get_tree_nodes(IsolationForest(inputCols=["value"]).fit(df))
    # The duplicates have the minimum value, so they fall into each tree's leftmost leaf.
    leftmost_paths = [
        [node for node in tree if node["node_no"].bit_count() == 1] for tree in trees
    ]
    leaf_counts = [path[-1]["row_count"] for path in leftmost_paths]
    assert np.mean(leaf_counts) == pytest.approx(256 / 3, abs=4)
    assert np.std(leaf_counts) == pytest.approx(math.sqrt(256 * 2 / 9), rel=0.3)


def test_flags_outlier_with_only_three_training_rows(spark):
    df = create_features_df(
        spark, (85.0, 1.2, 2500), (110.0, 4.5, 5800), (75.0, 0.8, 1800)
    )
    assert collect_tuples(
        IsolationForest().fit(df).transform(df).where("anomaly"), "id"
    ) == [(1,)]


def test_identical_rows_are_not_anomalies(spark):
    df = create_features_df(spark, *[(85.0, 1.2, 2500)] * 5)
    predictions_df = IsolationForest().fit(df).transform(df)
    assert (
        collect_tuples(predictions_df, "isolation_score", "anomaly")
        == [(pytest.approx(0.5), False)] * 5
    )


def test_fit_raises_with_only_one_valid_row(spark):
    with pytest.raises(InsufficientDataError):
        IsolationForest().fit(
            create_features_df(spark, (85.0, 1.2, 2500), (NAN, 1.0, 1))
        )


@pytest.mark.parametrize(
    "params",
    [{"contamination": 0.0}, {"numTrees": 0}, {"maxSamples": 1}, {"numTrees": 10**6}],
)
def test_rejects_invalid_params_and_oversized_forests(features, params):
    with pytest.raises(ValueError):
        IsolationForest(**params).fit(features)


def test_forest_saves_and_loads_as_spark_ml_pipeline_stage(features, folder):
    fitted_model = Pipeline(
        stages=[IsolationForest(inputCols=["rpm"], numTrees=5)]
    ).fit(features)
    fitted_model.save(f"{folder}/model")
    loaded_model = PipelineModel.load(f"{folder}/model")
    assert_same_rows(loaded_model.transform(features), fitted_model.transform(features))


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir"])
def test_traced_nodes_satisfy_tree_invariants(spark, request, data):
    source_dir = request.getfixturevalue(data)
    valid_df = FleetData(spark, source_dir).features.read().where(has_finite_inputs())
    points = {row[0]: row[1:] for row in collect_tuples(valid_df, "id", *MEASURES)}
    traced_nodes = collect_records(forest_fit(spark, source_dir))
    nodes = {(node["tree_no"], node["node_no"]): node for node in traced_nodes}
    ids_by_node = {
        key: [int(row_id) for row_id in node["row_ids"].split(",")]
        for key, node in nodes.items()
    }

    for (tree_no, node_no), node in nodes.items():
        row_ids = ids_by_node[tree_no, node_no]
        assert row_ids == sorted(set(row_ids)) and len(row_ids) == node["row_count"]
        is_leaf = node_no >= 256 or len({points[row_id] for row_id in row_ids}) == 1
        assert (
            (node["feature"] is None)
            == is_leaf
            == ((tree_no, 2 * node_no) not in nodes)
        )
        if not is_leaf:
            left_ids = [
                row_id
                for row_id in row_ids
                if points[row_id][node["feature"]] <= node["split_value"]
            ]
            assert ids_by_node[tree_no, 2 * node_no] == left_ids
            assert ids_by_node[tree_no, 2 * node_no + 1] == sorted(
                set(row_ids) - set(left_ids)
            )

    assert all(len(ids_by_node[tree_no, 1]) == 256 for tree_no in range(100))
    # With independent uniform samples, each row's sample count follows a binomial distribution.
    sample_counts = Counter(row_id for n in range(100) for row_id in ids_by_node[n, 1])
    sample_prob = 256 / len(points)
    variance = np.var([sample_counts[row_id] for row_id in points])
    assert variance == pytest.approx(100 * sample_prob * (1 - sample_prob), rel=0.2)
