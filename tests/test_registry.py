import pytest

from axlewatch.jobs import serving
from axlewatch.jobs.training import promote_best_model, retrain_with_gate
from axlewatch.models import forest
from axlewatch.models.registry import ModelRegistry
from axlewatch.plans.catalog import discover_queries
from axlewatch.plans.expected import load_expected_sql
from axlewatch.sources.dataset import FleetData
from axlewatch.sources.tables import FeatureSnapshot, FileTable
from tests.support import (
    assert_same_rows,
    collect_records,
    create_requests_df,
    run_sql,
    collect_tuples,
)

REQUEST_BODIES = [
    {"temperature": 110, "vibration": 4.2, "rpm": 5800},
    {"temperature": 110},
]


@pytest.fixture
def models(spark, awkward_dir):
    return list(ModelRegistry(spark, awkward_dir).load_all().values())


@pytest.fixture
def registry(spark, folder):
    return ModelRegistry.named(spark, folder)


def test_versions_increment_and_are_immutable(spark, folder, registry, models):
    with pytest.raises(LookupError):
        registry.load()
    assert [registry.register(model) for model in models[:2]] == [1, 2]
    with pytest.raises(ValueError, match="already registered"):
        registry.register(models[2], version=1)
    with pytest.raises(LookupError):
        registry.promote(3)

    reopened = ModelRegistry.named(spark, folder)
    for loaded, saved in zip([reopened.load(1), reopened.load()], models):
        assert loaded.trees["nodes"].to_pylist() == saved.trees["nodes"].to_pylist()
        assert loaded.getThreshold() == saved.getThreshold()
    assert ModelRegistry.named(spark, folder, "other").latest_version() is None


def test_models_loaded_in_multiple_arrow_batches_are_saved_completely(
    spark, awkward_dir, registry, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    models = ModelRegistry(spark, awkward_dir).load_all()
    registry.register_all(models)
    for version, model in models.items():
        assert registry.load(version).node_count == model.node_count


def test_partial_save_is_not_listed_and_can_be_retried(registry, models, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileTable, "append", raise_disk_full)
        registry.register(models[0])
    assert registry.latest_version() is None
    assert (
        registry.load(registry.register(models[1])).node_count == models[1].node_count
    )


def test_serving_prefers_explicit_then_promoted_then_latest_version(
    spark, registry, models
):
    def get_responses(version=None):
        return collect_tuples(
            serving.answer_requests(
                create_requests_df(spark, REQUEST_BODIES), registry, version
            )
        )

    registry.register_all(
        {1: models[0].setThreshold(0.0), 2: models[1].setThreshold(1.0)}
    )
    rejected = (1, False, None, None)
    assert get_responses() == [(0, True, False, 1.0), rejected]
    registry.promote(1)
    assert get_responses() == [(0, True, True, -1.0), rejected]
    assert get_responses(version=2) == [(0, True, False, 1.0), rejected]


def test_promote_best_model_breaks_ties_by_latest_version(
    spark, awkward_dir, registry, models
):
    registry.register_all({1: models[1], 2: models[1], 3: models[2].setThreshold(1.0)})
    ranking_df = promote_best_model(FleetData(spark, awkward_dir).features, registry)
    assert collect_tuples(ranking_df, "model_rank", "model_version") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert registry.promoted_version() == 2


@pytest.mark.parametrize(
    "name",
    [
        "select_best_model",
        "model_save_load",
        "forest_threshold",
        "model_ranking_quality",
        "model_version_agreement",
        "stream_model_rollover",
    ],
)
def test_queries_succeed_when_registry_exceeds_node_limit(
    spark, awkward_dir, models, monkeypatch, name
):
    monkeypatch.setattr(
        forest, "MAX_SHIPPED_NODES", max(model.node_count for model in models)
    )
    with pytest.raises(ValueError, match="tree nodes exceed"):
        ModelRegistry(spark, awkward_dir).load_all()
    expected = run_sql(awkward_dir, load_expected_sql(name))
    assert_same_rows(discover_queries()[name](spark, awkward_dir), expected)


def test_rollback_restores_previous_promotion(registry, models):
    registry.register_all(dict(enumerate(models, 1)))
    registry.promote(2)
    with pytest.raises(LookupError):
        registry.roll_back()
    registry.promote(2)
    assert registry.roll_back() == 2
    registry.promote(1)
    assert (registry.roll_back(), registry.serving_version()) == (2, 2)


def test_candidate_is_served_only_after_strictly_outperforming_incumbent(
    spark, folder, data_dir, registry, models, monkeypatch
):
    fleet = FleetData(spark, data_dir)
    snapshot = FeatureSnapshot(spark, f"{folder}/delivered")
    snapshot.write_lines(fleet.csv_lines.read())
    registry.register(models[0].setThreshold(1.0))
    record_run = registry.record_run
    serving_versions = []

    def record_run_spy(*args):
        serving_versions.append(registry.serving_version())
        record_run(*args)

    monkeypatch.setattr(registry, "record_run", record_run_spy)
    win_rows = collect_records(
        retrain_with_gate(snapshot, fleet.features, registry), "role"
    )
    tie_rows = collect_records(
        retrain_with_gate(snapshot, fleet.features, registry), "role"
    )
    assert [(row["model_version"], row["serving"]) for row in win_rows] == [
        (2, True),
        (1, False),
    ]
    assert [(row["model_version"], row["serving"]) for row in tie_rows] == [
        (3, False),
        (2, True),
    ]
    assert (serving_versions, registry.serving_version()) == ([1, 2], 2)
    assert collect_tuples(registry.runs(), "model_version", "f1") == [
        (2, win_rows[0]["f1"]),
        (3, win_rows[0]["f1"]),
    ]


def test_requests_are_split_into_typed_values_and_validation_errors(spark, folder):
    accepted = FileTable(spark, f"{folder}/accepted", serving.ACCEPTED_REQUEST)
    rejected = FileTable(spark, f"{folder}/rejected", serving.REJECTED_REQUEST)
    serving.split_requests(
        create_requests_df(spark, REQUEST_BODIES), accepted, rejected
    )
    assert collect_tuples(accepted.read().drop("received_at")) == [
        (0, 110.0, 4.2, 5800)
    ]
    assert collect_tuples(rejected.read(), "body", "faults.field") == [
        ('{"temperature": 110}', ["vibration", "rpm"])
    ]
