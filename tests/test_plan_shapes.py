"""Test physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.rolling import rolling_features
from axlewatch.operators.topics import partition_counts
from axlewatch.plans import lake, scoring, topics
from axlewatch.sources.dataset import FleetData
from tests.support import get_physical_plan, reading, create_readings_df


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by a plan that has already run with AQE disabled."""
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


@pytest.mark.parametrize("query", [lake.lake_scored_windows, lake.custom_window_scorer])
def test_rule_scoring_uses_partial_aggregation_one_shuffle_and_no_python_udf(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert count_shuffles(plan) == 1 and "partial_avg" in plan
    assert "Python" not in plan and "location#" not in plan


@pytest.mark.parametrize("query", [scoring.forest_score, scoring.score_requests])
def test_forest_scoring_uses_one_arrow_eval_and_no_shuffle(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("ArrowEvalPython"), count_shuffles(plan)) == (1, 0)


def test_payload_is_parsed_once_for_all_fields(spark, data_dir):
    plan = get_physical_plan(topics.topic_decode(spark, data_dir))
    assert (plan.count("from_json(StructField(vehicle_id"), count_shuffles(plan)) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    "query", [lake.alert_episodes, lake.vehicle_sessions, lake.vehicle_wear_trend]
)
def test_vibration_reports_scan_lake_once_and_prune_unused_columns(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("temperature#|rpm#|location#", plan)


def test_weekly_ranking_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(lake.top_alerting_vehicles(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query", [lake.rolling_reading_features, lake.vehicle_daily_mileage]
)
def test_rolling_features_and_mileage_never_partition_by_vehicle_id_alone(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search(r"hashpartitioning\(vehicle_id#\d+, \d+\)", plan)


def test_rolling_features_limit_shuffled_rows_and_preaggregate_duplicate_timestamps(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    readings = [*map(reading, range(1200)), *(reading(0, n / 7) for n in range(1200))]
    features_df = rolling_features(
        filter_valid_event_time(create_readings_df(spark, readings))
    )
    assert len(features_df.collect()) == 1200
    assert (
        1200
        <= count_shuffled_rows(features_df._jdf.queryExecution().executedPlan())
        < 2.2 * 1200
    )


def test_rolling_features_distribute_skewed_vehicle_without_aqe_coalescing(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    features_df = rolling_features(
        filter_valid_event_time(
            create_readings_df(spark, map(reading, range(0, 7200, 3)))
        )
    )
    partition_sizes = features_df.select("readings").rdd.glom().map(len).collect()
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_topic_audit_avoids_sort_and_fetches_first_payload_with_predicate_pushdown(
    spark, data_dir
):
    counts_df = partition_counts(
        FleetData(spark, data_dir).sensor_topic.read(), "vehicle_id"
    )
    assert "Sort" not in get_physical_plan(counts_df)
    plan = get_physical_plan(topics.topic_audit(spark, data_dir))
    assert "PushedFilters: [In(msg_offset" in plan and "Aggregate" not in plan
