import math
import random

import pytest

from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.rolling import rolling_features
from axlewatch.operators.spans import episodes, operating_sessions, stuck_episodes
from axlewatch.operators.windows import pandas_rule, scored_windows, vibration_windows
from tests.support import (
    NAN,
    timestamp_at,
    reading,
    create_readings_df,
    collect_records,
    to_elapsed_seconds,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


def create_timed_readings_df(spark, readings):
    return filter_valid_event_time(create_readings_df(spark, readings))


def test_rule_flags_only_means_strictly_above_threshold(spark):
    cases = {
        "high": ([4.5], 1.0),
        "normal": ([1.2], 0.0),
        "on the limit": ([3.0], 0.0),
        "rounded over the limit": ([math.nextafter(3.0, 4.0)], 0.0),
        "just above": ([3.001], 1.0),
        "partly missing": ([None, 4.0], 1.0),
        "missing": ([None], 0.0),
        "not a number": ([NAN, 9.0], 0.0),
        "infinite": ([math.inf], 1.0),
    }
    readings = [
        reading(1, value, name)
        for name, (values, _) in cases.items()
        for value in values
    ]
    scores = collect_tuples(
        scored_windows(create_timed_readings_df(spark, readings)),
        "vehicle_id",
        "anomaly_score",
    )
    assert set(scores) == {(name, score) for name, (_, score) in cases.items()}


def test_each_timestamped_reading_is_in_two_half_open_windows(spark):
    readings = [
        reading(1, 2.0),
        reading(9.999999, 4.0),
        reading(10, 5.0),
        reading(timestamp="?"),
    ]
    windows = collect_records(
        scored_windows(create_timed_readings_df(spark, readings)), "window_start"
    )
    assert [
        (
            to_elapsed_seconds(w["window_start"]),
            to_elapsed_seconds(w["window_end"]),
            w["avg_vib"],
            w["readings"],
        )
        for w in windows
    ] == [(-5, 5, 2.0, 1), (0, 10, 3.0, 2), (5, 15, 4.5, 2), (10, 20, 5.0, 1)]


def test_scored_windows_supports_pandas_rule_and_custom_duration(spark):
    readings = [reading(0, 1.0), reading(59, 3.0), reading(60, None)]
    rule = pandas_rule(lambda means: means.avg_vib * means.avg_rpm / means.avg_temp)
    windows = collect_records(
        scored_windows(create_timed_readings_df(spark, readings), rule, 60, 60),
        "window_start",
    )
    assert [window["anomaly_score"] for window in windows] == [2.0 * 2000 / 90, None]


def test_rolling_features_match_brute_force_lookback(spark):
    rng = random.Random(1)
    times_us = [
        rng.randrange(12) * 5_000_000 + rng.choice([-1, 0, 1]) for _ in range(80)
    ]
    series = [(time, rng.choice([rng.random(), 1e12])) for time in times_us]
    readings = [reading(time / 1e6, vibration) for time, vibration in series]
    readings += [reading(5, NAN), reading(5, rpm=None), reading(5, vehicle_id=None)]
    rows = collect_records(
        rolling_features(create_timed_readings_df(spark, readings)), "event_time"
    )
    for row, end_us in zip(rows, sorted(set(times_us)), strict=True):
        window_values = [
            vibration
            for time, vibration in series
            if end_us - 10_000_000 < time <= end_us
        ]
        assert (row["readings"], row["max_vib"]) == (
            len(window_values),
            max(window_values),
        )
        assert row["avg_vib"] == pytest.approx(
            sum(window_values) / len(window_values), rel=1e-12
        )


@pytest.mark.parametrize("seconds", [10, 7])
def test_rolling_windows_span_bucket_boundaries_and_skip_invalid_rows(spark, seconds):
    rng = random.Random(2)
    window_us = seconds * 1_000_000
    epoch_us = -round(timestamp_at(0).timestamp()) * 1_000_000
    times_us = [
        epoch_us + n * window_us + offset
        for n in range(-40, 40)
        for offset in (-1, 0, 1, window_us // 2)
    ]
    # Sample with replacement to produce both gaps and duplicate timestamps.
    series = [
        (vehicle_id, time, rng.random())
        for vehicle_id in ("", "van-1")
        for time in rng.choices(times_us, k=2 * len(times_us))
    ]
    series += series[::5]
    readings = [
        reading(time / 1e6, vibration, vehicle_id)
        for vehicle_id, time, vibration in series
    ]
    readings += [reading(timestamp=timestamp) for timestamp in (None, "", "?")]
    invalid_values = {
        "vehicle_id": None,
        "temperature": math.inf,
        "vibration": NAN,
        "rpm": None,
    }
    readings += [readings[0] | {name: value} for name, value in invalid_values.items()]
    features_df = rolling_features(create_timed_readings_df(spark, readings), seconds)
    expected_keys = sorted({(vehicle_id, time) for vehicle_id, time, _ in series})
    for row, (expected_id, end_us) in zip(
        collect_records(features_df, "vehicle_id", "event_time"),
        expected_keys,
        strict=True,
    ):
        window_values = [
            value
            for vehicle_id, time, value in series
            if vehicle_id == expected_id and end_us - window_us < time <= end_us
        ]
        assert (row["vehicle_id"], row["event_time"]) == (
            expected_id,
            timestamp_at(end_us / 1e6),
        )
        assert (row["readings"], row["max_vib"]) == (
            len(window_values),
            max(window_values),
        )
        assert (row["avg_temp"], row["avg_rpm"]) == (90, 2000)
        assert row["avg_vib"] == pytest.approx(
            sum(window_values) / len(window_values), rel=1e-12
        )


def collect_session_bounds(sessions_df):
    return [
        (
            to_elapsed_seconds(s["session_start"]),
            to_elapsed_seconds(s["session_end"]),
            s["gap_before_us"],
        )
        for s in collect_records(sessions_df, "session_start")
    ]


def test_session_ends_only_when_gap_duration_is_exceeded(spark):
    times = [
        0,
        0,
        60,
        120.000001,
        500,
        SECONDS_PER_DAY - 30,
        SECONDS_PER_DAY + 30,
        3 * SECONDS_PER_DAY,
    ]
    sessions_df = operating_sessions(
        create_timed_readings_df(spark, map(reading, times))
    )
    assert collect_session_bounds(sessions_df) == [
        (0, 60, None),
        (120.000001, 120.000001, 60_000_001),
        (500, 500, 379_999_999),
        (
            SECONDS_PER_DAY - 30,
            SECONDS_PER_DAY + 30,
            (SECONDS_PER_DAY - 530) * 1_000_000,
        ),
        (
            3 * SECONDS_PER_DAY,
            3 * SECONDS_PER_DAY,
            (2 * SECONDS_PER_DAY - 30) * 1_000_000,
        ),
    ]


def test_session_can_span_multiple_days(spark):
    times = [-900, *range(0, 3 * SECONDS_PER_DAY + 1, 60), 3 * SECONDS_PER_DAY + 61]
    sessions_df = operating_sessions(
        create_timed_readings_df(spark, map(reading, times))
    )
    assert collect_session_bounds(sessions_df) == [
        (-900, -900, None),
        (0, 3 * SECONDS_PER_DAY, 900_000_000),
        (3 * SECONDS_PER_DAY + 61, 3 * SECONDS_PER_DAY + 61, 61_000_000),
    ]


def test_adjacent_alert_windows_merge_into_one_episode_across_midnight(spark):
    readings = [reading(-6, 4.0), reading(9, 5.0), reading(29, 3.5), reading(100, 3.0)]
    episode_rows = collect_records(
        episodes(vibration_windows(create_timed_readings_df(spark, readings))),
        "episode_start",
    )
    assert [
        (
            to_elapsed_seconds(e["episode_start"]),
            to_elapsed_seconds(e["episode_end"]),
            e["alert_windows"],
        )
        for e in episode_rows
    ] == [(-15, 15, 4), (20, 35, 2)]
    assert [episode["peak_avg_vib"] for episode in episode_rows] == [5.0, 3.5]


def test_stuck_sensor_detection_flags_constant_values_but_not_duplicate_messages(spark):
    readings = [
        reading(second, 3.0 if 10 <= second < 30 else second) for second in range(40)
    ]
    readings += [reading(100, 2.0)] * 9
    (episode,) = collect_tuples(
        stuck_episodes(create_timed_readings_df(spark, readings))
    )
    assert episode == ("van-1", timestamp_at(10), timestamp_at(30), 3, 3.0)


def test_different_stuck_value_starts_new_episode(spark):
    readings = [reading(second, 1.0 if second < 10 else 4.0) for second in range(20)]
    assert collect_tuples(
        stuck_episodes(create_timed_readings_df(spark, readings))
    ) == [
        ("van-1", timestamp_at(-5), timestamp_at(10), 2, 1.0),
        ("van-1", timestamp_at(10), timestamp_at(25), 2, 4.0),
    ]
