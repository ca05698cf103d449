"""Tests for the hourly feature table, using inputs small enough to verify by hand."""

import math

import pytest

from sensorframe.measures import TEMP, VIB
from sensorframe.operators.resample import align_frames
from sensorframe.plans.features.hourly import (
    build_features,
    equipment_features,
    join_hourly_feeds,
)
from sensorframe.plans.features.store import MAX_VERSIONS, FeatureStore
from sensorframe.schemas import CURATED_SCHEMA, FEATURE_COLUMNS
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.tables import read_feeds
from sensorframe.sources.versioned import RETAINED_VERSIONS, BatchId
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import at, create_dataframe, log_row, table, vibration_row


def create_feeds(spark, log_rows=(), vibration_rows=()):
    return table(spark, "sensor_log", log_rows), table(
        spark, "vibration_feed", vibration_rows
    )


def test_builds_features_and_anomaly_flags_for_single_machine(spark):
    log_rows = [
        log_row("A", at(1), 80.0, 3000.0, 1800.0),
        log_row("A", at(1, 3599), None, 3100.0, 1800.0),
        log_row("A", at(2), None, 2900.0, None),
        log_row("A", at(5.5), 100.0, 3000.0, 1750.0),
        log_row("A", None, 999.0, 999.0, 999.0),
        log_row(None, at(3), 999.0, 999.0, 999.0),
    ]
    vibration_rows = [
        vibration_row("A", *row)
        for row in [(at(0), 50.0), (at(0, 10), 52.0), (at(2.25), 48.0), (at(4),)]
    ]
    assert collect_sorted_rows(
        build_features(*create_feeds(spark, log_rows, vibration_rows))
    ) == [
        ("A", at(0), at(1), None, None, None, 51.0, None, None),
        ("A", at(1), at(2), 80.0, 3050.0, 1800.0, 51.0, 0.5, False),
        ("A", at(2), at(3), 80.0, 2900.0, 1800.0, 48.0, 0.5, False),
        ("A", at(4), at(5), 80.0, 2900.0, 1800.0, 48.0, 0.5, False),
        ("A", at(5), at(6), 100.0, 3000.0, 1750.0, 48.0, 1.5, False),
    ]


# Each case is (hourly temperatures, expected z-scores, expected anomaly flags).
SCORING_CASES = {
    "one hour": ([85], [None], [None]),
    "constant": ([0.1] * 3, [None] * 3, [None] * 3),
    "too short to flag": ([85] * 4 + [300], [0.447214] * 4 + [1.788854], [False] * 5),
    "shortest that flags": (
        [85] * 5 + [300],
        [0.408248] * 5 + [2.041241],
        [False] * 5 + [True],
    ),
    "low outlier": ([85] * 5 + [10], [0.408248] * 5 + [2.041241], [False] * 5 + [True]),
    "on the threshold": ([87, 83] + [85] * 7, [2.0, 2.0] + [0.0] * 7, [False] * 9),
    "not a number": ([80, math.nan, 80, 100], [0.5, 0.5, 0.5, 1.5], [False] * 4),
}


@pytest.fixture(scope="module")
def scored_cases(spark):
    log_rows = [
        log_row(name, at(hour), temp)
        for name, case in SCORING_CASES.items()
        for hour, temp in enumerate(case[0])
    ]
    features_df = build_features(*create_feeds(spark, log_rows))
    return collect_sorted_rows(
        features_df, "equipment_id", "window_start", "z_score_temp", "is_temp_anomaly"
    )


@pytest.mark.parametrize("name", SCORING_CASES)
def test_z_scores_are_computed_per_machine(scored_cases, name):
    _, expected_scores, expected_flags = SCORING_CASES[name]
    assert [row[2] for row in scored_cases if row[0] == name] == pytest.approx(
        expected_scores, abs=1e-6
    )
    assert [row[3] for row in scored_cases if row[0] == name] == expected_flags


def test_window_threshold_and_scored_measures_are_configurable(spark):
    vibration_rows = [
        vibration_row("A", at(0, 600 * i), hz)
        for i, hz in enumerate([50.0, 50.0, 50.0, 70.0])
    ]
    features_df = build_features(
        *create_feeds(spark, (), vibration_rows),
        scored=(TEMP, VIB),
        threshold=1.0,
        window_seconds=600
    )
    assert collect_sorted_rows(
        features_df, "window_end", "z_score_vib", "is_vib_anomaly", "is_temp_anomaly"
    )[2:] == [
        (at(0, 1800), 0.5, False, None),
        (at(0, 2400), 1.5, True, None),
    ]


def test_features_are_independent_of_input_order_and_partitioning(spark, awkward_fleet):
    feed_dfs = read_feeds(spark, awkward_fleet)
    assert_same_rows(
        build_features(*(df.repartition(7) for df in feed_dfs)),
        build_features(*feed_dfs),
    )


def test_null_equipment_ids_do_not_match_in_feed_join(spark):
    joined_df = join_hourly_feeds(
        *create_feeds(
            spark, [log_row(None, at(0), 80.0)], [vibration_row(None, at(0), 50.0)] * 2
        )
    )
    assert collect_sorted_rows(joined_df, "seen_in", "log_rows", "vibration_rows") == [
        ("log", 1, 0),
        ("vibration", 0, 2),
    ]


def test_align_frames_rejects_mixed_timestamp_and_timestamp_ntz_keys(spark):
    with pytest.raises(TypeError, match="differing types"):
        align_frames(
            [
                create_dataframe(spark, "hour timestamp", []),
                create_dataframe(spark, "hour timestamp_ntz", []),
            ],
            ["hour"],
        )


def test_rerun_overwrites_curated_dataset(spark, small_fleet, awkward_fleet, tmp_path):
    curated_path = str(tmp_path / "curated")
    equipment_features(spark, awkward_fleet, curated_path)
    assert_same_rows(
        equipment_features(spark, small_fleet, curated_path),
        build_features(*read_feeds(spark, small_fleet)),
    )
    assert spark.read.parquet(curated_path).schema == CURATED_SCHEMA


def test_incremental_batch_replay_is_idempotent(spark, tmp_path):
    initial_rows = [
        log_row("A", at(0), 80.0),
        log_row("A", at(1)),
        log_row("B", at(0), 70.0),
    ]
    late_rows = [log_row("A", at(0.5), 90.0), log_row("A", at(2), 95.0)]
    store = FeatureStore(spark, str(tmp_path))
    for batch_number, log_rows in [
        (0, initial_rows),
        (1, late_rows),
        (1, late_rows),
        (0, initial_rows),
    ]:
        store.add(
            union_feed_readings(*create_feeds(spark, log_rows)),
            BatchId("daily", batch_number),
        )
    assert_same_rows(
        store.read().select(*FEATURE_COLUMNS),
        build_features(*create_feeds(spark, initial_rows + late_rows)),
    )


def test_batch_writes_only_affected_machine_days_and_prunes_old_versions(
    spark, tmp_path
):
    def count_hourly_rows_on_disk() -> int:
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(tmp_path / "hours"))
            .count()
        )

    # All hours after the first day are forward-filled with that day's last temperature.
    log_rows = [
        log_row(machine, at(hour), 80.0 + hour if hour < 5 else None)
        for machine in "ABCD"
        for hour in range(72)
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.add(union_feed_readings(*create_feeds(spark, log_rows)), BatchId("live", 0))
    extra_row_counts = []
    for batch_number in range(1, 21):
        log_rows.append(log_row("A", at(batch_number), 90.0 + batch_number))
        store.add(
            union_feed_readings(*create_feeds(spark, log_rows[-1:])),
            BatchId("live", batch_number),
        )
        extra_row_counts.append(count_hourly_rows_on_disk() - 4 * 72)
    assert (
        extra_row_counts[0] == 24
        and max(extra_row_counts) <= (4 + MAX_VERSIONS + RETAINED_VERSIONS) * 24
    )
    assert len(list(tmp_path.glob("days/data-*/date=2026-03-01"))) == RETAINED_VERSIONS
    expected_df = build_features(*create_feeds(spark, log_rows))
    assert_same_rows(store.read().select(*FEATURE_COLUMNS), expected_df)
    last_day_df = store.read([at(48).date()]).select(*FEATURE_COLUMNS)
    assert_same_rows(
        last_day_df, expected_df.filter(expected_df.window_start >= at(48))
    )
