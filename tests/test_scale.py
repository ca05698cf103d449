"""Query plan properties that determine whether jobs scale on a cluster with heavily skewed keys."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from sensorframe.catalog import all_queries
from sensorframe.operators.lookup import Lookup, join_group_aggregates
from sensorframe.operators.overlaps import overlapping_sets
from sensorframe.plans.features.hourly import build_features
from sensorframe.plans.fleet.common_causes import group_by_common_anomalies
from sensorframe.plans.quality.completeness import feed_completeness
from sensorframe.plans.quality.deliveries import firmware_history
from sensorframe.plans.quality.sensors import find_stuck_runs
from sensorframe.plans.signals.describe import dominant_cycles
from sensorframe.plans.signals.repair import (
    despike,
    forward_fill_log,
    forward_fill_readings,
)
from sensorframe.plans.signals.timeline import with_engine_state
from sensorframe.sources.tables import read_feeds
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import (
    at,
    feature_row,
    create_dataframe,
    log_row,
    machine_row,
    table,
    vibration_row,
)


@pytest.fixture
def small_broadcasts(monkeypatch):
    monkeypatch.setattr("sensorframe.operators.lookup.BROADCAST_BYTES", 500)


def test_features_shuffle_only_hourly_aggregates_and_prune_unused_columns(
    spark, small_fleet
):
    plan = get_physical_plan(build_features(*read_feeds(spark, small_fleet)))
    operators = re.findall(
        r"\b(Exchange|HashAggregate|Sort|\w*Join|\w*Python\w*)\b", plan
    )
    assert operators == [
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert not re.search("firmware|protocol|arrived_at|folder_date", plan)


def test_date_range_filter_is_pushed_down_to_scan(spark, small_fleet, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(timestamp," in get_physical_plan(
        feed_completeness(spark, small_fleet)
    )


def test_blockwise_forward_fill_scans_log_once(spark, small_fleet):
    assert (
        get_physical_plan(
            forward_fill_readings(spark, small_fleet), executed=True
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda log_df, _: forward_fill_log(log_df),
        lambda log_df, _: despike(log_df),
        with_engine_state,
    ],
)
def test_single_machine_readings_are_distributed_across_partitions(
    spark, many_tasks, job
):
    timestamps = [at(0, 600 * step) for step in range(1000)]
    log_df = table(
        spark, "sensor_log", [log_row("busy", ts, 85.0) for ts in timestamps]
    )
    vibration_df = table(
        spark, "vibration_feed", [vibration_row("busy", ts, 50.0) for ts in timestamps]
    )
    result_pdf = (
        job(log_df, vibration_df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert len(result_pdf) == len(timestamps)
    assert result_pdf.task.value_counts().max() < len(timestamps) / 4


def test_alignment_shuffles_vibration_feed_once(spark):
    log_rows = [log_row("A", at(1, -60), temp) for temp in (80.0, 90.0)] + [
        log_row("B", at(1, 1), 70.0)
    ]
    vibration_rows = [
        vibration_row("A", at(1, seconds), hz)
        for seconds in (240, 241)
        for hz in (40.0, 40.0, 70.0)
    ]
    aligned_df = with_engine_state(
        table(spark, "sensor_log", log_rows),
        table(spark, "vibration_feed", vibration_rows),
    )
    assert collect_sorted_rows(
        aligned_df, "event_time", "vibration_hz", "log_time", "engine_temp"
    ) == [
        (at(1, 240), 50.0, at(1, -60), 85.0),
        (at(1, 241), 50.0, None, None),
    ]
    plan_above_vibration_scan, _ = re.split(
        r"Scan .*vibration_hz", get_physical_plan(aligned_df, executed=True)
    )
    assert plan_above_vibration_scan.count("Exchange") == 1


def test_dominant_cycles_reuses_shuffle_from_per_timestamp_averaging(spark):
    vibration_df = table(
        spark,
        "vibration_feed",
        [vibration_row("A", at(0, 60 * step), step % 20) for step in range(60)],
    )
    cycles_df = dominant_cycles(vibration_df)
    assert collect_sorted_rows(
        cycles_df, "window_start", "instant_count", "cycles_per_hour"
    ) == [(at(0), 60, 3)]
    assert get_physical_plan(cycles_df, executed=True).count("Exchange") == 1


def count_reading_shuffles(df) -> int:
    """Count shuffles of individual readings, excluding shuffles of the small per-block run aggregates."""
    return len(
        re.findall(
            r"Exchange .*\b(?:event_time|_block)#", get_physical_plan(df, executed=True)
        )
    )


def test_stuck_runs_shuffle_each_feed_once(spark):
    timestamps = [at(1, 10 * step) for step in range(-5, 5)]
    log_rows = [log_row("A", ts, temp) for ts in timestamps for temp in (80.0, 85.0)]
    vibration_rows = [vibration_row("A", ts, 50.0) for ts in timestamps * 2]
    runs_df = find_stuck_runs(
        table(spark, "sensor_log", log_rows),
        table(spark, "vibration_feed", vibration_rows),
    )
    assert collect_sorted_rows(runs_df) == [
        ("A", "temp", timestamps[0], timestamps[-1], 10, 85.0),
        ("A", "vib", timestamps[0], timestamps[-1], 10, 50.0),
    ]
    assert count_reading_shuffles(runs_df) == 2


def test_firmware_history_shuffles_log_once(spark):
    log_rows = [
        log_row("A", at(hour), firmware=version)
        for hour, version in [(0, "v1"), (1, "v1"), (2, "v1"), (2, "v2")]
    ]
    history_df = firmware_history(table(spark, "sensor_log", log_rows))
    assert collect_sorted_rows(history_df, "firmware", "valid_from", "valid_to") == [
        ("v1", at(0), at(2)),
        ("v2", at(2), None),
    ]
    assert count_reading_shuffles(history_df) == 1


def test_join_group_aggregates_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 50 = 0, id, 0)")
    )
    assert "skew=true" in get_physical_plan(
        join_group_aggregates(skewed_df, ["key"], {"size": F.count("*")}), executed=True
    )


def test_lookup_above_broadcast_threshold_does_not_shuffle_hot_key_rows(
    spark, many_tasks, small_broadcasts
):
    skewed_df = spark.range(9000, numPartitions=9).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    joined_df = Lookup(skewed_df.groupBy("key").count(), ["key"]).attach_to(skewed_df)
    hot_key_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert len(collect_sorted_rows(hot_key_counts_df)) == 9
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_left_lookup_preserves_and_distributes_unmatched_hot_key_rows(
    spark, many_tasks, small_broadcasts, hot_key
):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key)
    skewed_df = spark.range(9000, numPartitions=9).withColumn("key", join_key)
    lookup_df = spark.range(9000).select(
        F.col("id").cast("int").alias("key"), (2 * F.col("id")).alias("double")
    )
    joined_df = (
        Lookup(lookup_df, ["key"])
        .attach_to(skewed_df, "left")
        .withColumn("task", F.spark_partition_id())
    )
    actual_rows = collect_sorted_rows(joined_df, "id", "double", "task")
    assert [row[:2] for row in actual_rows] == [
        (i, 2 * i if i % 3 else None) for i in range(9000)
    ]
    assert (
        len(
            {
                partition_id
                for _, lookup_value, partition_id in actual_rows
                if lookup_value is None
            }
        )
        == 9
    )


@pytest.mark.parametrize(
    "name",
    [
        "maintenance_effect",
        "peer_group_scores",
        "stream_latest_machine_state",
        "stream_running_zscore",
    ],
)
def test_results_match_reference_when_lookups_exceed_broadcast_threshold(
    spark, awkward_fleet, small_broadcasts, name
):
    assert_same_rows(
        all_queries()[name](spark, awkward_fleet),
        run_reference_query(awkward_fleet, name),
    )


def compute_anomaly_groups(spark, anomaly_hours: dict[str, set[int]], **options):
    feature_rows = [
        feature_row(machine, hour, is_temp_anomaly=True)
        for machine, hours in anomaly_hours.items()
        for hour in hours
    ]
    equipment_df = table(spark, "equipment", map(machine_row, anomaly_hours))
    return group_by_common_anomalies(
        table(spark, "feature_target", feature_rows), equipment_df, **options
    )


def test_site_wide_anomaly_is_grouped_without_enumerating_links(spark):
    extra_hour_pairs = itertools.islice(
        itertools.combinations(range(2, 168), 2), 10_000
    )
    groups_df = compute_anomaly_groups(
        spark, {f"M{i:05d}": {0, 1, *hours} for i, hours in enumerate(extra_hour_pairs)}
    )
    assert (
        collect_sorted_rows(groups_df, "group_id", "group_size", "link_count")
        == [("M00000", 10_000, 9_999)] * 10_000
    )


def test_link_counts_are_exact_across_tiles(spark):
    rng = random.Random(2)
    anomaly_hours = {
        f"M{i:02d}": set(rng.sample(range(40), rng.randint(1, 8))) for i in range(60)
    }
    anomaly_hours |= {
        f"{machine} twin": anomaly_hours[machine]
        for machine in list(anomaly_hours)[:10]
    }
    expected_counts = {
        machine: sum(len(hours & other) > 1 for other in anomaly_hours.values()) - 1
        for machine, hours in anomaly_hours.items()
    }
    actual_counts = collect_sorted_rows(
        compute_anomaly_groups(spark, anomaly_hours, tile_size=8),
        "equipment_id",
        "link_count",
    )
    assert actual_counts == sorted(
        item for item in expected_counts.items() if item[1] > 0
    )


def test_overlapping_sets_output_scales_with_machines_rather_than_links(spark):
    rng = random.Random(3)
    anomaly_hours = {
        f"M{i:03d}": set(rng.sample(range(90 * 24), 108)) for i in range(800)
    }
    rows = [(1, machine, sorted(hours), 1) for machine, hours in anomaly_hours.items()]
    sets_df = create_dataframe(
        spark, "site int, name string, elements array<long>, weight long", rows
    )
    overlaps_pdf = (
        overlapping_sets(sets_df, ["site"], 2, tile_size=256).toArrow().to_pandas()
    )
    expected_counts = {
        machine: sum(len(hours & other) > 1 for other in anomaly_hours.values()) - 1
        for machine, hours in anomaly_hours.items()
    }
    assert overlaps_pdf.groupby("name").reach.sum().to_dict() == expected_counts
    assert (
        len(overlaps_pdf)
        <= 4 * len(anomaly_hours)
        < sum(expected_counts.values()) / 100
    )
