"""Tests for model accuracy on held-out days and for the absence of temporal data leakage."""

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sensorframe.models.breakdowns import breakdown_cause_model, breakdown_risk_model
from sensorframe.models.novelty import novel_pattern_detection
from sensorframe.models.useful_life import (
    QUANTILES,
    remaining_useful_life,
    with_observed_life,
)
from sensorframe.sources.tables import table_path
from tests import by_hand
from tests.compare import collect_sorted_rows, select
from tests.tables import (
    arrow_table,
    at,
    feature_row,
    log_row,
    order_row,
    table,
    vibration_row,
    write_tables,
)

LATER = at(36)


def test_risk_model_ranks_pre_breakdown_hours_higher(spark, large_fleet):
    predictions = breakdown_risk_model(spark, large_fleet).toArrow().to_pandas()
    assert predictions.risk.between(0, 1).all()
    assert by_hand.area_under_roc(predictions.risk, predictions.broke_down) >= 0.75
    assert predictions.risk.mean() == pytest.approx(
        predictions.broke_down.mean(), rel=0.25
    )


def test_cause_model_meets_accuracy_threshold(spark, large_fleet):
    predictions = breakdown_cause_model(spark, large_fleet).toArrow().to_pandas()
    assert predictions.predicted_cause.notna().all()
    labeled = predictions.dropna(subset="cause")
    assert len(labeled) >= 100
    assert (labeled.cause == labeled.predicted_cause).mean() >= 0.65


def test_remaining_life_ranks_observed_outcomes_and_is_calibrated(spark, large_fleet):
    predictions = remaining_useful_life(spark, large_fleet).toArrow().to_pandas()
    assert predictions.eval(
        "0 < remaining_low < remaining_hours < remaining_high"
    ).all()
    known_outcomes = predictions.query("broke_down or observed_hours > 3")
    assert (
        by_hand.area_under_roc(
            -known_outcomes.remaining_hours, known_outcomes.observed_hours <= 3
        )
        >= 0.75
    )
    known_outcomes = predictions.query("broke_down or observed_hours >= remaining_low")
    assert (
        known_outcomes.observed_hours < known_outcomes.remaining_low
    ).mean() == pytest.approx(0.1, abs=0.06)
    fraction_below_median = by_hand.kaplan_meier_cdf(
        1.0,
        predictions.observed_hours / predictions.remaining_hours,
        predictions.broke_down,
    )
    assert fraction_below_median == pytest.approx(0.5, abs=0.1)


def test_observed_life_counts_only_operating_hours(spark):
    features_df = table(
        spark, "feature_target", [feature_row("A", hour) for hour in (0, 1, 10, 11, 12)]
    )
    orders = [
        order_row(1, "A", at(10.5)),
        order_row(2, "A", at(1.5), order_type="service"),
    ]
    observed_life_df = with_observed_life(
        features_df, table(spark, "maintenance_orders", orders)
    )
    assert collect_sorted_rows(
        observed_life_df, "window_start", "observed_hours", "broke_down"
    ) == [
        (at(0), 1.5, True),
        (at(1), 0.5, True),
        (at(10), 2.0, False),
        (at(11), 1.0, False),
        (at(12), 0.0, False),
    ]


def test_high_novelty_hours_often_precede_unseen_breakdowns(spark, large_fleet):
    ranked_rows = collect_sorted_rows(
        novel_pattern_detection(spark, large_fleet),
        "novelty_rank",
        "equipment_id",
        "window_start",
    )
    last_hour_expr = "date_trunc('hour', started_at - INTERVAL 30 MINUTE)"
    pre_breakdown_hours = set(
        select(large_fleet, "breakdowns", f"equipment_id, {last_hour_expr}")
    )
    is_pre_breakdown = [row[1:] in pre_breakdown_hours for row in ranked_rows]
    assert np.mean(is_pre_breakdown[:200]) > 5 * np.mean(is_pre_breakdown)


def test_oscillation_within_normal_range_has_highest_novelty(spark, tmp_path):
    rng, vibration_rows = random.Random(1), []
    for machine in "ABCDEFGHIJKLMNOP":
        for minute in range(48 * 60):
            ramp = minute % 60 / 3 if minute // 60 % 4 == 0 else 0.0
            oscillation = (
                8 * math.sin(minute * math.pi / 10)
                if (machine, minute // 60) == ("C", 17)
                else 0.0
            )
            vibration_rows.append(
                vibration_row(
                    machine, at(0, 60 * minute), rng.gauss(50, 0.5) + ramp + oscillation
                )
            )
    ranked_df = novel_pattern_detection(
        spark, write_tables(tmp_path, vibration_feed=vibration_rows)
    )
    ranked_rows = collect_sorted_rows(
        ranked_df, "novelty_rank", "equipment_id", "window_start", "leading_measure"
    )
    assert ranked_rows[0] == (1, "C", at(17), "vib")
    assert [row[0] for row in ranked_rows] == list(range(1, 16 * 48 + 1))


# Maps each machine to the (feed, field, value) of a synthetic three-hour fault beginning at `FAULT_START`.
PERSISTENT_FAULTS = {
    "HOT": ("sensor_log", "engine_temp_c", 200.0),
    "HOTTER": ("sensor_log", "engine_temp_c", 260.0),
    "SHAKING": ("vibration_feed", "vibration_hz", 150.0),
    "STILL": ("vibration_feed", "vibration_hz", 0.0),
}
FAULT_START = at(34)


@pytest.fixture(scope="module")
def faulty_fleet(fleet, tmp_path_factory) -> str:
    """Extend the fleet with otherwise stable machines: one per persistent fault, one with isolated spikes and a control."""
    tables = {
        name: pq.read_table(table_path(fleet, name)).to_pylist()
        for name in ("equipment", "maintenance_orders")
    }
    extra_rows = {"sensor_log": [], "vibration_feed": []}
    for machine in [*PERSISTENT_FAULTS, "SPIKY", "CALM"]:
        for minute in range(28 * 60, 40 * 60, 5):
            time = at(0, 60 * minute)
            spike_factor = 3 if machine == "SPIKY" and minute % 60 == 20 else 1
            rows = {
                "sensor_log": log_row(
                    machine, time, 85.0 * spike_factor, 3000.0, 1800.0
                ),
                "vibration_feed": vibration_row(machine, time, 50.0 * spike_factor),
            }
            if machine in PERSISTENT_FAULTS and FAULT_START <= time < at(37):
                feed, field, value = PERSISTENT_FAULTS[machine]
                rows[feed][field] = value
            for feed, row in rows.items():
                extra_rows[feed].append(row)
    data_dir = write_tables(tmp_path_factory.mktemp("faulty"), **tables)
    for feed, rows in extra_rows.items():
        extra_table = arrow_table(feed, rows)
        base_table = pq.read_table(
            table_path(fleet, feed), columns=extra_table.column_names
        ).cast(extra_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), table_path(data_dir, feed)
        )
    return data_dir


def get_values_during_faults(hourly_df, column: str) -> dict[str, float]:
    return dict(
        collect_sorted_rows(
            hourly_df.where(F.col("window_start") == at(35)), "equipment_id", column
        )
    )


def test_top_novelty_ranks_include_persistent_faults_but_not_isolated_spikes(
    spark, faulty_fleet
):
    ranked_rows = collect_sorted_rows(
        novel_pattern_detection(spark, faulty_fleet),
        "novelty_rank",
        "equipment_id",
        "window_start",
    )
    top_percentile = {row[1:] for row in ranked_rows[: len(ranked_rows) // 100]}
    assert top_percentile >= {
        (machine, at(hour)) for machine in PERSISTENT_FAULTS for hour in (34, 35, 36)
    }
    assert not any(machine == "SPIKY" for machine, _ in top_percentile)


def test_risk_is_high_for_persistent_overheating_but_not_isolated_spikes(
    spark, faulty_fleet
):
    risk = get_values_during_faults(breakdown_risk_model(spark, faulty_fleet), "risk")
    assert risk["HOTTER"] > risk["HOT"] > 0.5 > max(risk["SPIKY"], risk["CALM"])


def test_remaining_life_quantiles_are_calibrated_on_months_held_out_from_feature_design(
    spark, large_fleet, tmp_path
):
    archives = {
        "sensor_log": "sensor_log_archive",
        "vibration_feed": "vibration_archive",
        "maintenance_orders": "maintenance_archive",
        "equipment": "equipment",
    }
    for name, archive in archives.items():
        Path(table_path(str(tmp_path), name)).symlink_to(
            table_path(large_fleet, archive)
        )
    predictions = (
        remaining_useful_life(spark, str(tmp_path), cut=dt.date(2026, 1, 10))
        .toArrow()
        .to_pandas()
    )
    coverage = {
        bound: by_hand.kaplan_meier_cdf(
            1.0, predictions.observed_hours / predictions[bound], predictions.broke_down
        )
        for bound in QUANTILES
    }
    assert coverage == pytest.approx(QUANTILES, abs=0.08)
