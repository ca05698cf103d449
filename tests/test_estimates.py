"""Tests for queries without a SQL definition, using brute-force references or their documented error bounds."""

import bisect
import itertools
import math

import numpy as np
import pytest

from sensorframe.definitions import sql_definition
from sensorframe.measures import VIB
from sensorframe.models.duty import INITIAL_CENTROIDS, cluster_duty
from sensorframe.models.lifetimes import breakdown_life_curve, fit_weibull
from sensorframe.models.multivariate import multivariate_anomaly_scores
from sensorframe.operators.faults import with_faults
from sensorframe.plans.anomalies.drift import vibration_change_points
from sensorframe.plans.anomalies.readings import (
    approx_percentile_alarms,
    sigma_clipped_baselines,
)
from sensorframe.plans.fleet.reports import approx_site_activity
from sensorframe.plans.quality.sensors import QUANTILES, approx_measure_quantiles
from sensorframe.plans.quality.trials import inject_faults
from sensorframe.sources.tables import read_table
from tests import by_hand
from tests.compare import (
    assert_close_rows,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    select,
)
from tests.tables import at, create_dataframe, table


@pytest.fixture(params=["fleet", "awkward_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_approx_quantile(
    estimate: float, quantile: float, sorted_values: list[float]
) -> bool:
    """Return whether the estimate is one of the n values and has a rank error of at most 0.001 * n + 1."""
    ranks = range(
        bisect.bisect_left(sorted_values, estimate) + 1,
        bisect.bisect_right(sorted_values, estimate) + 1,
    )
    return any(
        abs(rank - quantile * len(sorted_values)) <= 0.001 * len(sorted_values) + 1
        for rank in ranks
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    columns = "equipment_id, measure, list(value ORDER BY value)"
    groups = select(
        data_dir, "measure_rows", columns, "WHERE value NOTNULL GROUP BY ALL"
    )
    profiles = collect_sorted_rows(approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in profiles] == [
        (machine, measure, len(values)) for machine, measure, values in groups
    ]
    for row, (*_, values) in zip(profiles, groups):
        assert all(
            is_approx_quantile(*estimate, values)
            for estimate in zip(row[3:], QUANTILES.values(), strict=True)
        )


def test_alarm_thresholds_are_approx_quantiles_and_breach_counts_are_exact(
    spark, data_dir
):
    machine_readings = select(
        data_dir,
        "vibration_readings",
        "equipment_id, kind, list(vibration_hz)",
        "JOIN equipment USING (equipment_id) WHERE kind NOTNULL GROUP BY ALL",
    )
    alarms = collect_sorted_rows(approx_percentile_alarms(spark, data_dir))
    thresholds = {kind: threshold for _, kind, _, threshold, _ in alarms}
    for kind, threshold in thresholds.items():
        assert is_approx_quantile(
            threshold,
            0.98,
            sorted(
                value for row in machine_readings if row[1] == kind for value in row[2]
            ),
        )
    assert alarms == [
        (
            machine,
            kind,
            len(values),
            thresholds[kind],
            sum(value > thresholds[kind] for value in values),
        )
        for machine, kind, values in machine_readings
    ]


def test_site_activity_is_within_five_percent(spark, data_dir):
    daily_rows = select(
        data_dir,
        "readings",
        "site_id, event_time::DATE, count(*), count(DISTINCT (equipment_id, date_trunc('minute', event_time))), "
        "list(DISTINCT equipment_id)",
        "JOIN equipment USING (equipment_id) WHERE site_id NOTNULL GROUP BY ALL",
    )
    activity = collect_sorted_rows(approx_site_activity(spark, data_dir))
    assert [row[:4] for row in activity] == [day[:4] for day in daily_rows]
    for site, date, _, _, estimate in activity:
        weekly_machines = {
            machine
            for day in daily_rows
            if day[0] == site and 0 <= (date - day[1]).days < 7
            for machine in day[4]
        }
        assert estimate == pytest.approx(len(weekly_machines), rel=0.05)


def test_injected_faults_have_expected_rates_and_magnitudes(spark, data_dir):
    faults_df = inject_faults(spark, data_dir)
    columns = "equipment_id, event_time, max(vibration_hz) AS base_hz"
    baseline = run_sql(
        data_dir,
        f"SELECT {columns} FROM ({sql_definition('vibration_readings')}) GROUP BY ALL",
    )
    assert_same_rows(faults_df.select(baseline.column_names), baseline)

    rows_by_fault = dict(iter(faults_df.toPandas().groupby("fault")))
    for fault, rate in {"dropout": 0.01, "spike": 0.0198, "jitter": 0.9702}.items():
        assert (
            abs(len(rows_by_fault[fault]) - len(baseline) * rate)
            <= 5 * math.sqrt(len(baseline) * rate * (1 - rate)) + 1
        )
    assert rows_by_fault["dropout"].faulty_hz.isna().all()
    spikes = rows_by_fault["spike"]
    jitter = rows_by_fault["jitter"].faulty_hz - rows_by_fault["jitter"].base_hz
    assert (
        (spikes.faulty_hz - 3 * spikes.base_hz).abs() <= spikes.base_hz.abs() + 0.005
    ).all()
    assert (jitter.abs() <= 10.005).all()
    assert list(jitter.quantile([0.25, 0.5, 0.75])) == pytest.approx(
        [-5, 0, 5], abs=0.5
    )
    assert (spikes.faulty_hz == spikes.faulty_hz.round(2)).all()


def test_faults_depend_on_seed_but_not_partitioning(spark, awkward_fleet):
    faults_df = inject_faults(spark, awkward_fleet)
    repartitioned_df = faults_df.drop("fault", "faulty_hz").repartition(5)
    regenerated_df = with_faults(
        repartitioned_df,
        "base_hz",
        "faulty_hz",
        ["equipment_id", "event_time"],
        VIB.tolerance,
    )
    assert_same_rows(regenerated_df, faults_df)
    assert (
        faults_df.intersect(inject_faults(spark, awkward_fleet, seed=1)).count()
        < faults_df.count() / 100
    )


def test_sigma_clipped_baselines_match_reference(spark, data_dir):
    machine_readings = select(
        data_dir,
        "vibration_readings",
        "equipment_id, list(vibration_hz)",
        "GROUP BY ALL",
    )
    expected = [
        (machine, *by_hand.sigma_clip(values)) for machine, values in machine_readings
    ]
    assert_close_rows(sigma_clipped_baselines(spark, data_dir), expected)


def test_change_points_match_reference(spark, data_dir):
    hourly_rows = select(
        data_dir,
        "vibration_readings",
        "equipment_id, window_start, avg(vibration_hz)",
        "GROUP BY ALL",
    )
    expected = [
        (
            machine,
            segment[0][0],
            segment[-1][0],
            len(segment),
            np.mean([avg_hz for _, avg_hz in segment]),
        )
        for machine, rows in itertools.groupby(hourly_rows, lambda row: row[0])
        for segment in by_hand.binary_segmentation([row[1:] for row in rows])
    ]
    assert len(expected) > len({row[0] for row in expected})
    assert_close_rows(vibration_change_points(spark, data_dir), expected)


@pytest.mark.parametrize("max_passes", [2, 20])
def test_duty_clusters_match_reference_k_means(spark, data_dir, max_passes):
    hourly_rows = select(
        data_dir,
        "readings",
        "equipment_id, window_start, (avg(hydraulic_psi) - 3000) / 200, (avg(rpm) - 1800) / 50",
        "WHERE hydraulic_psi BETWEEN 2800 AND 3200 AND rpm BETWEEN 1750 AND 1850 GROUP BY ALL",
    )
    cluster_ids, centroids = by_hand.k_means(
        np.array([row[2:] for row in hourly_rows]),
        np.array(INITIAL_CENTROIDS),
        max_passes,
    )
    expected = [
        (*row[:2], cluster_id, *(centroids[cluster_id] * (200, 50) + (3000, 1800)))
        for row, cluster_id in zip(hourly_rows, cluster_ids)
    ]
    assert_close_rows(
        cluster_duty(read_table(spark, data_dir, "sensor_log"), max_passes), expected
    )


def test_mahalanobis_distances_match_reference(spark, data_dir):
    hourly_rows = select(
        data_dir,
        "hourly_means",
        "equipment_id, window_start, kind, [avg_temp, avg_psi, avg_rpm, avg_vib]",
        "JOIN equipment USING (equipment_id) WHERE kind NOTNULL AND avg_temp + avg_psi + avg_rpm + avg_vib NOTNULL",
    )
    points = {
        kind: np.array([row[3] for row in hourly_rows if row[2] == kind])
        for kind in {row[2] for row in hourly_rows}
    }
    expected = []
    for machine, hour, kind, point in hourly_rows:
        squared_distance = None
        if len(points[kind]) >= 30 and points[kind].std(axis=0, ddof=1).min() >= 1e-9:
            deviation = point - points[kind].mean(axis=0)
            squared_distance = deviation @ np.linalg.solve(
                np.cov(points[kind].T), deviation
            )
        expected.append(
            (
                machine,
                hour,
                kind,
                squared_distance,
                None if squared_distance is None else bool(squared_distance > 18.47),
            )
        )
    assert_close_rows(multivariate_anomaly_scores(spark, data_dir), expected)


def test_life_curves_match_reference_weibull_fit(spark, data_dir):
    machine_breakdowns = select(
        data_dir,
        "breakdowns",
        "kind, equipment_id, list(DISTINCT started_at)",
        "JOIN equipment USING (equipment_id) WHERE kind NOTNULL AND started_at < '2026-03-04' GROUP BY ALL",
    )
    expected = []
    for kind, rows in itertools.groupby(machine_breakdowns, lambda row: row[0]):
        uncensored, censored = [], []
        for *_, start_times in rows:
            intervals = itertools.pairwise([*sorted(start_times), at(72)])
            duration_hours = [
                (end - start).total_seconds() / 3600 for start, end in intervals
            ]
            uncensored += duration_hours[:-1]
            censored += duration_hours[-1:]
        expected.append(
            (
                kind,
                len(uncensored),
                len(censored),
                *by_hand.weibull(uncensored, censored),
            )
        )
    assert_close_rows(breakdown_life_curve(spark, data_dir), expected)


def test_weibull_fit_handles_extreme_durations(spark):
    cases = {
        "all censored": ([], [5.0, 6.0]),
        "like clockwork": ([100.0, 100.001], [3.0]),
        "mostly censored": ([1.0, 2.0], [1e5] * 50),
        "one length": ([4.0, 4.0], [9.0]),
        "wildly uneven": ([3e-10, 1.0, 2e5], [1e-3]),
    }
    rows = [
        (kind, hours, uncensored.count(hours), uncensored.count(hours))
        for kind, (uncensored, _) in cases.items()
        for hours in set(uncensored)
    ]
    rows += [
        (kind, hours, censored.count(hours), 0)
        for kind, (_, censored) in cases.items()
        for hours in set(censored)
    ]
    fits_df = fit_weibull(
        create_dataframe(
            spark, "kind string, hours double, spans long, complete long", rows
        )
    )
    expected = [
        (kind, *map(len, durations), *by_hand.weibull(*durations))
        for kind, durations in cases.items()
    ]
    assert_close_rows(fits_df, expected)
