"""Tests for target table loads and failure recovery in the daily job."""

import datetime as dt
import math

import pytest

from sensorframe.plans.warehouse.daily import backfill
from sensorframe.plans.warehouse.drill import stop_while_writing
from sensorframe.plans.warehouse.load import LoadReport, Warehouse, feature_table
from sensorframe.plans.warehouse.refresh import Refresh, RetriesExhausted
from sensorframe.plans.warehouse.snapshots import (
    history_as_of,
    upsert_latest,
    version_history,
)
from sensorframe.sources.datasets import write_curated
from sensorframe.sources.lines import CSV_HEADER
from sensorframe.sources.versioned import unchecked
from tests.compare import collect_sorted_rows
from tests.tables import at, feature_row, log_row, table

FIRST, SECOND, THIRD = (dt.date(2026, 3, day) for day in (1, 2, 3))
STORED_ROWS = [("A", 0, 80.0), ("A", 1, 81.0), ("A", 2, 82.0)]


def features(spark, rows):
    return table(spark, "feature_target", [feature_row(*row) for row in rows])


def collect_temperatures(df) -> list[tuple]:
    rows = collect_sorted_rows(df, "equipment_id", "window_start", "avg_temp")
    return [
        (machine, (start - at(0)) // dt.timedelta(hours=1), temp)
        for machine, start, temp in rows
    ]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.target.replace(features(spark, STORED_ROWS))
    return warehouse


@pytest.fixture
def refresh(spark, warehouse, tmp_path):
    """Return a job factory that reuses a run ID to simulate process restarts. The lake has one synthetic reading."""
    partition_dir = tmp_path / "lake" / "date=2026-03-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "B_vibration_0000.csv").write_text(
        f"{CSV_HEADER}\n2026-03-01T00:00:00Z,B,50\n"
    )

    def create_job(check=unchecked, run_id="2026-03-02", **kwargs) -> Refresh:
        restarted_warehouse = Warehouse(spark, warehouse.root, check=check)
        return Refresh(
            str(tmp_path / "lake"),
            str(tmp_path / "curated"),
            restarted_warehouse,
            run_id,
            **kwargs,
        )

    return create_job


def test_load_upserts_rows_and_is_idempotent(spark, warehouse, tmp_path):
    curated_path = str(tmp_path / "curated")
    write_curated(
        features(spark, [("A", 1, 91.0), ("A", 2, None), ("B", 0, 70.0)]), curated_path
    )
    for updated, inserted in [(2, 1), (3, 0)]:
        assert warehouse.load(curated_path) == LoadReport(
            3, 0, 0, True, updated, inserted, 4
        )
        assert collect_temperatures(warehouse.target.read()) == [
            ("A", 0, 80.0),
            ("A", 1, 91.0),
            ("A", 2, None),
            ("B", 0, 70.0),
        ]


@pytest.mark.parametrize(
    ("rows", "report"),
    [
        ([], LoadReport(0, 0, 0, True, 0, 0, 3)),
        (
            [("B", 0, 70.0), (None, 0, 70.0), (None, 0, 70.0)],
            LoadReport(3, 2, 0, False, 0, 0, 3),
        ),
        (
            [("B", 0, 70.0), ("A", 0, 70.0), ("A", 0, 70.0)],
            LoadReport(3, 0, 1, False, 0, 0, 3),
        ),
    ],
    ids=["empty", "null key", "repeated key"],
)
def test_empty_or_invalid_load_leaves_target_unchanged(spark, warehouse, rows, report):
    warehouse.stage(features(spark, rows))
    assert warehouse.merge() == report
    assert collect_temperatures(warehouse.target.read()) == STORED_ROWS


def test_initial_load_creates_target_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "features", "incoming")
    warehouse.stage(features(spark, STORED_ROWS))
    assert warehouse.merge() == LoadReport(3, 0, 0, True, 0, 3, 3)
    assert (
        collect_temperatures(feature_table(spark, str(tmp_path / "features")).read())
        == STORED_ROWS
    )


def test_stage_is_retried_after_transient_failure(refresh):
    checks = iter([unchecked, stop_while_writing, unchecked, unchecked])
    assert (
        refresh(lambda df: next(checks)(df)).run(retry_delay_seconds=0).target_rows == 4
    )
    assert next(checks, None) is None


def test_retry_limit_is_enforced_across_restarts(warehouse, refresh):
    assert [refresh().attempt_next_stage().stage for _ in range(2)] == [
        "transform",
        "stage",
    ]
    with pytest.raises(RetriesExhausted, match="gave up on merge"):
        refresh(stop_while_writing).run(retry_delay_seconds=0)
    with pytest.raises(RetriesExhausted, match="no attempt left for merge"):
        refresh().run()
    assert collect_temperatures(warehouse.target.read()) == STORED_ROWS
    assert refresh(retries=2).attempt_next_stage() == ("merge", 3, None)


def test_crash_counts_as_attempt_and_preserves_completed_stages(refresh):
    def crash(_):
        raise SystemExit

    refresh().attempt_next_stage()
    with pytest.raises(SystemExit):
        refresh(crash).run()
    assert refresh().attempt_next_stage() == ("stage", 2, None)


def test_completed_run_skips_writes_and_new_run_is_idempotent(warehouse, refresh):
    report = refresh().run()
    loaded_rows = collect_sorted_rows(warehouse.target.read())
    assert (
        refresh(stop_while_writing).run()
        == report
        == LoadReport(1, 0, 0, True, 0, 1, 4)
    )
    assert refresh(run_id="2026-03-03").run() == LoadReport(1, 0, 0, True, 1, 0, 4)
    assert collect_sorted_rows(warehouse.target.read()) == loaded_rows


@pytest.mark.parametrize(
    ("stages_done", "replaces_curated"), [(1, True), (2, True), (2, False)]
)
def test_run_resumed_after_another_load_merges_its_own_rows(
    spark, warehouse, refresh, tmp_path, stages_done, replaces_curated
):
    for _ in range(stages_done):
        refresh().attempt_next_stage()
    other_curated_path = str(tmp_path / ("curated" if replaces_curated else "other"))
    write_curated(features(spark, [("C", 0, 60.0), ("C", 1, 61.0)]), other_curated_path)
    warehouse.load(other_curated_path)
    assert refresh(retries=0).attempt_next_stage() == (
        "transform" if replaces_curated else "stage",
        2,
        None,
    )
    assert refresh(retries=0).run() == LoadReport(1, 0, 0, True, 0, 1, 6)
    assert ("B", 0, None) in collect_temperatures(warehouse.target.read())


def test_published_views_reflect_latest_load_from_any_job(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "named", "named_staging").publish_names()
    other_warehouse = Warehouse(spark, str(tmp_path), "named", "named_staging")
    for rows in ([("A", 0, 80.0)], [("B", 1, 81.0)], [(None, 2, 82.0)]):
        other_warehouse.stage(features(spark, rows))
        other_warehouse.merge()
    assert collect_sorted_rows(
        spark.sql("SELECT equipment_id, time_window.end FROM named")
    ) == [("A", at(1)), ("B", at(2))]
    assert collect_sorted_rows(
        spark.sql("SELECT equipment_id, time_window.start FROM named_staging")
    ) == [(None, at(2))]


def test_rejects_table_name_collision_and_run_id_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="staging"):
        Warehouse(spark, str(tmp_path), "same", "same")
    with pytest.raises(ValueError, match="run id"):
        Refresh("lake", "curated", Warehouse(spark, str(tmp_path)), "../elsewhere")


def test_backfill_imputes_from_full_history_but_rewrites_only_requested_partitions(
    spark, warehouse
):
    log_df = table(
        spark,
        "sensor_log",
        [log_row("A", at(0), 99.0), log_row("A", at(24)), log_row("A", at(48), 70.0)],
    )
    untouched_files = warehouse.target.read([FIRST]).inputFiles()
    for _ in range(2):
        backfill(
            log_df, table(spark, "vibration_feed"), warehouse.target, SECOND, SECOND
        )
        assert collect_temperatures(warehouse.target.read()) == [
            *STORED_ROWS,
            ("A", 24, 99.0),
        ]
    assert warehouse.target.read([FIRST]).inputFiles() == untouched_files


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path):
    older_rows = [feature_row("A", 0, 70.0, run_date=FIRST)]
    newer_rows = [
        ("A", 0, 71.0),
        ("A", 0, None),
        ("B", 0, 72.0),
        ("B", 0, 72.0),
        (None, 0, 73.0),
        (None, 0, 73.0),
    ]
    rows = older_rows + [
        feature_row(*row, run_date=SECOND, avg_vib=math.nan) for row in newer_rows
    ]
    target = feature_table(spark, str(tmp_path / "target"))
    quarantine_path = str(tmp_path / "quarantine")
    upsert_latest(table(spark, "curated_snapshots", rows), target, quarantine_path)
    assert collect_sorted_rows(
        target.read(), "equipment_id", "avg_temp", "source_run"
    ) == [("A", 70.0, FIRST), ("B", 72.0, SECOND)]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "reason", "avg_temp"
    ) == [
        ("conflicting rows", None),
        ("conflicting rows", 71.0),
        ("null key", 73.0),
    ]


def test_history_as_of_returns_version_valid_on_given_date(spark):
    rows = [
        feature_row("A", 0, 70.0, run_date=FIRST),
        feature_row("A", 0, 75.0, run_date=THIRD),
    ]
    history_df = version_history(table(spark, "curated_snapshots", rows))
    snapshots = [
        collect_sorted_rows(history_as_of(history_df, date), "avg_temp")
        for date in (dt.date(2026, 2, 28), SECOND, THIRD)
    ]
    assert snapshots == [[], [(70.0,)], [(75.0,)]]
