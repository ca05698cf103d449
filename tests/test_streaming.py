"""Streaming jobs must produce the expected results regardless of micro-batch boundaries and restarts."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorframe.catalog import STREAM_JOBS
from sensorframe.functions.times import utc_date
from sensorframe.sources.files import Location
from sensorframe.sources.lines import CSV_HEADER
from sensorframe.sources.tables import table_path
from sensorframe.sources.versioned import VersionedTable
from sensorframe.streaming.aggregates import HourlyVibration, LiveFeatures
from sensorframe.streaming.alerts import SilenceAlerts
from sensorframe.streaming.events import JointSpikes, OverheatSpells
from sensorframe.streaming.ingest import LakeIngest, VibrationDedupe
from tests.awkward import build_edge_case_tables
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import arrow_table, at, file_row, log_row, vibration_row


class Inbox:
    """Test harness that appends files to a job's input tables and restarts the job to process them."""

    def __init__(self, spark, job_class, base_dir: Path):
        self.job = job_class(spark, str(base_dir / "job"))
        self._folder = str(base_dir)
        self._numbers = itertools.count()

    def deliver(self, *rows_per_input) -> "Inbox":
        for name, rows in zip(self.job.inputs, rows_per_input, strict=True):
            input_dir = Path(table_path(self._folder, name))
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(arrow_table(name, rows), input_dir / ".incoming")
            (input_dir / ".incoming").rename(
                input_dir / f"{next(self._numbers)}.parquet"
            )
        return self

    def catch_up(self):
        return type(self.job).catch_up(self.job.spark, self._folder, self.job.root)


def deliveries(
    job_class, split_fractions: list[float], in_arrival_order: bool = False
) -> list[list[list[dict]]]:
    """Split the job's edge-case input at the given fractions, cutting through hours, episodes and simultaneous arrivals."""
    tables = [build_edge_case_tables()[name] for name in job_class.inputs]
    if in_arrival_order:
        tables = [sorted(rows, key=lambda row: row["arrived_at"]) for rows in tables]
    bounds = itertools.pairwise([0, *split_fractions, 1])
    return [
        [rows[int(start * len(rows)) : int(end * len(rows))] for rows in tables]
        for start, end in bounds
    ]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_results_match_reference_across_batches_crashes_and_restarts(
    spark, awkward_fleet, tmp_path, monkeypatch, name
):
    job_class = STREAM_JOBS[name]
    original_create_text = Location.create_text
    crash_roots = []

    def commit_and_crash(manifest: Location, text: str) -> None:
        original_create_text(manifest, text)
        if manifest.path.startswith(tuple(crash_roots)):
            raise ConnectionError("Crashed right after a write")

    def run_in_multiple_batches():
        inbox = Inbox(spark, job_class, tmp_path / "calm")
        for batch in reversed(deliveries(job_class, [0.3, 0.3, 0.7])):
            result_df = inbox.deliver(*batch).catch_up()
        return result_df

    def run_with_crash_after_each_commit():
        inbox = Inbox(spark, job_class, tmp_path / "fragile")
        first_batch, second_batch = deliveries(job_class, [0.5])
        inbox.deliver(*first_batch).catch_up()
        inbox.deliver(*second_batch)
        crash_roots.append(inbox.job.root)
        for _ in Path(inbox.job.root).glob("*/_versions"):
            with pytest.raises(
                StreamingQueryException, match="Crashed right after a write"
            ):
                inbox.catch_up()
        return inbox.catch_up()

    monkeypatch.setattr(Location, "create_text", commit_and_crash)
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(run_in_multiple_batches),
            pool.submit(run_with_crash_after_each_commit),
        ]:
            assert_same_rows(
                future.result(), run_reference_query(awkward_fleet, f"stream_{name}")
            )


@pytest.mark.parametrize("name", ["running_zscore", "silence_alerts"])
def test_arrival_time_alerts_match_reference_for_unsorted_single_file_batches(
    spark, small_fleet, tmp_path, name
):
    log_rows = pq.read_table(table_path(small_fleet, "sensor_log")).to_pylist()
    inbox = Inbox(spark, STREAM_JOBS[name], tmp_path)
    for file_indices in ([0, 1, 2, 3], [4, 5]):
        for file_index in file_indices:
            inbox.deliver(log_rows[file_index::6])
        STREAM_JOBS[name](spark, inbox.job.root).follow(
            str(tmp_path), maxFilesPerTrigger=1
        ).awaitTermination()
    assert_same_rows(
        inbox.job.result(), run_reference_query(small_fleet, f"stream_{name}")
    )


@pytest.mark.parametrize("name", ["running_zscore", "silence_alerts"])
def test_input_in_arrival_order_does_not_rewrite_earlier_alert_partitions(
    spark, awkward_fleet, tmp_path, name
):
    inbox = Inbox(spark, STREAM_JOBS[name], tmp_path)
    first_batch, *later_batches = deliveries(
        STREAM_JOBS[name], [0.5, 0.7], in_arrival_order=True
    )
    inbox.deliver(*first_batch).catch_up()
    earlier_dates = [
        date
        for date in inbox.job.alerts.dates()
        if date < first_batch[0][-1]["arrived_at"].date()
    ]
    earlier_files = inbox.job.alerts.read(earlier_dates).inputFiles()
    for batch in later_batches:
        result_df = inbox.deliver(*batch).catch_up()
    assert earlier_files and set(earlier_files) <= set(result_df.inputFiles())
    assert_same_rows(result_df, run_reference_query(awkward_fleet, f"stream_{name}"))


def generate_daily_inputs(job_class, days: range) -> list[list[dict]]:
    """Generate daily noon readings for two machines, with values chosen so that each job stores rows."""
    noon_events = [
        (machine, day, at(24 * day + 12)) for machine in "AB" for day in days
    ]
    inputs = {
        "sensor_log": [
            log_row(machine, noon, 200.0) for machine, _, noon in noon_events
        ],
        "vibration_feed": [
            vibration_row(machine, noon, 150.0) for machine, _, noon in noon_events
        ],
        "lake_files": [
            file_row(file_id, f"{machine}.csv", f"{noon:%FT%TZ},{machine},50", day)
            for file_id, (machine, day, noon) in enumerate(
                noon_events, start=100 * days.start
            )
        ],
    }
    return [inputs[name] for name in job_class.inputs]


@pytest.mark.parametrize(
    "job_class", [LakeIngest, JointSpikes, OverheatSpells, LiveFeatures]
)
def test_small_batch_reads_only_affected_date_partition(
    spark, tmp_path, monkeypatch, job_class
):
    inbox = Inbox(spark, job_class, tmp_path)
    inbox.deliver(*generate_daily_inputs(job_class, range(30))).catch_up()
    original_read = VersionedTable.read
    files_read = []

    def spy_read(table: VersionedTable, dates=None):
        files_read.extend(original_read(table, dates).inputFiles())
        return original_read(table, dates)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    inbox.deliver(
        *(rows[:1] for rows in generate_daily_inputs(job_class, range(9, 10)))
    )
    inbox.job.follow(str(tmp_path)).awaitTermination()
    assert {Path(path).parent.name for path in files_read} == {"date=2026-03-10"}
    assert not any("_readings" in path for path in files_read)


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    inbox = Inbox(spark, HourlyVibration, tmp_path).deliver([])
    query = inbox.job.follow(str(tmp_path), every="1 second")
    try:
        query.processAllAvailable()
        for hz, expected_mean in [(40.0, 40.0), (60.0, 50.0)]:
            inbox.deliver([vibration_row("A", at(0), hz)])
            query.processAllAvailable()
            assert collect_sorted_rows(inbox.job.result(), "avg_vib") == [
                (expected_mean,)
            ]
    finally:
        query.stop()


def test_stream_compacts_appended_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sensorframe.streaming.job.MAX_FOLDERS", 2)
    inbox = Inbox(spark, VibrationDedupe, tmp_path)
    results = [
        inbox.deliver([vibration_row("A", at(hour), 50.0)]).catch_up()
        for hour in range(3)
    ]
    assert [len(result_df.inputFiles()) for result_df in results] == [1, 2, 1]
    assert collect_sorted_rows(results[-1]) == [
        ("A", at(hour), 50.0) for hour in range(3)
    ]


def test_new_readings_are_deduplicated_and_stored_with_one_shuffle(spark, tmp_path):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    readings = [("A", at(hour), hz) for hour in (0, 24) for hz in (None, 0.0, 50.0)]
    inbox = Inbox(spark, VibrationDedupe, tmp_path)
    inbox.job.readings = VersionedTable(
        spark, inbox.job.readings.root, utc_date("event_time"), check=capture_plan
    )
    inbox.deliver(
        [
            vibration_row(*reading)
            for reading in [*readings, *readings, ("A", at(0), -0.0)]
        ]
    )
    inbox.job.follow(str(tmp_path)).awaitTermination()
    assert collect_sorted_rows(inbox.job.result()) == readings
    assert inbox.job.readings.dates() == [at(0).date(), at(24).date()]
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    inbox = Inbox(spark, VibrationDedupe, tmp_path)
    inbox.deliver([vibration_row("A", at(0), 50.0)]).catch_up()
    Path(inbox.job.root, "_checkpoint").rename(tmp_path / "lost")
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        inbox.catch_up()


def test_silence_alert_is_stored_before_machine_resumes_reporting(spark, tmp_path):
    def process_arrivals(*arrivals):
        log_rows = [
            log_row(machine, None, arrived_at=arrival_time)
            for machine, arrival_time in arrivals
        ]
        return collect_sorted_rows(inbox.deliver(log_rows).catch_up())

    inbox = Inbox(spark, SilenceAlerts, tmp_path)
    assert process_arrivals(("A", at(0)), ("B", at(3))) == []
    assert process_arrivals(("B", at(3, 1))) == [("A", at(0), at(3), None)]
    assert process_arrivals(("A", at(5))) == [("A", at(0), at(3), at(5))]
    assert process_arrivals(("A", at(1))) == [("A", at(1), at(4), at(5))]
    assert process_arrivals(("A", at(2)), ("A", at(-30))) == [
        ("A", at(-30), at(-27), at(0))
    ]


def test_late_rows_are_routed_to_separate_table(spark, tmp_path):
    rows = [
        vibration_row("A", at(0), 50.0, arrived_at=at(3)),
        vibration_row("A", at(0), 90.0, arrived_at=at(3, 1)),
    ]
    inbox = Inbox(spark, HourlyVibration, tmp_path)
    assert collect_sorted_rows(inbox.deliver(rows).catch_up()) == [
        ("A", at(0), 1, 1, 50.0)
    ]
    assert collect_sorted_rows(inbox.job.late_rows.read()) == [
        ("A", at(0), at(3, 1), 90.0)
    ]


def test_late_reading_merges_two_overheat_episodes_across_midnight(spark, tmp_path):
    inbox = Inbox(spark, OverheatSpells, tmp_path)
    assert (
        collect_sorted_rows(
            inbox.deliver(
                [log_row("A", at(24, -600), 95.0), log_row("A", at(24, 600), 96.0)]
            ).catch_up()
        )
        == []
    )
    merged_df = inbox.deliver([log_row("A", at(24), 91.0)]).catch_up()
    assert collect_sorted_rows(merged_df) == [("A", at(24, -600), at(24, 600), 3, 96.0)]


def test_spikes_are_paired_across_batches_and_midnight(spark, tmp_path):
    inbox = Inbox(spark, JointSpikes, tmp_path)
    inbox.deliver([log_row("A", at(24, 30), 170.0)], []).catch_up()
    pairs_df = inbox.deliver(
        [], [vibration_row("A", at(24, seconds), 100.0) for seconds in (-31, -30)]
    ).catch_up()
    assert collect_sorted_rows(pairs_df) == [("A", at(24, 30), at(24, -30), -60.0)]


def test_empty_file_permanently_supersedes_readings_from_older_versions(
    spark, tmp_path
):
    # Synthetic CSV with one valid row and one deliberately malformed row.
    csv_text = f"{CSV_HEADER}\n2026-03-01T00:00:00Z,A,50\n2026-03-01T00:00:10Z,A,ERR\n"
    inbox = Inbox(spark, LakeIngest, tmp_path)
    assert collect_sorted_rows(
        inbox.deliver([file_row(1, "a.csv", csv_text)]).catch_up()
    ) == [("vibration", "A", at(0), 1, 50.0)]
    assert (
        collect_sorted_rows(inbox.deliver([file_row(3, "a.csv", "")]).catch_up()) == []
    )
    assert (
        collect_sorted_rows(inbox.deliver([file_row(2, "a.csv", csv_text)]).catch_up())
        == []
    )
    assert collect_sorted_rows(inbox.job.quarantine.read(), "file_id", "problem") == [
        (1, "malformed")
    ]
    assert inbox.job.readings["vibration"].read().count() == 1
    inbox.job.compact(max_folders=0)
    assert inbox.job.readings["vibration"].read().count() == 0
