"""Tests for the CLI, from landing raw files to loading the warehouse table."""

import json

import pytest

from sensorframe.catalog import STREAM_JOBS, all_queries
from sensorframe.cli import EXIT_LOAD_REJECTED, main
from sensorframe.plans.warehouse.load import Warehouse
from sensorframe.sources.datasets import read_curated_features, write_curated
from tests.compare import assert_same_rows, run_reference_query
from tests.tables import feature_row, table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its exit code and stdout."""
    monkeypatch.setattr("sensorframe.cli.build_session", lambda master: spark)

    def run_command(*args: str, **options) -> tuple[int, str]:
        exit_code = main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_list_prints_every_query(run):
    exit_code, output = run("list")
    assert exit_code == 0
    assert [line.partition(": ")[0] for line in output.splitlines()] == list(
        all_queries()
    )


def test_land_and_refresh_populate_warehouse_and_view(
    spark, run, awkward_fleet, tmp_path
):
    paths = {
        name: tmp_path / name for name in ("lake", "curated", "cache", "warehouse")
    }
    assert run("land", data=awkward_fleet, lake=paths["lake"]) == (0, "")
    exit_code, output = run(
        "refresh",
        run_id="2026-03-04",
        target_table="features",
        view="refreshed",
        **paths,
    )
    expected = run_reference_query(awkward_fleet, "lake_to_curated_features")
    assert (exit_code, json.loads(output)["rows_inserted"]) == (0, expected.num_rows)
    assert_same_rows(
        Warehouse(spark, str(paths["warehouse"]), "features").target.read(), expected
    )
    assert_same_rows(spark.table("refreshed"), expected)


def test_export_then_transform_matches_reference_features(
    spark, run, small_fleet, tmp_path
):
    for feed in ("log", "vibration"):
        run("export", data=small_fleet, feed=feed, lake=tmp_path / "lake")
    assert run("transform", lake=tmp_path / "lake", curated=tmp_path / "curated") == (
        0,
        "",
    )
    curated_df = read_curated_features(spark, str(tmp_path / "curated"))
    assert_same_rows(curated_df, run_reference_query(small_fleet, "equipment_features"))


def test_export_compress_flag_writes_gzip_files(run, small_fleet, tmp_path):
    assert run(
        "export", "--compress", data=small_fleet, feed="vibration", lake=tmp_path
    ) == (0, "")
    assert {tuple(file.suffixes[-2:]) for file in tmp_path.rglob("part-*")} == {
        (".csv", ".gz")
    }


def test_rejected_load_sets_exit_code(spark, run, tmp_path):
    write_curated(
        table(spark, "feature_target", [feature_row("A", 0)] * 2),
        str(tmp_path / "curated"),
    )
    exit_code, output = run(
        "load", curated=tmp_path / "curated", warehouse=tmp_path / "warehouse"
    )
    assert (exit_code, json.loads(output)["repeated_keys"]) == (EXIT_LOAD_REJECTED, 1)


def test_backfill_after_daily_run_loads_full_history(spark, run, small_fleet, tmp_path):
    _, output = run(
        "daily", data=small_fleet, warehouse=tmp_path, run_date="2026-03-01"
    )
    assert json.loads(output)["run_date"] == "2026-03-01"
    run(
        "backfill",
        data=small_fleet,
        warehouse=tmp_path,
        first="2000-01-01",
        last="2026-12-31",
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).target.read(),
        run_reference_query(small_fleet, "equipment_features"),
    )


def test_ingest_writes_feed_readings(spark, run, small_fleet, tmp_path):
    assert run("ingest", data=small_fleet, feed="vibration", output=tmp_path) == (0, "")
    expected = run_reference_query(small_fleet, "ingest_csv_vibration")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kind=readings")).select(
            expected.column_names
        ),
        expected,
    )


def test_infer_ingests_lake_feed_with_inferred_schema(
    spark, run, small_fleet, tmp_path
):
    run("land", data=small_fleet, lake=tmp_path / "lake")
    assert run(
        "infer", lake=tmp_path / "lake", feed="log", output=tmp_path / "log"
    ) == (0, "")
    output_df = spark.read.parquet(str(tmp_path / "log"))
    assert ("metrics.rpm", "double") in output_df.dtypes
    assert (
        output_df.count()
        == run_reference_query(small_fleet, "ingest_json_logs").num_rows
    )


def test_stream_restart_is_idempotent(spark, run, small_fleet, tmp_path):
    for _ in range(2):
        assert run(
            "stream",
            "hourly_vibration",
            data=small_fleet,
            output=tmp_path,
            batch_bytes=1000,
        ) == (0, "")
    output_df = STREAM_JOBS["hourly_vibration"](spark, str(tmp_path)).result()
    assert_same_rows(
        output_df, run_reference_query(small_fleet, "stream_hourly_vibration")
    )


def test_query_parses_string_parameters_and_rejects_unknown_names(
    spark, run, small_fleet, tmp_path
):
    run(
        "query",
        "machine_downtime",
        "--set",
        "first=2026-03-02",
        data=small_fleet,
        output=tmp_path / "days",
    )
    assert (
        spark.read.parquet(str(tmp_path / "days"))
        .select("report_date")
        .distinct()
        .count()
        == 2
    )
    with pytest.raises(SystemExit):
        run("query", "machine_downtime", "--set", "frist=2026-03-02", data=small_fleet)
