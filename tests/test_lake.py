"""Tests for reading, ingesting and writing raw files, using synthetic records with some deliberately corrupt lines."""

import datetime as dt
import gzip
import json
import math
import re
from collections import ChainMap, defaultdict
from pathlib import Path
from statistics import fmean
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sensorframe.measures import LOG, VIBRATION
from sensorframe.plans.lake.export import (
    export_feed,
    export_logs_jsonl,
    export_vibration_csv,
    flatten_sensor_log,
    sink_csv_partitioned,
    sink_jsonl_partitioned,
)
from sensorframe.plans.lake.inferred import (
    hourly_field_means,
    inferred_schema_ingest,
    ingest_inferred,
)
from sensorframe.plans.lake.ingest import ingest_feed
from sensorframe.plans.lake.scan import scan_lake_date_range
from sensorframe.plans.warehouse.refresh import build_lake_features
from sensorframe.sources import deliveries
from sensorframe.sources.lake import (
    land_deliveries,
    read_lake_readings,
    read_lake_records,
    stream_lake_readings,
)
from sensorframe.sources.lines import CSV_HEADER
from sensorframe.streaming.aggregates import LiveFeatures
from tests.compare import (
    assert_close_rows,
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
    select,
)
from tests.tables import at, file_row, log_row, table, vibration_row, write_tables

FIRST = dt.date(2026, 3, 1)
SECOND = dt.date(2026, 3, 2)
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def log_line(
    event_time: dt.datetime, temp: float | None, machine: str | None = "A"
) -> str:
    metrics = {"engine_temp_c": temp, "hydraulic_psi": None, "rpm": 1800.5}
    metadata = {"firmware": "v1", "protocol": "CAN"}
    timestamp = f"{event_time:%Y-%m-%dT%H:%M:%SZ}"
    return json.dumps(
        {
            "timestamp": timestamp,
            "equipment_id": machine,
            "metadata": metadata,
            "metrics": metrics,
        }
    )


def texts(directory: Path, pattern: str) -> dict[Path, str]:
    return {path: path.read_text() for path in directory.rglob(pattern)}


@pytest.fixture
def lake(tmp_path) -> str:
    """Create a lake of hourly per-machine files, mixing JSON, CSV and unrelated files in the same date partitions."""
    files = {
        "date=2026-03-01/A_log_0000.json": f"{log_line(at(0), 80.0)}\n{{cut off\n\n{log_line(at(0, 60), 90.0)}\n",
        "date=2026-03-01/A_vibration_0000.csv": f"{CSV_HEADER}\r\n{at(0):%FT%TZ},A,50.5\r\n{at(0, 10):%FT%TZ},A,\r\n",
        "date=2026-03-01/A_log_0100.json.tmp": log_line(at(1), 999.0),
        "date=2026-03-02/A_log_0000.json": log_line(at(24), None),
        "notes/A_log_0000.json": log_line(at(2), 999.0),
    }
    for name, text in files.items():
        path = tmp_path / "lake" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "lake")


def test_builds_features_from_valid_json_and_csv_lines(spark, lake):
    assert collect_sorted_rows(
        build_lake_features(spark, lake),
        "window_start",
        "avg_temp",
        "avg_psi",
        "avg_vib",
    ) == [
        (at(0), 85.0, None, 50.5),
        (at(24), 85.0, None, 50.5),
    ]


def test_cached_build_matches_full_build_and_rewrites_only_changed_partitions(
    spark, lake, tmp_path
):
    def refresh_and_get_rewritten_partitions() -> list[str]:
        existing_partitions = set(cache_dir.glob("data-*/date=*"))
        assert_same_rows(
            build_lake_features(spark, lake, str(cache_dir)),
            build_lake_features(spark, lake),
        )
        return sorted(
            partition.name
            for partition in set(cache_dir.glob("data-*/date=*")) - existing_partitions
        )

    cache_dir = tmp_path / "cache"
    second_day_file = Path(lake, "date=2026-03-02", "A_log_0000.json")
    assert refresh_and_get_rewritten_partitions() == [
        "date=2026-03-01",
        "date=2026-03-02",
    ]
    assert refresh_and_get_rewritten_partitions() == []
    second_day_file.write_text(log_line(at(0, 120), 70.0))
    assert refresh_and_get_rewritten_partitions() == ["date=2026-03-02"]
    second_day_file.unlink()
    assert refresh_and_get_rewritten_partitions() == []


def test_empty_lake_returns_no_features(spark, tmp_path):
    assert (
        collect_sorted_rows(
            build_lake_features(spark, str(tmp_path), str(tmp_path / "cache"))
        )
        == []
    )


def test_folder_date_filter_prunes_partitions(spark, lake):
    plan = get_physical_plan(
        read_lake_readings(spark, lake, LOG).filter(F.col("folder_date").isin([SECOND]))
    )
    assert re.search(r"PartitionFilters: \[[^]]*2026-03-02", plan)


def test_streaming_features_include_new_files_in_both_layouts(spark, lake, tmp_path):
    def run_stream():
        job = LiveFeatures(spark, str(tmp_path / "live"))
        job.start(
            *(stream_lake_readings(spark, lake, feed) for feed in (LOG, VIBRATION))
        ).awaitTermination()
        return job.result()

    assert run_stream().count() == 2
    export_feed(
        table(spark, "vibration_feed", [vibration_row("A", at(5), 60.0)]),
        VIBRATION,
        lake,
    )
    assert_same_rows(run_stream(), build_lake_features(spark, lake))


@pytest.mark.parametrize("read", [read_lake_readings, read_lake_records])
def test_lists_only_files_for_requested_feed_and_dates(spark, lake, read):
    log_df = read(spark, lake, LOG, (SECOND, SECOND))
    assert [Path(uri).parts[-2:] for uri in log_df.inputFiles()] == [
        ("date=2026-03-02", "A_log_0000.json")
    ]
    assert collect_sorted_rows(log_df, "folder_date") == [(SECOND,)]
    assert (
        collect_sorted_rows(
            read(spark, lake, VIBRATION, (SECOND, SECOND)),
            "folder_date",
            "vibration_hz",
        )
        == []
    )


def test_missing_lake_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lake_readings(spark, str(tmp_path / "typo"), LOG)


def test_declared_and_inferred_schemas(spark, lake):
    def get_column_type(feed: str, column: str, infer_schema: bool) -> str:
        records_df = read_lake_records(
            spark, lake, feed, infer_schema=infer_schema, mode="DROPMALFORMED"
        )
        return records_df.select(column).dtypes[0][1]

    assert get_column_type(LOG, "metrics.hydraulic_psi", infer_schema=False) == "double"
    assert get_column_type(LOG, "metrics.hydraulic_psi", infer_schema=True) == "string"
    inferred_df = read_lake_records(spark, lake, VIBRATION, infer_schema=True)
    assert collect_sorted_rows(inferred_df) == [
        (at(0), "A", 50.5, FIRST),
        (at(0, 10), "A", None, FIRST),
    ]


def test_read_lake_records_fails_on_malformed_lines_by_default(spark, lake):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_lake_records(spark, lake, LOG).collect()


def test_new_fields_are_stored_with_inferred_types_and_averaged(spark, lake, tmp_path):
    new_fields = [
        '"oil": {"tank": {"litres": 4}}, "OIL": 1, "mixed": 1, "blank": "", "on": true, "both": {"x": 7}, "a`b": NaN',
        '"oil": {"tank": {"litres": 9, "litres": 6.0}}, "mixed": "2", "blank": 3, "tags": [1, "a"], "both": 5',
        '"event_time": 1e3, "Equipment_ID": "say \\"hi\\"", "on": null',
    ]
    lines = [f"{log_line(at(24), None)[:-1]}, {fields}}}" for fields in new_fields]
    Path(lake, "date=2026-03-02", "A_log_0100.json").write_text(
        "\n".join([*lines, '{"only_on_a_bad_line": 1}'])
    )
    ingested_df = ingest_inferred(spark, lake, LOG, str(tmp_path / "table"))
    field_types = {
        field.metadata.get("field_path"): field.dataType.simpleString()
        for field in ingested_df.schema
    }
    assert [
        field_types.get(path)
        for path in ("on", "mixed", "blank", "a`b", "oil", "only_on_a_bad_line")
    ] == [
        *("boolean", "string", "string", "double"),
        *(None, None),
    ]
    assert collect_sorted_rows(
        ingested_df.agg(*map(F.max, ["tags", "both", "Equipment_ID_"]))
    ) == [('[1,"a"]', "{}", 'say "hi"')]
    assert collect_sorted_rows(
        hourly_field_means(ingested_df),
        "field_path",
        "window_start",
        "value_count",
        "avg_value",
    ) == [
        ("OIL", at(24), 1, 1.0),
        ("both.x", at(24), 1, 7.0),
        ("event_time", at(24), 1, 1000.0),
        ("metrics.engine_temp_c", at(0), 2, 85.0),
        ("metrics.rpm", at(0), 2, 1800.5),
        ("metrics.rpm", at(24), 4, 1800.5),
        ("oil.tank.litres", at(24), 2, 5.0),
    ]


def test_inferred_schema_means_match_declared_schema_means(spark, fleet):
    declared_fields = {LOG: "metrics.engine_temp_c", VIBRATION: "vibration_hz"}
    means_df = inferred_schema_ingest(spark, fleet).filter(
        F.col("field_path").isin(*declared_fields.values())
    )
    expected = (
        run_reference_query(fleet, "stream_lake_ingest")
        .drop_columns("reading_count")
        .drop_null()
    )
    assert_same_rows(means_df.select(expected.column_names), expected)


@pytest.mark.parametrize("tables", ["fleet", "awkward_fleet"])
def test_inferred_log_means_match_python_json_parser(spark, request, tables):
    def flatten_fields(record: dict, prefix: str = "") -> dict:
        fields = {prefix + key: value for key, value in record.items()}
        nested_fields = [
            flatten_fields(value, f"{path}.")
            for path, value in fields.items()
            if isinstance(value, dict)
        ]
        return dict(ChainMap(*nested_fields, fields))

    data_dir = request.getfixturevalue(tables)
    values_by_group = defaultdict(list)
    excluded_paths = set()
    columns = "equipment_id, date_trunc('hour', event_time), line"
    for machine, hour, line in select(
        data_dir, "json_lines", columns, "WHERE is_good AND is_current"
    ):
        for path, value in flatten_fields(json.loads(line)).items():
            if type(value) not in (int, float, type(None)) or path == "equipment_id":
                excluded_paths.add(path)
            elif value is not None and math.isfinite(value):
                values_by_group[path, machine, hour].append(value)
    expected = [
        (LOG, *key, len(values), fmean(values))
        for key, values in values_by_group.items()
        if key[0] not in excluded_paths
    ]
    assert_close_rows(
        inferred_schema_ingest(spark, data_dir).filter(F.col("feed") == LOG),
        sorted(expected),
    )


def test_date_range_scan_lands_only_requested_partitions(spark, awkward_fleet):
    lake_dir = Path(
        urlparse(
            scan_lake_date_range(spark, awkward_fleet, SECOND, SECOND).inputFiles()[0]
        ).path
    ).parents[1]
    assert [partition.name for partition in lake_dir.glob("date=*")] == [
        "date=2026-03-02"
    ]


def test_landing_compacts_small_files(spark, tmp_path):
    files_df = table(
        spark,
        "lake_files",
        [file_row(file_id, f"{file_id}.json", "log") for file_id in range(50)],
    )
    land_deliveries(files_df.repartition(8), str(tmp_path))
    assert len(texts(tmp_path, "[!.]*.json")) == 1


def test_landing_groups_current_files_by_date_and_format(spark, tmp_path):
    files = [
        file_row(1, "a.json", "replaced"),
        file_row(2, "a.json", "log"),
        file_row(3, "a.csv", "vibration"),
        file_row(4, "a.json", "next log", day=1),
        file_row(5, "a.txt", "stray"),
    ]
    land_deliveries(table(spark, "lake_files", files), str(tmp_path))
    landed_files = {
        (path.parent.name, path.suffix): text
        for path, text in texts(tmp_path, "[!.]*.*").items()
    }
    assert landed_files == {
        ("date=2026-03-01", ".json"): "log\n",
        ("date=2026-03-01", ".csv"): "vibration\n",
        ("date=2026-03-02", ".json"): "next log\n",
    }
    with pytest.raises(FileExistsError):
        land_deliveries(table(spark, "lake_files", files), str(tmp_path))


@pytest.mark.parametrize("broadcast_ids", [0, deliveries.BROADCAST_IDS])
def test_current_files_keeps_highest_id_per_date_and_name(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(deliveries, "BROADCAST_IDS", broadcast_ids)
    files = [
        file_row(9, "a", ""),
        file_row(2, "a", "x"),
        file_row(3, "A", "x"),
        file_row(4, "a", "x", day=1),
    ]
    assert collect_sorted_rows(
        deliveries.current_files(table(spark, "lake_files", files)), "file_id"
    ) == [(3,), (4,), (9,)]


def test_quarantines_invalid_lines_with_file_name_and_reason(spark, tmp_path):
    invalid_lines = {
        "invalid timestamp": log_line(at(0), 80.0).replace("03-01", "02-30"),
        "malformed": log_line(at(0), 80.0).replace("80.0", '"ERR"'),
        "no equipment_id": log_line(at(0), 80.0, machine=None),
    }
    files = [
        file_row(
            1,
            "a.json",
            "\r\n".join([log_line(at(0), math.nan), "", *invalid_lines.values()]),
        )
    ]
    readings_df = ingest_feed(table(spark, "lake_files", files), LOG, str(tmp_path))
    assert collect_sorted_rows(readings_df) == [
        (FIRST, at(0), "A", "v1", "CAN", None, None, 1800.5)
    ]
    assert (tmp_path / "kind=readings" / "folder_date=2026-03-01").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "kind=quarantine"))
    assert collect_sorted_rows(quarantine_df, "file_name", "problem", "line") == [
        ("a.json", *case) for case in invalid_lines.items()
    ]


def test_export_preserves_json_nulls_and_writes_single_csv_header(spark, tmp_path):
    log_rows = [
        log_row(
            None, "2026-03-02T01:00:00.9+08:00", math.inf, firmware=None, protocol=None
        )
    ]
    export_feed(table(spark, "sensor_log", log_rows), LOG, str(tmp_path))
    export_feed(
        table(spark, "vibration_feed", [vibration_row("a ", at(24), math.nan)] * 2),
        VIBRATION,
        str(tmp_path),
    )
    [(json_path, json_text)] = texts(tmp_path, "*.json").items()
    [(csv_path, csv_text)] = texts(tmp_path, "*.csv").items()
    assert (json_path.parent.name, csv_path.parent.name) == (
        "date=2026-03-01",
        "date=2026-03-02",
    )
    assert json.loads(json_text) == {
        "timestamp": "2026-03-01T17:00:00Z",
        "equipment_id": None,
        "metadata": {"firmware": None, "protocol": None},
        "metrics": {"engine_temp_c": None, "hydraulic_psi": None, "rpm": None},
    }
    assert csv_text.splitlines() == [
        CSV_HEADER,
        "2026-03-02T00:00:00Z,a ,",
        "2026-03-02T00:00:00Z,a ,",
    ]


def test_repeated_export_overwrites_only_same_feed(spark, tmp_path):
    export_feed(
        table(spark, "sensor_log", [log_row("A", at(0), 80.0)]), LOG, str(tmp_path)
    )
    log_files = texts(tmp_path, "*.json")
    for hour in (0, 24):
        exported_df = export_feed(
            table(spark, "vibration_feed", [vibration_row("A", at(hour))]),
            VIBRATION,
            str(tmp_path),
        )
    assert collect_sorted_rows(exported_df, "folder_date") == [(SECOND,)]
    assert texts(tmp_path, "*.json") == log_files


@pytest.fixture
def writes(spark, monkeypatch) -> list[dict[str, bool]]:
    """Record whether each partitioned write shuffles its rows and whether the file writer requires a sort."""
    recorded_writes = []
    original_save = DataFrameWriter.save

    def record_and_save(writer: DataFrameWriter, path: str) -> None:
        concurrent_writers_disabled = spark.conf.get(OPEN_FILES_SETTING) == "0"
        recorded_writes.append(
            {
                "shuffles": "Exchange" in get_physical_plan(writer._df),
                "sorts": concurrent_writers_disabled,
            }
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    return recorded_writes


def test_exports_stored_feed_without_shuffle_or_sort(spark, tmp_path, writes):
    rows = [vibration_row("A", at(hour), 50.0) for hour in (0, 24, 1, 24)]
    exported_df = export_vibration_csv(
        spark, write_tables(tmp_path, vibration_feed=rows)
    )
    assert writes == [{"shuffles": False, "sorts": False}]
    assert collect_sorted_rows(exported_df) == [
        (at(hour).date(), at(hour), "A", 50.0) for hour in (0, 1, 24, 24)
    ]
    assert len(exported_df.inputFiles()) == 2
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_export_writes_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sensorframe.sources.lake._OPEN_FILES", 2)
    monkeypatch.setattr("sensorframe.sources.lake._RECORDS_PER_FILE", 2)
    times = [at(24 * day + hour) for hour in range(3) for day in range(5)]
    data_dir = write_tables(
        tmp_path, vibration_feed=[vibration_row("A", time, 50.0) for time in times]
    )
    exported_df = export_vibration_csv(spark, data_dir)
    assert collect_sorted_rows(exported_df) == [
        (time.date(), time, "A", 50.0) for time in sorted(times)
    ]
    lines_per_file = [
        Path(urlparse(uri).path).read_text().splitlines()
        for uri in exported_df.inputFiles()
    ]
    assert (
        sorted((lines[0], len(lines) - 1) for lines in lines_per_file)
        == [(CSV_HEADER, 1)] * 5 + [(CSV_HEADER, 2)] * 5
    )


def test_csv_sink_shuffles_only_summary_counts(spark, tmp_path, writes):
    rows = [
        vibration_row(machine, at(hour))
        for machine, hour in [("A", 0), (None, 24), ("A", 0), ("B", 25)]
    ]
    summary_df = sink_csv_partitioned(
        spark, write_tables(tmp_path, vibration_feed=rows)
    )
    assert writes == [{"shuffles": False, "sorts": False}]
    assert re.findall("Exchange|HashAggregate", get_physical_plan(summary_df)) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert collect_sorted_rows(summary_df) == [(FIRST, 2, 0), (SECOND, 2, 1)]


def test_csv_sink_compresses_output_without_data_loss(spark, tmp_path):
    readings = [
        (at(0, 60 * minute), f"M-{minute % 7}", 40 + minute * 37 % 2000 / 100)
        for minute in range(2 * 1440)
    ]
    rows = [vibration_row(machine, time, value) for time, machine, value in readings]
    summary_df = sink_csv_partitioned(
        spark, write_tables(tmp_path, vibration_feed=rows)
    )
    assert collect_sorted_rows(summary_df) == [(FIRST, 1440, 0), (SECOND, 1440, 0)]
    files = sorted(Path(urlparse(uri).path) for uri in summary_df.inputFiles())
    lines = [f"{time:%FT%TZ},{machine},{value}" for time, machine, value in readings]
    assert sum(file.stat().st_size for file in files) < sum(map(len, lines)) / 2
    assert [
        (file.parent.name, gzip.decompress(file.read_bytes()).decode().splitlines())
        for file in files
    ] == [
        ("date=2026-03-01", [CSV_HEADER, *lines[:1440]]),
        ("date=2026-03-02", [CSV_HEADER, *lines[1440:]]),
    ]


@pytest.mark.parametrize("query", [export_logs_jsonl, sink_jsonl_partitioned])
def test_log_exports_are_compressed_and_preserve_nulls(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path, sensor_log=[log_row(None, at(0), 80.0, firmware=None, protocol=None)]
    )
    [uri] = query(spark, data_dir).inputFiles()
    assert json.loads(gzip.decompress(Path(urlparse(uri).path).read_bytes())) == {
        "timestamp": "2026-03-01T00:00:00Z",
        "equipment_id": None,
        "metadata": {"firmware": None, "protocol": None},
        "metrics": {"engine_temp_c": 80.0, "hydraulic_psi": None, "rpm": None},
    }


def test_toggling_compression_overwrites_export_with_same_records(spark, tmp_path):
    machines = [" a ", 'b,"c"', "d\ne", "é"]
    feed_df = table(
        spark,
        "vibration_feed",
        [vibration_row(machine, at(0), 50.0) for machine in machines],
    )
    for compress, suffix in [(False, ".csv"), (True, ".gz"), (False, ".csv")]:
        exported_df = export_feed(feed_df, VIBRATION, str(tmp_path), compress)
        assert collect_sorted_rows(exported_df) == [
            ("2026-03-01T00:00:00Z", machine, 50.0, FIRST) for machine in machines
        ]
        assert {file.suffix for file in tmp_path.rglob("part-*")} == {suffix}


def test_readers_include_compressed_exports_and_skip_archived_deliveries(
    spark, lake, tmp_path
):
    delivery_path = Path(lake, "date=2026-03-01", "A_vibration_0000.csv")
    delivery_path.with_suffix(".csv.gz").write_bytes(
        gzip.compress(delivery_path.read_bytes())
    )
    export_feed(
        table(spark, "vibration_feed", [vibration_row("A", at(0, 20), 60.5)]),
        VIBRATION,
        lake,
        compress=True,
    )
    export_feed(
        table(spark, "sensor_log", [log_row("A", at(24), 70.0)]),
        LOG,
        lake,
        compress=True,
    )
    job = LiveFeatures(spark, str(tmp_path / "live"))
    job.start(
        *(stream_lake_readings(spark, lake, feed) for feed in (LOG, VIBRATION))
    ).awaitTermination()
    for features_df in (
        build_lake_features(spark, lake),
        build_lake_features(spark, lake, str(tmp_path / "cache")),
        job.result(),
    ):
        assert collect_sorted_rows(
            features_df, "window_start", "avg_temp", "avg_vib"
        ) == [(at(0), 85.0, 55.5), (at(24), 70.0, 55.5)]


def test_strict_flattening_fails_on_invalid_timestamp(spark, awkward_fleet):
    with pytest.raises(PySparkException, match="Invalid time text"):
        flatten_sensor_log(spark, awkward_fleet, strict=True).collect()
