"""Tests for scratch storage, dataset overwrites and atomic writes to versioned tables."""

import datetime as dt
import shutil
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorframe.sources.datasets import (
    IncompleteDataset,
    read_curated,
    overwrite_parquet,
    write_curated,
)
from sensorframe.sources.files import Location
from sensorframe.sources.scratch import (
    CHECKPOINT_SETTING,
    ChainMaterializer,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from sensorframe.sources.versioned import RETAINED_VERSIONS, BatchId, VersionedTable
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import feature_row, create_dataframe, table

FIRST, SECOND, THIRD = (dt.date(2026, 3, day) for day in (1, 2, 3))
KEY = ["day", "key"]


def days(spark, *rows):
    return create_dataframe(spark, "day date, key string, value int", rows)


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, str(tmp_path), F.col("day"))
    versioned_table.replace(days(spark, (FIRST, "a", 1), (SECOND, "a", 2)))
    return versioned_table


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_directory(master):
    assert (
        get_scratch_root(
            make_stub_session(master, {CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(make_stub_session(master, {}))


def test_scratch_scope_deletes_only_its_own_files_on_error(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(KeyError), scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        raise KeyError
    assert scoped_files and not any(
        Location(spark, path).exists() for path in scoped_files
    )
    assert outer_df.count() == 3
    assert all(get_scratch_root(spark) in path for path in outer_df.inputFiles())


def test_chain_materializer_retains_only_latest_result(spark):
    materializer = ChainMaterializer(spark)
    first_df = materializer.materialize(spark.range(3))
    first_files = first_df.inputFiles()
    assert collect_sorted_rows(materializer.materialize(first_df.filter("id > 1"))) == [
        (2,)
    ]
    assert not any(Location(spark, path).exists() for path in first_files)


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="precious.txt"):
        overwrite_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_read_curated_rejects_dataset_without_success_marker(spark, tmp_path):
    write_curated(table(spark, "feature_target", [feature_row("A", 0)]), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteDataset):
        read_curated(spark, str(tmp_path))


def test_upsert_rewrites_only_affected_partitions_and_preserves_earlier_snapshot(
    spark, stored
):
    snapshot_df = stored.read()
    untouched_files = stored.read([FIRST]).inputFiles()
    stored.upsert(days(spark, (SECOND, "a", None), (THIRD, "b", 3)), KEY)
    assert collect_sorted_rows(stored.read()) == [
        (FIRST, "a", 1),
        (SECOND, "a", None),
        (THIRD, "b", 3),
    ]
    assert stored.read([FIRST]).inputFiles() == untouched_files
    assert collect_sorted_rows(snapshot_df) == [(FIRST, "a", 1), (SECOND, "a", 2)]
    assert [Path(folder).name for folder in stored.unused_folders(keep_versions=1)] == [
        "date=2026-03-02"
    ]


def test_failed_write_is_not_committed(spark, stored):
    def check_non_negative(df):
        return df.filter(F.assert_true(F.col("value") >= 0, "negative value").isNull())

    with pytest.raises(PySparkException, match="negative value"):
        VersionedTable(spark, stored.root, F.col("day"), check_non_negative).upsert(
            days(spark, (FIRST, "a", -1)), KEY
        )
    assert collect_sorted_rows(stored.read(), "value") == [(1,), (2,)]
    assert len(list(Path(stored.root).glob("data-*"))) == 1


def test_write_fails_when_concurrent_writer_commits_first(spark, stored):
    def commit_concurrent_write(df):
        stored.append(days(spark, (THIRD, "quick", 3)))
        return df

    with pytest.raises(FileExistsError):
        VersionedTable(
            spark, stored.root, F.col("day"), commit_concurrent_write
        ).append(days(spark, (THIRD, "slow", 4)))
    assert collect_sorted_rows(stored.read([THIRD]), "key") == [("quick",)]


def test_batch_appends_are_idempotent_per_source(spark, stored):
    for batch_id in [
        BatchId("one", 5),
        BatchId("one", 5),
        BatchId("other", 0),
        BatchId("one", 4),
    ]:
        stored.append(days(spark, (THIRD, batch_id.source, batch_id.number)), batch_id)
    assert collect_sorted_rows(stored.read([THIRD]), "key", "value") == [
        ("one", 5),
        ("other", 0),
    ]


def test_published_view_reflects_commits_from_any_writer(spark, stored):
    stored.publish_view("published")
    VersionedTable(spark, stored.root, F.col("day")).upsert(
        days(spark, (SECOND, "a", 5)), KEY
    )
    assert collect_sorted_rows(spark.table("published")) == [
        (FIRST, "a", 1),
        (SECOND, "a", 5),
    ]
    stored.replace(days(spark))
    assert_same_rows(spark.table("published"), days(spark))


def test_run_expires_only_its_own_old_versions_and_keeps_recent_snapshots_readable(
    spark, stored, monkeypatch
):
    def list_second_day_partitions() -> set[Path]:
        return set(Path(stored.root).glob("data-*/date=2026-03-02"))

    previous_run_partitions = list_second_day_partitions()
    monkeypatch.setattr(
        "sensorframe.sources.versioned._written_by_this_run", defaultdict(dict)
    )
    snapshots = []
    for value in range(6):
        stored.upsert(
            days(spark, (SECOND, "a", value), *[(THIRD, "b", 9)] * (value == 0)), KEY
        )
        snapshots.append(stored.read())
    assert len(list_second_day_partitions()) == RETAINED_VERSIONS + 1
    assert set(map(Path, stored.unused_folders())) == previous_run_partitions
    assert collect_sorted_rows(snapshots[-RETAINED_VERSIONS], "value") == [
        (1,),
        (6 - RETAINED_VERSIONS,),
        (9,),
    ]


def test_summaries_are_read_from_manifest_when_available(spark, stored):
    summarized_table = VersionedTable(
        spark, stored.root, F.col("day"), summary=F.count("*")
    )
    summarized_table.upsert(days(spark, (SECOND, "b", 3)), KEY)
    shutil.rmtree(
        Path(urlparse(summarized_table.read([SECOND]).inputFiles()[0]).path).parent
    )
    assert sorted(summarized_table.summaries()) == [(FIRST, 1), (SECOND, 2)]


def test_compaction_reduces_file_count_and_preserves_rows_and_batch_ids(spark, stored):
    stored.append(days(spark, (FIRST, "b", 3)), BatchId("stream"))
    rows_before = collect_sorted_rows(stored.read())
    untouched_files = stored.read([SECOND]).inputFiles()
    stored.compact()
    assert collect_sorted_rows(stored.read()) == rows_before
    assert stored.read([SECOND]).inputFiles() == untouched_files
    assert len(stored.read([FIRST]).inputFiles()) == 1
    assert stored.holds(BatchId("stream"))
