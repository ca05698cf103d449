"""Individual load steps, for inspecting the dataset that each one writes."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe.plans.features.hourly import build_features
from sensorframe.plans.warehouse.load import (
    Warehouse,
    iter_snapshots,
    create_scratch_warehouse,
)
from sensorframe.schemas import FEATURE_KEY
from sensorframe.sources.datasets import (
    read_curated,
    read_curated_features,
    write_curated,
)
from sensorframe.sources.scratch import materialize, new_scratch_path
from sensorframe.sources.tables import read_feeds, read_table


def _list_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    snapshots = read_table(spark, data_dir, "curated_snapshots")
    return [snapshot for _, snapshot in iter_snapshots(snapshots)] or [snapshots]


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the curated dataset with each pending snapshot in order and return it. Only the latest remains."""
    path = new_scratch_path(spark, "curated")
    for snapshot in _list_snapshots(spark, data_dir):
        write_curated(snapshot, path)
    return read_curated_features(spark, path)


def scan_parquet_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated dataset from both feeds and return it as stored, with the hour as a ``time_window`` struct."""
    path = new_scratch_path(spark, "curated")
    write_curated(build_features(*read_feeds(spark, data_dir)), path)
    return read_curated(spark, path)


def sink_staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each pending snapshot in order and return the staging table: the latest snapshot, invalid rows included."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for snapshot in _list_snapshots(spark, data_dir):
        warehouse.stage(snapshot)
    return warehouse.staging.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the features built from both full feeds and return the target table."""
    target = create_scratch_warehouse(spark, data_dir).target
    target.upsert(
        materialize(build_features(*read_feeds(spark, data_dir))), FEATURE_KEY
    )
    return target.read()
