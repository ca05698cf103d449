"""File-based datasets that are fully overwritten on each write, such as the curated Parquet dataset."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import quoted
from sensorframe.schemas import (
    CURATED_SCHEMA,
    FEATURE_VALUES,
    MACHINE_ID,
    WINDOW_END,
    WINDOW_START,
)
from sensorframe.sources.files import Location

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class IncompleteDataset(RuntimeError):
    """Raised when a dataset is missing or the job that wrote it didn't finish."""


def create_overwrite_writer(
    df: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> DataFrameWriter:
    """Create a writer that overwrites the dataset at `path`.

    Spark empties the folder on overwrite, so this raises if it holds anything but earlier output with the same layout.
    Partitioned output is rebalanced, which splits skewed partitions across tasks and avoids small files.
    Without `rebalance` there is no shuffle, and each task writes a file for every partition it has rows for.
    """
    expected_prefixes = ("_", ".", f"{partition_by[0]}=" if partition_by else "part-")
    unexpected_entries = [
        name
        for name in Location(df.sparkSession, path).names()
        if not name.startswith(expected_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Refusing to replace {path}: it also holds {unexpected_entries[0]}"
        )
    if not partition_by:
        return df.write.mode("overwrite")
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
    )


@contextmanager
def open_files_per_task(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow `count` concurrent output file writers per task, unless the session already sets a limit.

    By default, a task sorts all its rows by partition first and spills them. With concurrent writers, it sorts only
    the rows that remain once it exceeds the limit.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, count)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet dataset and read it back."""
    create_overwrite_writer(df, path, *partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def write_curated(features: DataFrame, path: str) -> None:
    """Overwrite the curated dataset with feature rows, storing each hour as a ``time_window`` struct."""
    window = F.struct(
        F.col(WINDOW_START).alias("start"), F.col(WINDOW_END).alias("end")
    )
    writer = create_overwrite_writer(
        features.select(MACHINE_ID, window.alias("time_window"), *FEATURE_VALUES), path
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def curated_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the dataset's file names. Spark generates unique names per write, so every overwrite changes the hash."""
    return hashlib.sha256("/".join(Location(spark, path).names()).encode()).hexdigest()


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated dataset as stored. Requires a ``_SUCCESS`` marker, so partial output is never read."""
    if not Location(spark, path, "_SUCCESS").exists():
        raise IncompleteDataset(f"No finished curated dataset at {path}")
    return spark.read.schema(CURATED_SCHEMA).parquet(path)


def read_curated_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated dataset as flat feature rows."""
    window = F.col("time_window")
    return read_curated(spark, path).select(
        MACHINE_ID,
        window["start"].alias(WINDOW_START),
        window["end"].alias(WINDOW_END),
        *FEATURE_VALUES,
    )
