"""The load job: write the curated dataset to the staging table, then upsert it into the target table."""

import dataclasses
import datetime as dt
import logging
import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.times import utc_date
from sensorframe.operators.upsert import has_non_null_keys, upsert
from sensorframe.schemas import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    FEATURE_VALUES,
    MACHINE_ID,
    WINDOW_END,
    WINDOW_START,
)
from sensorframe.sources.datasets import read_curated_features, write_curated
from sensorframe.sources.scratch import new_scratch_path, temporary_folder
from sensorframe.sources.tables import read_table, reports_to_dataframe
from sensorframe.sources.versioned import CheckFn, VersionedTable, unchecked

logger = logging.getLogger(__name__)

TARGET_TABLE = "hourly_features"
STAGING_TABLE = "hourly_features_staging"


@dataclasses.dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. A row counts as updated if its key already existed, even if its values are unchanged."""

    rows_staged: int
    null_key_rows: int
    repeated_keys: int
    accepted: bool
    rows_updated: int
    rows_inserted: int
    target_rows: int


def feature_table(
    spark: SparkSession, path: str, check: CheckFn = unchecked
) -> VersionedTable:
    """Return a versioned table of hourly rows, partitioned by UTC date, with row counts in its manifest."""
    return VersionedTable(
        spark, path, utc_date(WINDOW_START), check, summary=F.count("*")
    )


class Warehouse:
    """The target feature table and its staging table, stored under one root.

    `check` is applied to feature rows whenever they are written, and may fail the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target_table: str = TARGET_TABLE,
        staging_table: str = STAGING_TABLE,
        check: CheckFn = unchecked,
    ):
        if target_table == staging_table:
            raise ValueError("The staging table can't be the target table")
        self.spark = spark
        self.root = root
        self.check = check
        self.target = feature_table(spark, posixpath.join(root, target_table), check)
        self.staging = VersionedTable(
            spark, posixpath.join(root, staging_table), check=check
        )

    def load(self, curated_path: str) -> LoadReport:
        """Stage the curated dataset and merge it into the target. The load is idempotent."""
        self.stage(read_curated_features(self.spark, curated_path))
        return self.merge()

    def stage(self, features: DataFrame) -> None:
        """Overwrite the staging table with `features`."""
        self.staging.replace(features.select(*FEATURE_COLUMNS))

    def merge(self) -> LoadReport:
        """Upsert the staged rows into the target, creating it if it doesn't exist.

        The entire load is rejected if any key column is null or any key is duplicated: rows with null keys would be
        reinserted on every run, and duplicate keys would make the result nondeterministic.
        """
        staged = self.staging.read()
        rows_staged, null_key_rows, duplicate_keys, dates = _check_keys(staged)
        accepted = not null_key_rows and not duplicate_keys
        rows_before = rows_after = self.target_rows()
        if accepted:
            self.target.replace(
                upsert(self.target.read_or_empty(staged, dates), staged, FEATURE_KEY),
                dates,
            )
            rows_after = self.target_rows()
        rows_inserted = rows_after - rows_before
        rows_updated = rows_staged - rows_inserted if accepted else 0
        report = LoadReport(
            rows_staged,
            null_key_rows,
            duplicate_keys,
            accepted,
            rows_updated,
            rows_inserted,
            rows_after,
        )
        logger.log(
            logging.INFO if accepted else logging.WARNING,
            "Load into %s: %s",
            self.target.root,
            report,
        )
        return report

    def target_rows(self) -> int:
        return sum(count for _, count in self.target.summaries())

    def publish_names(self) -> None:
        """Publish both tables as SQL views of the same name, exposing the hour as a ``time_window`` struct.

        The views always reflect the latest load, regardless of which job or process ran it.
        """
        window_expr = (
            f"named_struct('start', {WINDOW_START}, 'end', {WINDOW_END}) AS time_window"
        )
        for table in (self.target, self.staging):
            table.publish_view(
                posixpath.basename(table.root),
                [MACHINE_ID, window_expr, *FEATURE_VALUES],
            )


def _check_keys(df: DataFrame) -> tuple[int, int, int, list[dt.date]]:
    """Return the counts of rows, null-key rows and duplicated non-null keys, plus the distinct UTC dates in `df`."""
    row_count = F.col("count")
    is_valid_key = has_non_null_keys(FEATURE_KEY)
    counts = [
        sum_or_zero(row_count),
        sum_or_zero(F.when(~is_valid_key, row_count)),
        F.count_if(is_valid_key & (row_count > 1)),
    ]
    return (
        df.groupBy(*FEATURE_KEY)
        .count()
        .agg(*counts, F.collect_set(utc_date(WINDOW_START)))
        .first()
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in scratch space, seeding its target from the ``feature_target`` table."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), *table_names)
    warehouse.target.replace(
        read_table(spark, data_dir, "feature_target").select(*FEATURE_COLUMNS)
    )
    return warehouse


def iter_snapshots(snapshots: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """Yield each ``run_date`` with its feature rows, oldest first."""
    for run_date in sorted(snapshots.agg(F.collect_set("run_date")).first()[0]):
        yield run_date, snapshots.filter(F.col("run_date") == run_date).select(
            *FEATURE_COLUMNS
        )


def load_and_upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each pending snapshot as the curated dataset and load it, in date order, then return the target."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with temporary_folder(spark, "curated") as curated_path:
        for _, snapshot in iter_snapshots(
            read_table(spark, data_dir, "curated_snapshots")
        ):
            write_curated(snapshot, curated_path)
            warehouse.load(curated_path)
    return warehouse.target.read()


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pending snapshot and report its key violations and staged, updated, inserted and target row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reports = []
    for run_date, snapshot in iter_snapshots(
        read_table(spark, data_dir, "curated_snapshots")
    ):
        warehouse.stage(snapshot)
        reports.append({"run_date": run_date, **dataclasses.asdict(warehouse.merge())})
    return reports_to_dataframe(
        spark,
        reports,
        "run_date date, rows_staged long, null_key_rows long, repeated_keys long, accepted boolean, "
        "rows_updated long, rows_inserted long, target_rows long",
    )
