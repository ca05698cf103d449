"""Change previews, upserts with quarantine and version history for curated snapshots, identified by ``run_date``."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.operators.upsert import has_non_null_keys, keep_max_per_key
from sensorframe.plans.warehouse.load import feature_table
from sensorframe.schemas import FEATURE_COLUMNS, FEATURE_KEY, FEATURE_VALUES
from sensorframe.sources.datasets import overwrite_parquet
from sensorframe.sources.scratch import materialize, new_scratch_path
from sensorframe.sources.tables import read_table
from sensorframe.sources.versioned import VersionedTable

_SNAPSHOT_KEY = ["run_date", *FEATURE_KEY]


def _aggregate_by_snapshot_key(df: DataFrame) -> DataFrame:
    """Count ``rows`` per snapshot and non-null key. The value columns are meaningful only when the count is 1."""
    return (
        df.filter(has_non_null_keys(FEATURE_KEY))
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(F.any_value(column).alias(column) for column in FEATURE_VALUES)
        )
    )


def _distinct_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("run_date", *FEATURE_COLUMNS).distinct()


def upsert_latest(
    snapshots: DataFrame, target: VersionedTable, quarantine_path: str
) -> None:
    """Quarantine invalid rows, then upsert the latest valid row per key, with its run date as ``source_run``.

    A row is invalid if any key column is null, or if its snapshot has a different row with the same key.
    """
    key_counts = materialize(_aggregate_by_snapshot_key(_distinct_rows(snapshots)))
    conflicting_df = snapshots.join(
        key_counts.filter(F.col("rows") > 1), _SNAPSHOT_KEY, "left_semi"
    )
    has_complete_key = has_non_null_keys(FEATURE_KEY)
    invalid_df = _distinct_rows(
        conflicting_df.unionByName(snapshots.filter(~has_complete_key))
    )
    reason = F.when(has_complete_key, "conflicting rows").otherwise("null key")
    overwrite_parquet(invalid_df.withColumn("reason", reason), quarantine_path)
    latest_df = keep_max_per_key(
        key_counts.filter(F.col("rows") == 1),
        FEATURE_KEY,
        ["run_date", *FEATURE_VALUES],
    )
    target.upsert(
        materialize(
            latest_df.select(*FEATURE_COLUMNS, F.col("run_date").alias("source_run"))
        ),
        FEATURE_KEY,
    )


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending snapshots in one upsert, quarantining invalid rows, and return the target table."""
    target = feature_table(spark, new_scratch_path(spark, "target"))
    target.replace(
        read_table(spark, data_dir, "feature_target").withColumn(
            "source_run", F.lit(None).cast("date")
        )
    )
    upsert_latest(
        read_table(spark, data_dir, "curated_snapshots"),
        target,
        new_scratch_path(spark, "quarantine"),
    )
    return target.read()


def preview_changes(snapshots: DataFrame, target: DataFrame) -> DataFrame:
    """Diff each snapshot independently against the target, returning each key's outcome and any updated columns."""
    existing_df = target.select(*FEATURE_KEY, F.struct(*FEATURE_VALUES).alias("stored"))

    def name_if_changed(column: str) -> Column:
        return F.when(~F.equal_null(column, F.col("stored")[column]), column)

    changes = F.concat_ws(",", *map(name_if_changed, FEATURE_VALUES))
    outcome = (
        F.when(F.col("rows") > 1, "conflict")
        .when(F.isnull("stored"), "insert")
        .when(changes == "", "unchanged")
        .otherwise("update")
    )
    return (
        _aggregate_by_snapshot_key(snapshots)
        .join(existing_df, list(FEATURE_KEY), "left")
        .withColumn("outcome", outcome)
        .select(
            *_SNAPSHOT_KEY,
            "outcome",
            F.when(F.col("outcome") == "update", changes).alias("changed_columns")
        )
    )


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of each pending snapshot."""
    return preview_changes(
        read_table(spark, data_dir, "curated_snapshots"),
        read_table(spark, data_dir, "feature_target"),
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new ``valid_from``/``valid_to`` row whenever a key's values change."""
    key_window = Window.partitionBy(*FEATURE_KEY).orderBy("run_date")
    values = F.struct(*FEATURE_VALUES)
    return (
        _aggregate_by_snapshot_key(_distinct_rows(snapshots))
        .filter(F.col("rows") == 1)
        .withColumn("opens", ~values.eqNullSafe(F.lag(values).over(key_window)))
        .filter("opens")
        .select(
            *FEATURE_COLUMNS,
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(key_window).alias("valid_to")
        )
    )


def history_as_of(history: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return the feature rows of a `version_history` that were effective on the given date."""
    is_effective = (F.col("valid_from") <= as_of_date) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    )
    return history.filter(is_effective).select(*FEATURE_COLUMNS)


def feature_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every machine-hour in the pending snapshots to a table and return it."""
    table = feature_table(spark, new_scratch_path(spark, "history"))
    table.replace(version_history(read_table(spark, data_dir, "curated_snapshots")))
    return table.read()
