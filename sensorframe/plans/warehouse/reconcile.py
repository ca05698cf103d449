"""Reconciliation of the target table against the feeds, to identify dates that need a backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import all_of
from sensorframe.functions.numbers import EPSILON
from sensorframe.functions.times import utc_date
from sensorframe.operators.resample import align_frames
from sensorframe.plans.features.hourly import AVERAGE_COLUMNS, build_features
from sensorframe.schemas import FEATURE_KEY, FEATURE_VALUES, WINDOW_START
from sensorframe.sources.tables import read_feeds, read_table


def reconcile(
    target: DataFrame, features: DataFrame, tolerance: float = EPSILON
) -> DataFrame:
    """Compare the target with recomputed features and count the hours in each state per UTC date.

    An hour is ``current`` if its anomaly flag matches and its numeric values are within `tolerance`, otherwise
    ``stale``. It is ``missing`` if it exists only in `features`, and ``unbacked`` if it exists only in `target`.
    A backfill does not change unbacked hours.
    """
    stored = F.col("stored")
    recomputed = F.col("fresh")

    def is_close(column: str) -> Column:
        return F.equal_null(stored[column], recomputed[column]) | (
            F.abs(stored[column] - recomputed[column]) <= tolerance
        )

    flags_match = F.equal_null(stored["is_temp_anomaly"], recomputed["is_temp_anomaly"])
    state = (
        F.when(stored.isNull(), "missing")
        .when(recomputed.isNull(), "unbacked")
        .when(
            flags_match & all_of(map(is_close, [*AVERAGE_COLUMNS, "z_score_temp"])),
            "current",
        )
        .otherwise("stale")
    )
    comparison_dfs = [
        df.select(*FEATURE_KEY, F.struct(*FEATURE_VALUES).alias(name))
        for name, df in {"stored": target, "fresh": features}.items()
    ]
    states = ("current", "stale", "missing", "unbacked")
    return (
        align_frames(comparison_dfs, FEATURE_KEY)
        .withColumn("state", state)
        .groupBy(utc_date(WINDOW_START).alias("event_date"))
        .agg(
            *(
                F.count_if(F.col("state") == name).alias(f"{name}_hours")
                for name in states
            )
        )
        .withColumn("needs_backfill", F.col("stale_hours") + F.col("missing_hours") > 0)
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target against features recomputed from the feeds and flag the dates that need a backfill."""
    return reconcile(
        read_table(spark, data_dir, "feature_target"),
        build_features(*read_feeds(spark, data_dir)),
    )
