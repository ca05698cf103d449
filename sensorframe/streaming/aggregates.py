"""Streaming jobs that maintain hourly and per-machine aggregate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import HOUR, floor_time, shift_time, utc_date
from sensorframe.measures import MEASURES, VIB
from sensorframe.operators.lookup import with_group_aggregates
from sensorframe.operators.resample import resample
from sensorframe.operators.upsert import keep_max_per_key
from sensorframe.plans.features.store import FeatureStore
from sensorframe.schemas import EVENT_TIME, FEATURE_COLUMNS, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import union_feed_readings, unpivot_measures, readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.versioned import BatchId
from sensorframe.streaming.job import StreamJob


class LiveFeatures(StreamJob):
    """Incrementally updates the feature table to match a full recomputation, with no cutoff for late readings."""

    inputs = ("sensor_log", "vibration_feed")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.features = FeatureStore(spark, root)
        self.tables += [self.features.hours, self.features.days]

    def prepare(self, log_df: DataFrame, vibration_df: DataFrame) -> DataFrame:
        return union_feed_readings(log_df, vibration_df).drop("feed")

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self.features.add(batch_df, batch)

    def result(self) -> DataFrame:
        return self.features.read().select(*FEATURE_COLUMNS)


def stream_feature_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update and return the scored feature table from both feeds, avoiding a daily rebuild."""
    return LiveFeatures.catch_up(spark, data_dir, root)


class HourlyVibration(StreamJob):
    """Maintains hourly vibration means for rows that arrive within a grace period. Late rows go to a side table.

    Lateness is based on each row's ``arrived_at``, so it doesn't depend on micro-batch boundaries.
    """

    inputs = ("vibration_feed",)

    def __init__(self, spark: SparkSession, root: str, grace_seconds: int = 2 * HOUR):
        super().__init__(spark, root)
        self.grace_seconds = grace_seconds
        self.hours = self.table("hours", utc_date(WINDOW_START))
        self.late_rows = self.table("late_rows", utc_date("arrived_at"))

    def prepare(self, vibration_df: DataFrame) -> DataFrame:
        is_late = F.col("arrived_at") > shift_time(
            floor_time(EVENT_TIME, HOUR), HOUR + self.grace_seconds
        )
        return readings(vibration_df).select(
            MACHINE_ID, EVENT_TIME, "arrived_at", VIB.column, is_late.alias("is_late")
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        is_late = F.col("is_late")
        on_time_value = F.when(~is_late, F.col(VIB.column))
        aggregates = {
            "on_time_rows": F.count_if(~is_late),
            "late_rows": F.count_if(is_late),
            "value_sum": F.sum(on_time_value),
            "value_count": F.count(on_time_value),
        }

        def merge_partials(partials_df: DataFrame) -> DataFrame:
            return partials_df.groupBy(MACHINE_ID, WINDOW_START).agg(
                *(F.sum(name).alias(name) for name in aggregates)
            )

        self.late_rows.append(batch_df.filter(is_late).drop("is_late"), batch)
        self.hours.fold(
            materialize(resample(batch_df, [MACHINE_ID], EVENT_TIME, aggregates)),
            merge_partials,
            batch,
        )

    def result(self) -> DataFrame:
        mean = F.try_divide("value_sum", "value_count").alias(VIB.average)
        return self.hours.read().select(
            MACHINE_ID, WINDOW_START, "on_time_rows", "late_rows", mean
        )


def stream_hourly_vibration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Average streaming vibration per machine and hour with a two-hour grace period, storing late rows separately."""
    return HourlyVibration.catch_up(spark, data_dir, root)


class LatestState(StreamJob):
    """Maintains the latest valid value per machine and measure. Late rows never overwrite a newer event time."""

    inputs = ("sensor_log", "vibration_feed")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.state = self.table("state")

    def prepare(self, log_df: DataFrame, vibration_df: DataFrame) -> DataFrame:
        return union_feed_readings(log_df, vibration_df, "arrived_at").drop("feed")

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        def get_latest_values(df: DataFrame) -> DataFrame:
            return keep_max_per_key(
                df, [MACHINE_ID, "measure"], [EVENT_TIME, "arrived_at", "value"]
            )

        # Tie-breaking requires a sort, so pre-filter to rows at a machine's latest event time for at least one measure.
        last_times = F.array(
            *(
                F.max(F.when(F.isnotnull(measure.column), F.col(EVENT_TIME)))
                for measure in MEASURES
            )
        )
        with_last_times_df = with_group_aggregates(
            batch_df, [MACHINE_ID], {"last_times": last_times}
        )
        candidates_df = with_last_times_df.filter(
            F.array_contains("last_times", F.col(EVENT_TIME))
        )
        self.state.fold(
            unpivot_measures(candidates_df, [MACHINE_ID, EVENT_TIME, "arrived_at"]),
            get_latest_values,
            batch,
        )

    def result(self) -> DataFrame:
        latest_value = F.col("value").alias("latest_value")
        return self.state.read().select(
            MACHINE_ID, "measure", latest_value, EVENT_TIME, "arrived_at"
        )


def stream_latest_machine_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update and return the latest valid value per machine and measure."""
    return LatestState.catch_up(spark, data_dir, root)
