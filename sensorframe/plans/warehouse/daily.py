"""Daily refresh and backfill jobs that load the target table directly from the feed tables."""

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import dates_between, midnight, in_date_range
from sensorframe.measures import TEMP
from sensorframe.operators.fill import forward_fill
from sensorframe.operators.resample import resample
from sensorframe.operators.scores import with_flags, with_z_scores
from sensorframe.plans.features.hourly import build_features
from sensorframe.plans.warehouse.load import Warehouse, create_scratch_warehouse
from sensorframe.schemas import EVENT_TIME, FEATURE_KEY, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.scratch import materialize, new_scratch_path
from sensorframe.sources.tables import read_feeds, reports_to_dataframe
from sensorframe.sources.versioned import VersionedTable


@dataclasses.dataclass(frozen=True)
class DailyReport:
    run_date: dt.date
    rows_staged: int
    rows_inserted: int
    rows_updated: int
    flags_changed: int
    target_rows: int
    target_anomalies: int


def build_features_as_of(
    log: DataFrame, vibration: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Build the feature table from rows that arrived before the start of `as_of_date` (UTC)."""
    arrived_before_cutoff = F.col("arrived_at") < midnight(as_of_date)
    return build_features(
        log.filter(arrived_before_cutoff), vibration.filter(arrived_before_cutoff)
    )


def run_daily_refresh(
    log: DataFrame, vibration: DataFrame, warehouse: Warehouse, run_date: dt.date
) -> DailyReport:
    """Stage and merge the features as of the start of `run_date`. Late-arriving rows update and rescore past hours."""
    warehouse.stage(build_features_as_of(log, vibration, run_date))
    flags_changed = _count_changed_flags(warehouse) if warehouse.target.exists() else 0
    report = warehouse.merge()
    anomaly_count = warehouse.target.read().filter("is_temp_anomaly").count()
    return DailyReport(
        run_date,
        report.rows_staged,
        report.rows_inserted,
        report.rows_updated,
        flags_changed,
        report.target_rows,
        anomaly_count,
    )


def _count_changed_flags(warehouse: Warehouse) -> int:
    stored_flags = warehouse.target.read().select(
        *FEATURE_KEY, F.col("is_temp_anomaly").alias("stored_flag")
    )
    matched = warehouse.staging.read().join(stored_flags, list(FEATURE_KEY))
    return matched.filter(~F.equal_null("is_temp_anomaly", "stored_flag")).count()


def daily_refresh_runs(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 3, 2),
    end_date: dt.date = dt.date(2026, 3, 4),
) -> DataFrame:
    """Run the daily refresh for each date in the range against a single new target, and return the reports."""
    log, vibration = read_feeds(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    return reports_to_dataframe(
        spark,
        [
            run_daily_refresh(log, vibration, warehouse, run_date)
            for run_date in dates_between(start_date, end_date)
        ],
        "run_date date, rows_staged long, rows_inserted long, rows_updated long, flags_changed long, "
        "target_rows long, target_anomalies long",
    )


def backfill(
    log: DataFrame,
    vibration: DataFrame,
    target: VersionedTable,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Upsert the features for a range of UTC dates, rewriting only those partitions, and return the upserted rows.

    Features are computed from the complete feeds, as forward fill and z-scores need each machine's full history.
    """
    backfilled = materialize(
        build_features(log, vibration).filter(
            in_date_range(WINDOW_START, start_date, end_date)
        )
    )
    target.upsert(backfilled, FEATURE_KEY)
    return backfilled


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 2, 27),
    end_date: dt.date = dt.date(2026, 2, 28),
) -> DataFrame:
    """Backfill a date range from the feeds and return the target with the backfilled rows flagged."""
    target = create_scratch_warehouse(spark, data_dir).target
    backfilled = backfill(*read_feeds(spark, data_dir), target, start_date, end_date)
    backfill_flags = backfilled.select(
        *FEATURE_KEY, F.lit(True).alias("was_backfilled")
    )
    return (
        target.read()
        .join(backfill_flags, list(FEATURE_KEY), "left")
        .fillna(False, ["was_backfilled"])
    )


def find_revised_flags(
    log: DataFrame, vibration: DataFrame, since: dt.date
) -> DataFrame:
    """Return the hours known at the start of `since` (UTC) whose anomaly flag has changed.

    Each row has the old and new temperature and z-score, computed together in a single pass over the feeds.
    """
    arrived_before_cutoff = F.col("arrived_at") < midnight(since)
    was_known = F.col("was_known")
    aggregates = {
        "was_known": F.bool_or(arrived_before_cutoff),
        "old_temp": F.avg(F.when(arrived_before_cutoff, F.col(TEMP.column))),
        "new_temp": F.avg(TEMP.column),
    }
    hourly_df = resample(
        union_feed_readings(log, vibration, "arrived_at"),
        [MACHINE_ID],
        EVENT_TIME,
        aggregates,
    )
    return (
        forward_fill(hourly_df, [MACHINE_ID], WINDOW_START, ["old_temp", "new_temp"])
        .withColumn("old_temp", F.when(was_known, F.col("old_temp")))
        .transform(
            with_z_scores,
            [MACHINE_ID],
            {"old_score": "old_temp", "new_score": "new_temp"},
        )
        .transform(with_flags, {"old_flag": "old_score", "new_flag": "new_score"})
        .filter(was_known & ~F.equal_null("old_flag", "new_flag"))
        .drop("was_known")
    )


def anomaly_flag_revisions(
    spark: SparkSession, data_dir: str, since: dt.date = dt.date(2026, 3, 2)
) -> DataFrame:
    """Return past hours whose anomaly flag was changed by data that arrived on or after `since`."""
    return find_revised_flags(*read_feeds(spark, data_dir), since)
