"""Streaming jobs that ingest readings from delivered files and deduplicate the vibration feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import HOUR, floor_time, utc_date
from sensorframe.measures import LOG, VIB, VIBRATION
from sensorframe.operators.records import union_by_name
from sensorframe.operators.resample import resample
from sensorframe.operators.upsert import get_new_distinct_rows
from sensorframe.plans.lake.ingest import FILE_COLUMNS, parse_files
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.deliveries import (
    FILE_KEY,
    feed_from_extension,
    filter_files_by_feed,
    get_latest_file_ids,
    ensure_min_partitions,
)
from sensorframe.sources.feeds import apply_per_feed, readings
from sensorframe.sources.lines import bad_lines, select_valid_readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.versioned import BatchId
from sensorframe.streaming.job import StreamJob


class LakeIngest(StreamJob):
    """Maintains one table of parsed readings per feed. A file supersedes any with the same name and a lower ID.

    Writes are append-only. Readings from superseded files are filtered out on read and removed by the next compaction.
    """

    inputs = ("lake_files",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partition_col = F.col("folder_date")
        self.readings = {
            feed: self.table(f"{feed}_readings", partition_col)
            for feed in (LOG, VIBRATION)
        }
        self.quarantine = self.table("quarantine", partition_col)
        self.current_files = self.table("current_files", partition_col)

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(feed_from_extension().isNotNull()).select(
            *FILE_COLUMNS, "content"
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        incoming_df = materialize(get_latest_file_ids(batch_df))
        existing_df = self.current_files.read_touched_by(incoming_df).withColumnRenamed(
            "file_id", "replaced_id"
        )
        is_newer = F.isnull("replaced_id") | (F.col("file_id") > F.col("replaced_id"))
        accepted_df = materialize(
            incoming_df.join(existing_df, FILE_KEY, "left").filter(is_newer)
        )
        files_df = ensure_min_partitions(batch_df).join(
            accepted_df.select("file_id"), "file_id", "left_semi"
        )

        parsed_by_feed = {
            feed: materialize(parse_files(filter_files_by_feed(files_df, feed), feed))
            for feed in self.readings
        }
        for feed, table in self.readings.items():
            table.append(
                select_valid_readings(
                    parsed_by_feed[feed], feed, "file_id", "folder_date"
                ),
                batch_id,
            )
        self.quarantine.append(
            union_by_name(
                bad_lines(lines, *FILE_COLUMNS) for lines in parsed_by_feed.values()
            ),
            batch_id,
        )
        self.current_files.upsert(
            accepted_df.select(incoming_df.columns), FILE_KEY, batch_id
        )

    def compact(self, max_folders: int) -> None:
        for table in self.readings.values():
            table.compact(max_folders, self._of_current_files)
        super().compact(max_folders)

    def current_readings(
        self, feed: str, dates: list[dt.date] | None = None
    ) -> DataFrame:
        """Return a feed's current readings, optionally limited to the given date partitions."""
        return self._of_current_files(self.readings[feed].read(dates), dates)

    def _of_current_files(
        self, readings_df: DataFrame, dates: list[dt.date] | None
    ) -> DataFrame:
        return readings_df.join(
            self.current_files.read(dates).select("file_id"), "file_id", "left_semi"
        )

    def result(self) -> DataFrame:
        """Return the reading count and the mean of the feed's first measure per feed, machine and hour."""
        values_df = apply_per_feed(
            self.current_readings(LOG),
            self.current_readings(VIBRATION),
            lambda df, _, measures: df.select(
                MACHINE_ID, EVENT_TIME, F.col(measures[0].column).alias("value")
            ),
        )
        aggs = {"reading_count": F.count("*"), "avg_value": F.avg("value")}
        return resample(values_df, ["feed", MACHINE_ID], EVENT_TIME, aggs)


def stream_lake_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally ingest raw JSON and CSV files, letting redelivered files supersede earlier versions."""
    return LakeIngest.catch_up(spark, data_dir, root)


class VibrationDedupe(StreamJob):
    """Appends each distinct vibration reading once, no matter how late its duplicates arrive."""

    inputs = ("vibration_feed",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.readings = self.table("readings", utc_date(EVENT_TIME))

    def prepare(self, vibration_df: DataFrame) -> DataFrame:
        return readings(vibration_df).select(MACHINE_ID, EVENT_TIME, VIB.column)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        existing_df = (
            self._stored_in_same_hours(batch_df)
            if self.readings.exists()
            else batch_df.limit(0)
        )
        new_df = get_new_distinct_rows(
            batch_df, existing_df, ranges_of=[EVENT_TIME, MACHINE_ID, VIB.column]
        )
        self.readings.append(new_df, batch_id, rebalance=False)

    def _stored_in_same_hours(self, batch_df: DataFrame) -> DataFrame:
        """Return stored readings for the batch's machines and hours, so a few late rows don't shuffle whole days."""
        hour = floor_time(EVENT_TIME, HOUR)
        machine_hours = materialize(
            batch_df.select(MACHINE_ID, hour.alias(EVENT_TIME)).distinct()
        )
        existing_df = self.readings.read_touched_by(machine_hours).withColumn(
            "hour", hour
        )
        return existing_df.join(
            machine_hours.toDF(MACHINE_ID, "hour"), [MACHINE_ID, "hour"], "left_semi"
        ).drop("hour")

    def result(self) -> DataFrame:
        return self.readings.read()


def stream_dedupe_vibration(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the vibration stream so that retransmitted readings are emitted exactly once."""
    return VibrationDedupe.catch_up(spark, data_dir, root)
