"""Streaming jobs that detect events in sensor readings, regardless of arrival order."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import MINUTE, seconds_between, shift_time, utc_date
from sensorframe.measures import TEMP, VIB
from sensorframe.operators.asof import band_join
from sensorframe.operators.blocks import BLOCK, assign_blocks
from sensorframe.operators.records import union_by_name
from sensorframe.operators.spans import (
    SPAN_END,
    SPAN_START,
    merge_spans,
    build_slot_spans,
)
from sensorframe.operators.upsert import get_new_distinct_rows
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import select_measure_readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.versioned import BatchId
from sensorframe.streaming.job import StreamJob

_EPOCH = dt.date(1970, 1, 1).toordinal()


def _dates_near(
    df: DataFrame, start_col: str, end_col: str, seconds: int
) -> list[dt.date]:
    """Return the UTC dates covered by any row's time range, padded by `seconds` on both sides."""
    dates = F.explode(
        F.sequence(
            utc_date(shift_time(start_col, -seconds)),
            utc_date(shift_time(end_col, seconds)),
        )
    )
    return df.select(dates.alias("date")).agg(F.collect_set("date")).first()[0]


class OverheatSpells(StreamJob):
    """Tracks episodes of above-normal temperature. Short episodes are stored too, as late data may extend them."""

    inputs = ("sensor_log",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = 10 * MINUTE,
        min_seconds: int = 15 * MINUTE,
    ):
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self.min_seconds = min_seconds
        self.spells = self.table(
            "spells",
            utc_date(SPAN_END),
            summary=F.min(F.unix_date(utc_date(SPAN_START))),
        )

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return (
            select_measure_readings(log_df, TEMP)
            .filter(F.col(TEMP.column) > TEMP.high)
            .select(MACHINE_ID, EVENT_TIME, TEMP.column)
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        slot_aggs = {"hot_readings": F.count("*"), "peak_temp": F.max(TEMP.column)}
        merge_aggs = {
            "hot_readings": F.sum("hot_readings"),
            "peak_temp": F.max("peak_temp"),
        }
        new_spans = materialize(
            build_slot_spans(
                batch_df, [MACHINE_ID], EVENT_TIME, self.gap_seconds, slot_aggs
            )
        )
        dates = self._dates_within_reach(new_spans) if self.spells.exists() else []
        spans = self.spells.read_or_empty(new_spans, dates).unionByName(new_spans)
        self.spells.replace(
            merge_spans(spans, [MACHINE_ID], self.gap_seconds, merge_aggs),
            dates,
            batch_id,
        )

    def _dates_within_reach(self, new_spans: DataFrame) -> list[dt.date]:
        """Return the partitions whose episodes may merge with a new span, pruning by manifest statistics only."""
        nearby_dates = _dates_near(new_spans, SPAN_START, SPAN_END, self.gap_seconds)
        date_ranges = [
            (dt.date.fromordinal(_EPOCH + start), end)
            for end, start in self.spells.summaries()
        ]
        return [
            end
            for start, end in date_ranges
            if any(start <= date <= end for date in nearby_dates)
        ]

    def result(self) -> DataFrame:
        sustained_episodes = self.spells.read().filter(
            seconds_between(SPAN_START, SPAN_END) >= self.min_seconds
        )
        return sustained_episodes.withColumnsRenamed(
            {SPAN_START: "spell_start", SPAN_END: "spell_end"}
        )


def stream_overheat_spells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect sustained overheating in the sensor log stream, ignoring isolated spikes."""
    return OverheatSpells.catch_up(spark, data_dir, root)


class JointSpikes(StreamJob):
    """Appends each pair of temperature and vibration spikes on the same machine at most `within_seconds` apart."""

    inputs = ("sensor_log", "vibration_feed")

    def __init__(self, spark: SparkSession, root: str, within_seconds: int = MINUTE):
        super().__init__(spark, root)
        self.within_seconds = within_seconds
        self.pairs = self.table("pairs", utc_date("temp_time"))
        self.spikes = self.table("spikes", utc_date(EVENT_TIME))

    def prepare(self, log_df: DataFrame, vibration_df: DataFrame) -> DataFrame:
        return union_by_name(
            select_measure_readings(feed_df, measure)
            .filter(F.col(measure.column) >= measure.spike_level)
            .select(MACHINE_ID, EVENT_TIME, F.lit(measure.name).alias("measure"))
            for feed_df, measure in ((log_df, TEMP), (vibration_df, VIB))
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        incoming_df = materialize(batch_df.distinct())
        existing_df = (
            materialize(self._stored_near(incoming_df))
            if self.spikes.exists()
            else incoming_df.limit(0)
        )
        new_df = materialize(get_new_distinct_rows(incoming_df, existing_df))
        pairs = self._pairs(new_df, new_df.unionByName(existing_df)).unionByName(
            self._pairs(existing_df, new_df)
        )
        self.pairs.append(pairs, batch_id)
        self.spikes.append(new_df, batch_id)

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return stored spikes for the machines and hours that overlap an incoming spike's join window."""
        tolerance = self.within_seconds
        existing_df = assign_blocks(
            self.spikes.read(
                _dates_near(incoming_df, EVENT_TIME, EVENT_TIME, tolerance)
            ),
            EVENT_TIME,
        )
        machine_hours = (
            assign_blocks(
                incoming_df, EVENT_TIME, look_back=tolerance, look_ahead=tolerance
            )
            .select(MACHINE_ID, BLOCK)
            .distinct()
        )
        return existing_df.join(machine_hours, [MACHINE_ID, BLOCK], "left_semi").drop(
            BLOCK
        )

    def _pairs(
        self, temp_candidates: DataFrame, vibration_candidates: DataFrame
    ) -> DataFrame:
        time_cols = ("temp_time", "vibration_time")
        join_sides = (
            spikes.filter(F.col("measure") == measure.name).select(
                MACHINE_ID, F.col(EVENT_TIME).alias(time_col)
            )
            for spikes, measure, time_col in zip(
                (temp_candidates, vibration_candidates), (TEMP, VIB), time_cols
            )
        )
        pairs = band_join(*join_sides, [MACHINE_ID], *time_cols, self.within_seconds)
        return pairs.select(
            MACHINE_ID, *time_cols, seconds_between(*time_cols).alias("offset_seconds")
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_joint_spikes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect co-occurring temperature and vibration spikes per machine, no matter how late either one arrives."""
    return JointSpikes.catch_up(spark, data_dir, root)
