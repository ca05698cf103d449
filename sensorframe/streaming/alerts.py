"""Streaming alerts based on the data available at each row's arrival time. Input files may come in any order."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.moments import (
    shifted_sums,
    partial_moments,
    pooled_stddev,
    pooled_mean,
)
from sensorframe.functions.numbers import ANOMALY_THRESHOLD, z_score
from sensorframe.functions.times import HOUR, shift_time, utc_date
from sensorframe.measures import TEMP
from sensorframe.operators.lookup import Lookup, join_group_aggregates
from sensorframe.operators.ranks import running_totals
from sensorframe.operators.records import union_by_name
from sensorframe.operators.spans import (
    SPAN_END,
    SPAN_START,
    merge_spans,
    build_slot_spans,
)
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import (
    select_rows_with_machine_id,
    select_measure_readings,
)
from sensorframe.sources.scratch import materialize
from sensorframe.sources.versioned import BatchId, VersionedTable
from sensorframe.streaming.job import StreamJob

_SUM_COLUMNS = ["part_count", "distance_sum", "square_sum"]


def _dates_from(table: VersionedTable, start_date: dt.date) -> list[dt.date]:
    return [date for date in table.dates() if date >= start_date]


class RunningZScore(StreamJob):
    """Appends an alert for each temperature that is anomalous relative to the machine's earlier arrivals.

    State is two summaries per machine: one for its latest delivery, which may continue in the next micro-batch, and one
    for all earlier deliveries. In-order input needs no other history. If a machine's rows are processed out of arrival
    order, only that machine is rescored from the stored readings, starting at the earliest out-of-order arrival.
    """

    inputs = ("sensor_log",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_readings: int = 30,
        threshold: float = ANOMALY_THRESHOLD,
    ):
        super().__init__(spark, root)
        self.min_readings = min_readings
        self.threshold = threshold
        self.alerts = self.table("alerts", utc_date("arrived_at"))
        self.summaries = self.table("summaries")
        self.readings = self.table("readings", utc_date("arrived_at"))
        self.deliveries = self.table("deliveries", utc_date("arrived_at"))

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return select_measure_readings(log_df, TEMP).select(
            MACHINE_ID, EVENT_TIME, "arrived_at", TEMP.column
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        new_moments_df = materialize(
            batch_df.groupBy(MACHINE_ID, "arrived_at").agg(
                *named(partial_moments(TEMP.column))
            )
        )
        if not self.summaries.holds(batch):
            state_df = self.summaries.read_or_empty(new_moments_df)
            out_of_order_df = self._overtaken(state_df, new_moments_df)
            if out_of_order_df.isEmpty():
                deliveries_df = self._score(
                    batch_df, state_df.unionByName(new_moments_df), batch
                )
            else:
                history_df = self.deliveries.read().join(
                    out_of_order_df, MACHINE_ID, "left_semi"
                )
                moments_df = union_by_name(
                    [
                        state_df.join(out_of_order_df, MACHINE_ID, "left_anti"),
                        history_df,
                        new_moments_df,
                    ]
                )
                deliveries_df = self._score_again(
                    batch_df, moments_df, out_of_order_df, batch
                )
            self.summaries.replace(self._condensed(deliveries_df), batch=batch)
        self.readings.append(batch_df, batch)
        self.deliveries.append(new_moments_df, batch)

    def _score(
        self, batch_df: DataFrame, moments_df: DataFrame, batch: BatchId
    ) -> DataFrame:
        """Append the batch's new alerts and return the per-delivery sums used for scoring."""
        deliveries_df = materialize(self._anchored(moments_df))
        alerts_df = materialize(self._alerts(batch_df, deliveries_df))
        self.alerts.append(
            alerts_df.join(
                self.alerts.read_touched_by(alerts_df), batch_df.columns, "left_anti"
            ),
            batch,
        )
        return deliveries_df

    def _score_again(
        self,
        batch_df: DataFrame,
        moments_df: DataFrame,
        out_of_order_df: DataFrame,
        batch: BatchId,
    ) -> DataFrame:
        """Like `_score`, but also recompute each affected machine's alerts from its earliest out-of-order arrival."""

        def filter_by_rescore_range(stored_df: DataFrame, join_type: str) -> DataFrame:
            needs_rescore = (F.col(MACHINE_ID) == F.col("machine")) & (
                F.col("arrived_at") >= F.col("since")
            )
            return stored_df.join(
                out_of_order_df.toDF("machine", "since"), needs_rescore, join_type
            )

        dates = _dates_from(self.readings, min(self.readings.dates_of(batch_df)))
        deliveries_df = materialize(self._anchored(moments_df))
        alerts_df = self._alerts(
            batch_df.unionByName(
                filter_by_rescore_range(self.readings.read(dates), "left_semi")
            ),
            deliveries_df,
        )
        retained_df = filter_by_rescore_range(self.alerts.read(dates), "left_anti")
        self.alerts.replace(
            retained_df.unionByName(
                alerts_df.join(retained_df, batch_df.columns, "left_anti")
            ),
            dates,
            batch,
        )
        return deliveries_df

    @staticmethod
    def _overtaken(state_df: DataFrame, new_moments_df: DataFrame) -> DataFrame:
        """Find machines whose new rows predate their latest processed arrival, with the earliest as ``since``."""
        earliest_df = new_moments_df.groupBy(MACHINE_ID).agg(
            F.min("arrived_at").alias("since")
        )
        latest_df = state_df.groupBy(MACHINE_ID).agg(
            F.max("arrived_at").alias("latest")
        )
        return materialize(
            earliest_df.join(latest_df, MACHINE_ID)
            .filter(F.col("since") < F.col("latest"))
            .drop("latest")
        )

    def _alerts(self, readings_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        return (
            Lookup(
                materialize(self._baselines(deliveries_df)), [MACHINE_ID, "arrived_at"]
            )
            .attach_to(readings_df)
            .select(
                *readings_df.columns,
                "baseline_count",
                z_score(TEMP.column, "mean", "deviation").alias("z_score"),
            )
            .filter(F.col("z_score") > self.threshold)
            .distinct()
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _anchored(moments_df: DataFrame) -> DataFrame:
        """Aggregate partial moments into one row of shifted sums per delivery.

        The shift is the mean of the machine's earliest partial aggregate, which is included in every baseline.
        """
        machine_aggs = {
            "anchor": F.min(F.struct("arrived_at", "part_mean"))["part_mean"],
            "latest": F.max("arrived_at"),
        }
        return (
            join_group_aggregates(moments_df, [MACHINE_ID], machine_aggs)
            .withColumns(shifted_sums("anchor"))
            .repartition(MACHINE_ID, "arrived_at")
            .groupBy(MACHINE_ID, "arrived_at", "anchor", "latest")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )

    def _baselines(self, deliveries_df: DataFrame) -> DataFrame:
        count, shifted_sum, sum_squares = (
            F.col(f"{name}_before") for name in _SUM_COLUMNS
        )
        return (
            running_totals(deliveries_df, [MACHINE_ID], ["arrived_at"], _SUM_COLUMNS)
            .filter(count >= self.min_readings)
            .select(
                MACHINE_ID,
                "arrived_at",
                count.alias("baseline_count"),
                pooled_mean("anchor", count, shifted_sum).alias("mean"),
                pooled_stddev(count, shifted_sum, sum_squares).alias("deviation"),
            )
        )

    @staticmethod
    def _condensed(deliveries_df: DataFrame) -> DataFrame:
        count, shifted_sum, sum_squares = map(F.sum, _SUM_COLUMNS)
        return (
            deliveries_df.groupBy(
                MACHINE_ID,
                "anchor",
                (F.col("arrived_at") == F.col("latest")).alias("is_latest"),
            )
            .agg(
                F.max("arrived_at").alias("arrived_at"),
                count.alias("part_count"),
                pooled_mean("anchor", count, shifted_sum).alias("part_mean"),
                F.greatest(
                    sum_squares / count - (shifted_sum / count) ** 2, F.lit(0.0)
                ).alias("part_variance"),
            )
            .drop("anchor", "is_latest")
        )


def stream_running_zscore(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return alerts for anomalous temperatures, each scored only against earlier arrivals from the same machine."""
    return RunningZScore.catch_up(spark, data_dir, root)


class SilenceAlerts(StreamJob):
    """Opens an alert once a machine has sent no data for more than `silence_seconds`, and closes it when data resumes.

    The current time is the latest arrival across all machines, so a replay gives the same alerts as a live run. A
    machine's active spans run from its first to its last arrival, excluding stored gaps. New arrivals are merged into
    those spans, so input order doesn't matter. Gaps are partitioned by end date, and partitions before the earliest new
    arrival are pruned.
    """

    inputs = ("sensor_log",)

    def __init__(self, spark: SparkSession, root: str, silence_seconds: int = 3 * HOUR):
        super().__init__(spark, root)
        self.silence_seconds = silence_seconds
        self.alerts = self.table(
            "alerts", F.coalesce(utc_date("resumed_at"), F.lit(dt.date.max))
        )
        self.machines = self.table("machines")

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return select_rows_with_machine_id(log_df).select(MACHINE_ID, "arrived_at")

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        new_spans_df = materialize(
            build_slot_spans(batch_df, [MACHINE_ID], "arrived_at", self.silence_seconds)
        )
        state_df = self.machines.read_or_empty(new_spans_df)
        bounds_df = union_by_name([new_spans_df, state_df.drop(SPAN_START)]).agg(
            utc_date(F.min(SPAN_START)), F.unix_micros(F.max(SPAN_END))
        )
        first_date, max_arrival_micros = bounds_df.first()
        dates = _dates_from(self.alerts, first_date or dt.date.max)
        active_spans_df = (
            union_by_name([new_spans_df, self._contacts(state_df, dates)])
            if self.alerts.exists()
            else new_spans_df
        )
        gaps_df = merge_spans(
            active_spans_df, [MACHINE_ID], self.silence_seconds
        ).select(
            MACHINE_ID,
            F.col(SPAN_END).alias("last_heard"),
            shift_time(SPAN_END, self.silence_seconds).alias("alert_at"),
            F.lead(SPAN_START)
            .over(Window.partitionBy(MACHINE_ID).orderBy(SPAN_END))
            .alias("resumed_at"),
        )
        should_alert = F.col("alert_at") < F.coalesce(
            "resumed_at", F.timestamp_micros(F.lit(max_arrival_micros).cast("long"))
        )
        self.alerts.replace(gaps_df.filter(should_alert), dates, batch)
        span_bounds = {SPAN_START: F.min(SPAN_START), SPAN_END: F.max(SPAN_END)}
        self.machines.replace(
            state_df.unionByName(new_spans_df)
            .groupBy(MACHINE_ID)
            .agg(*named(span_bounds)),
            batch=batch,
        )

    def _contacts(self, machines_df: DataFrame, dates: list[dt.date]) -> DataFrame:
        """Rebuild active spans by splitting each machine's overall arrival range at the gaps that ended on `dates`."""
        gaps_df = (
            self.alerts.read(dates)
            .filter(F.isnotnull("resumed_at"))
            .withColumnRenamed("last_heard", SPAN_END)
        )
        machine_window = Window.partitionBy(MACHINE_ID)
        start = F.coalesce(
            F.lag("resumed_at").over(machine_window.orderBy(SPAN_END)),
            F.min(SPAN_START).over(machine_window),
        )
        return union_by_name([machines_df, gaps_df]).select(
            MACHINE_ID, start.alias(SPAN_START), SPAN_END
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return alerts for machines that sent no data for over three hours, including when they resumed."""
    return SilenceAlerts.catch_up(spark, data_dir, root)
