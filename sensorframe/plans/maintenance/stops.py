"""Measure machine downtime and the effect of maintenance on vibration."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    midnight,
    shift_time,
    time_bucket_start,
    utc_date,
)
from sensorframe.measures import VIB
from sensorframe.operators.blocks import BLOCK, explode_blocks
from sensorframe.operators.grid import expand_to_dates
from sensorframe.operators.range_medians import range_medians
from sensorframe.operators.records import unpivot_groups
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import select_measure_readings
from sensorframe.sources.register import BREAKDOWN, filter_valid_stops
from sensorframe.sources.tables import read_table


def _split_stops_by_hour(
    orders: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Clip stops to the period and split them by hour, keeping the latest end times per machine and interval start."""
    clipped = (
        filter_valid_stops(orders)
        .withColumns(
            {
                "since": F.greatest("started_at", F.lit(start)),
                "until": F.least("ended_at", F.lit(end)),
            }
        )
        .filter(F.col("since") < F.col("until"))
    )
    interval_end = F.least("until", time_bucket_start(F.col(BLOCK) + 1, HOUR))
    return (
        explode_blocks(clipped, "since", "until", HOUR)
        .groupBy(
            MACHINE_ID,
            BLOCK,
            F.greatest("since", time_bucket_start(BLOCK, HOUR)).alias("since"),
        )
        .agg(
            F.max(interval_end).alias("down_until"),
            F.max(F.when(F.col("order_type") == BREAKDOWN, interval_end)).alias(
                "unplanned_until"
            ),
        )
    )


def daily_downtime(
    orders: DataFrame, equipment: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Compute total and breakdown downtime per registered machine and UTC date. Open orders count as ongoing."""
    preceding_window = (
        Window.partitionBy(BLOCK, MACHINE_ID)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def non_overlapping_micros(end_col: str) -> Column:
        return F.greatest(
            micros_between(
                F.greatest("since", F.max(end_col).over(preceding_window)), end_col
            ),
            F.lit(0),
        )

    downtime_kinds = ("down", "unplanned")
    downtime = (
        _split_stops_by_hour(
            orders, midnight(start_date), midnight(end_date + dt.timedelta(days=1))
        )
        .withColumns(
            {kind: non_overlapping_micros(f"{kind}_until") for kind in downtime_kinds}
        )
        .groupBy(MACHINE_ID, utc_date("since").alias("report_date"))
        .agg(
            *(
                (F.sum(kind) / MICROS_PER_SECOND).alias(f"{kind}_seconds")
                for kind in downtime_kinds
            )
        )
    )
    return (
        expand_to_dates(
            equipment.select(MACHINE_ID), "report_date", start_date, end_date
        )
        .join(downtime, [MACHINE_ID, "report_date"], "left")
        .fillna(0.0, ["down_seconds", "unplanned_seconds"])
        .withColumn("availability", 1 - F.col("down_seconds") / DAY)
    )


def machine_downtime(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 2, 25),
    end_date: dt.date = dt.date(2026, 3, 3),
) -> DataFrame:
    """Report each machine's daily downtime, unplanned downtime and availability, counting overlapping stops once."""
    orders, equipment = (
        read_table(spark, data_dir, name)
        for name in ("maintenance_orders", "equipment")
    )
    return daily_downtime(orders, equipment, start_date, end_date)


def compare_around_stops(
    vibration: DataFrame, orders: DataFrame, window_seconds: int = 6 * HOUR
) -> DataFrame:
    """Compute the count and exact median of a machine's vibration readings before and after each completed order."""
    completed_orders = filter_valid_stops(orders).filter(
        F.col("ended_at") >= F.col("started_at")
    )
    bounds_by_side = {
        "before": {
            "since": shift_time("started_at", -window_seconds),
            "until": "started_at",
        },
        "after": {"since": "ended_at", "until": shift_time("ended_at", window_seconds)},
    }
    intervals = unpivot_groups(
        completed_orders, ["order_id", MACHINE_ID], "side", bounds_by_side
    )
    medians = range_medians(
        select_measure_readings(vibration, VIB),
        intervals,
        [MACHINE_ID],
        EVENT_TIME,
        VIB.column,
    )

    def value_for_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    return (
        intervals.join(medians, [MACHINE_ID, "since", "until"], "left")
        .groupBy("order_id", MACHINE_ID)
        .agg(
            *(
                sum_or_zero(value_for_side(side, "value_count")).alias(f"{side}_count")
                for side in bounds_by_side
            ),
            *(
                F.max(value_for_side(side, "median")).alias(f"{side}_median")
                for side in bounds_by_side
            ),
        )
    )


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vibration before and after each repair or service to assess its effect."""
    vibration, orders = (
        read_table(spark, data_dir, name)
        for name in ("vibration_feed", "maintenance_orders")
    )
    return compare_around_stops(vibration, orders)
