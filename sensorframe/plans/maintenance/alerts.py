"""Evaluate how well temperature anomalies predict breakdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.times import HOUR, floor_time, hours_between, shift_time
from sensorframe.plans.features.hourly import build_features
from sensorframe.schemas import MACHINE_ID, WINDOW_END, WINDOW_START
from sensorframe.sources.register import breakdowns, select_machines_with_attribute
from sensorframe.sources.tables import read_feeds, read_table

WARNING_HOURS = 6
THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def with_breakdown_label(
    machine_hours: DataFrame, orders: DataFrame, horizon_hours: int = WARNING_HOURS
) -> DataFrame:
    """Add a ``broke_down`` label to each machine-hour: true if a breakdown began within `horizon_hours` of its end."""
    breakdown_hour = floor_time("started_at", HOUR)
    preceding_hours = F.array(
        *(
            shift_time(breakdown_hour, -offset * HOUR)
            for offset in range(1, horizon_hours + 1)
        )
    )
    positives = (
        breakdowns(orders)
        .select(MACHINE_ID, F.explode(preceding_hours).alias(WINDOW_START))
        .distinct()
    )
    labelled = machine_hours.join(
        positives.withColumn("broke_down", F.lit(True)),
        [MACHINE_ID, WINDOW_START],
        "left",
    )
    return labelled.fillna(False, ["broke_down"])


def with_warnings(
    stops: DataFrame, features: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Add ``warning_hours``, the count of anomalous hours ending in each stop's lookback window, and ``first_warning``.

    Warnings are aggregated per machine and clock hour before the join, so duplicate orders don't inflate the counts.
    """
    warnings = (
        features.filter("is_temp_anomaly")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(lookback_hours - 1)))
        )
        .groupBy(
            MACHINE_ID, shift_time(WINDOW_END, F.col("offset") * HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("warning_hours"),
            F.min(WINDOW_END).alias("first_warning"),
        )
    )
    stops_with_hour = stops.withColumn("hour", floor_time("started_at", HOUR))
    return (
        stops_with_hour.join(warnings, [MACHINE_ID, "hour"], "left")
        .fillna(0, ["warning_hours"])
        .drop("hour")
    )


def breakdown_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the temperature anomalies preceding each breakdown and compute the warning lead time."""
    stops = breakdowns(read_table(spark, data_dir, "maintenance_orders"))
    return (
        with_warnings(stops, build_features(*read_feeds(spark, data_dir)))
        .select("order_id", MACHINE_ID, "started_at", "warning_hours", "first_warning")
        .withColumn("lead_hours", hours_between("first_warning", "started_at"))
    )


def cost_by_cause(
    features: DataFrame, orders: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Aggregate breakdown counts and repair hours per machine kind and cause, in total and with a prior warning.

    Orders are deduplicated by machine and start time, keeping the latest non-null cause and the latest end time. Open
    orders, and those that end before they start, count as breakdowns but add no hours.
    """
    events = (
        breakdowns(orders)
        .groupBy(MACHINE_ID, "started_at")
        .agg(
            F.max_by("cause", F.when(F.isnotnull("cause"), F.col("order_id"))).alias(
                "cause"
            ),
            F.max(
                F.when(F.col("ended_at") >= F.col("started_at"), F.col("ended_at"))
            ).alias("ended_at"),
        )
    )
    repair_hours = hours_between("started_at", "ended_at")
    has_warning = F.col("warning_hours") > 0
    return (
        with_warnings(events, features)
        .join(select_machines_with_attribute(equipment, "kind"), MACHINE_ID, "left")
        .groupBy("kind", "cause")
        .agg(
            F.count("*").alias("breakdown_count"),
            F.count_if(has_warning).alias("warned_count"),
            sum_or_zero(repair_hours).alias("repair_hours"),
            sum_or_zero(F.when(has_warning, repair_hours)).alias("warned_repair_hours"),
            F.avg(repair_hours).alias("mean_repair_hours"),
        )
    )


def breakdown_cost_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repair time by breakdown cause, including how much of it was preceded by temperature anomalies."""
    orders, equipment = (
        read_table(spark, data_dir, name)
        for name in ("maintenance_orders", "equipment")
    )
    return cost_by_cause(
        build_features(*read_feeds(spark, data_dir)), orders, equipment
    )


def sweep_thresholds(
    features: DataFrame, orders: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return the confusion matrix, precision and recall of breakdown alerts on scored hours, one row per threshold."""
    is_positive = F.col("broke_down")

    def build_confusion_matrix(threshold: float) -> Column:
        is_alert = F.col("score") > threshold
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(is_alert & is_positive).alias("true_alerts"),
            F.count_if(is_alert & ~is_positive).alias("false_alerts"),
            F.count_if(~is_alert & is_positive).alias("missed_hours"),
            F.count_if(~is_alert & ~is_positive).alias("quiet_hours"),
        )

    scored = features.select(
        MACHINE_ID, WINDOW_START, F.round("z_score_temp", 6).alias("score")
    )
    true_positives = F.col("true_alerts")
    return (
        with_breakdown_label(scored, orders)
        .agg(F.array(*map(build_confusion_matrix, thresholds)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "alert_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alerts")),
        )
        .withColumn(
            "alert_recall",
            F.try_divide(true_positives, true_positives + F.col("missed_hours")),
        )
    )


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between false alarms and missed breakdowns across several z-score thresholds."""
    features = build_features(*read_feeds(spark, data_dir))
    return sweep_thresholds(features, read_table(spark, data_dir, "maintenance_orders"))
