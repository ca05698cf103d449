"""Weibull survival analysis of the time between breakdowns for each machine kind."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import DAY, hours_between, midnight
from sensorframe.operators.blocks import with_next_time
from sensorframe.operators.iterate import iterate_per_key
from sensorframe.schemas import MACHINE_ID
from sensorframe.sources.register import breakdowns, select_machines_with_attribute
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_table

# Newton's method converges quadratically, so a step this small leaves a relative error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def span_counts(
    orders: DataFrame, equipment: DataFrame, horizon: dt.datetime
) -> DataFrame:
    """Count the intervals that start at a breakdown, grouped by kind and duration in ``hours``.

    ``spans`` counts all intervals and ``complete`` those that end in another breakdown before `horizon`.
    """
    starts = (
        breakdowns(orders)
        .filter(F.col("started_at") < horizon)
        .select(MACHINE_ID, "started_at")
        .distinct()
    )
    return (
        with_next_time(starts, [MACHINE_ID], "started_at", "next_start", DAY)
        .join(select_machines_with_attribute(equipment, "kind"), MACHINE_ID)
        .groupBy(
            "kind",
            hours_between("started_at", F.coalesce("next_start", F.lit(horizon))).alias(
                "hours"
            ),
        )
        .agg(F.count("*").alias("spans"), F.count("next_start").alias("complete"))
    )


def _newton_step(spans: DataFrame) -> DataFrame:
    """Update each kind's ``next_shape`` with one Newton step on the profile likelihood equation.

    The residual increases with the shape, so each iteration narrows a bracket around the root. A step outside the
    bracket falls back to bisection. Durations are normalized by the kind's maximum so their powers don't overflow.
    """
    log_duration = F.log(F.col("hours") / F.col("longest"))
    weight = F.col("spans") * F.exp(F.col("next_shape") * log_duration)
    state_columns = ["complete_spans", "longest", "mean_log", "lower", "upper"]
    moments = spans.groupBy("kind").agg(
        *(F.first(name).alias(name) for name in state_columns),
        F.first("next_shape").alias("shape"),
        F.sum(weight).alias("mass"),
        (F.sum(weight * log_duration) / F.sum(weight)).alias("centre"),
        (F.sum(weight * log_duration * log_duration) / F.sum(weight)).alias("square"),
    )
    shape = F.col("shape")
    weighted_mean = F.col("centre")
    lower = F.col("lower")
    upper = F.col("upper")
    residual = weighted_mean - 1 / shape - F.col("mean_log")
    candidate = shape - residual / (
        F.col("square") - weighted_mean * weighted_mean + 1 / (shape * shape)
    )
    next_shape = F.col("next_shape")
    next_weight_sum = F.col("mass") * F.exp((next_shape - shape) * weighted_mean)
    return (
        moments.withColumn("lower", F.when(residual < 0, shape).otherwise(lower))
        .withColumn("upper", F.when(residual > 0, shape).otherwise(upper))
        .withColumn(
            "next_shape",
            F.when(candidate.between(lower, upper), candidate).otherwise(
                F.sqrt(lower * upper)
            ),
        )
        .withColumn(
            "scale_hours",
            F.col("longest")
            * (next_weight_sum / F.col("complete_spans")) ** (1 / next_shape),
        )
    )


def fit_weibull(spans: DataFrame) -> DataFrame:
    """Fit each kind's Weibull ``shape`` and ``scale_hours`` to right-censored `span_counts` by maximum likelihood.

    Both are null unless the kind has complete spans of at least two distinct durations.
    """
    spans = materialize(spans)
    n_events = F.sum("complete")
    kind_stats = spans.groupBy("kind").agg(
        n_events.alias("complete_spans"),
        (F.sum("spans") - n_events).alias("censored_spans"),
        F.count_if(F.col("complete") > 0).alias("complete_lengths"),
        F.max("hours").alias("longest"),
        (
            F.try_divide(F.sum(F.col("complete") * F.log("hours")), n_events)
            - F.log(F.max("hours"))
        ).alias("mean_log"),
    )
    min_shape = -1 / F.col("mean_log")
    initial_state = kind_stats.filter(F.col("complete_lengths") > 1).withColumns(
        {
            "shape": F.lit(0.0),
            "scale_hours": F.lit(0.0),
            "next_shape": 2 * min_shape,
            "lower": min_shape,
            "upper": F.lit(math.inf),
        }
    )
    has_converged = F.abs(
        F.col("next_shape") - F.col("shape")
    ) <= _CONVERGENCE_TOLERANCE * F.col("shape")
    fits = iterate_per_key(
        spans, initial_state, ["kind"], _newton_step, has_converged, _MAX_ITERATIONS
    )
    counts = kind_stats.select("kind", "complete_spans", "censored_spans")
    return counts.join(
        fits.select("kind", F.col("next_shape").alias("shape"), "scale_hours"),
        "kind",
        "left",
    )


def breakdown_life_curve(
    spark: SparkSession, data_dir: str, horizon: dt.date = dt.date(2026, 3, 4)
) -> DataFrame:
    """Fit a Weibull distribution to the time between breakdowns per machine kind, for planning service intervals."""
    orders, equipment = (
        read_table(spark, data_dir, name)
        for name in ("maintenance_orders", "equipment")
    )
    return fit_weibull(span_counts(orders, equipment, midnight(horizon)))
