"""Remaining useful life (RUL) estimation, in running hours until a machine's next breakdown.

A running hour is a clock hour in which the machine reported. The model is piecewise exponential: the hazard rate is
constant within each of a few intervals of future running time, and each interval has its own Poisson regression. This
lets warning signs have a strong effect over the next few hours and a weak one a week ahead. Machines that haven't
broken down yet are right-censored and contribute their survival time as exposure.
"""

import datetime as dt
import itertools
import math
from collections.abc import Sequence

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_of
from sensorframe.functions.numbers import EPSILON
from sensorframe.functions.times import DAY, HOUR, hours_between, midnight, utc_date
from sensorframe.models.condition import (
    CONDITION,
    DEFAULT_CUT,
    clamp,
    machine_condition,
    with_features,
    with_prior,
)
from sensorframe.operators.resample import resample
from sensorframe.schemas import FEATURE_KEY, MACHINE_ID, WINDOW_END, WINDOW_START
from sensorframe.sources.register import EQUIPMENT_KINDS, breakdowns
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds, read_table

HAZARD_INTERVALS = list(itertools.pairwise((0.0, 2.0, 8.0, math.inf)))
QUANTILES = {"remaining_low": 0.1, "remaining_hours": 0.5, "remaining_high": 0.9}

_FEATURES = [
    *CONDITION,
    "age_decades",
    "log_duty",
    *(f"is_{kind}" for kind in EQUIPMENT_KINDS),
]
_SHORTEST_LIFE_HOURS = 0.1


def build_hourly_features(
    log: DataFrame, vibration: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Build ``features`` for each running hour from the machine's condition, age, kind and duty cycle.

    The duty cycle is the fraction of hours the machine ran since its first running hour in the trailing week, with
    that period rounded up to whole days.
    """
    week_window = (
        Window.partitionBy(MACHINE_ID)
        .orderBy(F.unix_seconds(WINDOW_START))
        .rangeBetween(HOUR - 7 * DAY, 0)
    )
    days = F.ceil(hours_between(F.min(WINDOW_START).over(week_window), WINDOW_END) / 24)
    duty_cycle = F.count("*").over(week_window) / (24 * days)
    age = clamp(
        F.date_diff(utc_date(WINDOW_START), "commissioned_on") / 3652.5, 0.0, 5.0
    )
    machine_features = {
        "age_decades": age,
        "log_duty": F.log(duty_cycle),
        **{
            f"is_{kind}": (F.col("kind") == kind).cast("double")
            for kind in EQUIPMENT_KINDS
        },
    }
    hourly = (
        machine_condition(log, vibration)
        .join(equipment, MACHINE_ID, "left")
        .withColumns(machine_features)
    )
    return with_features(hourly.fillna(0.0, list(machine_features)), _FEATURES).select(
        *FEATURE_KEY, "features"
    )


def with_observed_life(hourly: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``observed_hours``, the running time from each hour's end to the next breakdown, and ``broke_down``.

    If no breakdown follows, the duration is right-censored at the machine's last hour and ``broke_down`` is false.
    """
    failures = resample(
        breakdowns(orders),
        [MACHINE_ID],
        "started_at",
        {"failed_at": F.min("started_at")},
    )
    descending_window = Window.partitionBy(MACHINE_ID).orderBy(F.desc(WINDOW_START))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    rest_of_hour = F.when(
        F.isnotnull("failed_at"), F.zeroifnull(hours_between("failed_at", WINDOW_END))
    )
    return (
        hourly.join(failures, [MACHINE_ID, WINDOW_START], "full_outer")
        .withColumn("hours_after", F.count(WINDOW_END).over(future_window))
        .withColumn(
            "after_failure",
            F.last(F.col("hours_after") + rest_of_hour, ignorenulls=True).over(
                future_window
            ),
        )
        .filter(F.isnotnull(WINDOW_END))
        .select(
            *hourly.columns,
            (F.col("hours_after") - F.zeroifnull("after_failure")).alias(
                "observed_hours"
            ),
            F.isnotnull("after_failure").alias("broke_down"),
        )
    )


def fit_hazard_models(lifetimes: DataFrame) -> list[GeneralizedLinearRegressionModel]:
    """Fit a model of breakdowns per running hour for each of the `HAZARD_INTERVALS`, using the rows still at risk."""
    lifetimes = materialize(lifetimes)
    duration = F.greatest("observed_hours", F.lit(_SHORTEST_LIFE_HOURS))
    weekly_failure_prior = {"label": 1.0, "log_exposure": math.log(168)}
    models = []
    for i, (start, end) in enumerate(HAZARD_INTERVALS):
        examples = lifetimes.filter(duration > start).withColumns(
            {
                "label": (F.col("broke_down") & (duration <= end)).cast("double"),
                "log_exposure": F.log(F.least(duration, F.lit(end)) - start),
            }
        )
        regression = GeneralizedLinearRegression(
            family="poisson",
            offsetCol="log_exposure",
            predictionCol=f"rate_{i}",
            regParam=0.02,
            tol=1e-4,
        )
        models.append(
            regression.fit(with_prior(examples, len(_FEATURES), weekly_failure_prior))
        )
    return models


def _remaining_life_quantile(probability: float) -> Column:
    """Return the running time at which the cumulative hazard reaches ``-log(1 - probability)``."""
    remaining_hazard = F.lit(-math.log1p(-probability))
    durations = []
    for i, (start, end) in enumerate(HAZARD_INTERVALS):
        rate = F.greatest(f"rate_{i}", F.lit(EPSILON))
        durations.append(clamp(remaining_hazard / rate, 0.0, end - start))
        remaining_hazard = remaining_hazard - rate * (end - start)
    return sum_of(durations)


def with_remaining_life(
    hourly: DataFrame, models: Sequence[GeneralizedLinearRegressionModel]
) -> DataFrame:
    """Add the median remaining running hours and an 80% prediction interval."""
    scored = hourly.withColumn("log_exposure", F.lit(0.0))
    for model in models:
        scored = model.transform(scored)
    return scored.select(
        *hourly.columns,
        *(_remaining_life_quantile(q).alias(name) for name, q in QUANTILES.items()),
    )


def remaining_useful_life(
    spark: SparkSession, data_dir: str, cut: dt.date = DEFAULT_CUT
) -> DataFrame:
    """Return the predicted and observed remaining running hours for each machine-hour from the cutoff onward."""
    orders = read_table(spark, data_dir, "maintenance_orders")
    hourly = materialize(
        build_hourly_features(
            *read_feeds(spark, data_dir), read_table(spark, data_dir, "equipment")
        )
    )
    is_train = F.col(WINDOW_START) < midnight(cut)
    models = fit_hazard_models(
        with_observed_life(
            hourly.filter(is_train), orders.filter(F.col("started_at") < midnight(cut))
        )
    )
    estimates = with_remaining_life(
        with_observed_life(hourly.filter(~is_train), orders), models
    )
    return estimates.select(
        MACHINE_ID, WINDOW_START, *QUANTILES, "observed_hours", "broke_down"
    )
