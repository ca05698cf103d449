"""Multivariate anomaly detection for hours whose four measures are jointly unusual, even if each is normal alone."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import all_of, sum_of
from sensorframe.functions.numbers import EPSILON
from sensorframe.operators.lookup import Lookup
from sensorframe.operators.scores import with_flags
from sensorframe.plans.features.hourly import AVERAGE_COLUMNS, window_means
from sensorframe.schemas import MACHINE_ID, WINDOW_START
from sensorframe.sources.register import select_machines_with_attribute
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds, read_table

# The 0.999 quantile of the chi-squared distribution with four degrees of freedom.
DISTANCE_THRESHOLD = 18.47

_AXES = range(len(AVERAGE_COLUMNS))


def _fit_covariance_by_kind(points: DataFrame, min_points: int) -> DataFrame:
    """Compute each kind's means and the LDL^T decomposition of its covariance matrix by Gaussian elimination.

    In the result, ``cov_i_i`` is the residual variance of axis i after regressing on the earlier axes, and
    ``slope_i_j`` is the regression coefficient of a later axis j on the residual of axis i.
    """
    pairs = list(itertools.combinations_with_replacement(_AXES, 2))
    kind_stats = points.groupBy("kind").agg(
        F.count("*").alias("points"),
        *(F.avg(AVERAGE_COLUMNS[i]).alias(f"mean_{i}") for i in _AXES),
        *(F.var_samp(AVERAGE_COLUMNS[i]).alias(f"variance_{i}") for i in _AXES),
        *(
            F.covar_samp(AVERAGE_COLUMNS[i], AVERAGE_COLUMNS[j]).alias(f"cov_{i}_{j}")
            for i, j in pairs
        ),
    )
    for axis in _AXES[:-1]:
        slopes = {
            f"slope_{axis}_{j}": F.try_divide(f"cov_{axis}_{j}", f"cov_{axis}_{axis}")
            for j in _AXES[axis + 1 :]
        }
        residual_covariances = {
            f"cov_{i}_{j}": F.col(f"cov_{i}_{j}")
            - F.col(f"slope_{axis}_{i}") * F.col(f"cov_{axis}_{j}")
            for i, j in pairs
            if i > axis
        }
        kind_stats = kind_stats.withColumns(slopes).withColumns(residual_covariances)
    has_nonzero_variances = all_of(F.sqrt(f"variance_{i}") >= EPSILON for i in _AXES)
    correlation_determinant = math.prod(
        F.try_divide(f"cov_{i}_{i}", f"variance_{i}") for i in _AXES
    )
    is_usable = (
        (F.col("points") >= min_points)
        & has_nonzero_variances
        & (correlation_determinant >= EPSILON)
    )
    return kind_stats.withColumn("is_usable", is_usable)


def mahalanobis_scores(
    log: DataFrame,
    vibration: DataFrame,
    equipment: DataFrame,
    min_points: int = 30,
    threshold: float = DISTANCE_THRESHOLD,
) -> DataFrame:
    """Score each machine-hour that has all four means by its squared Mahalanobis distance from its kind's mean.

    The distance is null for a kind with too few hours or a near-singular covariance matrix.
    """
    complete_hours = window_means(log, vibration).dropna(subset=AVERAGE_COLUMNS)
    points = materialize(
        complete_hours.join(
            select_machines_with_attribute(equipment, "kind"), MACHINE_ID
        )
    )
    residuals = []
    for j in _AXES:
        projections = [
            F.col(f"slope_{i}_{j}") * residual for i, residual in enumerate(residuals)
        ]
        residuals.append(
            F.col(AVERAGE_COLUMNS[j]) - sum_of([F.col(f"mean_{j}"), *projections])
        )
    distance = sum_of(
        F.try_divide(residual * residual, f"cov_{i}_{i}")
        for i, residual in enumerate(residuals)
    )
    scored = (
        Lookup(materialize(_fit_covariance_by_kind(points, min_points)), ["kind"])
        .attach_to(points)
        .select(
            MACHINE_ID,
            WINDOW_START,
            "kind",
            F.when(F.col("is_usable"), distance).alias("squared_distance"),
        )
    )
    return with_flags(scored, {"is_anomaly": "squared_distance"}, threshold)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score machine-hours and flag those whose combination of measures is anomalous for the machine's kind."""
    return mahalanobis_scores(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "equipment")
    )
