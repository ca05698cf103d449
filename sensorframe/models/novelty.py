"""Unsupervised novelty detection on the fleet's raw sensor traces.

Each machine-hour is encoded as a trace: a feature vector holding, for every sensor, six ten-minute means, the
dispersion of its readings, and its rates of spikes, zeros and gaps. K-means learns a codebook of these traces. The
novelty score is the distance to the nearest centroid of a sufficiently large cluster, so a large but common
fluctuation scores low, while a small but rare one scores high.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import time_bucket_index
from sensorframe.measures import MEASURES, Measure
from sensorframe.models.levels import (
    FAULTS,
    STEP_SECONDS,
    STEPS_PER_HOUR,
    fault_share,
    in_band_units,
    mean_level,
    softened,
    step_levels,
)
from sensorframe.operators.ranks import with_overall_rank
from sensorframe.operators.resample import resample, with_window_end
from sensorframe.schemas import FEATURE_KEY, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds

_FEATURES_PER_MEASURE = STEPS_PER_HOUR + 1 + len(FAULTS)


def hourly_traces(log: DataFrame, vibration: DataFrame) -> DataFrame:
    """Build each machine-hour's ``trace`` feature vector, in band units compressed by `softened`.

    Missing steps are imputed with the hourly mean, and missing sensors with 0.
    """
    steps = step_levels(union_feed_readings(log, vibration), MEASURES)
    indexed = steps.withColumn(
        "step",
        F.pmod(time_bucket_index(WINDOW_START, STEP_SECONDS), F.lit(STEPS_PER_HOUR)),
    )

    def build_features(measure: Measure) -> list[Column]:
        stats = F.col(measure.name)
        step_means = [
            F.avg(F.when(F.col("step") == step, stats["mean"]))
            for step in range(STEPS_PER_HOUR)
        ]
        imputed = [
            in_band_units(measure, F.coalesce(mean, mean_level(measure)))
            for mean in step_means
        ]
        scaled = [
            softened(F.zeroifnull(value))
            for value in (*imputed, F.avg(stats["scatter"]) / measure.tolerance)
        ]
        return [*scaled, *(fault_share(measure, fault) for fault in FAULTS)]

    trace = F.array(
        *(feature for measure in MEASURES for feature in build_features(measure))
    )
    return resample(indexed, [MACHINE_ID], WINDOW_START, {"trace": trace})


def fit_trace_centroids(
    traces: DataFrame,
    num_clusters: int = 16,
    min_fraction: float = 0.005,
    seed: int = 0,
) -> list[list[float]]:
    """Fit k-means to the traces and return the centroids in descending order of cluster size.

    Clusters with less than `min_fraction` of the traces are dropped, so outliers can't match their own centroid.
    """
    if traces.isEmpty():
        return [[0.0] * (len(MEASURES) * _FEATURES_PER_MEASURE)]
    model = KMeans(k=num_clusters, seed=seed, maxIter=15).fit(
        traces.select(array_to_vector("trace").alias("features"))
    )
    sizes = model.summary.clusterSizes
    min_size = min(max(sizes), max(2, min_fraction * sum(sizes)))
    clusters = sorted(
        zip(sizes, (centroid.tolist() for centroid in model.clusterCenters())),
        reverse=True,
    )
    return [centroid for size, centroid in clusters if size >= min_size]


def rank_by_novelty(traces: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Return each trace's nearest centroid, distance to it, top contributing sensor and rank (1 is most novel)."""

    def compute_squared_errors(centroid: Column) -> Column:
        return F.zip_with("trace", centroid, lambda x, y: (x - y) * (x - y))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    codebook = F.lit(centroids)
    starts = range(1, len(centroids[0]), _FEATURES_PER_MEASURE)
    top_measure_index = F.array_position("by_measure", F.array_max("by_measure")) - 1
    scored = (
        with_window_end(traces)
        .withColumn(
            "distances",
            F.transform(
                codebook, lambda centroid: sum_array(compute_squared_errors(centroid))
            ),
        )
        .withColumn(
            "nearest_shape",
            (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
        )
        .withColumn("squares", compute_squared_errors(codebook[F.col("nearest_shape")]))
        .withColumn(
            "by_measure",
            F.array(
                *(
                    sum_array(F.slice("squares", i, _FEATURES_PER_MEASURE))
                    for i in starts
                )
            ),
        )
        .select(
            *FEATURE_KEY,
            "nearest_shape",
            F.lit([measure.name for measure in MEASURES])[top_measure_index].alias(
                "leading_measure"
            ),
            F.sqrt(F.array_min("distances")).alias("novelty_score"),
        )
    )
    rank_input = materialize(scored).withColumn("familiarity", -F.col("novelty_score"))
    return with_overall_rank(
        rank_input, ["familiarity", MACHINE_ID, WINDOW_START], "novelty_rank"
    ).drop("familiarity")


def novel_pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every machine-hour by its distance from the fleet's typical multi-sensor traces."""
    traces = materialize(hourly_traces(*read_feeds(spark, data_dir)))
    return rank_by_novelty(traces, fit_trace_centroids(traces))
