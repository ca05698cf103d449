"""Anomaly scoring of hourly means against full-history, trailing, median and peer baselines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.numbers import ANOMALY_THRESHOLD, snap_to_zero, z_score
from sensorframe.functions.times import HOUR, time_bucket_index
from sensorframe.measures import MEASURES, TEMP, VIB
from sensorframe.operators.records import unpivot_groups
from sensorframe.operators.scores import with_baselines, with_flags, with_peer_baselines
from sensorframe.operators.spans import SPAN_END, SPAN_START, merge_spans
from sensorframe.plans.features.hourly import (
    AVERAGE_COLUMNS,
    build_features,
    forward_fill_means,
    hourly_mean,
    window_means,
)
from sensorframe.schemas import MACHINE_ID, WINDOW_END, WINDOW_START
from sensorframe.sources.register import select_machines_with_attribute
from sensorframe.sources.tables import read_feeds, read_table

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def score_all_measures(
    log: DataFrame, vibration: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the baseline, z-score and anomaly flag per machine, hour and measure.

    Every measure is scored the same way as temperature in the feature table.
    """
    wide_df = with_baselines(
        forward_fill_means(window_means(log, vibration)), [MACHINE_ID], AVERAGE_COLUMNS
    )
    columns_by_measure = {
        measure.name: {
            "avg_value": measure.average,
            "machine_mean": f"{measure.average}_mean",
            "machine_stddev": f"{measure.average}_stddev",
        }
        for measure in MEASURES
    }
    long_df = unpivot_groups(
        wide_df, [MACHINE_ID, WINDOW_START], "measure", columns_by_measure
    )
    scored = long_df.withColumn(
        "z_score", z_score("avg_value", "machine_mean", "machine_stddev")
    )
    return with_flags(scored, {"is_anomaly": "z_score"}, threshold)


def multi_measure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly anomalies in temperature, vibration, pressure and engine speed."""
    return score_all_measures(*read_feeds(spark, data_dir))


def score_against_trailing_window(
    log: DataFrame,
    lookback_hours: int = 24,
    min_hours: int = 6,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each hourly temperature against the machine's trailing window, excluding the current hour.

    The score is null if the window has fewer than `min_hours` hourly means.
    """
    trailing_window = (
        Window.partitionBy(MACHINE_ID).orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    score = z_score(TEMP.average, "baseline_mean", "baseline_stddev")
    scored = (
        hourly_mean(log, TEMP)
        .withColumn("hour", time_bucket_index(WINDOW_START, HOUR))
        .withColumns(
            {
                "baseline_hours": F.count("*").over(trailing_window),
                "baseline_mean": F.avg(TEMP.average).over(trailing_window),
                "baseline_stddev": F.stddev_samp(TEMP.average).over(trailing_window),
            }
        )
        .withColumn("z_score", F.when(F.col("baseline_hours") >= min_hours, score))
        .drop("hour", "baseline_stddev")
    )
    return with_flags(scored, {"is_anomaly": "z_score"}, threshold)


def trailing_temperature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against only the machine's previous 24 hours, so later hours never change a score."""
    return score_against_trailing_window(read_table(spark, data_dir, "sensor_log"))


def score_against_median(log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each hourly temperature against the machine's median and MAD (Iglewicz-Hoaglin modified z-score)."""
    machine_window = Window.partitionBy(MACHINE_ID)
    abs_deviation = F.abs(F.col(TEMP.average) - F.col("median_temp"))
    scored = (
        hourly_mean(log, TEMP)
        .withColumn("median_temp", F.median(TEMP.average).over(machine_window))
        .withColumn("mad_temp", F.median(abs_deviation).over(machine_window))
        .withColumn("mad_temp", snap_to_zero("mad_temp"))
        .withColumn(
            "robust_score",
            snap_to_zero(
                _MAD_PER_SIGMA * z_score(TEMP.average, "median_temp", "mad_temp")
            ),
        )
    )
    return with_flags(scored, {"is_anomaly": "robust_score"}, threshold)


def robust_temperature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly temperatures against the machine's median, so a few outliers cannot mask other anomalies."""
    return score_against_median(read_table(spark, data_dir, "sensor_log"))


def score_against_peers(
    vibration: DataFrame, equipment: DataFrame, min_peers: int = 3
) -> DataFrame:
    """Score each hourly vibration mean against the other machines of the same kind in the same hour."""
    means = hourly_mean(vibration, VIB).join(
        select_machines_with_attribute(equipment, "kind"), MACHINE_ID
    )
    score = F.when(
        F.col("peer_count") >= min_peers,
        z_score(VIB.average, "peer_mean", "peer_stddev"),
    )
    scored = with_peer_baselines(means, ["kind", WINDOW_START], VIB.average).select(
        MACHINE_ID,
        WINDOW_START,
        "kind",
        VIB.average,
        "peer_count",
        "peer_mean",
        score.alias("z_score"),
    )
    return with_flags(scored, {"is_anomaly": "z_score"})


def peer_group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vibration across machines of the same kind to detect consistently abnormal machines."""
    return score_against_peers(
        read_table(spark, data_dir, "vibration_feed"),
        read_table(spark, data_dir, "equipment"),
    )


def merge_flagged_hours(features: DataFrame) -> DataFrame:
    """Merge each machine's consecutive flagged hours into one row per episode."""
    flagged = features.filter("is_temp_anomaly").withColumnsRenamed(
        {WINDOW_START: SPAN_START, WINDOW_END: SPAN_END}
    )
    aggregates = {
        "hour_count": F.count("*"),
        "peak_score": F.max("z_score_temp"),
        "min_temp": F.min(TEMP.average),
        "max_temp": F.max(TEMP.average),
    }
    episodes = merge_spans(flagged, [MACHINE_ID], 0, aggregates)
    return episodes.withColumnsRenamed(
        {SPAN_START: "episode_start", SPAN_END: "episode_end"}
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged hours into episodes, so operators get one alert per episode."""
    return merge_flagged_hours(build_features(*read_feeds(spark, data_dir)))
