"""The hourly feature table: both feeds averaged per machine and hour, with nulls forward-filled and anomalies flagged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.numbers import ANOMALY_THRESHOLD
from sensorframe.functions.times import HOUR
from sensorframe.measures import (
    LOG,
    LOG_MEASURES,
    MEASURES,
    TEMP,
    VIB,
    VIBRATION,
    Measure,
)
from sensorframe.operators.fill import forward_fill
from sensorframe.operators.resample import align_frames, resample, with_window_end
from sensorframe.operators.scores import with_flags, with_z_scores
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.datasets import read_curated_features, write_curated
from sensorframe.sources.feeds import (
    union_feed_readings,
    select_measure_readings,
    select_timestamped_rows,
)
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_feeds

AVERAGE_COLUMNS = [measure.average for measure in MEASURES]


def mean_aggregates(measures: Sequence[Measure]) -> dict[str, Column]:
    """Return a mean aggregate for each measure, keyed by output column name, such as ``avg_temp``."""
    return {measure.average: F.avg(measure.column) for measure in measures}


def hourly_mean(feed: DataFrame, measure: Measure) -> DataFrame:
    """Average one measure per machine and hour, omitting hours with no values."""
    return resample(
        select_measure_readings(feed, measure),
        [MACHINE_ID],
        EVENT_TIME,
        mean_aggregates([measure]),
    )


def window_means(
    log: DataFrame, vibration: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Average all measures per machine and window present in either feed. Measures with no values are null.

    The feeds are unioned before aggregating, which aligns them in one shuffle without a join.
    """
    return resample(
        union_feed_readings(log, vibration),
        [MACHINE_ID],
        EVENT_TIME,
        mean_aggregates(MEASURES),
        window_seconds,
    )


def forward_fill_means(means: DataFrame) -> DataFrame:
    """Forward-fill null means with the machine's last non-null value."""
    return forward_fill(means, [MACHINE_ID], WINDOW_START, AVERAGE_COLUMNS)


def score_means(
    means: DataFrame,
    scored: Sequence[Measure] = (TEMP,),
    threshold: float = ANOMALY_THRESHOLD,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Convert the output of `window_means` into feature rows.

    Scoring runs after the forward fill, so filled hours count as observations.
    """
    scores = {f"z_score_{measure.name}": measure.average for measure in scored}
    flags = {
        f"is_{measure.name}_anomaly": f"z_score_{measure.name}" for measure in scored
    }
    features = with_flags(
        with_z_scores(forward_fill_means(means), [MACHINE_ID], scores), flags, threshold
    )
    return with_window_end(features, window_seconds)


def build_features(
    log: DataFrame,
    vibration: DataFrame,
    scored: Sequence[Measure] = (TEMP,),
    threshold: float = ANOMALY_THRESHOLD,
    window_seconds: int = HOUR,
) -> DataFrame:
    """Build the feature table, with one row per machine and window present in either feed.

    Each row has the four forward-filled means and, for each scored measure, an absolute z-score over the machine's
    full history and a flag for scores above the threshold. Duplicate rows and spikes are included in the means.
    """
    return score_means(
        window_means(log, vibration, window_seconds), scored, threshold, window_seconds
    )


def equipment_features(
    spark: SparkSession, data_dir: str, curated_path: str | None = None
) -> DataFrame:
    """Build the hourly feature table, write it as the curated dataset and read it back."""
    curated_path = curated_path or new_scratch_path(spark, "curated")
    write_curated(build_features(*read_feeds(spark, data_dir)), curated_path)
    return read_curated_features(spark, curated_path)


def join_hourly_feeds(log: DataFrame, vibration: DataFrame) -> DataFrame:
    """Join the hourly means and row counts of both feeds, without forward-filling.

    Rows with a null machine ID are kept as one group per feed and hour.
    """
    hourly_dfs = [
        resample(
            select_timestamped_rows(df),
            [MACHINE_ID],
            EVENT_TIME,
            {f"{feed}_rows": F.count("*"), **mean_aggregates(measures)},
        )
        for df, feed, measures in (
            (log, LOG, LOG_MEASURES),
            (vibration, VIBRATION, [VIB]),
        )
    ]
    seen_in = (
        F.when(F.isnull("vibration_rows"), LOG)
        .when(F.isnull("log_rows"), VIBRATION)
        .otherwise("both")
    )
    return (
        align_frames(hourly_dfs, [MACHINE_ID, WINDOW_START])
        .select(
            MACHINE_ID,
            WINDOW_START,
            seen_in.alias("seen_in"),
            "log_rows",
            "vibration_rows",
            *AVERAGE_COLUMNS,
        )
        .fillna(0, ["log_rows", "vibration_rows"])
    )


def align_hourly_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed coverage, row counts and means per machine and hour."""
    return join_hourly_feeds(*read_feeds(spark, data_dir))
