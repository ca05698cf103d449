"""Baselines, z-scores and anomaly flags for resampled time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.moments import pooled_stddev, pooled_mean
from sensorframe.functions.numbers import ANOMALY_THRESHOLD, snap_to_zero, z_score
from sensorframe.operators.lookup import with_group_aggregates
from sensorframe.sources.scratch import materialize


def with_baselines(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_mean`` and ``<column>_stddev``: the mean and sample standard deviation per key."""
    window = Window.partitionBy(*keys)
    means = {f"{column}_mean": F.avg(column).over(window) for column in columns}
    stddevs = {
        f"{column}_stddev": F.stddev_samp(column).over(window) for column in columns
    }
    return rows.withColumns(means | stddevs).withColumns(
        {name: snap_to_zero(name) for name in stddevs}
    )


def with_z_scores(
    rows: DataFrame, keys: Sequence[str], scores: Mapping[str, str]
) -> DataFrame:
    """Add absolute z-scores, given as ``{score name: column}``. Scores are null for a constant or single-value series.

    The baseline includes the current row and later ones, so new data changes a key's historical scores.
    """
    scored = with_baselines(rows, keys, list(scores.values())).withColumns(
        {
            name: z_score(column, f"{column}_mean", f"{column}_stddev")
            for name, column in scores.items()
        }
    )
    return scored.select(*rows.columns, *scores)


def with_flags(
    rows: DataFrame, flags: Mapping[str, str], threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add flags, given as ``{flag name: score column}``: true strictly above the threshold, null for a null score."""
    return rows.withColumns(
        {name: F.col(score_col) > threshold for name, score_col in flags.items()}
    )


def with_peer_baselines(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the leave-one-out ``peer_count``, ``peer_mean`` and ``peer_stddev`` over rows with the same non-null keys.

    This avoids a self-join: deviations from the approximate median are summed once per group, and each row subtracts
    its own contribution. Subtracting a dominant term would cause catastrophic cancellation, so the group's minimum and
    maximum values are excluded from the sums and added back per row.
    """
    value = F.col(value_col)
    group_stats = {
        "_anchor": F.percentile_approx(value, 0.5, 100),
        "_low": F.min(value),
        "_high": F.max(value),
    }
    is_min = value == F.col("_low")
    is_max = value == F.col("_high")
    trimmed_deviation = F.when(is_min | is_max, 0.0).otherwise(value - F.col("_anchor"))
    group_sums = {
        "peer_count": F.count("*") - 1,
        "_low_count": F.count_if(is_min),
        "_high_count": F.count_if(is_max),
        **{f"_inner_{power}": F.sum(trimmed_deviation**power) for power in (1, 2)},
    }

    def peer_sum(power: int) -> Column:
        min_term = (F.col("_low_count") - is_min.cast("int")) * (
            F.col("_low") - F.col("_anchor")
        ) ** power
        max_term = (F.col("_high_count") - is_max.cast("int")) * (
            F.col("_high") - F.col("_anchor")
        ) ** power
        return F.col(f"_inner_{power}") - trimmed_deviation**power + min_term + max_term

    rows_with_stats = with_group_aggregates(materialize(rows), keys, group_stats)
    return with_group_aggregates(rows_with_stats, keys, group_sums).select(
        *rows.columns,
        "peer_count",
        pooled_mean("_anchor", "peer_count", peer_sum(1)).alias("peer_mean"),
        pooled_stddev("peer_count", peer_sum(1), peer_sum(2)).alias("peer_stddev"),
    )
