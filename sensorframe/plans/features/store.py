"""A persisted feature table whose upsert cost is proportional to the data changed.

A new hour changes its machine's mean, and therefore every historical score for that machine. Storing final scores
would rewrite the full history on each batch, so each stored row depends on a single machine-day instead:

- ``hours`` stores hourly sums and counts, and means forward-filled within the day;
- ``days`` stores each machine-day's last hourly means and its temperature moments.

Cross-day values are derived at read time from the small ``days`` table: the means carried forward from earlier days,
and the machine's baseline.

A batch appends new versions of only the affected machine-days. They become visible once ``days`` references their
batch, so both tables update atomically. Superseded versions are dropped when their date partition is compacted.
"""

import datetime as dt
import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.moments import (
    shifted_sums,
    partial_moments,
    pooled_stddev,
    pooled_mean,
)
from sensorframe.functions.numbers import z_score
from sensorframe.functions.times import utc_date
from sensorframe.measures import TEMP
from sensorframe.operators.fill import forward_fill
from sensorframe.operators.resample import with_window_end
from sensorframe.operators.scores import with_flags
from sensorframe.operators.upsert import upsert
from sensorframe.plans.features.hourly import AVERAGE_COLUMNS
from sensorframe.plans.features.totals import hourly_totals, means_from_totals
from sensorframe.schemas import FEATURE_COLUMNS, MACHINE_ID, WINDOW_START
from sensorframe.sources.scratch import materialize, scratch_scope
from sensorframe.sources.versioned import BatchId, VersionedTable

# A date partition is compacted when it contains hourly rows from more than this many batches.
MAX_VERSIONS = 4

_MACHINE_DAY_KEY = [MACHINE_ID, "day"]


class FeatureStore:
    """The feature table under `root`, which always equals a full recomputation from the readings added so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.hours = VersionedTable(spark, posixpath.join(root, "hours"), F.col("day"))
        self.days = VersionedTable(spark, posixpath.join(root, "days"), F.col("day"))

    def add(self, readings: DataFrame, batch: BatchId) -> None:
        """Upsert hourly aggregates for a batch of `union_feed_readings` output, reading only the affected dates.

        An already committed batch is ignored. A failed batch must be retried before any other batch is added.
        """
        if self.days.holds(batch):
            return
        batch_number = F.lit(batch.number).cast("long")
        version = F.lit(f"{batch.source}/{batch.number}")
        totals = hourly_totals(readings).withColumns(
            {
                "day": utc_date(WINDOW_START),
                "first_batch": batch_number,
                "last_batch": batch_number,
            }
        )
        with scratch_scope(self.days.spark):
            dates = None
            if self.days.exists():
                new_totals = materialize(totals)
                dates = self.days.dates_of(new_totals)
                affected_days = self.days.read(dates).join(
                    new_totals, _MACHINE_DAY_KEY, "left_semi"
                )
                totals = new_totals.unionByName(
                    _filter_to_referenced_versions(
                        self.hours.read(dates), affected_days
                    ).select(new_totals.columns)
                )
            self.hours.append(
                _forward_fill_within_days(totals).withColumn("version", version), batch
            )
        days = _summarise_days(
            self.hours.read(dates).filter(F.col("version") == version)
        )
        self.days.replace(
            upsert(self.days.read_or_empty(days, dates), days, _MACHINE_DAY_KEY),
            dates,
            batch,
        )
        self.hours.compact(
            MAX_VERSIONS,
            lambda hours, dates: _filter_to_referenced_versions(
                hours, self.days.read(dates)
            ),
        )

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read features for `dates` (default: all), with each hour's ``first_batch`` and ``last_batch`` numbers."""
        # Read the days table first, so every version it references has already been written to the hours table.
        hours = _compute_cross_day_stats(self.days.read()).join(
            self.hours.read(dates), [*_MACHINE_DAY_KEY, "version"]
        )
        filled = hours.withColumns(
            {name: F.coalesce(name, f"carried.{name}") for name in AVERAGE_COLUMNS}
        )
        scored = filled.withColumn(
            "z_score_temp", z_score(TEMP.average, "mean", "deviation")
        )
        features = with_window_end(
            with_flags(scored, {"is_temp_anomaly": "z_score_temp"})
        )
        return features.select(*FEATURE_COLUMNS, "first_batch", "last_batch")


def _filter_to_referenced_versions(hours: DataFrame, days: DataFrame) -> DataFrame:
    return hours.join(days, [*_MACHINE_DAY_KEY, "version"], "left_semi")


def _forward_fill_within_days(totals: DataFrame) -> DataFrame:
    aggregates = {
        "day": F.min("day"),
        "first_batch": F.min("first_batch"),
        "last_batch": F.max("last_batch"),
    }
    return forward_fill(
        means_from_totals(totals.repartition(MACHINE_ID), *named(aggregates)),
        _MACHINE_DAY_KEY,
        WINDOW_START,
        AVERAGE_COLUMNS,
    )


def _summarise_days(hours: DataFrame) -> DataFrame:
    """Compute each machine-day's last hourly means and temperature moments.

    ``open_hours`` counts the hours before the day's first temperature, which are forward-filled from earlier days.
    """
    last_means = {name: F.max_by(name, WINDOW_START) for name in AVERAGE_COLUMNS}
    moments = {
        **partial_moments(TEMP.average),
        "open_hours": F.count_if(F.isnull(TEMP.average)),
    }
    return hours.groupBy(*_MACHINE_DAY_KEY, "version").agg(*named(last_means | moments))


def _compute_cross_day_stats(days: DataFrame) -> DataFrame:
    """Compute the forward-fill values and temperature baseline for each machine-day.

    ``carried`` holds the last non-null means from earlier days. ``mean`` and ``deviation`` are the mean and standard
    deviation of the machine's hourly temperatures over its full history.
    """
    machine_window = Window.partitionBy(MACHINE_ID).orderBy("day")
    preceding_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = machine_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_with_anchor = days.withColumns(
        {
            "carried": F.struct(
                *(
                    F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                    for name in AVERAGE_COLUMNS
                )
            ),
            "anchor": F.first("part_mean", ignorenulls=True).over(full_window),
        }
    )
    day_sums = shifted_sums("anchor")
    carried_offset = F.col("carried")[TEMP.average] - F.col("anchor")
    count, offset_sum, square_sum = (
        F.sum(
            F.zeroifnull(day_sum)
            + F.zeroifnull(F.col("open_hours") * carried_offset**power)
        ).over(full_window)
        for power, day_sum in enumerate(
            [F.col("part_count"), day_sums["distance_sum"], day_sums["square_sum"]]
        )
    )
    mean = pooled_mean("anchor", count, offset_sum)
    stddev = pooled_stddev(count, offset_sum, square_sum)
    return days_with_anchor.select(
        *_MACHINE_DAY_KEY,
        "version",
        "carried",
        mean.alias("mean"),
        stddev.alias("deviation"),
    )
