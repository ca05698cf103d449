"""Outlier detection on raw vibration readings, per machine or machine kind, before averaging smooths out spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.numbers import ANOMALY_THRESHOLD, z_score
from sensorframe.measures import VIB
from sensorframe.operators.clipping import sigma_clip
from sensorframe.operators.lookup import Lookup, with_group_aggregates
from sensorframe.plans.quality.sensors import QUANTILE_ACCURACY
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.feeds import select_measure_readings
from sensorframe.sources.register import select_machines_with_attribute
from sensorframe.sources.tables import read_table


def find_outliers(
    vibration: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the distinct readings whose z-score over the machine's full history exceeds the threshold."""
    baseline_aggregates = {
        "mean": F.avg(VIB.column),
        "deviation": F.stddev_samp(VIB.column),
    }
    return (
        with_group_aggregates(
            select_measure_readings(vibration, VIB), [MACHINE_ID], baseline_aggregates
        )
        .withColumn("z_score", z_score(VIB.column, "mean", "deviation"))
        .filter(F.col("z_score") > threshold)
        .groupBy(MACHINE_ID, EVENT_TIME, VIB.column, "z_score")
        .agg(F.count("*").alias("copies"))
    )


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual vibration readings that are outliers for their machine."""
    return find_outliers(read_table(spark, data_dir, "vibration_feed"))


def count_breaches(
    vibration: DataFrame, equipment: DataFrame, quantile: float = 0.98
) -> DataFrame:
    """Count each machine's readings above ``limit_hz``, an approximate quantile of all readings for its kind."""
    readings = Lookup(
        select_machines_with_attribute(equipment, "kind"), [MACHINE_ID]
    ).attach_to(select_measure_readings(vibration, VIB))
    limit = F.percentile_approx(VIB.column, quantile, QUANTILE_ACCURACY)
    return (
        with_group_aggregates(readings, ["kind"], {"limit_hz": limit})
        .groupBy(MACHINE_ID, "kind")
        .agg(
            F.count("*").alias("value_count"),
            F.first("limit_hz").alias("limit_hz"),
            F.count_if(F.col(VIB.column) > F.col("limit_hz")).alias("breach_count"),
        )
    )


def approx_percentile_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an alarm limit per machine kind from the fleet's readings and count each machine's breaches."""
    return count_breaches(
        read_table(spark, data_dir, "vibration_feed"),
        read_table(spark, data_dir, "equipment"),
    )


def sigma_clipped_baselines(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Estimate each machine's baseline vibration, sigma clipping the outliers that inflate its statistics."""
    readings = select_measure_readings(
        read_table(spark, data_dir, "vibration_feed"), VIB
    )
    return sigma_clip(readings, [MACHINE_ID], VIB.column, sigmas, max_passes)
