"""Dashboard reports by site and machine kind."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.times import MINUTE, utc_date
from sensorframe.operators.resample import daily_slot_counts
from sensorframe.plans.features.hourly import build_features
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.register import select_machines_with_attribute
from sensorframe.sources.tables import read_feeds, read_table

# A HyperLogLog sketch with 2^15 registers counts distinct machines with a standard error of 0.6%.
_SKETCH_BITS = 15


def rank_for_inspection(
    features: DataFrame, equipment: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each site's `top_n` machines by flagged hours, breaking ties by latest anomaly and then machine ID."""
    is_anomaly = F.col("is_temp_anomaly")
    machine_stats = features.groupBy(MACHINE_ID).agg(
        F.count_if(is_anomaly).alias("anomaly_hours"),
        F.count("z_score_temp").alias("scored_hours"),
        F.max(F.when(is_anomaly, F.col(WINDOW_START))).alias("last_anomaly"),
        F.max(F.when(is_anomaly, F.col("z_score_temp"))).alias("peak_score"),
    )
    rank_window = Window.partitionBy("site_id").orderBy(
        F.desc("anomaly_hours"), F.desc("last_anomaly"), MACHINE_ID
    )
    return (
        machine_stats.filter(F.col("anomaly_hours") > 0)
        .join(select_machines_with_attribute(equipment, "site_id"), MACHINE_ID)
        .select(
            "site_id",
            F.row_number().over(rank_window).alias("site_rank"),
            *machine_stats.columns,
        )
        .filter(F.col("site_rank") <= top_n)
    )


def site_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three machines with the highest inspection priority at each site."""
    features = build_features(*read_feeds(spark, data_dir))
    return rank_for_inspection(features, read_table(spark, data_dir, "equipment"))


def roll_up_health(features: DataFrame, equipment: DataFrame) -> DataFrame:
    """Roll up the feature table into daily totals by site and kind, by site, and for the fleet.

    Rows are pre-aggregated per machine and day, so counting machines needs no distinct aggregate.
    """
    aggregates = {
        "machine_hours": F.count("*"),
        "scored_hours": F.count("is_temp_anomaly"),
        "anomaly_hours": F.count_if("is_temp_anomaly"),
        "temp_sum": F.sum("avg_temp"),
        "temp_hours": F.count("avg_temp"),
        "vib_sum": F.sum("avg_vib"),
        "vib_hours": F.count("avg_vib"),
    }
    keys = ["event_date", "site_id", "kind"]
    grain = (
        F.when(F.grouping("site_id") == 1, "fleet")
        .when(F.grouping("kind") == 1, "site")
        .otherwise("site_kind")
    )
    return (
        features.groupBy(MACHINE_ID, utc_date(WINDOW_START).alias("event_date"))
        .agg(*named(aggregates))
        .join(equipment.select(MACHINE_ID, "site_id", "kind"), MACHINE_ID, "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("machine_count"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .select(
            "grain",
            *keys,
            "machine_count",
            "machine_hours",
            "scored_hours",
            "anomaly_hours",
            F.try_divide("anomaly_hours", "scored_hours").alias("anomaly_rate"),
            F.try_divide("temp_sum", "temp_hours").alias("mean_temp"),
            F.try_divide("vib_sum", "vib_hours").alias("mean_vib"),
        )
    )


def fleet_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics by site and machine kind, with site and fleet totals."""
    features = build_features(*read_feeds(spark, data_dir))
    return roll_up_health(features, read_table(spark, data_dir, "equipment"))


def site_activity(
    log: DataFrame, vibration: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Count rows, active machine-minutes and rolling seven-day active machines per site and UTC date.

    Minute counts are exact. Machine counts are estimated by merging one HyperLogLog sketch per site and day.
    """
    trailing_window = (
        Window.partitionBy("site_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_slot_counts(
            union_feed_readings(log, vibration), [MACHINE_ID], EVENT_TIME, MINUTE
        )
        .join(select_machines_with_attribute(equipment, "site_id"), MACHINE_ID)
        .groupBy("site_id", "event_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("slot_count").alias("active_minutes"),
            F.hll_sketch_agg(F.xxhash64(MACHINE_ID), _SKETCH_BITS).alias("machines"),
        )
        .withColumn(
            "active_machines_7d",
            F.hll_sketch_estimate(F.hll_union_agg("machines").over(trailing_window)),
        )
        .drop("machines")
    )


def approx_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily active machine-minutes and approximate weekly active machines across both feeds."""
    return site_activity(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "equipment")
    )
