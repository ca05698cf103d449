"""Group a site's machines by co-occurring anomalies, which suggest a common cause rather than a machine fault.

Two machines are linked if they share at least two flagged hours. A heat wave at a large site links nearly all of its
machines, so the full edge list is never materialized. Machines with identical flagged hours are deduplicated into one
*pattern*. A site's patterns are compared in tiles, and each pair of tiles is reduced to counts and spanning edges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import HOUR, time_bucket_index
from sensorframe.operators.graph import connected_components
from sensorframe.operators.lookup import join_group_aggregates
from sensorframe.operators.overlaps import TILE_SIZE, overlapping_sets
from sensorframe.plans.features.hourly import build_features
from sensorframe.schemas import MACHINE_ID, WINDOW_START
from sensorframe.sources.register import select_machines_with_attribute
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_feeds, read_table

MIN_SHARED_HOURS = 2


def _shared_hours(features: DataFrame, equipment: DataFrame) -> DataFrame:
    """Collect the sorted flagged ``hours`` that each machine shares with another machine at its site.

    Machines with fewer than `MIN_SHARED_HOURS` shared hours are dropped.
    """
    flagged = materialize(
        features.filter("is_temp_anomaly")
        .select(MACHINE_ID, time_bucket_index(WINDOW_START, HOUR).alias("hour"))
        .join(select_machines_with_attribute(equipment, "site_id"), MACHINE_ID)
    )
    return (
        join_group_aggregates(flagged, ["site_id", "hour"], {"machines": F.count("*")})
        .filter(F.col("machines") > 1)
        .groupBy("site_id", MACHINE_ID)
        .agg(F.sort_array(F.collect_list("hour")).alias("hours"))
        .filter(F.size("hours") >= MIN_SHARED_HOURS)
    )


def group_by_common_anomalies(
    features: DataFrame, equipment: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each linked machine with its connected component and its number of direct links.

    ``group_id`` is the smallest machine ID in the component.
    """
    machines = materialize(
        _shared_hours(features, equipment).withColumnRenamed("hours", "elements")
    )
    pattern_key = ["site_id", "elements"]
    patterns = materialize(
        machines.groupBy(pattern_key).agg(
            F.min(MACHINE_ID).alias("name"), F.count("*").alias("weight")
        )
    )
    overlaps = materialize(
        overlapping_sets(patterns, ["site_id"], MIN_SHARED_HOURS, tile_size)
    )
    components = connected_components(overlaps.select("name", "hub")).withColumnRenamed(
        "node", "name"
    )
    linked_patterns = materialize(
        patterns.join(
            overlaps.groupBy("name").agg(F.sum("reach").alias("reach")), "name", "left"
        )
        .withColumn("link_count", F.zeroifnull("reach") + F.col("weight") - 1)
        .filter(F.col("link_count") > 0)
        .join(components, "name", "left")
        .withColumn("group_id", F.coalesce("component", "name"))
    )
    pattern_groups = join_group_aggregates(
        linked_patterns, ["group_id"], {"group_size": F.sum("weight")}
    )
    return machines.join(pattern_groups, pattern_key).select(
        MACHINE_ID, "site_id", "group_id", "group_size", "link_count"
    )


def co_anomaly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of machines at the same site that are connected by co-occurring temperature anomalies."""
    features = build_features(*read_feeds(spark, data_dir))
    return group_by_common_anomalies(features, read_table(spark, data_dir, "equipment"))
