"""Cache hourly sums and counts per date partition, so that a daily run parses only the partitions that changed."""

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.measures import LOG, VIBRATION
from sensorframe.plans.features.totals import hourly_totals
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.lake import folder_fingerprints, read_lake_readings
from sensorframe.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def refresh_cached_totals(
    spark: SparkSession, lake_path: str, cache_path: str
) -> DataFrame:
    """Incrementally refresh the cache from the lake, and return the `hourly_totals` of every date partition.

    A partition is reprocessed if any of its files was added, replaced or removed. Fingerprints are computed before the
    files are read, so a partition that changes in between is reprocessed by the next run.
    """
    partition_col = F.col("folder_date")
    cache = VersionedTable(spark, cache_path, partition_col)
    cached = (
        dict(cache.read().select(partition_col, "fingerprint").distinct().collect())
        if cache.exists()
        else {}
    )
    current = folder_fingerprints(spark, lake_path)
    changed = {
        date: fingerprint
        for date, fingerprint in current.items()
        if cached.get(date) != fingerprint
    }
    logger.info(
        "Parsing %d of the %d date folders of %s", len(changed), len(current), lake_path
    )

    feeds = [
        read_lake_readings(spark, lake_path, feed).filter(
            partition_col.isin(list(changed))
        )
        for feed in (LOG, VIBRATION)
    ]
    fingerprints = F.create_map(*map(F.lit, itertools.chain(*changed.items()))).cast(
        "map<date, long>"
    )
    totals = hourly_totals(union_feed_readings(*feeds, "folder_date"), "folder_date")
    stale_partitions = changed.keys() | (cached.keys() - current.keys())
    cache.replace(
        totals.withColumn("fingerprint", fingerprints[partition_col]), stale_partitions
    )
    return cache.read()
