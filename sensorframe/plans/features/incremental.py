"""Incremental refresh of the feature table from new readings, without reprocessing old raw rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import midnight
from sensorframe.plans.features.store import FeatureStore
from sensorframe.schemas import FEATURE_COLUMNS
from sensorframe.sources.feeds import union_feed_readings
from sensorframe.sources.scratch import new_scratch_path
from sensorframe.sources.tables import read_feeds
from sensorframe.sources.versioned import BatchId


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = dt.date(2026, 3, 3)
) -> DataFrame:
    """Build the feature table in two batches: rows that arrived before `cutoff_date`, then those on or after it.

    ``hour_status`` indicates whether an hour's rows came from the first batch, the second, or both.
    """
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    log, vibration = read_feeds(spark, data_dir)
    before_cutoff = F.col("arrived_at") < midnight(cutoff_date)
    for batch_number, in_batch in enumerate((before_cutoff, ~before_cutoff)):
        store.add(
            union_feed_readings(log.filter(in_batch), vibration.filter(in_batch)),
            BatchId("refresh", batch_number),
        )
    status = (
        F.when(F.col("last_batch") == 0, "old")
        .when(F.col("first_batch") == 1, "new")
        .otherwise("amended")
    )
    return store.read().select(*FEATURE_COLUMNS, status.alias("hour_status"))
