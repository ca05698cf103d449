"""Upserts and deduplication as lazy plans. `sensorframe.sources.versioned` applies them to stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import all_of


def has_non_null_keys(keys: Sequence[str]) -> Column:
    return all_of(F.isnotnull(key) for key in keys)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` by key. Source values overwrite even if null; unmatched target rows are kept."""
    return (
        target.join(source.select(*keys), list(keys), "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def get_new_distinct_rows(
    df: DataFrame, existing_df: DataFrame, ranges_of: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, using null-safe equality.

    A single aggregation deduplicates and excludes existing rows, so duplicates collapse before the shuffle; an anti
    join would send them all to one task. When most rows are distinct, partial aggregation saves little and spills
    heavily. Pass `ranges_of` to range-partition by those columns first; the result keeps that partitioning.
    """
    combined = df.withColumn("_new", F.lit(True)).unionByName(
        existing_df.withColumn("_new", F.lit(False))
    )
    if ranges_of:
        combined = combined.repartitionByRange(*ranges_of)
    return (
        combined.groupBy(df.columns)
        .agg(F.every("_new").alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's lexicographic maximum of `order_cols`, with nulls lowest, plus any extra aggregates."""
    max_per_key = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_row"), *aggregates
    )
    return max_per_key.select(
        *("_row.*" if column == "_row" else column for column in max_per_key.columns)
    )
