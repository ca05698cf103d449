"""Exact medians of a time series over many, arbitrarily overlapping time ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.blocks import BLOCK, explode_blocks, assign_blocks
from sensorframe.operators.lookup import Lookup
from sensorframe.operators.ranks import exact_medians, running_totals
from sensorframe.operators.records import union_by_name, unpivot_groups
from sensorframe.sources.scratch import materialize

# Above this many ranges per row, the join fan-out costs more than radix selection.
MAX_OVERLAP = 128

_RANGE_COLUMNS = ["since", "until"]
_BITS_PER_PASS = 7


def range_medians(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_overlap: int = MAX_OVERLAP,
) -> DataFrame:
    """Return ``value_count`` and ``median`` for each key and distinct, non-empty range ``[since, until)``.

    Keys, timestamps and values must be non-null. Rows are joined with the ranges in their time block. Keys whose join
    fan-out would exceed `max_overlap` use radix selection instead.
    """
    keys = list(keys)
    df = df.select(
        *keys, F.col(time_col).alias("time"), F.col(value_col).alias("value")
    )
    ranges = (
        ranges.select(*keys, *_RANGE_COLUMNS)
        .filter(F.col("since") < F.col("until"))
        .distinct()
    )
    hot_keys = (
        explode_blocks(ranges, *_RANGE_COLUMNS)
        .groupBy(*keys, BLOCK)
        .count()
        .filter(F.col("count") > max_overlap)
    )
    if hot_keys.isEmpty():
        return _medians_by_join(df, ranges, keys)
    hot_keys = materialize(hot_keys.select(keys).distinct())
    radix_medians = _medians_by_radix_select(
        df.join(hot_keys, keys, "left_semi"),
        ranges.join(hot_keys, keys, "left_semi"),
        keys,
    )
    return _medians_by_join(
        df, ranges.join(hot_keys, keys, "left_anti"), keys
    ).unionByName(radix_medians)


def _medians_by_join(df: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    block_ranges = (
        explode_blocks(ranges, *_RANGE_COLUMNS)
        .groupBy(*keys, BLOCK)
        .agg(F.collect_list(F.struct(_RANGE_COLUMNS)).alias("ranges"))
    )
    value_counts = (
        Lookup(materialize(block_ranges), [*keys, BLOCK])
        .attach_to(assign_blocks(df, "time"))
        .select(*df.columns, F.inline("ranges"))
        .filter((F.col("time") >= F.col("since")) & (F.col("time") < F.col("until")))
        .groupBy(*keys, *_RANGE_COLUMNS, "value")
        .count()
    )
    return exact_medians(
        materialize(value_counts), [*keys, *_RANGE_COLUMNS], "value", "count"
    )


def _medians_by_radix_select(
    df: DataFrame, ranges: DataFrame, keys: list[str]
) -> DataFrame:
    """Dense-rank each key's values, then find the ranks of each range's two middle values, high bits first."""
    points = materialize(
        df.groupBy(*keys, "time", "value").agg(F.count("*").alias("copies"))
    )
    distinct_values = materialize(
        points.select(*keys, "value", F.lit(1).alias("one")).distinct()
    )
    running_counts = running_totals(distinct_values, keys, ["value"], ["one"])
    value_ranks = materialize(
        running_counts.select(*keys, "value", F.col("one_before").alias("number"))
    )
    points = points.join(value_ranks, [*keys, "value"]).drop("value")

    search_state = ranges.withColumn("middle", F.explode(F.lit([0, 1]))).withColumns(
        {
            "number": F.lit(0).cast("long"),
            "skipped": F.lit(0),
            "value_count": F.lit(None).cast("long"),
        }
    )
    rank_bits = (value_ranks.agg(F.max("number")).first()[0] or 1).bit_length()
    for shift in reversed(range(0, rank_bits, _BITS_PER_PASS)):
        search_state = _select_next_bits(
            search_state,
            points.withColumn("number", F.shiftright("number", shift)),
            keys,
        )
    middle_values = search_state.join(value_ranks, [*keys, "number"])
    return middle_values.groupBy(*keys, *_RANGE_COLUMNS, "value_count").agg(
        F.avg("value").alias("median")
    )


def _select_next_bits(
    search_state: DataFrame, points: DataFrame, keys: list[str]
) -> DataFrame:
    """Extend each search's rank prefix, ``number``; ``skipped`` counts the range's rows with a lower prefix.

    A candidate prefix's row count within a range is the difference between the running counts at the range's bounds,
    so the cost grows with the number of rows plus ranges, rather than with their product.
    """
    min_prefix = F.shiftleft("number", _BITS_PER_PASS)
    candidates = search_state.withColumn(
        "number",
        F.explode(F.sequence(min_prefix, min_prefix + (2**_BITS_PER_PASS - 1))),
    )
    endpoints = unpivot_groups(
        candidates,
        candidates.columns,
        "sign",
        {-1: {"time": "since"}, 1: {"time": "until"}},
    )
    timeline = materialize(union_by_name([endpoints, points])).withColumn(
        "is_point", F.isnull("sign")
    )

    prefix_count = F.col("inside")
    skipped_count = F.col("skipped")
    search_window = Window.partitionBy(*keys, *_RANGE_COLUMNS, "middle")
    target_index = F.floor((F.col("value_count") - 1 + F.col("middle")) / 2)
    return (
        running_totals(timeline, [*keys, "number"], ["time", "is_point"], ["copies"])
        .filter(~F.col("is_point"))
        .groupBy(candidates.columns)
        .agg(F.sum(F.col("sign") * F.col("copies_so_far")).alias("inside"))
        .withColumn(
            "value_count",
            F.coalesce("value_count", F.sum(prefix_count).over(search_window)),
        )
        .withColumn(
            "skipped",
            skipped_count
            + F.sum(prefix_count).over(search_window.orderBy("number"))
            - prefix_count,
        )
        .filter(
            (skipped_count <= target_index)
            & (target_index < skipped_count + prefix_count)
        )
        .drop("inside")
    )
