"""Skew-safe joins against a lookup table with one row per key, such as readings with their machine's statistics.

A window partitioned by key would give the same result, but runs each key in a single task, and a hot key may hold a
third of all rows.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import named, sum_or_zero
from sensorframe.sources.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits in `BROADCAST_BYTES`. A larger one is shuffled."""
    return (
        F.broadcast(df)
        if df.agg(sum_or_zero(_row_bytes())).first()[0] <= BROADCAST_BYTES
        else df
    )


class Lookup:
    """A materialized lookup table with one row per key, measured once to choose a safe join strategy.

    If it fits the broadcast threshold, joins need no shuffle. Otherwise only the hot keys are broadcast, as many as
    fit, and the rest use a shuffle join in which no key holds more than a small fraction of the rows. Spark's own skew
    handling relies on compressed size, so it misses a hot key whose rows are nearly identical.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        row_bytes = _row_bytes()
        self.size, self._bytes, self._widest = table.agg(
            F.count("*"), sum_or_zero(row_bytes), F.max(row_bytes)
        ).first()

    def attach_to(
        self, df: DataFrame, how: Literal["inner", "left"] = "inner"
    ) -> DataFrame:
        """Join `df` with the lookup table. Hot keys aren't shuffled, even if null or missing from the table."""
        if self._bytes <= BROADCAST_BYTES:
            return df.join(F.broadcast(self._table), self._keys, how)
        hot_keys = materialize(self._heavy_keys(df))
        hot_lookup = materialize(self._table.join(hot_keys, self._keys, "left_semi"))
        # Wrap the join keys in a struct so that the comparison is null-safe.
        key = F.struct(*self._keys)
        hot_key_structs = broadcast_if_small(hot_keys).select(key.alias("_heavy"))
        hot_df, cold_df = (
            df.join(hot_key_structs, key == F.col("_heavy"), join_type)
            for join_type in ("left_semi", "left_anti")
        )
        return hot_df.join(F.broadcast(hot_lookup), self._keys, how).unionByName(
            cold_df.join(self._table.hint("shuffle_hash"), self._keys, how)
        )

    def _heavy_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys with over 1/n of the rows, where n keys fit in a broadcast. Fewer than n can qualify."""
        max_broadcast_keys = BROADCAST_BYTES // self._widest
        key_counts = materialize(
            df.groupBy(self._keys).agg(F.count("*").alias("_rows"))
        )
        total_rows = key_counts.agg(sum_or_zero("_rows")).first()[0]
        return key_counts.filter(
            F.col("_rows") > total_rows / max(max_broadcast_keys, 1)
        ).drop("_rows")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to the rows with non-null keys, using a `Lookup`. This rescans the input.

    Best suited to large groups, since most rows then avoid a shuffle.
    """
    return Lookup(
        materialize(df.groupBy(*keys).agg(*named(aggregates))), keys
    ).attach_to(df)


def join_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Like `with_group_aggregates`, but as a lazy shuffle join, for when most groups are tiny and a few may be huge.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it. Without the repartition, the
    join would reuse the partitioning of the aggregation and could not be split.
    """
    aggregated = df.groupBy(*keys).agg(*named(aggregates))
    return df.join(aggregated.repartition(F.xxhash64(*keys)).hint("merge"), list(keys))
