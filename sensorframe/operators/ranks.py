"""Exact running totals and order statistics of groups that may be too large for one task.

These operators scan their input more than once, so it should be materialized.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.groups import TASK_ROWS, max_group_size
from sensorframe.sources.scratch import materialize


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add three sums of each column over the rows with the same non-null keys.

    ``<column>_before`` sums the preceding rows and requires a unique ordering. ``<column>_so_far`` also includes the
    current row and its ties. ``<column>_total`` sums the whole group. Groups are range-partitioned across tasks if any
    has more than `task_rows` rows.
    """
    add_totals = (
        _totals_by_group
        if max_group_size(rows, keys) <= task_rows
        else _totals_by_range
    )
    return add_totals(rows, keys, order, columns)


def _totals_by_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "so_far": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{column}_{name}": F.zeroifnull(F.sum(column).over(frames[name]))
            for column in columns
            for name in frames
        }
    )


def _totals_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute running totals per range partition, then offset them by the group's totals in earlier partitions.

    The partitioned rows are materialized because the sampled range boundaries could change on recomputation.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    subtotals = partitioned.groupBy(partition_keys).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    offsets = _totals_by_group(subtotals, keys, ["_range"], columns).select(
        *partition_keys, F.struct("*").alias("_piece")
    )
    totals = {}
    for column in columns:
        offset = F.col(f"_piece.{column}_before")
        totals |= {
            name: offset + F.col(name)
            for name in (f"{column}_before", f"{column}_so_far")
        }
        totals[f"{column}_total"] = F.col(f"_piece.{column}_total")
    local_totals = _totals_by_group(partitioned, partition_keys, order, columns)
    return (
        local_totals.join(offsets.hint("merge"), partition_keys)
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def with_overall_rank(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 1-based global rank in ascending order. The ordering must be unique."""
    ranked = _totals_by_range(
        rows.withColumns({"_all": F.lit(0), "_rows": F.lit(1)}),
        ["_all"],
        order,
        ["_rows"],
    )
    return ranked.select(*rows.columns, F.col("_rows_so_far").alias(output_col))


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each key's ``value_count`` and its values at the named 1-based positions in ascending order.

    Each row of `counts` holds a value and its frequency in `count_col`. Each position is a function of the key's
    total value count.
    """
    total = F.col(f"{count_col}_total")

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col(f"{count_col}_so_far") >= position, F.col(value_col)))

    return (
        running_totals(counts, keys, [value_col], [count_col])
        .groupBy(*keys)
        .agg(
            F.max(total).alias("value_count"),
            *(value_at(fn(total)).alias(name) for name, fn in positions.items()),
        )
    )


def exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return ``value_count`` and ``median`` per key, averaging the two middle values when the count is even."""
    middle_positions = {
        "_lower": lambda n: F.ceil(n / 2),
        "_upper": lambda n: F.floor(n / 2) + 1,
    }
    return order_statistics(
        counts, keys, value_col, count_col, middle_positions
    ).select(
        *keys, "value_count", ((F.col("_lower") + F.col("_upper")) / 2).alias("median")
    )
