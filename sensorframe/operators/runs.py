"""Detect runs of equal values (gaps and islands) in time series of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.blocks import BLOCK, BLOCK_SECONDS, assign_blocks


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    min_length: int = 1,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return the maximal runs of at least `min_length` consecutive equal values. Time gaps don't end a run.

    The input must have one row per key and timestamp, and no null values. The result has the keys, the value,
    ``run_start``, ``run_end``, ``run_length`` and ``next_start``, the timestamp of the first row after the run.
    """
    block_runs = _runs_within_blocks(
        assign_blocks(df, time_col, block_seconds),
        keys,
        time_col,
        value_col,
        min_length,
    )
    return _merge_runs_across_blocks(block_runs, keys, value_col).filter(
        F.col("run_length") >= min_length
    )


def _runs_within_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, min_length: int
) -> DataFrame:
    """Find runs in each block. Interior runs are complete, so they keep their block ID or are dropped if too short."""
    window = Window.partitionBy(BLOCK, *keys).orderBy(time_col)
    flagged = df.select(
        *keys,
        BLOCK,
        time_col,
        value_col,
        F.row_number().over(window).alias("_position"),
        (~F.lag(value_col).over(window).eqNullSafe(F.col(value_col))).alias("_opens"),
        (~F.lead(value_col).over(window).eqNullSafe(F.col(value_col))).alias("_closes"),
        F.lead(time_col).over(window).alias("next_start"),
    )
    is_start = F.col("_opens")
    is_end = F.col("_closes")
    position = F.col("_position")
    endpoints = flagged.filter(is_start | is_end)
    if min_length > 1:
        endpoints = endpoints.filter(
            ~(is_start & is_end & (position > 1) & F.isnotnull("next_start"))
        )

    def at_run_start(column: str):
        return F.when(is_start, F.col(column)).otherwise(F.lag(column).over(window))

    runs = endpoints.withColumns(
        {"run_start": at_run_start(time_col), "_first": at_run_start("_position")}
    ).filter(is_end)
    run_length = position - F.col("_first") + 1
    is_interior = (F.col("_first") > 1) & F.isnotnull("next_start")
    return runs.filter(~is_interior | (run_length >= min_length)).select(
        *keys,
        value_col,
        F.when(is_interior, F.col(BLOCK)).alias("_inner_block"),
        (F.col("_first") == 1).alias("_leads_block"),
        "run_start",
        F.col(time_col).alias("run_end"),
        run_length.alias("run_length"),
        "next_start",
    )


def _merge_runs_across_blocks(
    block_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge runs that span blocks. Only boundary runs, at most two per block, share their key's window partition."""
    window = Window.partitionBy(*keys, "_inner_block").orderBy("run_start")
    is_continuation = F.col("_leads_block") & F.lag(value_col).over(window).eqNullSafe(
        F.col(value_col)
    )
    next_start = F.coalesce("next_start", F.lead("run_start").over(window))
    return (
        block_runs.withColumns({"_opens": ~is_continuation, "next_start": next_start})
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_inner_block", "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            F.max_by("next_start", "run_end").alias("next_start"),
        )
        .drop("_inner_block", "_run")
    )
