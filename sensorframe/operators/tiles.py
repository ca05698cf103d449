"""Tiled all-pairs comparison within groups, avoiding both a row per pair and a single task per group."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.lookup import join_group_aggregates
from sensorframe.sources.scratch import materialize


def build_tile_pairs(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_size: int
) -> DataFrame:
    """Hash each group of distinct members into tiles of about `tile_size`, and return one row per tile pair.

    The tiles are the arrays ``left`` and ``right``; ``is_same`` marks a tile paired with itself. Each tile pair has its
    own join key, so a very large group is distributed across all tasks. Single-member groups produce no rows.
    """
    tiles = materialize(
        join_group_aggregates(df, keys, {"size": F.count("*")})
        .filter(F.col("size") > 1)
        .withColumn("n_tiles", F.ceil(F.col("size") / tile_size))
        .withColumn("tile", F.pmod(F.xxhash64(member_col), "n_tiles"))
        .repartition(*keys, "tile")
        .groupBy(*keys, "tile")
        .agg(
            F.first("n_tiles").alias("n_tiles"),
            F.collect_list(member_col).alias("members"),
        )
    )
    tile_id, members = F.col("tile"), F.col("members")
    column_ids = F.sequence(tile_id, F.col("n_tiles") - 1)
    row_ids = F.sequence(F.lit(0), tile_id)
    left = tiles.select(
        *keys,
        tile_id.alias("row"),
        F.explode(column_ids).alias("column"),
        members.alias("left")
    )
    right = tiles.select(
        *keys,
        F.explode(row_ids).alias("row"),
        tile_id.alias("column"),
        members.alias("right")
    )
    pairs = left.join(right.hint("merge"), [*keys, "row", "column"])
    return pairs.select(
        "left", "right", (F.col("row") == F.col("column")).alias("is_same")
    )


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component.

    This reduces the edges found within a tile pair to at most one per member while preserving connectivity.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
