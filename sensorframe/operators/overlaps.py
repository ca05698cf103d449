"""Find overlapping sets within a group, comparing them tile by tile without emitting a row per pair."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.tiles import label_connected_components, build_tile_pairs

TILE_SIZE = 1024

# Compare elements in batches to bound task memory regardless of set size.
_ELEMENT_BATCH_SIZE = 4096


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every left and right set by multiplying their membership matrices."""
    common_elements = pa.array(np.intersect1d(left.flatten(), right.flatten()))

    def build_membership_matrix(sets: pa.ListArray, elements: pa.Array) -> np.ndarray:
        element_indices = (
            pc.index_in(sets.flatten(), elements).fill_null(len(elements)).to_numpy()
        )
        matrix = np.zeros((len(sets), len(elements) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(sets)), pc.list_value_length(sets)), element_indices
        ] = 1
        return matrix[:, :-1]

    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common_elements), _ELEMENT_BATCH_SIZE):
        elements = common_elements[start : start + _ELEMENT_BATCH_SIZE]
        counts += (
            build_membership_matrix(left, elements)
            @ build_membership_matrix(right, elements).T
        )
    return counts


def _compare_tiles(
    left: pa.StructArray, right: pa.StructArray, is_same_tile: bool, min_shared: int
) -> pa.RecordBatch:
    adjacency = (
        _intersection_sizes(left.field("elements"), right.field("elements"))
        >= min_shared
    )
    if is_same_tile:
        np.fill_diagonal(adjacency, False)
    members = left if is_same_tile else pa.concat_arrays([left, right])
    neighbor_weights = [
        adjacency @ right.field("weight").to_numpy(),
        left.field("weight").to_numpy() @ adjacency,
    ]
    left_indices, right_indices = np.nonzero(adjacency)
    roots = label_connected_components(
        len(members), left_indices, right_indices + len(members) - len(right)
    )
    names = members.field("name")
    neighbor_weights = np.concatenate(neighbor_weights)[: len(members)]
    return pa.record_batch(
        {"name": names, "reach": neighbor_weights, "hub": names.take(roots)}
    ).filter(neighbor_weights > 0)


def overlapping_sets(
    sets: DataFrame, keys: Sequence[str], min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Link sets that have the same key and share at least `min_shared` elements.

    Each set has a unique string ``name``, an integer array ``elements`` and a positive integer ``weight``. The result
    has one row per set and tile pair in which it has neighbors: ``reach`` is their total weight, and ``hub`` is the
    root of the set's local connected component. The name-to-hub edges yield the same components as the full overlap
    graph. For a group of n sets, comparisons grow as n^2 and output rows as n^2 / `tile_size`.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (left.values, right.values, is_same.as_py())
                for left, right, is_same in zip(*batch.columns)
            )
            yield pa.concat_batches(
                [_compare_tiles(*pair, min_shared) for pair in pairs]
            )

    members = sets.select(*keys, F.struct("name", "elements", "weight").alias("member"))
    return build_tile_pairs(members, keys, "member", tile_size).mapInArrow(
        compare_batches, "name string, reach long, hub string"
    )
