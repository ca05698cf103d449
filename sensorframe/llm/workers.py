"""Utilities for running Arrow kernels over a text column with bounded memory."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName
from sensorframe.llm.rows import text_or_empty

SLICE_BYTES = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly `SLICE_BYTES`, unless the session already sets a limit.

    The 64 MB default suits narrow rows. With text, each task would hold several off-heap copies of that size.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)


def slice_by_bytes(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Yield contiguous slices, each at most `SLICE_BYTES` larger than its first value. Values are never split."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points, len(values)]):
        yield values[start:stop]


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return slice_by_bytes(texts, pc.binary_length(texts).to_numpy())


def map_texts(
    text: ColumnOrName, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `kernel` to a text column in slices of about 1 MB. Texts are never split, and nulls are passed as empty."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in slice_texts(texts)])

    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_kernel, return_type)(text_or_empty(text))


class PerWorker:
    """Lazily builds an object from broadcast values once per Python worker and reuses it across tasks.

    The values must be of built-in or NumPy types and bounded in size. A new worker rebuilds the object.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *values):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"values": values})

    def get(self):
        worker_state = self._broadcast.value
        if "built" not in worker_state:
            # Free objects built by earlier jobs so that a worker never holds two sets of caches.
            gc.collect()
            worker_state["built"] = self._build(*worker_state["values"])
        return worker_state["built"]
