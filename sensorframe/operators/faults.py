"""Deterministic fault injection, for testing gap filling and anomaly detection on real tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.numbers import hashed_uniform

# Dropout probability, spike probability given no dropout, and the range of spike multipliers.
DROPOUT_RATE = 0.01
SPIKE_RATE = 0.02
SPIKE_FACTORS = (2.0, 4.0)


def with_faults(
    df: DataFrame,
    column: str,
    output_col: str,
    row_key: Sequence[str],
    jitter: float,
    dropout_rate: float = DROPOUT_RATE,
    spike_rate: float = SPIKE_RATE,
    seed: int = 0,
    label_col: str = "fault",
) -> DataFrame:
    """Add a copy of `column` with injected faults, rounded to two decimals, and a label with each row's fault type.

    A ``dropout`` nulls the value, a ``spike`` multiplies it, and ``jitter`` shifts it by at most `jitter`. Random draws
    are hashed from the seed, the column name and `row_key`, so results are stable across retries and repartitioning.
    """
    if not (0 <= dropout_rate <= 1 and 0 <= spike_rate <= 1):
        raise ValueError("Fault rates must lie between 0 and 1")
    type_draw = hashed_uniform(seed, f"{column}/kind", *row_key)
    magnitude_draw = hashed_uniform(seed, f"{column}/size", *row_key)
    fault_type = (
        F.when(type_draw < dropout_rate, "dropout")
        .when(type_draw < dropout_rate + (1 - dropout_rate) * spike_rate, "spike")
        .otherwise("jitter")
    )
    min_factor, max_factor = SPIKE_FACTORS
    spiked = F.col(column) * (min_factor + (max_factor - min_factor) * magnitude_draw)
    jittered = F.col(column) + jitter * (2 * magnitude_draw - 1)
    corrupted = F.when(F.col(label_col) == "spike", spiked).when(
        F.col(label_col) == "jitter", jittered
    )
    return df.withColumn(label_col, fault_type).withColumn(
        output_col, F.rint(corrupted * 100) / 100
    )
