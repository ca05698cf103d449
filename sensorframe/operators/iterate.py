"""Iterative estimation for many keys at once, where a single key may have too many rows for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from sensorframe.operators.lookup import Lookup
from sensorframe.operators.records import union_by_name
from sensorframe.sources.scratch import materialize


def iterate_per_key(
    df: DataFrame,
    estimates: DataFrame,
    keys: Sequence[str],
    update_estimates: Callable[[DataFrame], DataFrame],
    is_converged: Column,
    max_passes: int,
) -> DataFrame:
    """Update each key's estimate until it converges, and return the final estimates.

    `estimates` has one row per key. `update_estimates` receives the rows joined with their current estimate and
    aggregates them into the next one. `is_converged` must not be null. Converged keys are excluded from later passes,
    and every pass is materialized. `df` is scanned in every pass, so it should be materialized too.
    """
    converged = []
    for _ in range(max_passes + 1):
        estimates = materialize(estimates)
        converged.append(estimates.filter(is_converged))
        pending = Lookup(estimates.filter(~is_converged), keys)
        if pending.size == 0:
            return union_by_name(converged)
        estimates = update_estimates(pending.attach_to(df))
    raise RuntimeError(f"Some estimates weren't final after {max_passes} passes")
