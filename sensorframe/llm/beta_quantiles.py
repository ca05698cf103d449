"""Beta distribution quantiles, for which Spark has no built-in function.

The density of a beta variable's log-odds is smooth and unimodal, however skewed or concentrated the distribution is. A
fixed-size grid, dense at the mode and sparse in the tails, can therefore integrate it for any parameters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName

_GRID = np.linspace(-1, 1, 1025)
_BATCH_ROWS = 256


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, levels: list[float]
) -> np.ndarray:
    """Return a row of quantiles per pair of positive parameters. The CDF at each is within 0.0001 of its level."""
    alpha, beta = alpha[:, None], beta[:, None]
    approx_stddev = np.sqrt(1 / alpha + 1 / beta)
    scale = np.minimum(approx_stddev, 1)
    half_range = 8 * approx_stddev + 20 / np.minimum(alpha, beta)
    edges = np.log(alpha / beta) + scale * np.sinh(
        _GRID * np.arcsinh(half_range / scale)
    )
    bin_widths = np.diff(edges)
    midpoints = (edges[:, :-1] + edges[:, 1:]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * bin_widths
    masses /= masses.sum(axis=1, keepdims=True)
    cdf = np.cumsum(masses, axis=1)
    bin_idx = np.arange(len(edges))[:, None], np.column_stack(
        [(cdf < level).sum(axis=1) for level in levels]
    )
    log_odds = (
        edges[:, 1:][bin_idx]
        - bin_widths[bin_idx] * (cdf[bin_idx] - levels) / masses[bin_idx]
    )
    return np.exp(-np.logaddexp(0, -log_odds))


def beta_bounds(alpha: ColumnOrName, beta: ColumnOrName, credibility: float) -> Column:
    """Return a beta distribution's one-sided credible bounds, ``low`` and ``high``, each at the given credibility."""
    if not 0.5 <= credibility < 1:
        raise ValueError("credibility must be at least 0.5 and less than 1")

    def compute_bounds(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        unique_pairs, inverse_idx = np.unique(
            np.column_stack([alphas, betas]), axis=0, return_inverse=True
        )
        batches = np.split(
            unique_pairs, range(_BATCH_ROWS, len(unique_pairs), _BATCH_ROWS)
        )
        quantiles = np.concatenate(
            [
                beta_quantiles(*batch.T, [1 - credibility, credibility])
                for batch in batches
            ]
        )
        return pa.StructArray.from_arrays(
            list(quantiles[inverse_idx].T), ["low", "high"]
        )

    return F.arrow_udf(compute_bounds, "low double, high double")(alpha, beta)
