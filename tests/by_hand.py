"""Naive single-process reference implementations of the algorithms that have no SQL definition."""

import itertools
import statistics

import numpy as np


def carry_forward(values) -> list:
    return list(
        itertools.accumulate(
            values, lambda previous, value: previous if value is None else value
        )
    )


def sigma_clip(values: list[float], max_passes: int = 10) -> tuple:
    """Clip at 3 sigma and return (input count, retained count, passes, retained mean, retained standard deviation)."""
    retained, passes = values, 0
    while (
        passes < max_passes
        and len(retained) > 1
        and (stddev := statistics.stdev(retained)) >= 1e-9
    ):
        mean = statistics.fmean(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        len(retained),
        passes,
        statistics.fmean(retained),
        statistics.stdev(retained) if len(retained) > 1 else None,
    )


def binary_segmentation(points: list[tuple]) -> list[list[tuple]]:
    """Recursively split (time, value) pairs at the change point that most reduces the sum of squared errors (SSE)."""

    def sse(segment: list[tuple]) -> float:
        return np.var([value for _, value in segment]) * len(segment)

    gains = {
        split: sse(points) - sse(points[:split]) - sse(points[split:])
        for split in range(6, len(points) - 5)
    }
    best_gain = max(gains.values(), default=0)
    if best_gain <= 200:
        return [points]
    split = min(split for split, gain in gains.items() if gain >= best_gain - 1e-9)
    return binary_segmentation(points[:split]) + binary_segmentation(points[split:])


def k_means(
    points: np.ndarray, centroids: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final cluster labels and centroids."""
    centroids, labels = centroids.copy(), None
    for _ in range(max_passes):
        previous_labels = labels
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def weibull(
    uncensored: list[float], censored: list[float]
) -> tuple[float | None, float | None]:
    """Return the maximum-likelihood Weibull shape and scale, found by bisection."""
    if len(set(uncensored)) < 2:
        return None, None
    max_duration = max(uncensored + censored)
    durations = np.array(uncensored + censored) / max_duration
    low, high = 1e-6, 1e15
    for _ in range(200):
        shape = np.sqrt(low * high)
        slope = (
            1 / shape
            + np.log(durations[: len(uncensored)]).mean()
            - np.average(np.log(durations), weights=durations**shape)
        )
        low, high = (shape, high) if slope > 0 else (low, shape)
    return float(shape), float(
        max_duration * (np.sum(durations**shape) / len(uncensored)) ** (1 / shape)
    )


def kaplan_meier_cdf(horizon: float, durations, event_observed) -> float:
    """Return the Kaplan-Meier estimate of the probability of an event by `horizon`, allowing for right censoring."""
    durations, event_observed = np.asarray(durations), np.asarray(
        event_observed, dtype=bool
    )
    event_times, counts = np.unique(
        durations[event_observed & (durations <= horizon)], return_counts=True
    )
    return 1 - np.prod(
        [
            1 - count / (durations >= event_time).sum()
            for event_time, count in zip(event_times, counts)
        ]
    )


def area_under_roc(scores, labels) -> float:
    """Return the ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
