"""Test operators against brute-force references. Small block sizes and task limits force many splits per series."""

import datetime as dt
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from sensorframe.operators.asof import asof_join, band_join
from sensorframe.operators.blocks import with_next_time
from sensorframe.operators.clipping import sigma_clip
from sensorframe.operators.faults import with_faults
from sensorframe.operators.fill import forward_fill, forward_fill_in_blocks
from sensorframe.operators.graph import connected_components
from sensorframe.operators.grid import expand_to_grid
from sensorframe.operators.groups import TASK_ROWS
from sensorframe.operators.iterate import iterate_per_key
from sensorframe.operators.lookup import Lookup
from sensorframe.operators.range_medians import range_medians
from sensorframe.operators.ranks import exact_medians, running_totals, with_overall_rank
from sensorframe.operators.records import parse_time
from sensorframe.operators.runs import value_runs
from sensorframe.operators.scores import with_peer_baselines
from sensorframe.operators.series import rolling_median
from sensorframe.operators.smoothing import exponential_smoothing, floored_running_sums
from sensorframe.operators.spans import merge_spans, build_slot_spans
from tests import by_hand
from tests.compare import assert_close_rows, collect_sorted_rows
from tests.tables import at, create_dataframe

POINTS_SCHEMA = "key string, time timestamp, value double"
KEY = ["key"]


def random_series(
    seed: int, values=(1.0, 1.0, 1.0, 2.0, 7.5)
) -> dict[str, list[tuple]]:
    """Generate irregularly spaced (time, value) points for three keys: a long, a short and a single-point series."""
    rng = random.Random(seed)

    def generate_points(length: int) -> list[tuple]:
        seconds = itertools.accumulate(
            rng.choice([1e-6, 1, 1, 2, 5, 10, 10, 45]) for _ in range(length)
        )
        return [(at(0, second), rng.choice(values)) for second in seconds]

    return {
        "hot": generate_points(900),
        "short": generate_points(25),
        "single": generate_points(1),
    }


def series_to_dataframe(
    spark, series: dict[str, list[tuple]], schema: str = POINTS_SCHEMA
):
    return create_dataframe(
        spark,
        schema,
        [(key, *point) for key, points in series.items() for point in reversed(points)],
    )


def seconds_apart(left_time: dt.datetime, right_time: dt.datetime) -> float:
    return abs((left_time - right_time).total_seconds())


def test_forward_fill_propagates_values_across_blocks(spark):
    series = random_series(1, [None] * 12 + [1.0, 2.0, 3.0])
    expected = []
    for key, points in series.items():
        times, values = zip(*points)
        expected += [
            (key, time, value)
            for time, value in zip(times, by_hand.carry_forward(values))
        ]
    df = series_to_dataframe(spark, series)
    assert collect_sorted_rows(forward_fill(df, KEY, "time", ["value"])) == expected
    assert (
        collect_sorted_rows(
            forward_fill_in_blocks(df, KEY, "time", ["value"], block_seconds=20)
        )
        == expected
    )


def test_with_next_time_skips_empty_blocks(spark):
    series = random_series(2)
    expected = [
        (key, time, next_time)
        for key, points in series.items()
        for time, next_time in itertools.pairwise([*(time for time, _ in points), None])
    ]
    assert (
        collect_sorted_rows(
            with_next_time(series_to_dataframe(spark, series), KEY, "time", "next", 10),
            "key",
            "time",
            "next",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_length", "block_seconds"), [(1, 7), (1, 100), (4, 7), (4, 100)]
)
def test_value_runs_are_merged_across_blocks(spark, min_length, block_seconds):
    series, expected = random_series(3), []
    for key, points in series.items():
        runs = [
            list(run) for _, run in itertools.groupby(points, lambda point: point[1])
        ]
        for run, next_run in itertools.pairwise([*runs, [(None,)]]):
            if len(run) >= min_length:
                expected.append(
                    (key, run[0][0], run[-1][0], run[0][1], len(run), next_run[0][0])
                )
    runs = value_runs(
        series_to_dataframe(spark, series),
        KEY,
        "time",
        "value",
        min_length,
        block_seconds,
    )
    assert (
        collect_sorted_rows(
            runs, "key", "run_start", "run_end", "value", "run_length", "next_start"
        )
        == expected
    )


@pytest.mark.parametrize("block_seconds", [4, 60])
def test_asof_join_matches_latest_row_within_tolerance(spark, block_seconds):
    left, right = random_series(4), random_series(5)
    right["short"], right["single"] = left["short"][::2], []
    expected = []
    for key, points in left.items():
        for time, value in points:
            candidates = [
                point
                for point in right[key]
                if point[0] <= time and seconds_apart(point[0], time) <= 10
            ]
            expected.append((key, time, value, *max(candidates, default=(None, None))))
    right_df = series_to_dataframe(
        spark, right, "key string, logged timestamp, state double"
    )
    assert (
        collect_sorted_rows(
            asof_join(
                series_to_dataframe(spark, left),
                right_df,
                KEY,
                "time",
                "logged",
                10,
                block_seconds,
            )
        )
        == expected
    )


def test_band_join_returns_each_pair_within_tolerance_once(spark):
    series = random_series(6)
    expected = [
        (key, left_time, right_time)
        for key, points in series.items()
        for (left_time, _), (right_time, _) in itertools.product(points, points)
        if seconds_apart(left_time, right_time) <= 10
    ]
    right_df = series_to_dataframe(
        spark, series, "key string, other timestamp, other_value double"
    )
    joined_df = band_join(
        series_to_dataframe(spark, series), right_df, KEY, "time", "other", 10
    )
    assert collect_sorted_rows(joined_df, "key", "time", "other") == expected


def test_spans_split_only_when_gap_exceeds_threshold(spark):
    series, expected = random_series(7), []
    for key, points in series.items():
        spans = [[points[0][0]]]
        for (previous_time, _), (time, _) in itertools.pairwise(points):
            if seconds_apart(previous_time, time) > 10:
                spans.append([])
            spans[-1].append(time)
        expected += [(key, span[0], span[-1], len(span)) for span in spans]
    slots_df = build_slot_spans(
        series_to_dataframe(spark, series), KEY, "time", 10, {"rows": F.count("*")}
    )
    assert (
        collect_sorted_rows(merge_spans(slots_df, KEY, 10, {"rows": F.sum("rows")}))
        == expected
    )


@pytest.mark.parametrize("block_seconds", [8, 86400])
def test_rolling_median_across_block_and_batch_boundaries(spark, block_seconds):
    series = random_series(8, [float(value) for value in range(50)])
    expected = [
        (
            key,
            time,
            value,
            statistics.median(
                other_value
                for other_time, other_value in points
                if seconds_apart(time, other_time) <= 15
            ),
        )
        for key, points in series.items()
        for time, value in points
    ]
    medians_df = rolling_median(
        series_to_dataframe(spark, series),
        KEY,
        "time",
        "value",
        "median",
        15,
        block_seconds,
    )
    assert collect_sorted_rows(medians_df) == expected


@pytest.mark.parametrize("weight", [0.001, 0.2, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    series, expected = random_series(9), []
    for key, points in series.items():
        levels = itertools.accumulate(
            (value for _, value in points), lambda acc, x: acc + weight * (x - acc)
        )
        expected += [(key, *point, level) for point, level in zip(points, levels)]
    assert_close_rows(
        exponential_smoothing(
            series_to_dataframe(spark, series), KEY, "time", "value", "level", weight
        ),
        expected,
    )


def test_floored_running_sums_match_recurrence(spark):
    series = random_series(10, [-3.0, -0.5, 1.0, 2.25])
    expected = []
    for key, points in series.items():
        sums = itertools.accumulate(
            (value for _, value in points), lambda acc, x: max(0.0, acc + x), initial=0
        )
        expected += [
            (key, *point, total) for point, total in zip(points, list(sums)[1:])
        ]
    assert (
        collect_sorted_rows(
            floored_running_sums(
                series_to_dataframe(spark, series), KEY, "time", {"sum": F.col("value")}
            )
        )
        == expected
    )


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 10])
def test_running_totals_with_and_without_group_splitting(spark, many_tasks, task_rows):
    series = random_series(11)
    df = series_to_dataframe(spark, series)
    expected_by_time = []
    expected_by_value = []
    for key, points in series.items():
        values = [value for _, value in points]
        expected_by_time += [
            (key, time, sum(values[:index]), sum(values))
            for index, (time, _) in enumerate(points)
        ]
        expected_by_value += [
            (key, time, sum(other for other in values if other <= value))
            for time, value in points
        ]
    totals_by_time_df = running_totals(df, KEY, ["time"], ["value"], task_rows)
    assert (
        collect_sorted_rows(
            totals_by_time_df, "key", "time", "value_before", "value_total"
        )
        == expected_by_time
    )
    totals_with_ties_df = running_totals(df, KEY, ["value"], ["value"], task_rows)
    assert (
        collect_sorted_rows(totals_with_ties_df, "key", "time", "value_so_far")
        == expected_by_value
    )


def test_overall_rank_is_consecutive_across_range_partitions(spark, many_tasks):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("number"))
    assert collect_sorted_rows(with_overall_rank(df, ["number"], "rank")) == [
        (number, number + 1) for number in range(1000)
    ]


def test_exact_medians_from_value_counts(spark):
    counts = [
        ("even", 1.0, 2),
        ("even", 4.0, 1),
        ("even", 9.0, 1),
        ("odd", -1.0, 1),
        ("odd", 2.0, 2),
        ("one", 5.0, 1),
    ]
    medians_df = exact_medians(
        create_dataframe(spark, "key string, value double, copies long", counts),
        KEY,
        "value",
        "copies",
    )
    assert collect_sorted_rows(medians_df) == [
        ("even", 4, 2.5),
        ("odd", 3, 2.0),
        ("one", 1, 5.0),
    ]


@pytest.mark.parametrize(
    "max_overlap", [0, 20, 1000], ids=["searched", "mixed", "joined"]
)
def test_medians_of_overlapping_ranges(spark, max_overlap):
    rng = random.Random(14)
    series = random_series(14, [value / 4 for value in range(-200, 200)])
    series["hot"] += rng.sample(series["hot"], 300)
    ranges = {
        ("hot", at(-2), at(-1)),
        ("hot", at(1), at(0)),
        ("single", at(0), at(1)),
        ("unknown", at(0), at(1)),
    }
    for key, count in [("hot", 80), ("short", 10)]:
        ranges |= {
            (key, *sorted(time for time, _ in rng.choices(series[key], k=2)))
            for _ in range(count)
        }
    expected = [
        (key, start, end, len(values), statistics.median(values))
        for key, start, end in sorted(ranges)
        if (
            values := [
                value for time, value in series.get(key, []) if start <= time < end
            ]
        )
    ]
    ranges_df = create_dataframe(
        spark, "key string, since timestamp, until timestamp", [*ranges] * 2
    )
    assert (
        collect_sorted_rows(
            range_medians(
                series_to_dataframe(spark, series),
                ranges_df,
                KEY,
                "time",
                "value",
                max_overlap,
            )
        )
        == expected
    )


def test_sigma_clipping(spark):
    rng = random.Random(12)
    groups = {
        "constant": [47.3] * 40,
        "constant but one": [47.3] * 40 + [190.0],
        "endless tail": [50.0 + rng.random() for _ in range(60)]
        + [50.0 + 10.0**power for power in range(1, 9)],
        "single": [3.0],
        "spiky": [
            round(rng.gauss(50, 3) * rng.choice([1] * 30 + [0, 3]), 2)
            for _ in range(1500)
        ],
    }
    df = create_dataframe(
        spark,
        "key string, hz double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, *by_hand.sigma_clip(values, max_passes=4))
        for key, values in groups.items()
    ]
    assert {row[3] for row in expected} >= {0, 1, 4}
    assert_close_rows(sigma_clip(df, KEY, "hz", 3.0, 4), expected)


def test_iterate_per_key_raises_on_non_convergence(spark):
    df = create_dataframe(spark, "key string", [("a",)])

    def count_by_key(joined_df):
        return joined_df.groupBy("key").count()

    with pytest.raises(RuntimeError, match="after 1 passes"):
        iterate_per_key(
            df, count_by_key(df), KEY, count_by_key, F.col("count") > 1, max_passes=1
        )


def test_peer_stddev_is_numerically_stable_with_extreme_outlier(spark):
    groups = {
        "alone": [1.0],
        "equal": [0.1] * 4,
        "one huge": [50.1, 50.1, 50.1, 1e9],
        "spread": [1.0, 2.0, 4.0, 8.0],
    }
    expected = []
    for key, values in groups.items():
        for index, value in enumerate(values):
            peers = values[:index] + values[index + 1 :]
            peer_stats = (
                (statistics.mean(peers), statistics.stdev(peers))
                if peers
                else (None, None)
            )
            expected.append((key, value, len(peers), *peer_stats))
    df = create_dataframe(
        spark,
        "key string, hz double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert_close_rows(with_peer_baselines(df, KEY, "hz"), expected)


@pytest.mark.parametrize("budget_bytes", [1, 200, 1_000_000])
def test_lookup_result_is_independent_of_broadcast_threshold(
    spark, monkeypatch, budget_bytes
):
    monkeypatch.setattr("sensorframe.operators.lookup.BROADCAST_BYTES", budget_bytes)
    keys = [0] * 100 + list(range(200))
    squares = {key: key * key for key in range(300) if key != 7}
    lookup = Lookup(
        create_dataframe(spark, "key int, square long", squares.items()), KEY
    )
    joined_df = lookup.attach_to(
        create_dataframe(spark, "key int", [(key,) for key in [*keys, None]])
    )
    assert collect_sorted_rows(joined_df) == [
        (key, squares[key]) for key in keys if key in squares
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(13).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (150, 100),
        (999, 999),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_dataframe(spark, "one int, other int", edges))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("seconds", "ticks"), [(0, 0), (-5, 0), (1, 1), (14, 2), (15, 3), (7 * 2050, 2050)]
)
def test_grid_includes_start_and_excludes_end(spark, seconds, ticks):
    grid_df = expand_to_grid(
        create_dataframe(spark, "key string", [("a",), ("b",)]),
        at(0),
        at(0, seconds),
        7,
    )
    assert collect_sorted_rows(grid_df) == [
        (key, tick, at(0, 7 * tick)) for key in "ab" for tick in range(ticks)
    ]


def test_parse_time_treats_timestamp_ntz_as_utc(spark):
    df = create_dataframe(
        spark, "time timestamp_ntz", [(dt.datetime(2026, 3, 8, 2, 30),), (None,)]
    )
    assert collect_sorted_rows(parse_time(df, "time", "drop")) == [
        (dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.UTC),)
    ]


@pytest.mark.parametrize(
    ("error", "misuse"),
    [
        (ValueError, lambda df: expand_to_grid(df, at(0), at(1), 0)),
        (ValueError, lambda df: expand_to_grid(df, dt.datetime(2026, 3, 1), at(1), 60)),
        (
            ValueError,
            lambda df: exponential_smoothing(df, KEY, "time", "value", "level", 1.0),
        ),
        (
            ValueError,
            lambda df: with_faults(df, "value", "faulty", KEY, 1.0, spike_rate=2.0),
        ),
        (ValueError, lambda df: parse_time(df, "time", "skip")),
        (TypeError, lambda df: parse_time(df, "value")),
    ],
)
def test_rejects_invalid_arguments(spark, error, misuse):
    with pytest.raises(error):
        misuse(create_dataframe(spark, POINTS_SCHEMA, []))
