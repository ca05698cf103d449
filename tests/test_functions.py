"""Tests for timestamp and numeric column expressions."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorframe.functions.columns import named
from sensorframe.functions.moments import (
    shifted_sums,
    partial_moments,
    pooled_stddev,
    pooled_mean,
)
from sensorframe.functions.numbers import finite_or_null, z_score
from sensorframe.functions.times import (
    HOUR,
    dates_between,
    floor_time,
    iso_text,
    parse_iso_timestamp,
    utc_date,
)
from tests.awkward import INVALID_TIMESTAMP_STRINGS, EDGE_CASE_TIMESTAMPS
from tests.compare import collect_sorted_rows
from tests.tables import at, create_dataframe


def evaluate(spark, expression, data_type: str, values) -> list:
    """Evaluate an expression with the values as column ``x`` and return the results in input order."""
    df = create_dataframe(spark, f"position int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", expression.alias("result"))
        )
    ]


def test_parses_iso_timestamps_with_utc_offsets(spark):
    cases = {
        "2026-03-01T07:05:00Z": at(7, 300),
        "2026-03-01T15:05:00+08:00": at(7, 300),
        "2026-02-28T23:30:00-00:30": at(0),
        "2026-03-01T00:00:00.5Z": at(0, 0.5),
        "2026-03-01T00:00:00.9999999999Z": at(0, 0.999999),
        "2024-02-29T00:00:00Z": dt.datetime(2024, 2, 29, tzinfo=dt.UTC),
    }
    assert evaluate(spark, parse_iso_timestamp("x"), "string", cases) == list(
        cases.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_strings = [
        *INVALID_TIMESTAMP_STRINGS,
        "2026-03-01T10:00:00+25:00",
        "2026-03-01T10:00:00+01:60",
        "٢٠٢٦-03-01T10:00:00Z",
    ]
    assert evaluate(spark, parse_iso_timestamp("x"), "string", invalid_strings) == [
        None
    ] * len(invalid_strings)


def test_strict_parsing_allows_nulls_and_raises_on_invalid_input(spark):
    strict_expr = parse_iso_timestamp("x", strict=True)
    assert evaluate(spark, strict_expr, "string", [None, "2026-03-01T00:00:00Z"]) == [
        None,
        at(0),
    ]
    with pytest.raises(PySparkException, match="Invalid time text: 'no clock'"):
        create_dataframe(spark, "x string", [("no clock",)]).select(
            strict_expr
        ).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Asia/Kolkata"])
def test_time_functions_use_utc_regardless_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})

    def evaluate_edge_cases(expression) -> list:
        return evaluate(spark, expression, "timestamp", EDGE_CASE_TIMESTAMPS)

    assert evaluate_edge_cases(floor_time("x", HOUR)) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert evaluate_edge_cases(utc_date("x")) == [
        ts.date() for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert evaluate_edge_cases(iso_text("x")) == [
        f"{ts:%Y-%m-%dT%H:%M:%SZ}" for ts in EDGE_CASE_TIMESTAMPS
    ]


def test_dates_between_rejects_end_before_start():
    assert len(dates_between(dt.date(2026, 2, 28), dt.date(2026, 3, 1))) == 2
    with pytest.raises(ValueError, match="ends before"):
        dates_between(dt.date(2026, 3, 2), dt.date(2026, 3, 1))


def test_non_finite_values_become_null(spark):
    values = [0.0, -1.7e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("x"), "double", values) == [
        0.0,
        -1.7e308,
        None,
        None,
        None,
        None,
    ]


def test_z_score_is_null_when_stddev_is_null_or_near_zero(spark):
    z_score_expr = z_score(F.lit(80.0), F.lit(85.0), "x")
    assert evaluate(spark, z_score_expr, "double", [2.5, 0.0, 1e-12, None]) == [
        2.0,
        None,
        None,
        None,
    ]


def test_pooled_moments_are_numerically_stable_for_large_values(spark):
    values = [1e9 + offset for offset in (0.0, 0.25, 0.5, 1.0, 1.0, 4.0)]
    df = create_dataframe(spark, "part int, x double", zip([1, 1, 2, 2, 3, 4], values))
    partials_df = (
        df.groupBy("part")
        .agg(*named(partial_moments("x")))
        .withColumns(shifted_sums(F.lit(1e9)))
    )
    count, shifted_sum, shifted_sum_sq = map(
        F.sum, ["part_count", "distance_sum", "square_sum"]
    )
    pooled_stats = partials_df.agg(
        pooled_mean(F.lit(1e9), count, shifted_sum),
        pooled_stddev(count, shifted_sum, shifted_sum_sq),
    ).first()
    assert tuple(pooled_stats) == pytest.approx(
        (statistics.mean(values), statistics.stdev(values)), rel=1e-12
    )
