"""Property-based tests for operator invariants."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorframe.operators.fill import forward_fill
from sensorframe.operators.records import flatten, nest_columns
from sensorframe.operators.resample import align_frames
from sensorframe.operators.upsert import get_new_distinct_rows, upsert
from tests import by_hand
from tests.compare import collect_sorted_rows
from tests.tables import create_dataframe

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
values = st.none() | st.floats(-1e6, 1e6)
tables = st.dictionaries(st.integers(0, 9), values)

KEY_VALUE_SCHEMA = "key int, value double"


@hypothesis_settings
@given(st.lists(values, max_size=20))
def test_forward_fill_preserves_non_null_values_and_is_idempotent(spark, series):
    df = create_dataframe(
        spark,
        "key int, time int, value double",
        [(0, *point) for point in enumerate(series)],
    )
    filled_df = forward_fill(df, ["key"], "time", ["value"])
    refilled_df = forward_fill(filled_df, ["key"], "time", ["value"])
    assert (
        collect_sorted_rows(filled_df)
        == collect_sorted_rows(refilled_df)
        == [(0, *point) for point in enumerate(by_hand.carry_forward(series))]
    )


@hypothesis_settings
@given(tables, tables)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, incoming):
    source_df = create_dataframe(spark, KEY_VALUE_SCHEMA, incoming.items())
    upserted_df = upsert(
        create_dataframe(spark, KEY_VALUE_SCHEMA, existing.items()), source_df, ["key"]
    )
    assert (
        collect_sorted_rows(upserted_df)
        == collect_sorted_rows(upsert(upserted_df, source_df, ["key"]))
        == sorted((existing | incoming).items())
    )


@hypothesis_settings
@given(tables, tables)
def test_align_frames_returns_union_of_keys(spark, left, right):
    aligned_df = align_frames(
        [
            create_dataframe(spark, KEY_VALUE_SCHEMA, left.items()),
            create_dataframe(spark, "key int, other double", right.items()),
        ],
        ["key"],
    )
    assert collect_sorted_rows(aligned_df) == [
        (key, left.get(key), right.get(key)) for key in sorted(left | right)
    ]


@hypothesis_settings
@given(tables, tables)
def test_get_new_distinct_rows_matches_set_difference(spark, incoming, existing):
    new_rows_df = get_new_distinct_rows(
        create_dataframe(spark, KEY_VALUE_SCHEMA, [*incoming.items()] * 2),
        create_dataframe(spark, KEY_VALUE_SCHEMA, existing.items()),
    )
    assert collect_sorted_rows(new_rows_df) == sorted(
        incoming.items() - existing.items()
    )


@hypothesis_settings
@given(tables)
def test_nest_and_flatten_round_trip(spark, rows):
    nested_df = nest_columns(
        create_dataframe(spark, KEY_VALUE_SCHEMA, rows.items()),
        {"metrics": {"value": "value"}},
    )
    assert nested_df.columns == ["key", "metrics"]
    assert collect_sorted_rows(flatten(nested_df, ["metrics"])) == sorted(rows.items())
