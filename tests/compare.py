"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import contextlib
import io

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from sensorframe.definitions import sql_definition
from sensorframe.schemas import TABLE_SCHEMAS
from sensorframe.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, sql_definition(query_name))


def select(
    data_dir: str, query_name: str, columns: str, clauses: str = ""
) -> list[tuple]:
    """Return the sorted rows of ``SELECT <columns> FROM (<reference query>) <clauses>``."""
    return _to_tuples(
        run_sql(
            data_dir,
            f"SELECT {columns} FROM ({sql_definition(query_name)}) {clauses} ORDER BY ALL",
        )
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _flatten_and_sort(table: pa.Table) -> pa.Table:
    for field in table.schema:
        if pa.types.is_struct(field.type):
            table = table.append_column(
                f"{field.name} is null", table[field.name].is_null()
            )
    table = table.flatten()
    utc_type = pa.timestamp("us", "UTC")
    normalized_fields = [
        pa.field(
            field.name, utc_type if getattr(field.type, "tz", None) else field.type
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(normalized_fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match. Doubles use a relative and absolute tolerance; NaN is distinct from null."""
    actual, expected = (
        _flatten_and_sort(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()}\n{expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first. Timestamps are timezone-aware."""
    rows = _to_tuples(df.select(*columns or df.columns).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_close_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `collect_sorted_rows(df)` equals `expected`, with doubles within 1e-9 (relative and absolute)."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    assert collect_sorted_rows(df) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


def get_physical_plan(df: DataFrame, executed: bool = False) -> str:
    """Return the physical plan as text. If `executed` is set, run the query and return the final adaptive plan."""
    if executed:
        df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
