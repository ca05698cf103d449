"""Record-level transformations: timestamp parsing, flattening and nesting. None of them requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from sensorframe.functions.columns import ColumnOrName, named
from sensorframe.functions.times import from_utc_ntz, iso_text, parse_iso_timestamp


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown of later filters on it.

    Catalyst inlines a plain column's expression into every filter it pushes down, so a line would be parsed several
    times. It doesn't push those filters below a generator, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def parse_time(
    df: DataFrame, column: str, invalid: Literal["null", "drop", "fail"] = "fail"
) -> DataFrame:
    """Convert a column of ISO 8601 strings, or of TIMESTAMP_NTZ values interpreted as UTC, to timestamps.

    `invalid` controls how malformed strings are handled: set to null, drop the row (nulls too) or fail the job.
    """
    if invalid not in ("null", "drop", "fail"):
        raise ValueError(f"Unknown treatment of invalid times: {invalid!r}")
    match df.schema[column].dataType:
        case StringType() if invalid == "drop":
            df = with_pushdown_barrier(df, column, parse_iso_timestamp(column))
        case StringType():
            df = df.withColumn(
                column, parse_iso_timestamp(column, strict=invalid == "fail")
            )
        case TimestampNTZType():
            df = df.withColumn(column, from_utc_ntz(column))
        case TimestampType():
            pass
        case unsupported_type:
            raise TypeError(
                f"Column {column} holds {unsupported_type.simpleString()}, not times"
            )
    return df.filter(F.col(column).isNotNull()) if invalid == "drop" else df


def flatten(df: DataFrame, struct_cols: Sequence[str]) -> DataFrame:
    """Replace each of the given struct columns with its fields. A null struct yields null fields."""
    if not struct_cols:
        return df
    return df.select(
        *(f"`{name}`.*" if name in struct_cols else f"`{name}`" for name in df.columns)
    )


def nest_columns(
    df: DataFrame, structs: Mapping[str, Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Add struct columns, given as ``{struct: {field: value}}``. Source columns passed by name are dropped."""
    source_cols = [
        value
        for fields in structs.values()
        for value in fields.values()
        if isinstance(value, str)
    ]
    return df.withColumns(
        {name: F.struct(*named(fields)) for name, fields in structs.items()}
    ).drop(*source_cols)


def with_time_keys(df: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC string keys of the data lake layout: ``date_key``, ``hour_label`` (e.g. ``0700``), ``iso_text``."""
    return df.withColumn("iso_text", iso_text(time_col)).select(
        *df.columns,
        F.substring_index("iso_text", "T", 1).alias("date_key"),
        F.concat(F.substring("iso_text", -len("07:05:00Z"), 2), F.lit("00")).alias(
            "hour_label"
        ),
        "iso_text",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    groups: Mapping[object, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot each row into one row per column group, given as ``{label: {name: value}}``."""
    structs = [
        F.struct(F.lit(label).alias(label_col), *named(columns))
        for label, columns in groups.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))
