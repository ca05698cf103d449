"""Ingest files with an inferred schema, so that new firmware requires no code changes.

Fields are identified by path: a CSV column name or dot-separated JSON keys. Spark's built-in schema inference is
unsuitable here: it fails on keys that differ only in case, treats an empty string as a missing number, and drops an
object's members if the same key holds a scalar on another line.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sensorframe.functions.columns import quoted
from sensorframe.functions.numbers import is_finite
from sensorframe.measures import LOG, VIBRATION
from sensorframe.operators.records import with_pushdown_barrier, union_by_name
from sensorframe.operators.resample import resample
from sensorframe.schemas import EVENT_TIME, MACHINE_ID
from sensorframe.sources.datasets import overwrite_parquet
from sensorframe.sources.json_members import (
    JSON_OBJECT_TYPE,
    json_type,
    keep_last_per_key,
    add_string_markers,
    strip_string_markers,
)
from sensorframe.sources.lake import parse_lake, temporary_lake
from sensorframe.sources.scratch import materialize, new_scratch_path, scratch_scope
from sensorframe.sources.tables import read_table

# Exceeding this many field paths means a logger is using values as keys, which would produce an unusable table.
MAX_FIELDS = 5000

_FIXED_COLUMNS = ["folder_date", EVENT_TIME, MACHINE_ID]


def _field_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("key"), value.alias("value"))


def _json_fields(lines: DataFrame) -> DataFrame:
    """Flatten each JSON ``line`` into ``fields``. Each pass expands one level of the rows that are still nested."""

    def parse_members(parent: Column) -> Column:
        entries = F.map_entries(F.from_json(parent["value"], JSON_OBJECT_TYPE))
        return F.transform(
            entries,
            lambda entry: _field_struct(
                F.concat(parent["key"], strip_string_markers(entry["key"])),
                entry["value"],
            ),
        )

    def as_parent(field: Column) -> Column:
        return _field_struct(F.concat(field["key"], F.lit(".")), field["value"])

    members = F.col("found")
    nested_objects = F.transform(
        F.filter(members, lambda field: json_type(field["value"]) == "object"),
        as_parent,
    )
    pending = lines.withColumns(
        {
            "fields": F.array(),
            "parents": F.array(_field_struct(F.lit(""), add_string_markers("line"))),
        }
    )
    completed = []
    while not completed or not pending.isEmpty():
        expanded = with_pushdown_barrier(
            pending, "found", F.flatten(F.transform("parents", parse_members))
        )
        expanded = with_pushdown_barrier(expanded, "found", keep_last_per_key(members))
        accumulated = expanded.withColumns(
            {"fields": F.concat("fields", members), "parents": nested_objects}
        )
        level = materialize(accumulated.drop("line", "found"))
        completed.append(level.filter(F.size("parents") == 0).drop("parents"))
        pending = level.filter(F.size("parents") > 0)
    return union_by_name(completed)


def _csv_fields(lines: DataFrame) -> DataFrame:
    """Extract ``fields`` from parsed CSV lines, marking non-numeric values as strings."""
    string_columns = {
        name: F.col("record")[name].cast("string")
        for name in lines.schema["record"].dataType.names
    }
    fields = [
        _field_struct(
            F.lit(name),
            F.nvl2(text.try_cast("double"), text, F.concat(F.lit(" "), text)),
        )
        for name, text in string_columns.items()
    ]
    return lines.select(*_FIXED_COLUMNS, F.array(*fields).alias("fields"))


def _types_by_path(records: DataFrame) -> dict[str, set[str]]:
    """Return the non-null value types observed for each field path, sorted by path."""
    types_df = (
        records.select(F.inline("fields"))
        .groupBy("key")
        .agg(F.collect_set(json_type(F.col("value"))))
    )
    rows = types_df.limit(MAX_FIELDS + 1).collect()
    if len(rows) > MAX_FIELDS:
        raise ValueError(f"The lines hold more than {MAX_FIELDS} different fields")
    return {path: set(types) - {"null"} for path, types in sorted(rows)}


def _typed_value(path: str, types: set[str]) -> Column:
    """Extract a field as a double or boolean if all its values have that type, otherwise as a string.

    Objects are rendered as ``{}`` because their members are separate fields.
    """
    reversed_fields = F.reverse("fields")
    text = F.get(
        reversed_fields["value"],
        F.array_position(reversed_fields["key"], path).cast("int") - 1,
    )
    unquoted = F.btrim(text, F.lit('"'))
    if types in ({"number"}, {"boolean"}):
        return unquoted.cast("double" if types == {"number"} else "boolean")
    return (
        F.when(json_type(text) == "string", strip_string_markers(text))
        .when(json_type(text) == "object", "{}")
        .otherwise(F.replace(unquoted, F.lit('" '), F.lit('"')))
    )


def ingest_inferred(
    spark: SparkSession, lake_path: str, feed: str, output_path: str
) -> DataFrame:
    """Overwrite `output_path` with a feed's valid lines, one column per field, and return the stored table.

    Columns are named after their field paths, with underscores appended to resolve case-insensitive collisions. The
    exact ``field_path`` is kept in the column metadata. The table is partitioned by ``folder_date``. Invalid lines and
    unrecognised files are skipped.
    """
    valid_lines = parse_lake(spark, lake_path, feed).filter(F.isnull("problem"))
    with scratch_scope(spark):
        records = (
            _json_fields(valid_lines.select(*_FIXED_COLUMNS, "line"))
            if feed == LOG
            else _csv_fields(valid_lines)
        )
        columns = {name: F.col(name) for name in _FIXED_COLUMNS}
        for path, types in _types_by_path(records).items():
            if path == MACHINE_ID or types == {"object"}:
                continue
            name = path or "_"
            while name.lower() in columns:
                name += "_"
            columns[name.lower()] = _typed_value(path, types).alias(
                name, metadata={"field_path": path}
            )
        return overwrite_parquet(
            records.select(*columns.values()), output_path, "folder_date"
        )


def hourly_field_means(table: DataFrame) -> DataFrame:
    """Count and average the finite values of each numeric field in an inferred table, per machine and hour."""
    numeric_fields = [
        _field_struct(F.lit(field.metadata["field_path"]), F.col(quoted(field.name)))
        for field in table.schema
        if field.dataType == DoubleType()
    ]
    values = table.select(
        MACHINE_ID,
        EVENT_TIME,
        F.inline(
            F.array(*numeric_fields).cast(
                "array<struct<field_path: string, value: double>>"
            )
        ),
    )
    aggregations = {"value_count": F.count("*"), "avg_value": F.avg("value")}
    return resample(
        values.filter(is_finite("value")),
        ["field_path", MACHINE_ID],
        EVENT_TIME,
        aggregations,
    )


def inferred_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of all numeric fields in the delivered files, including those not in the declared schema."""
    output_path = new_scratch_path(spark, "inferred")
    with temporary_lake(read_table(spark, data_dir, "lake_files")) as lake_path:
        tables = {
            feed: ingest_inferred(
                spark, lake_path, feed, posixpath.join(output_path, feed)
            )
            for feed in (LOG, VIBRATION)
        }
    return union_by_name(
        hourly_field_means(table).select(F.lit(feed).alias("feed"), "*")
        for feed, table in tables.items()
    )
