"""Helpers for parsing JSON objects of unknown schema into strings while preserving each value's JSON type.

In a map of strings, the string "5" and the number 5 are indistinguishable, so a marker space is inserted after every
quote. The parser ignores it outside strings, and only keys and string values end up with a leading space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from sensorframe.functions.columns import ColumnOrName

JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def add_string_markers(json_text: ColumnOrName) -> Column:
    return F.replace(json_text, F.lit('"'), F.lit('" '))


def strip_string_markers(text: Column) -> Column:
    """Restore a key or string value by removing the spaces inserted by `add_string_markers`."""
    return F.replace(F.substr(text, F.lit(2)), F.lit('" '), F.lit('"'))


def json_type(text: Column) -> Column:
    """Return the JSON type of a value parsed from the output of `add_string_markers`."""
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(" "), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def keep_last_per_key(members: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence."""
    keys = members["key"]
    return F.filter(
        members,
        lambda member, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), member["key"]
        ),
    )
