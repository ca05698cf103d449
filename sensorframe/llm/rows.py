"""Schema-agnostic DataFrame helpers for reading text, building document keys, adding columns and sampling a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, as_column


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null struct key that distinguishes documents with duplicate ids. Sorts by ``id``, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.names
    return (
        struct_df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def sample_approx(df: DataFrame, size: int) -> DataFrame:
    """Return a uniform sample of approximately `size` rows, or all rows if there are at most `size`."""
    return df.sample(fraction=min(1.0, size / max(df.count(), 1)), seed=0)
