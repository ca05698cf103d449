"""Parse raw lines using the declared schemas.

Both parsers take a DataFrame with a ``line`` column and pass its other columns through. They drop non-data lines
and add the raw ``record``, the typed reading columns and ``problem``, the rejection reason (null for valid lines).
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, VariantType

from sensorframe.functions.columns import any_of
from sensorframe.functions.numbers import finite_or_null, is_finite
from sensorframe.functions.times import parse_iso_timestamp
from sensorframe.measures import LOG, LOG_MEASURES, VIB, VIBRATION
from sensorframe.operators.records import with_pushdown_barrier
from sensorframe.schemas import (
    EVENT_TIME,
    LOG_RECORD_SCHEMA,
    MACHINE_ID,
    VIBRATION_RECORD_SCHEMA,
    record,
)

CSV_HEADER = ",".join(VIBRATION_RECORD_SCHEMA.names)

READING_COLUMNS = {
    LOG: (
        EVENT_TIME,
        MACHINE_ID,
        "firmware",
        "protocol",
        *(measure.column for measure in LOG_MEASURES),
    ),
    VIBRATION: (EVENT_TIME, MACHINE_ID, VIB.column),
}

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Infinity literals that only Spark's JSON parser accepts.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")
_RANDOM_NAME = secrets.token_hex(8)

# A field is either fully quoted, with embedded quotes doubled, or doesn't start with a quote.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Stricter than Java's parser, which also accepts hexadecimal numbers and type suffixes such as "1f".
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d+)?|NaN|Inf(?:inity)?) *+\z"
)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per ``line``."""
    return files_df.withColumn("line", F.explode(F.split("content", "\n"))).drop(
        "content"
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines, and strip the carriage return left by CRLF line endings."""
    line = F.col("line")
    stripped = F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)
    starts_non_blank = line >= "!"
    return lines.filter(starts_non_blank | line.rlike(r"[^ \t\r]")).withColumn(
        "line", stripped
    )


def with_json_object(
    lines: DataFrame, text: Column, object_type: DataType
) -> DataFrame:
    """Parse `text` into a ``record`` column, which is null unless the text is exactly one JSON object of `object_type`.

    `from_json` ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    with a sentinel object that must parse as the second element. The sentinel and the array use a random name, so no
    input can forge the sentinel or reopen the array. `object_type` must be a map or have a ``timestamp`` string field
    to hold that name.
    """
    envelope_type = record(
        **{_RANDOM_NAME: ArrayType(object_type)}, unparsed=StringType()
    )
    wrapped = F.concat(
        F.lit(f'{{"{_RANDOM_NAME}":['),
        text,
        F.lit(f',{{"timestamp":"{_RANDOM_NAME}"}}]}}'),
    )
    is_nonstandard = text.contains("I") & _has_nonstandard_infinity(text)
    is_nonstandard &= _has_nonstandard_infinity(
        F.regexp_replace(text, _JSON_STRING_PATTERN, "")
    )
    objects = F.col("record")[_RANDOM_NAME]
    is_fully_parsed = F.isnull("record.unparsed") & (
        F.get(objects, 1)["timestamp"] == _RANDOM_NAME
    )
    parsed_df = with_pushdown_barrier(
        lines,
        "record",
        F.from_json(F.when(~is_nonstandard, wrapped), envelope_type, _JSON_OPTIONS),
    )
    return parsed_df.withColumn("record", F.when(is_fully_parsed, F.get(objects, 0)))


def _has_nonstandard_infinity(text: Column) -> Column:
    return any_of(map(text.contains, _NONSTANDARD_INFINITIES))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse the engine log's JSON Lines. Missing fields are null and unknown fields are ignored."""
    parsed_df = with_json_object(
        drop_blank_lines(lines), F.col("line"), LOG_RECORD_SCHEMA
    )
    metrics = F.col("record.metrics")
    # Spark parses the string "NaN" as a number. To detect quoted values, re-parse only lines with a non-finite metric.
    variant_schema = record(
        metrics=record(**{measure.field: VariantType() for measure in LOG_MEASURES})
    )
    raw_metrics = F.from_json("line", variant_schema)["metrics"]
    has_quoted_metric = any_of(
        F.when(
            ~is_finite(metrics[measure.field]),
            F.schema_of_variant(raw_metrics[measure.field]) == "STRING",
        )
        for measure in LOG_MEASURES
    )
    value_cols = {
        "firmware": F.col("record.metadata.firmware"),
        "protocol": F.col("record.metadata.protocol"),
        **{
            measure.column: finite_or_null(metrics[measure.field])
            for measure in LOG_MEASURES
        },
    }
    return _validate_parsed_lines(
        parsed_df, F.isnull("record") | has_quoted_metric, value_cols
    )


def _with_csv_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add a ``fields`` struct of strings, with empty values as null.

    The struct is null if the line has the wrong field count or invalid quoting. Only lines containing quotes are
    parsed with the full regex, because a plain split is much faster.
    """
    line, parts = F.col("line"), F.col("parts")
    pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(field_names)) + r"\z"

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    regex_tokens = F.array(
        *(
            unquote(F.regexp_extract(line, pattern, group + 1))
            for group in range(len(field_names))
        )
    )
    tokens = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(pattern), regex_tokens
    )
    field_cols = [
        F.nullif(F.get(parts, index), F.lit("")).alias(name)
        for index, name in enumerate(field_names)
    ]
    fields = F.when(F.size(parts) == len(field_names), F.struct(*field_cols))
    return with_pushdown_barrier(
        with_pushdown_barrier(lines, "parts", tokens), "fields", fields
    ).drop("parts")


def parse_vibration_lines(lines: DataFrame) -> DataFrame:
    """Parse the vibration feed's CSV lines, skipping header rows wherever they appear."""
    data_lines_df = drop_blank_lines(
        lines.filter(~F.col("line").isin(CSV_HEADER, f"{CSV_HEADER}\r"))
    )
    fields = F.col("fields")
    typed_record = F.struct(
        *(
            fields[field.name].try_cast(field.dataType).alias(field.name)
            for field in VIBRATION_RECORD_SCHEMA
        )
    )
    parsed_df = with_pushdown_barrier(
        _with_csv_fields(data_lines_df, VIBRATION_RECORD_SCHEMA.names),
        "record",
        typed_record,
    )
    is_malformed = fields.isNull() | ~fields[VIB.field].rlike(_NUMBER_PATTERN)
    return _validate_parsed_lines(
        parsed_df,
        is_malformed,
        {VIB.column: finite_or_null(F.col("record")[VIB.field])},
    ).drop("fields")


def _validate_parsed_lines(
    parsed_df: DataFrame, is_malformed: Column, value_cols: dict[str, Column]
) -> DataFrame:
    machine_id = F.col("record")[MACHINE_ID]
    rejection_reason = (
        F.when(is_malformed, "malformed")
        .when(machine_id.isNull(), "no equipment_id")
        .when(F.isnull(EVENT_TIME), "invalid timestamp")
    )
    timestamped_df = with_pushdown_barrier(
        parsed_df, EVENT_TIME, parse_iso_timestamp("record.timestamp")
    )
    return timestamped_df.withColumns(
        {MACHINE_ID: machine_id, **value_cols, "problem": rejection_reason}
    )


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    return {LOG: parse_log_lines, VIBRATION: parse_vibration_lines}[feed](lines)


def select_valid_readings(
    parsed_df: DataFrame, feed: str, *passthrough_cols: str
) -> DataFrame:
    """Filter to valid lines and select `passthrough_cols` followed by the feed's reading columns."""
    return parsed_df.filter(F.isnull("problem")).select(
        *passthrough_cols, *READING_COLUMNS[feed]
    )


def bad_lines(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Filter to invalid lines and select `passthrough_cols` followed by the raw line and its rejection reason."""
    return parsed_df.filter(F.isnotnull("problem")).select(
        *passthrough_cols, "line", "problem"
    )
