"""Audits of delivered files: file status, valid line counts and the observed schema of the JSON logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.measures import LOG
from sensorframe.operators.records import with_pushdown_barrier, union_by_name
from sensorframe.schemas import LOG_RECORD_SCHEMA, LOG_STRUCTS
from sensorframe.sources.deliveries import (
    EXTENSIONS,
    current_files,
    feed_from_extension,
    filter_files_by_feed,
    get_latest_file_ids,
    ensure_min_partitions,
)
from sensorframe.sources.json_members import (
    JSON_OBJECT_TYPE,
    json_type,
    keep_last_per_key,
    add_string_markers,
    strip_string_markers,
)
from sensorframe.sources.lines import (
    drop_blank_lines,
    parse_lines,
    split_lines,
    with_json_object,
)
from sensorframe.sources.tables import read_table

DECLARED_PATHS = [
    *LOG_RECORD_SCHEMA.names,
    *(
        f"{struct}.{name}"
        for struct in LOG_STRUCTS
        for name in LOG_RECORD_SCHEMA[struct].dataType.names
    ),
]


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's feed, status, size and counts of valid and invalid lines.

    Files whose extension matches no feed are marked ``stray`` and are not parsed.
    """
    contents = ensure_min_partitions(files.select("file_id", "file_name", "content"))
    parsed = union_by_name(
        parse_lines(split_lines(filter_files_by_feed(contents, feed)), feed).select(
            "file_id", "problem"
        )
        for feed in EXTENSIONS
    )
    line_counts = parsed.groupBy("file_id").agg(
        F.count_if(F.isnull("problem")).alias("good_lines"),
        F.count("problem").alias("bad_lines"),
    )
    file_metadata = files.select(
        "file_id",
        feed_from_extension().alias("feed"),
        F.octet_length("content").cast("long").alias("size_bytes"),
    )
    is_unknown_feed = F.isnull("feed")
    status = (
        F.when(is_unknown_feed, "stray")
        .when(F.col("is_latest"), "current")
        .otherwise("replaced")
    )
    return (
        file_metadata.join(
            get_latest_file_ids(files).select(
                "file_id", F.lit(True).alias("is_latest")
            ),
            "file_id",
            "left",
        )
        .join(line_counts, "file_id", "left")
        .select(
            "file_id",
            "feed",
            status.alias("file_status"),
            "size_bytes",
            *(
                F.when(~is_unknown_feed, F.zeroifnull(name)).alias(name)
                for name in ("good_lines", "bad_lines")
            ),
        )
    )


def lake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file as ``current``, ``replaced`` or ``stray`` and count its valid and invalid lines."""
    return audit_files(read_table(spark, data_dir, "lake_files"))


def _member_struct(entry: Column, *extra_fields: Column) -> Column:
    return F.struct(
        entry["key"].alias("key"),
        json_type(entry["value"]).alias("json_type"),
        *extra_fields,
    )


def _member_struct_with_children(entry: Column) -> Column:
    nested = F.map_entries(
        F.from_json(
            F.when(entry["value"].startswith("{"), entry["value"]), JSON_OBJECT_TYPE
        )
    )
    return _member_struct(
        entry,
        F.transform(nested, lambda child: _member_struct(child)).alias("children"),
    )


def _count_line_schemas(lines: DataFrame) -> DataFrame:
    """Count lines per date and schema (keys and JSON types, two levels deep)."""
    objects = with_json_object(
        drop_blank_lines(lines), add_string_markers("line"), JSON_OBJECT_TYPE
    ).filter(F.isnotnull("record"))
    line_schemas = with_pushdown_barrier(
        objects,
        "members",
        F.transform(F.map_entries("record"), _member_struct_with_children),
    )
    return line_schemas.groupBy("folder_date", "members").agg(
        F.count("*").alias("line_count")
    )


def _typed_paths(member: Column) -> Column:
    def build_typed_path(*segments: Column) -> Column:
        keys = (strip_string_markers(segment["key"]) for segment in segments)
        return F.struct(
            F.concat_ws(".", *keys).alias("field_path"),
            segments[-1]["json_type"].alias("json_type"),
        )

    child_paths = F.transform(
        keep_last_per_key(member["children"]),
        lambda child: build_typed_path(member, child),
    )
    return F.concat(
        F.array(build_typed_path(member)), F.coalesce(child_paths, F.array())
    )


def count_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines per ``folder_date``, field path and JSON type, and flag the fields declared in the log schema."""
    paths = F.array_distinct(
        F.flatten(F.transform(keep_last_per_key(F.col("members")), _typed_paths))
    )
    return (
        _count_line_schemas(lines)
        .select("folder_date", "line_count", F.inline(paths))
        .groupBy("folder_date", "field_path", "json_type")
        .agg(F.sum("line_count").alias("line_count"))
        .withColumn("is_declared", F.col("field_path").isin(DECLARED_PATHS))
    )


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in each day's raw JSON logs to detect schema drift."""
    files = current_files(
        filter_files_by_feed(read_table(spark, data_dir, "lake_files"), LOG)
    )
    return count_json_fields(split_lines(files.select("folder_date", "content")))
