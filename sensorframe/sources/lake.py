"""Read and write the raw lake: JSON Lines and CSV files in ``date=yyyy-MM-dd`` partitions.

Readers support two layouts: shared partitions (``<lake>/date=...``) and per-feed ones (``<lake>/<feed>/date=...``).
They select a feed's files by extension and list only the partitions in the requested date range.
"""

import datetime as dt
import posixpath
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from sensorframe.measures import LOG, VIBRATION
from sensorframe.operators.records import union_by_name
from sensorframe.schemas import LOG_RECORD_SCHEMA, VIBRATION_RECORD_SCHEMA, record
from sensorframe.sources.datasets import open_files_per_task, create_overwrite_writer
from sensorframe.sources.deliveries import (
    EXTENSIONS,
    current_files,
    feed_from_extension,
)
from sensorframe.sources.files import Location
from sensorframe.sources.lines import select_valid_readings, parse_lines
from sensorframe.sources.scratch import temporary_folder

DateRange = tuple[dt.date, dt.date]

_DATE_FOLDER_PATTERN = re.compile(r"date=\d{4}-\d\d-\d\d")
_LINE_SCHEMA = record(line=StringType())
_RECORD_SCHEMAS = {LOG: LOG_RECORD_SCHEMA, VIBRATION: VIBRATION_RECORD_SCHEMA}
_FORMAT_OPTIONS = {
    LOG: {"ignoreNullFields": False},
    VIBRATION: {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_RENAME_THREADS = 16
_OPEN_FILES = 128
# Gzip files and CSV that may contain quoted line breaks aren't splittable, so each file is read by a single task.
_RECORDS_PER_FILE = 2_000_000


def read_lake_records(
    spark: SparkSession,
    lake: str,
    feed: str,
    dates: DateRange | None = None,
    infer_schema: bool = False,
    **options,
) -> DataFrame:
    """Read a feed's raw records, with ``folder_date``, using Spark's built-in JSON or CSV source and `options`.

    This is the fastest way to read trusted files. A line that doesn't match the schema fails the job unless `mode` is
    overridden, but the source misses some malformed input that `parse_lake` reports, such as a second record on a line.
    Inferring the schema instead of using the declared one picks up new fields, at the cost of a second pass.
    """
    options = {"mode": "FAILFAST", **_FORMAT_OPTIONS[feed], **options}
    reader = spark.read.format(EXTENSIONS[feed]).options(**options)
    reader = (
        reader.option("inferSchema", True)
        if infer_schema
        else reader.schema(_RECORD_SCHEMAS[feed])
    )
    records = _read_folders(spark, reader, _RECORD_SCHEMAS[feed], lake, feed, dates)
    # Spark doesn't validate pruned columns. Filter on all of them so that every query sees the same rows.
    return records.dropna(
        how="all", subset=[name for name in records.columns if name != "folder_date"]
    )


def parse_lake(
    spark: SparkSession, lake: str, feed: str, dates: DateRange | None = None
) -> DataFrame:
    """Parse a feed with `parse_lines`, returning both valid and invalid lines with ``folder_date``."""
    reader = spark.read.format("text").schema(_LINE_SCHEMA).option("lineSep", "\n")
    return parse_lines(
        _read_folders(spark, reader, _LINE_SCHEMA, lake, feed, dates), feed
    )


def read_lake_readings(
    spark: SparkSession, lake: str, feed: str, dates: DateRange | None = None
) -> DataFrame:
    """Read a feed's typed readings, with ``folder_date``, skipping invalid lines and unrecognized files."""
    return select_valid_readings(
        parse_lake(spark, lake, feed, dates), feed, "folder_date"
    )


def stream_lake_readings(spark: SparkSession, lake: str, feed: str) -> DataFrame:
    """Stream typed readings from a feed's valid lines as files arrive. Overwritten files aren't reprocessed."""
    reader = (
        spark.readStream.format("text").schema(_LINE_SCHEMA).option("lineSep", "\n")
    )
    lines = reader.load(
        posixpath.join(lake, f"{{date=*,{feed}/date=*}}"),
        pathGlobFilter=_file_pattern(feed),
    )
    return select_valid_readings(parse_lines(lines, feed), feed)


def folder_fingerprints(spark: SparkSession, lake: str) -> dict[dt.date, int]:
    """Hash the paths, sizes and modification times of both feeds' files per date, without opening any file."""
    metadata_schema = record(
        path=StringType(), length=LongType(), modificationTime=TimestampType()
    )
    reader = spark.read.format("binaryFile")
    files = union_by_name(
        _read_folders(spark, reader, metadata_schema, lake, feed, None)
        for feed in EXTENSIONS
    )
    return dict(
        files.groupBy("folder_date")
        .agg(F.bit_xor(F.xxhash64(*metadata_schema.names)))
        .collect()
    )


def _file_pattern(feed: str) -> str:
    """Return a glob for a feed's plain files and gzip exports, excluding other gzip files such as archived deliveries."""
    return f"{{*.{EXTENSIONS[feed]},part-*.{EXTENSIONS[feed]}.gz}}"


def _read_folders(
    spark: SparkSession,
    reader: DataFrameReader,
    schema: StructType,
    lake: str,
    feed: str,
    dates: DateRange | None,
) -> DataFrame:
    if not Location(spark, lake).exists():
        raise FileNotFoundError(f"No lake at {lake}")
    first_partition, last_partition = (
        f"date={date}" for date in dates or (dt.date.min, dt.date.max)
    )
    reader = reader.option("pathGlobFilter", _file_pattern(feed))
    layout_dfs = []
    for root in (lake, posixpath.join(lake, feed)):
        partitions = [
            name
            for name in Location(spark, root).names()
            if _DATE_FOLDER_PATTERN.fullmatch(name)
        ]
        if paths := [
            posixpath.join(root, name)
            for name in partitions
            if first_partition <= name <= last_partition
        ]:
            layout_dfs.append(reader.option("basePath", root).load(paths))
    # Spark infers no partition column when the folders contain no files for this feed.
    matched_dfs = [df for df in layout_dfs if "date" in df.columns]
    df = (
        union_by_name(matched_dfs)
        if matched_dfs
        else spark.createDataFrame([], schema).limit(0).withColumn("date", F.lit(None))
    )
    return df.withColumn("folder_date", F.col("date").cast("date")).drop("date")


def write_lake_records(
    records: DataFrame, lake: str, feed: str, compress: bool = False
) -> None:
    """Overwrite a feed's files under ``<lake>/<feed>`` with `records`, partitioned by ``folder_date``.

    JSON keeps null fields and every CSV file has a header. The other feed's files are never touched. With `compress`
    the output is gzipped, which takes a fraction of the space; the lake's readers support both forms.

    File-backed records are written without a shuffle, since Spark has already sized their input partitions by bytes,
    so only the output is written to disk. Other records may be partitioned arbitrarily and are rebalanced first.
    """
    output_df = records.select(
        *_RECORD_SCHEMAS[feed].names, F.col("folder_date").alias("date")
    )
    root = posixpath.join(lake, feed)
    writer = create_overwrite_writer(
        output_df, root, "date", rebalance=not records.inputFiles()
    ).format(EXTENSIONS[feed])
    if compress:
        writer = writer.options(**_GZIP_OPTIONS)
    with open_files_per_task(records.sparkSession, _OPEN_FILES):
        writer.options(
            maxRecordsPerFile=_RECORDS_PER_FILE, **_FORMAT_OPTIONS[feed]
        ).save(root)


def land_deliveries(files: DataFrame, lake: str) -> None:
    """Write the latest version of each delivered file to a new lake whose date partitions hold both formats.

    Small files are compacted by date and format, since hourly files per machine would take longer to list and open
    than to parse. Spark picks the number of output files from the data size; they are then renamed to get their
    feed's extension.
    """
    spark = files.sparkSession
    root = Location(spark, lake)
    if root.names():
        raise FileExistsError(f"Refusing to land files in {lake}: it isn't empty")
    contents = current_files(
        files.filter(feed_from_extension().isNotNull()), for_parsing=False
    ).select(
        feed_from_extension().alias("feed"),
        F.col("folder_date").alias("date"),
        "content",
    )
    with temporary_folder(
        spark, "_landing", parent=lake
    ) as landing_path, ThreadPoolExecutor(_RENAME_THREADS) as pool:
        contents.hint("rebalance", "feed", "date").write.partitionBy(
            "feed", "date"
        ).text(landing_path, compression="none")
        futures = []
        for feed, extension in EXTENSIONS.items():
            feed_dir = Location(spark, landing_path, f"feed={feed}")
            for partition in feed_dir.names():
                source, target = feed_dir / partition, root / partition
                target.make_folder()
                for index, name in enumerate(source.names()):
                    futures.append(
                        pool.submit(
                            (source / name).move_to,
                            target / f"{feed}_{index:05d}.{extension}",
                        )
                    )
        for future in futures:
            future.result()


@contextmanager
def temporary_lake(files: DataFrame) -> Iterator[str]:
    """Land the delivered files in a scratch lake and yield its path. The lake is deleted on exit, even on error."""
    with temporary_folder(files.sparkSession, "lake") as lake:
        land_deliveries(files, lake)
        yield lake
