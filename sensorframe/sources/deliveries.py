"""Helpers for the table of delivered files: ``file_id``, ``folder_date``, ``file_name`` and the text in ``content``.

A file redelivered with the same date and name supersedes the one with a lower id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.measures import LOG, VIBRATION

EXTENSIONS = {LOG: "json", VIBRATION: "csv"}
FILE_KEY = ["folder_date", "file_name"]

# Maximum number of ids to broadcast. At 8 bytes each, this caps the broadcast at tens of megabytes.
BROADCAST_IDS = 2_000_000


def feed_from_extension() -> Column:
    """Map a file's extension to its feed name, or null if the extension is unrecognized."""
    name = F.col("file_name")
    return F.coalesce(
        *(
            F.when(name.endswith(f".{extension}"), feed)
            for feed, extension in EXTENSIONS.items()
        )
    )


def filter_files_by_feed(files: DataFrame, feed: str) -> DataFrame:
    return files.filter(F.col("file_name").endswith(f".{EXTENSIONS[feed]}"))


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the highest ``file_id`` for each date and file name."""
    return files.groupBy(FILE_KEY).agg(F.max("file_id").alias("file_id"))


def current_files(files: DataFrame, for_parsing: bool = True) -> DataFrame:
    """Return the latest version of each file, applying `ensure_min_partitions` if `for_parsing` is set.

    Superseded files are identified from file keys and ids alone. The anti join shuffles file contents only if there
    are too many superseded ids to broadcast.
    """
    superseded_ids = files.select("file_id").join(
        get_latest_file_ids(files), "file_id", "left_anti"
    )
    # Check the total count first: it reads no columns and usually short-circuits the second count.
    can_broadcast = (
        files.count() <= BROADCAST_IDS or superseded_ids.count() <= BROADCAST_IDS
    )
    strategy = "broadcast" if can_broadcast else "shuffle_hash"
    return (ensure_min_partitions(files) if for_parsing else files).join(
        superseded_ids.hint(strategy), "file_id", "left_anti"
    )


def ensure_min_partitions(files: DataFrame) -> DataFrame:
    """Repartition the files if there are fewer partitions than cores, since parsing them is the expensive step."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_id")
        if files.rdd.getNumPartitions() < parallelism
        else files
    )
