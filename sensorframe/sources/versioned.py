"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a folder that the same job reads destroys its data. Instead, each write
goes to a new folder and is committed by creating a small manifest that lists the folders in the new version. Readers
see the previous version until the commit, and a failed write is rolled back. Concurrent writers are not supported.

    <root>/data-<random>/date=2026-03-01/part-*.parquet
    <root>/_versions/0000000002.json
    <root>/_views/<name in the catalog>

A run deletes the folders it wrote once no retained version references them. It never deletes folders written by
other runs; `unused_folders` lists those for a retention job.
"""

import dataclasses
import datetime as dt
import json
import posixpath
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.operators.upsert import upsert
from sensorframe.sources.files import Location, RunScopedFolder

CheckFn = Callable[[DataFrame], DataFrame]
# Takes the rows being compacted and their partition dates, and returns the rows to retain.
PruneFn = Callable[[DataFrame, list[dt.date] | None], DataFrame]

# A DataFrame read from a table stays valid until this many further versions have been committed.
RETAINED_VERSIONS = 3

# Per table root, maps each data folder written by this run to its manifest entries that haven't been deleted yet.
_written_by_this_run: defaultdict[str, dict[RunScopedFolder, set[str]]] = defaultdict(
    dict
)


def unchecked(rows: DataFrame) -> DataFrame:
    return rows


class BatchId(NamedTuple):
    """Idempotency key that lets a table detect replayed writes. Numbers must increase monotonically per source."""

    source: str
    number: int = 0


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    batches: dict[str, int] = dataclasses.field(default_factory=dict)
    summaries: dict[str, int] = dataclasses.field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class VersionedTable:
    """A versioned Parquet table stored under `root` and created on first write.

    If `date_expr` (a non-null date expression) is given, the table is partitioned by it and writes rewrite only the
    affected partitions. Writes take an optional `BatchId` and are a no-op if that batch is already committed. `upsert`
    and `fold` evaluate their input more than once, so materialize expensive inputs first.

    `check` is the last transformation applied before writing. If it fails the job, e.g. with `assert_true`, nothing
    is committed. `summary` is an integer aggregate, such as a count, that the manifest of a partitioned table
    records for each folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        date_expr: Column | None = None,
        check: CheckFn = unchecked,
        summary: Column | None = None,
    ):
        self.spark = spark
        self.root = root
        self._date = date_expr
        self._check = check
        self._summary = summary
        self._latest: _Version | None = None

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def holds(self, batch: BatchId) -> bool:
        return self._current().holds(batch)

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `dates`. It stays readable while its version is retained."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table at {self.root}")
        folders = [
            folder
            for folder in version.folders
            if _is_partition_in_dates(dates, folder)
        ]
        return self._read_folders(StructType.fromJson(version.schema), folders)

    def read_or_empty(
        self, template_df: DataFrame, dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the schema of `template_df`."""
        return self.read(dates) if self.exists() else template_df.limit(0)

    def read_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that `rows` would be written to. `rows` must have the table's schema."""
        return self.read(self.dates_of(rows)) if self.exists() else rows.limit(0)

    def dates(self) -> list[dt.date]:
        """Return the table's partition dates in ascending order."""
        return sorted(set(map(_parse_partition_date, self._current().folders)) - {None})

    def dates_of(self, rows: DataFrame) -> list[dt.date] | None:
        """Collect the distinct partition dates of `rows`, or return None if the table is unpartitioned."""
        if self._date is None:
            return None
        return rows.agg(F.collect_set(self._date)).first()[0]

    def summaries(self) -> list[tuple[dt.date, int]]:
        """Return each folder's date and `summary` value, scanning only folders with no summary in the manifest."""
        version = self._current()
        missing = [
            folder for folder in version.folders if folder not in version.summaries
        ]
        computed = (
            self._summarise(StructType.fromJson(version.schema), missing)
            if missing
            else {}
        )
        return [
            (_parse_partition_date(folder), value)
            for folder, value in (version.summaries | computed).items()
        ]

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[dt.date] | None = None,
        batch: BatchId | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the partitions in `dates`. Input rows for other dates are appended.

        `rebalance` shuffles by date to avoid small files. It isn't needed for input that is range-partitioned by time.
        """
        base = self._current()
        if base.holds(batch):
            return
        data_folder = RunScopedFolder(self.spark, self.root, "data")
        manifest = self._manifest(base.number + 1)
        try:
            retained = [
                folder
                for folder in base.folders
                if not _is_partition_in_dates(dates, folder)
            ]
            added = self._write(rows, data_folder, rebalance)
            summaries = {
                folder: base.summaries[folder]
                for folder in retained
                if folder in base.summaries
            }
            if self._summary is not None and added:
                summaries |= self._summarise(rows.schema, added)
            batches = base.batches | ({batch.source: batch.number} if batch else {})
            version = _Version(
                base.number + 1,
                rows.schema.jsonValue(),
                retained + added,
                batches,
                summaries,
            )
            manifest.create_text(json.dumps(dataclasses.asdict(version)))
        except Exception:
            if not manifest.exists() or data_folder.name not in manifest.read_text():
                data_folder.discard()
            raise
        for name in self._views().names():
            if not name.startswith("."):
                self._point_view(name, json.loads((self._views() / name).read_text()))
        _written_by_this_run[self.root][data_folder] = set(added)
        self._expire()

    def append(
        self, rows: DataFrame, batch: BatchId | None = None, rebalance: bool = True
    ) -> None:
        self.replace(rows, dates=(), batch=batch, rebalance=rebalance)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: BatchId | None = None
    ) -> None:
        """Update existing rows that match on `keys` and insert the rest. The keys must determine the partition date."""
        self._rewrite(rows, lambda existing_df: upsert(existing_df, rows, keys), batch)

    def fold(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Union `rows` with the affected partitions, apply `reduce_fn` and overwrite them with the result."""
        self._rewrite(
            rows, lambda existing_df: reduce_fn(existing_df.unionByName(rows)), batch
        )

    def compact(self, max_folders: int = 1, prune_fn: PruneFn | None = None) -> None:
        """Compact partitions spread over more than `max_folders` folders, optionally filtering rows with `prune_fn`."""
        folder_counts = Counter(map(_parse_partition_date, self._current().folders))
        if fragmented_dates := [
            date for date, count in folder_counts.items() if count > max_folders
        ]:
            dates = None if self._date is None else fragmented_dates
            rows = self.read(dates)
            self.replace(prune_fn(rows, dates) if prune_fn else rows, dates)

    def publish_view(self, name: str, columns: Sequence[str] = ()) -> None:
        """Create a view of the table in the session catalog, selecting all columns or the given SQL expressions.

        The definition is stored with the table, so every later commit by any writer points the view at the new version.
        If the table doesn't exist yet, the view is created on the first commit.
        """
        if not re.fullmatch(r"\w+(\.\w+)*", name):
            raise ValueError(
                f"A view's name takes letters, digits, underscores and dots, unlike {name!r}"
            )
        definition = self._views() / name
        if not definition.exists():
            definition.create_text(json.dumps(columns))
        elif definition.read_text() != json.dumps(columns):
            raise FileExistsError(f"The view {name} was published with other columns")
        if self.exists():
            self._point_view(name, columns)

    def unused_folders(self, keep_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List folders used only by versions older than the last `keep_versions`, which a retention job may delete."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        versions = [self._load(number) for number in self._version_numbers()]
        in_use = {
            folder
            for version in versions[-keep_versions:]
            for folder in version.folders
        }
        unused = {folder for version in versions for folder in version.folders} - in_use
        locations = [
            Location(self.spark, self.root, folder) for folder in sorted(unused)
        ]
        return [location.path for location in locations if location.exists()]

    def _views(self) -> Location:
        return Location(self.spark, self.root, "_views")

    def _point_view(self, name: str, columns: Sequence[str]) -> None:
        version = self._current()
        schema = StructType.fromJson(version.schema)
        if version.folders:
            source = f"parquet.`{Location(self.spark, self.root).uri()}/{{{','.join(version.folders)}}}`"
        else:
            typed_nulls = ", ".join(
                f"NULL::{field.dataType.simpleString()} AS `{field.name}`"
                for field in schema
            )
            source = f"(SELECT {typed_nulls} LIMIT 0)"
        select_list = ", ".join(columns or [f"`{field.name}`" for field in schema])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {select_list} FROM {source}"
        )

    def _expire(self) -> None:
        """Delete folders written by this run that no retained version references.

        Manifests are only used to protect folders from deletion, never as a source of paths to delete.
        """
        current_version = self.version()
        if current_version <= RETAINED_VERSIONS:
            return
        retained_versions = range(
            current_version - RETAINED_VERSIONS + 1, current_version + 1
        )
        in_use = {
            folder
            for number in retained_versions
            for folder in self._load(number).folders
        }
        run_outputs = _written_by_this_run[self.root]
        for data_folder, folders in list(run_outputs.items()):
            if not folders & in_use:
                data_folder.discard()
                del run_outputs[data_folder]
                continue
            for folder in folders - in_use:
                data_folder.discard_entry(posixpath.basename(folder))
            folders &= in_use

    def _read_folders(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(posixpath.join(self.root, folder) for folder in folders)
        )

    def _summarise(self, schema: StructType, folders: Sequence[str]) -> dict[str, int]:
        df = self._read_folders(schema, folders)
        folder_col = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        return dict(
            df.withColumn("_folder", folder_col)
            .groupBy("_folder")
            .agg(self._summary)
            .collect()
        )

    def _rewrite(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId | None,
    ) -> None:
        if self._current().holds(batch):
            return
        dates = self.dates_of(rows) if self.exists() else None
        self.replace(merge_fn(self.read_or_empty(rows, dates)), dates, batch)

    def _write(
        self, rows: DataFrame, data_folder: RunScopedFolder, rebalance: bool
    ) -> list[str]:
        if self._date is None:
            self._check(rows).write.parquet(data_folder.path)
            return [data_folder.name]
        output_df = rows.withColumn("date", self._date)
        if rebalance:
            output_df = output_df.hint("rebalance", "date")
        self._check(output_df).write.partitionBy("date").parquet(data_folder.path)
        return [
            f"{data_folder.name}/{name}"
            for name in data_folder.names()
            if name.startswith("date=")
        ]

    def _manifest(self, number: int) -> Location:
        return Location(self.spark, self.root, "_versions", f"{number:010d}.json")

    def _version_numbers(self) -> list[int]:
        names = Location(self.spark, self.root, "_versions").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _load(self, number: int) -> _Version:
        return _Version(**json.loads(self._manifest(number).read_text()))

    def _current(self) -> _Version:
        """Return the latest committed version.

        A stream creates thousands of versions, so manifests are listed once and newer ones are looked up by number.
        """
        if self._latest is None:
            numbers = self._version_numbers()
            self._latest = self._load(numbers[-1]) if numbers else _Version()
        while self._manifest(self._latest.number + 1).exists():
            self._latest = self._load(self._latest.number + 1)
        return self._latest


def _parse_partition_date(folder: str) -> dt.date | None:
    date_str = folder.partition("/date=")[2]
    return dt.date.fromisoformat(date_str) if date_str else None


def _is_partition_in_dates(dates: Collection[dt.date] | None, folder: str) -> bool:
    return dates is None or _parse_partition_date(folder) in dates
