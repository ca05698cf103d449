"""Scratch space in the shared folder set by ``spark.checkpoint.dir``, which survives executor loss.

Each application gets its own subfolder, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sensorframe.sources.files import RunScopedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _current_folder(spark: SparkSession) -> str:
    if scope_path := _scope_folder.get():
        return scope_path
    root = get_scratch_root(spark)
    if root not in _application_folders:
        folder = RunScopedFolder(spark, root, "sensorframe")
        folder.discard_on_exit()
        _application_folders[root] = folder.path
    return _application_folders[root]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for results that are read after the job returns."""
    return RunScopedFolder(spark, _current_folder(spark), label).path


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique path under `parent` (scratch space by default) and delete it on exit, even on error."""
    folder = RunScopedFolder(spark, parent or _current_folder(spark), label)
    try:
        yield folder.path
    finally:
        folder.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free all scratch space allocated in the block on exit, even on error. Long-running applications need this."""
    with temporary_folder(spark, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in scratch space and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the planner accurate size stats.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "rows"))


class ChainMaterializer:
    """Materializes a chain of steps that each depend only on the previous one, retaining just the latest result."""

    def __init__(self, spark: SparkSession):
        self._parent = new_scratch_path(spark, "relay")
        self._latest: RunScopedFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        folder = RunScopedFolder(df.sparkSession, self._parent, "rows")
        materialized_df = _write_and_read_back(df, folder.path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return materialized_df


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
