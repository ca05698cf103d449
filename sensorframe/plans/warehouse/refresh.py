"""Daily ETL job: raw lake -> curated dataset -> staging table -> target table."""

import dataclasses
import json
import logging
import re
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sensorframe.measures import LOG, VIBRATION
from sensorframe.plans.features.hourly import build_features, score_means
from sensorframe.plans.features.totals import means_from_totals
from sensorframe.plans.lake.totals import refresh_cached_totals
from sensorframe.plans.warehouse.load import (
    LoadReport,
    Warehouse,
    create_scratch_warehouse,
)
from sensorframe.schemas import FEATURE_COLUMNS
from sensorframe.sources.datasets import (
    curated_fingerprint,
    read_curated_features,
    write_curated,
)
from sensorframe.sources.files import Location
from sensorframe.sources.lake import read_lake_readings, temporary_lake
from sensorframe.sources.scratch import new_scratch_path, temporary_folder
from sensorframe.sources.tables import read_table

logger = logging.getLogger(__name__)

STAGES = ("transform", "stage", "merge")

# Retry a failed stage once, after five minutes.
MAX_RETRIES = 1
RETRY_DELAY_SECONDS = 300


def build_lake_features(
    spark: SparkSession, lake: str, cache_path: str | None = None
) -> DataFrame:
    """Build the feature table from the entire lake, since scores depend on each machine's full history.

    Using a cache gives the same result, but parses only the date partitions that changed since it was last used.
    """
    if cache_path:
        return score_means(
            means_from_totals(refresh_cached_totals(spark, lake, cache_path))
        ).select(*FEATURE_COLUMNS)
    return build_features(
        read_lake_readings(spark, lake, LOG), read_lake_readings(spark, lake, VIBRATION)
    )


def transform(
    spark: SparkSession, lake: str, curated_path: str, cache_path: str | None = None
) -> None:
    """Overwrite the curated dataset with features built from the lake."""
    write_curated(build_lake_features(spark, lake, cache_path), curated_path)


class RetriesExhausted(RuntimeError):
    """Raised when a stage has used all of its attempts without succeeding."""


class Attempt(NamedTuple):
    stage: str
    number: int
    error: Exception | None = None


@dataclasses.dataclass(frozen=True)
class Refresh:
    """A resumable run of the daily job's three `STAGES`. The target changes only when the last stage completes.

    Progress is checkpointed in the warehouse under `run_id`, before each attempt and after each completed stage.
    Rerunning the same id, even from a new process after a crash, resumes at the first incomplete stage with its
    remaining attempts. A completed stage also records what it wrote. If another load overwrites that output before
    the next stage consumes it, the stage is rerun without using up a retry.
    """

    lake: str
    curated_path: str
    warehouse: Warehouse
    run_id: str
    retries: int = MAX_RETRIES
    cache_path: str | None = None

    def __post_init__(self):
        if not re.fullmatch(r"\w[\w.-]*", self.run_id):
            raise ValueError(
                f"A run id takes letters, digits, dots and dashes, unlike {self.run_id!r}"
            )

    def run(self, retry_delay_seconds: float = RETRY_DELAY_SECONDS) -> LoadReport:
        """Run the remaining stages, retrying failures, and return the load report."""
        while attempt := self.attempt_next_stage():
            if attempt.error is None:
                continue
            if self._failures(attempt.stage) > self.retries:
                raise RetriesExhausted(
                    f"Run {self.run_id} gave up on {attempt.stage}"
                ) from attempt.error
            logger.warning(
                "Run %s will retry %s",
                self.run_id,
                attempt.stage,
                exc_info=attempt.error,
            )
            time.sleep(retry_delay_seconds)
        return LoadReport(**self._outcome("merge"))

    def attempt_next_stage(self) -> Attempt | None:
        """Make one attempt at the stage after the last one with valid output. Return None if the run is complete."""
        stage = self._next_stage()
        if stage is None:
            return None
        checkpoint_dir = self._records(stage)
        attempt_number = 1 + len(self._numbers(stage, "attempt-"))
        if self._failures(stage) > self.retries:
            raise RetriesExhausted(f"Run {self.run_id} has no attempt left for {stage}")
        (checkpoint_dir / f"attempt-{attempt_number}").create_text(
            self.warehouse.spark.sparkContext.applicationId
        )
        logger.info("Run %s: %s, attempt %d", self.run_id, stage, attempt_number)
        try:
            result = self._perform(stage)
        except Exception as error:
            return Attempt(stage, attempt_number, error)
        (checkpoint_dir / f"finished-{attempt_number}").create_text(json.dumps(result))
        return Attempt(stage, attempt_number)

    def _next_stage(self) -> str | None:
        if self._outcome("merge") is not None:
            return None
        if self._outcome("stage") == self.warehouse.staging.version():
            return "merge"
        if self._outcome("transform") == curated_fingerprint(
            self.warehouse.spark, self.curated_path
        ):
            return "stage"
        return "transform"

    def _perform(self, stage: str) -> dict | int | str:
        spark = self.warehouse.spark
        if stage == "merge":
            return dataclasses.asdict(self.warehouse.merge())
        if stage == "stage":
            self.warehouse.stage(read_curated_features(spark, self.curated_path))
            return self.warehouse.staging.version()
        write_curated(
            self.warehouse.check(
                build_lake_features(spark, self.lake, self.cache_path)
            ),
            self.curated_path,
        )
        return curated_fingerprint(spark, self.curated_path)

    def _outcome(self, stage: str) -> dict | int | str | None:
        """Return the `_perform` result of the stage's latest successful attempt, if any."""
        numbers = self._numbers(stage, "finished-")
        return (
            json.loads((self._records(stage) / f"finished-{max(numbers)}").read_text())
            if numbers
            else None
        )

    def _failures(self, stage: str) -> int:
        return len(self._numbers(stage, "attempt-")) - len(
            self._numbers(stage, "finished-")
        )

    def _numbers(self, stage: str, prefix: str) -> list[int]:
        return [
            int(name.removeprefix(prefix))
            for name in self._records(stage).names()
            if name.startswith(prefix)
        ]

    def _records(self, stage: str) -> Location:
        return Location(
            self.warehouse.spark,
            self.warehouse.target.root,
            "_runs",
            self.run_id,
            stage,
        )


def lake_to_curated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job on the delivered JSON and CSV files and return the curated features."""
    curated_path = new_scratch_path(spark, "curated")
    with temporary_lake(read_table(spark, data_dir, "lake_files")) as lake:
        transform(spark, lake, curated_path)
    return read_curated_features(spark, curated_path)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the delivered files and return the target table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with (
        temporary_lake(read_table(spark, data_dir, "lake_files")) as lake,
        temporary_folder(spark, "curated") as curated_path,
    ):
        Refresh(lake, curated_path, warehouse, run_id="query").run(
            retry_delay_seconds=0
        )
    return warehouse.target.read()
