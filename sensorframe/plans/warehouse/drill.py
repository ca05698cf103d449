"""A recovery drill that injects one mid-write failure into each stage of the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.numbers import finite_or_null
from sensorframe.plans.warehouse.load import Warehouse, create_scratch_warehouse
from sensorframe.plans.warehouse.refresh import STAGES, Attempt, Refresh
from sensorframe.schemas import MACHINE_ID
from sensorframe.sources.datasets import read_curated
from sensorframe.sources.lake import temporary_lake
from sensorframe.sources.scratch import new_scratch_path, scratch_scope
from sensorframe.sources.tables import read_table, reports_to_dataframe
from sensorframe.sources.versioned import unchecked

STOP_MESSAGE = "Stopped by the recovery drill"


def stop_while_writing(rows: DataFrame) -> DataFrame:
    """Fail a write in progress by adding a failing task scheduled after the data tasks. Used as a write check."""
    failure = F.raise_error(F.lit(STOP_MESSAGE)).cast("string").alias(MACHINE_ID)
    return rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).select(failure),
        allowMissingColumns=True,
    )


def run_recovery_drill(
    spark: SparkSession,
    lake_path: str,
    curated_path: str,
    warehouse_root: str,
    run_id: str,
) -> DataFrame:
    """Run the daily job, failing each stage once, and report the target state visible to readers after each attempt.

    Each attempt simulates a process restart and relies only on state persisted by earlier attempts.
    """
    reports = []
    for check in [stop_while_writing, unchecked] * len(STAGES):
        refresh = Refresh(
            lake_path,
            curated_path,
            Warehouse(spark, warehouse_root, check=check),
            run_id,
        )
        attempt = refresh.attempt_next_stage()
        if attempt is None:
            raise ValueError(f"Run {run_id} had begun before the drill")
        if attempt.error and STOP_MESSAGE not in str(attempt.error):
            raise attempt.error
        reports.append(_build_attempt_report(refresh, attempt))
    return reports_to_dataframe(
        spark,
        reports,
        "stage_name string, attempt int, succeeded boolean, output_rows long, "
        "target_rows long, target_anomalies long, target_temp_sum double",
    )


def _build_attempt_report(refresh: Refresh, attempt: Attempt) -> dict:
    warehouse = refresh.warehouse
    output_readers = {
        "transform": lambda: read_curated(warehouse.spark, refresh.curated_path),
        "stage": warehouse.staging.read,
        "merge": warehouse.target.read,
    }
    target_stats = warehouse.target.read().agg(
        F.count("*").alias("target_rows"),
        F.count_if("is_temp_anomaly").alias("target_anomalies"),
        sum_or_zero(finite_or_null("avg_temp")).alias("target_temp_sum"),
    )
    return {
        "stage_name": attempt.stage,
        "attempt": attempt.number,
        "succeeded": attempt.error is None,
        "output_rows": (
            None if attempt.error else output_readers[attempt.stage]().count()
        ),
        **target_stats.first().asDict(),
    }


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on a scratch warehouse and return each attempt with the resulting target state."""
    with scratch_scope(spark), temporary_lake(
        read_table(spark, data_dir, "lake_files")
    ) as lake_path:
        warehouse = create_scratch_warehouse(spark, data_dir)
        return run_recovery_drill(
            spark,
            lake_path,
            new_scratch_path(spark, "curated"),
            warehouse.root,
            run_id="drill",
        )
