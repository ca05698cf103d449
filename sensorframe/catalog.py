"""Registry of streaming jobs and queries. A query is a public function ``(spark, data_dir) -> DataFrame``."""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorframe import models, plans, streaming
from sensorframe.streaming.aggregates import HourlyVibration, LatestState, LiveFeatures
from sensorframe.streaming.alerts import RunningZScore, SilenceAlerts
from sensorframe.streaming.events import JointSpikes, OverheatSpells
from sensorframe.streaming.ingest import LakeIngest, VibrationDedupe
from sensorframe.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "lake_ingest": LakeIngest,
    "dedupe_vibration": VibrationDedupe,
    "feature_upsert": LiveFeatures,
    "hourly_vibration": HourlyVibration,
    "latest_machine_state": LatestState,
    "running_zscore": RunningZScore,
    "silence_alerts": SilenceAlerts,
    "overheat_spells": OverheatSpells,
    "joint_spikes": JointSpikes,
}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


@functools.cache
def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in module order."""
    return {
        name: query
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, query in inspect.getmembers(
            importlib.import_module(module.name), _is_query
        )
    }
