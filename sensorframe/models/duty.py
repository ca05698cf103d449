"""K-means clustering of hourly pressure and engine speed into light, normal and heavy duty modes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.columns import all_of
from sensorframe.measures import PSI, RPM
from sensorframe.models.levels import in_band_units
from sensorframe.operators.resample import resample
from sensorframe.schemas import EVENT_TIME, MACHINE_ID, WINDOW_START
from sensorframe.sources.feeds import readings
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_table

Centroid = tuple[float, float]

# In band units. Fixed initial centroids, which MLlib's Python API doesn't support, keep cluster IDs stable across runs.
INITIAL_CENTROIDS = ((-1.0, -1.0), (0.0, 0.0), (1.0, 1.0))

_AXES = (PSI, RPM)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    offsets = [(F.col(PSI.name) - psi, F.col(RPM.name) - rpm) for psi, rpm in centroids]
    distances = F.array(*(psi * psi + rpm * rpm for psi, rpm in offsets))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centroids(
    points: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    means = (
        points.groupBy(_nearest_centroid(centroids)).avg(PSI.name, RPM.name).collect()
    )
    means_by_cluster = {cluster_id: (psi, rpm) for cluster_id, psi, rpm in means}
    return [
        means_by_cluster.get(cluster_id, centroid)
        for cluster_id, centroid in enumerate(centroids)
    ]


def cluster_duty(log: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Assign each machine-hour with in-band readings a ``duty_mode`` and that mode's centroid in original units."""
    in_band = readings(log).filter(
        all_of(F.col(axis.column).between(axis.low, axis.high) for axis in _AXES)
    )
    scaled_means = {
        axis.name: in_band_units(axis, F.avg(axis.column)) for axis in _AXES
    }
    points = materialize(resample(in_band, [MACHINE_ID], EVENT_TIME, scaled_means))

    previous_centroids = centroids = list(INITIAL_CENTROIDS)
    for _ in range(max_iterations):
        previous_centroids, centroids = centroids, _update_centroids(points, centroids)
        if centroids == previous_centroids:
            break

    centroid_columns = [
        F.get(
            F.lit([axis.nominal + axis.tolerance * x for x in coords]), "duty_mode"
        ).alias(f"centre_{axis.name}")
        for axis, coords in zip(_AXES, zip(*centroids))
    ]
    assigned = points.withColumn("duty_mode", _nearest_centroid(previous_centroids))
    return assigned.select(MACHINE_ID, WINDOW_START, "duty_mode", *centroid_columns)


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's machine-hours into light, normal and heavy duty modes."""
    return cluster_duty(read_table(spark, data_dir, "sensor_log"))
