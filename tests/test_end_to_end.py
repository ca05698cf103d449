"""End-to-end test: generate synthetic readings on a time grid, inject faults, export them and load the warehouse."""

import pytest
from pyspark.sql import functions as F

from sensorframe.measures import FEED_MEASURES, LOG, SAMPLING_SECONDS, VIBRATION
from sensorframe.operators.faults import with_faults
from sensorframe.operators.grid import expand_to_grid
from sensorframe.plans.lake.export import export_feed
from sensorframe.plans.warehouse.load import Warehouse
from sensorframe.plans.warehouse.refresh import Refresh
from tests.tables import at, create_dataframe


def synthetic_feed(machines_df, feed: str, seed: int):
    readings_df = expand_to_grid(
        machines_df, at(0), at(72), SAMPLING_SECONDS[feed]
    ).withColumnRenamed("tick_time", "timestamp")
    for measure in FEED_MEASURES[feed]:
        nominal_df = readings_df.withColumn(measure.field, F.lit(measure.nominal))
        key_columns = ["equipment_id", "timestamp"]
        readings_df = with_faults(
            nominal_df,
            measure.field,
            measure.field,
            key_columns,
            measure.tolerance,
            seed=seed,
        )
    return readings_df


def test_refresh_inserts_new_rows_and_updates_redelivered_rows(spark, tmp_path):
    machines_df = create_dataframe(
        spark,
        "equipment_id string, firmware string, protocol string",
        zip("ABC", "123", "xyz"),
    )
    lake_path = str(tmp_path / "lake")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    means = []
    for seed, expected_inserts in [(1, 216), (2, 0)]:
        row_counts = [
            export_feed(
                synthetic_feed(machines_df, feed, seed), feed, lake_path
            ).count()
            for feed in (LOG, VIBRATION)
        ]
        assert row_counts == [3 * 72 * 60, 3 * 72 * 360]
        report = Refresh(
            lake_path, str(tmp_path / "curated"), warehouse, f"run-{seed}", retries=0
        ).run()
        assert (report.rows_staged, report.rows_inserted, report.target_rows) == (
            216,
            expected_inserts,
            216,
        )
        means.append(
            tuple(
                warehouse.target.read().agg(F.avg("avg_temp"), F.avg("avg_vib")).first()
            )
        )
    # 2% of values are spikes averaging three times the nominal value, which raises the mean by 4%.
    assert means == [pytest.approx((85 * 1.04, 50 * 1.04), rel=0.01)] * 2
    assert means[0] != means[1]
