"""SQL access to the load job's target and staging tables by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators.records import union_by_name
from sensorframe.plans.warehouse.load import iter_snapshots, create_scratch_warehouse
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import read_table, reports_to_dataframe

_DAILY_STATS_SCHEMA = (
    "run_date date, table_name string, feature_date date, "
    "row_count long, machine_count long, anomaly_count long, mean_temp double"
)

_DAILY_STATS_SQL = """
    SELECT
        :name AS table_name,
        date_from_unix_date(int(floor(unix_seconds(time_window.start) / 86400))) AS feature_date,
        count(*) AS row_count,
        count(DISTINCT equipment_id) AS machine_count,
        count_if(is_temp_anomaly) AS anomaly_count,
        avg(avg_temp) FILTER (WHERE abs(avg_temp) < double('inf')) AS mean_temp
    FROM IDENTIFIER(:name)
    GROUP BY feature_date
"""


def query_daily_stats(spark: SparkSession, table_name: str) -> DataFrame:
    """Query a feature table for its row, machine and anomaly counts and mean temperature per UTC date."""
    return spark.sql(_DAILY_STATS_SQL, args={"name": table_name})


def named_warehouse_tables(
    spark: SparkSession, data_dir: str, target_table: str = "sensor_features"
) -> DataFrame:
    """Load each snapshot and return the daily statistics queried from the target and staging views after each load."""
    table_names = [target_table, f"{target_table}_staging"]
    warehouse = create_scratch_warehouse(spark, data_dir, *table_names)
    warehouse.publish_names()
    reports = [reports_to_dataframe(spark, [], _DAILY_STATS_SCHEMA)]
    for run_date, snapshot in iter_snapshots(
        read_table(spark, data_dir, "curated_snapshots")
    ):
        warehouse.stage(snapshot)
        warehouse.merge()
        daily_stats = union_by_name(
            query_daily_stats(spark, name) for name in table_names
        )
        reports.append(materialize(daily_stats).withColumn("run_date", F.lit(run_date)))
    return union_by_name(reports)
