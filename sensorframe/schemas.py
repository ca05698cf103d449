"""Schemas for the raw records, input tables and curated dataset, plus column names shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorframe.measures import LOG_MEASURES, MEASURES

MACHINE_ID = "equipment_id"
EVENT_TIME = "event_time"
WINDOW_START = "window_start"
WINDOW_END = "window_end"

_METADATA_FIELDS = {"firmware": StringType(), "protocol": StringType()}
_METRIC_FIELDS = {measure.field: DoubleType() for measure in LOG_MEASURES}
_DELIVERY_FIELDS = {"folder_date": DateType(), "arrived_at": TimestampType()}
_FEATURE_KEY_FIELDS = {
    MACHINE_ID: StringType(),
    WINDOW_START: TimestampType(),
    WINDOW_END: TimestampType(),
}
_FEATURE_VALUE_FIELDS = {
    **{measure.average: DoubleType() for measure in MEASURES},
    "z_score_temp": DoubleType(),
    "is_temp_anomaly": BooleanType(),
}

FEATURE_KEY = tuple(_FEATURE_KEY_FIELDS)
FEATURE_VALUES = tuple(_FEATURE_VALUE_FIELDS)
FEATURE_COLUMNS = (*FEATURE_KEY, *FEATURE_VALUES)


def record(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOG_RECORD_SCHEMA = record(
    timestamp=StringType(),
    equipment_id=StringType(),
    metadata=record(**_METADATA_FIELDS),
    metrics=record(**_METRIC_FIELDS),
)
LOG_STRUCTS = ("metadata", "metrics")

VIBRATION_RECORD_SCHEMA = record(
    timestamp=StringType(), equipment_id=StringType(), vibration_hz=DoubleType()
)

CURATED_SCHEMA = record(
    equipment_id=StringType(),
    time_window=record(start=TimestampType(), end=TimestampType()),
    **_FEATURE_VALUE_FIELDS
)

TABLE_SCHEMAS = {
    "sensor_log": record(
        timestamp=StringType(),
        equipment_id=StringType(),
        **_METADATA_FIELDS,
        **_METRIC_FIELDS,
        **_DELIVERY_FIELDS
    ),
    "vibration_feed": record(
        timestamp=TimestampType(),
        equipment_id=StringType(),
        vibration_hz=DoubleType(),
        **_DELIVERY_FIELDS
    ),
    "lake_files": record(
        file_id=LongType(),
        file_name=StringType(),
        content=StringType(),
        **_DELIVERY_FIELDS
    ),
    "feature_target": record(**_FEATURE_KEY_FIELDS, **_FEATURE_VALUE_FIELDS),
    "curated_snapshots": record(
        run_date=DateType(), **_FEATURE_KEY_FIELDS, **_FEATURE_VALUE_FIELDS
    ),
    "equipment": record(
        equipment_id=StringType(),
        kind=StringType(),
        site_id=LongType(),
        commissioned_on=DateType(),
    ),
    "maintenance_orders": record(
        order_id=LongType(),
        equipment_id=StringType(),
        order_type=StringType(),
        cause=StringType(),
        started_at=TimestampType(),
        ended_at=TimestampType(),
        remark=StringType(),
    ),
}
