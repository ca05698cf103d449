"""Helpers for building small input tables from synthetic test data."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.schemas import TABLE_SCHEMAS

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


def at(hours: float = 0, seconds: float = 0) -> dt.datetime:
    """Return the timestamp at the given offset from 2026-03-01 00:00 UTC."""
    return START + dt.timedelta(hours=hours, seconds=seconds)


def _make_arrival_metadata(event_time, arrived_at: dt.datetime | None) -> dict:
    sent_at = event_time if isinstance(event_time, dt.datetime) else START
    return {
        "folder_date": sent_at.date(),
        "arrived_at": arrived_at or sent_at + dt.timedelta(hours=1),
    }


def log_row(
    machine,
    event_time,
    temp=None,
    psi=None,
    rpm=None,
    arrived_at=None,
    firmware="v1",
    protocol="CAN",
) -> dict:
    """Build an engine log row. ``event_time`` may be a datetime or an arbitrary string."""
    return {
        "timestamp": (
            event_time.isoformat()
            if isinstance(event_time, dt.datetime)
            else event_time
        ),
        "equipment_id": machine,
        "firmware": firmware,
        "protocol": protocol,
        "engine_temp_c": temp,
        "hydraulic_psi": psi,
        "rpm": rpm,
        **_make_arrival_metadata(event_time, arrived_at),
    }


def vibration_row(machine, event_time, hz=None, arrived_at=None) -> dict:
    return {
        "timestamp": event_time,
        "equipment_id": machine,
        "vibration_hz": hz,
        **_make_arrival_metadata(event_time, arrived_at),
    }


def file_row(
    file_id: int, file_name: str, content: str, day: int = 0, arrived_at=None
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "content": content,
        **_make_arrival_metadata(at(24 * day), arrived_at),
    }


def feature_row(machine, hour: int, temp=None, **extra_columns) -> dict:
    return {
        "equipment_id": machine,
        "window_start": at(hour),
        "window_end": at(hour + 1),
        "avg_temp": temp,
        **extra_columns,
    }


def machine_row(machine: str, kind="drill", site=1) -> dict:
    return {
        "equipment_id": machine,
        "kind": kind,
        "site_id": site,
        "commissioned_on": dt.date(2020, 1, 1),
    }


def order_row(
    order_id: int,
    machine,
    started_at,
    ended_at=None,
    order_type="breakdown",
    cause=None,
) -> dict:
    return {
        "order_id": order_id,
        "equipment_id": machine,
        "order_type": order_type,
        "cause": cause,
        "started_at": started_at,
        "ended_at": ended_at,
    }


def arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows=()) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def create_dataframe(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write all input tables as Parquet and return the directory. Tables are empty unless rows are given."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows.pop(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    assert not rows, f"Unknown tables: {list(rows)}"
    return str(data_dir)
