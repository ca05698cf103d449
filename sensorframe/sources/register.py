"""Filters for the equipment register and maintenance orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.schemas import MACHINE_ID

EQUIPMENT_KINDS = ("excavator", "drill", "crusher")
BREAKDOWN = "breakdown"


def select_machines_with_attribute(
    equipment_df: DataFrame, attribute: str
) -> DataFrame:
    """Select the machine ID and `attribute` for registered machines where that attribute is not null."""
    return equipment_df.filter(F.isnotnull(attribute)).select(MACHINE_ID, attribute)


def filter_valid_stops(orders_df: DataFrame) -> DataFrame:
    """Return the orders that have both a machine ID and a start time."""
    return orders_df.filter(F.isnotnull(MACHINE_ID) & F.isnotnull("started_at"))


def breakdowns(orders_df: DataFrame) -> DataFrame:
    """Return the breakdown orders (unplanned stops) that pass `filter_valid_stops`."""
    return filter_valid_stops(orders_df).filter(F.col("order_type") == BREAKDOWN)
