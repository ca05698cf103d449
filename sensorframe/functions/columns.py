"""Small helpers for building and naming columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def null_count(columns: Iterable[ColumnOrName]) -> Column:
    """Count the nulls across the given columns in each row."""
    return sum_of(F.isnull(column).cast("int") for column in columns)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
