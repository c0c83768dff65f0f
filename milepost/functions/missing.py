"""Expressions for handling null, NaN and infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import COLUMN_TYPES


def missing(name: str) -> str:
    """Build a non-nullable SQL predicate that is true if the incident column is null, or NaN for a double."""
    return (
        f"({name} IS NULL OR isnan({name}))"
        if COLUMN_TYPES.get(name) == "double"
        else f"({name} IS NULL)"
    )


def is_missing(*names: str) -> Column:
    """Return true if any named column is missing. Unlike ``dropna``, its negation is pushed down to Parquet."""
    return F.expr(" OR ".join(map(missing, names)))


def finite_or_null(name: str) -> str:
    """Build SQL that casts a numeric column to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({name})) < double('Infinity'), double({name}), NULL)"
