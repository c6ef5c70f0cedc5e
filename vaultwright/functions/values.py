"""Null-safe column expressions for change records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

# Change data capture (CDC) operation codes.
INSERT, UPDATE, DELETE = "I", "U", "D"


def is_delete(operation_column: str) -> Column:
    """Return true if the operation is exactly 'D', and false otherwise, including for null."""
    return col(operation_column).eqNullSafe(DELETE)


def is_distinct_from(left: str, right: str) -> Column:
    """Compare two columns for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~col(left).eqNullSafe(col(right))


def explode_changed_attributes(*columns: str) -> Column:
    """Emit an (``attribute_name``, ``old_value``, ``new_value``) row per column that differs from ``previous``."""
    changes = (
        when(
            is_distinct_from(column, f"previous.{column}"),
            struct(
                lit(column).alias("attribute_name"),
                col(f"previous.{column}").cast("string").alias("old_value"),
                col(column).cast("string").alias("new_value"),
            ),
        )
        for column in columns
    )
    return inline(array_compact(array(*changes)))


def to_safe_amount(amount_column: str) -> Column:
    """Cast an amount to bigint and replace null with 0, so it can be negated and summed safely."""
    return coalesce(col(amount_column).cast("bigint"), lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
