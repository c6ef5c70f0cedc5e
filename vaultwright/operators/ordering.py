"""Order-dependent operators. Sorting is ascending, with nulls first and strings compared by code point."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, struct, when


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order`` columns of the last row per key, along with any additional aggregates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _select_row_per_key(rows, key, F.max(struct(*order)), aggregates)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key; see :func:`last_per_key`."""
    return _select_row_per_key(rows, key, F.min(struct(*order)), aggregates)


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], selector: Column, aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(selector.alias("_chosen"), *agg_exprs)
        .select(*key, "_chosen.*", *aggregates)
    )


def with_sorted_position(
    rows: DataFrame, output_col: str, value: Column, array_col: str, max_length: int
) -> DataFrame:
    """Add a column counting the elements of a sorted array that are less than or equal to ``value``.

    The array must have at most ``max_length`` elements. The binary search is unrolled into one projection
    per step, which keeps it in generated code.
    """
    rows = rows.withColumns({"_sought": value, output_col: lit(0)})
    position = col(output_col)
    for power in reversed(range(max_length.bit_length())):
        probe = position + (1 << power)
        rows = rows.withColumn(
            output_col,
            when(get(array_col, probe - 1) <= col("_sought"), probe).otherwise(
                position
            ),
        )
    # The explode blocks predicate pushdown: later filters would triple in size with each projection they crossed.
    return rows.drop("_sought").withColumn(output_col, explode(array(position)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
