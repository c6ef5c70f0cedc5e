"""Approximate distinct counts, frequent values and quantiles of a change log, each in one pass with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    trunc,
)

from vaultwright.functions.hashing import as_text
from vaultwright.functions.times import to_calendar_date, micros_between
from vaultwright.functions.values import total
from vaultwright.operators.ordering import union_all

# HyperLogLog with 2^15 registers: at most 32 KB, and a standard error of 0.6%.
REGISTER_BITS = 15

# A frequent-items sketch tracking m values has a count error below 3 / m of the total row count.
FREQUENT_ITEMS_ERROR = 3

# A KLL sketch of this size has a rank error of about 0.015%.
QUANTILE_SKETCH_SIZE = 20_000

MERGE_GROUPS = 256


def daily_key_sketches(
    feed_df: DataFrame, time_column: str, key_columns: Mapping[str, str]
) -> DataFrame:
    """Return a daily ``row_count`` and one HLL sketch per entry of ``key_columns`` (output name to source column)."""
    sketches = [
        hll_sketch_agg(column, REGISTER_BITS).alias(name)
        for name, column in key_columns.items()
    ]
    return (
        feed_df.dropna(subset=[time_column])
        .groupBy(to_calendar_date(time_column).alias("day"))
        .agg(count("*").alias("row_count"), *sketches)
    )


def estimate_distinct_keys_by_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per day, per month and overall, using only the daily sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name, dtype in daily_sketches_df.dtypes
        if dtype == "binary"
    ]

    def aggregate_by_grain(grain: str, *period_columns: Column) -> DataFrame:
        grouped = daily_sketches_df.groupBy(
            *(start.alias("period_start") for start in period_columns)
        )
        return grouped.agg(total("row_count").alias("row_count"), *estimates).select(
            lit(grain).alias("grain"), "*"
        )

    return union_all(
        [
            aggregate_by_grain("day", col("day")),
            aggregate_by_grain("month", trunc("day", "month")),
            aggregate_by_grain("all"),
        ]
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``share`` of the rows.

    Less frequent values may also be returned, but none with a frequency below ``share / 2``.
    """
    max_items_tracked = math.ceil(8 * FREQUENT_ITEMS_ERROR / share)
    top_k = math.ceil(2 / share)
    strings_df = df.select(*(as_text(column).alias(column) for column in columns))
    unpivoted_df = strings_df.unpivot([], columns, "column_name", "value")
    partial_sketches_df = unpivoted_df.groupBy("column_name", _merge_group()).agg(
        expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("leaders"),
        F.sum("rows").alias("total_rows"),
    )
    top_values_df = merged_df.select(
        "column_name", inline("leaders").alias("key_value", "approx_rows"), "total_rows"
    )
    return top_values_df.where(
        isnotnull("key_value")
        & (col("approx_rows") >= col("total_rows") * share * 0.75)
    )


def estimate_arrival_lag_quantiles(
    feed_df: DataFrame, time_column: str, arrival_column: str, permilles: Sequence[int]
) -> DataFrame:
    """Estimate arrival lag quantiles per month of change time. Each is an observed value, not an interpolation."""
    lag = micros_between(col(time_column), col(arrival_column))
    month = trunc(to_calendar_date(time_column), "month").alias("month_start")
    partial_sketches_df = (
        feed_df.dropna(subset=[time_column])
        .groupBy(month, _merge_group())
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint(lag, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    monthly_df = partial_sketches_df.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        kll_sketch_get_quantile_bigint(
            merged_sketch, lit([permille / 1000 for permille in permilles])
        ).alias("lags"),
    )
    permille_lag_pairs = arrays_zip(lit(list(permilles)), "lags")
    quantiles_df = monthly_df.select(
        "*", inline(permille_lag_pairs).alias("permille", "lag_micros")
    )
    return quantiles_df.select("month_start", "permille", "row_count", "lag_micros")


def _merge_group() -> Column:
    """Return a grouping key for two-stage aggregation, so that no single task merges every partition's sketch."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
