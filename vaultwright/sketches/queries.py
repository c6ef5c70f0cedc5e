"""Predefined approximate queries over a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vaultwright.functions.hashing import hash_key
from vaultwright.plans.transactions import (
    DELIVERED_FEED,
    TRANSACTION_FEED,
    TRANSACTION_HUB,
    TRANSACTIONS,
)
from vaultwright.sketches import estimates
from vaultwright.sketches.key_filter import build_key_filter, probe_key_filter
from vaultwright.sources.folder import (
    create_empty_vault,
    read_table,
    create_working_vault,
)

KEY_COLUMNS = ("id", "client_id", "product_category", "product_company")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions and clients per day, per month and overall from persisted daily sketches."""
    key_columns = {"approx_transactions": "id", "approx_clients": "client_id"}
    daily_sketches_df = estimates.daily_key_sketches(
        read_table(spark, data_dir, TRANSACTION_FEED), "stamp", key_columns
    )
    return estimates.estimate_distinct_keys_by_period(
        create_empty_vault(spark).save("daily_key_sketches", daily_sketches_df)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys in the change log that would skew a load or a table's distribution."""
    return estimates.find_frequent_values(
        read_table(spark, data_dir, TRANSACTION_FEED), KEY_COLUMNS, share
    )


def approx_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    permilles: Sequence[int] = (500, 900, 950, 990, 999),
) -> DataFrame:
    """Estimate monthly quantiles of the lag between a change and its arrival, for sizing the load lookback window."""
    feed_df = read_table(spark, data_dir, DELIVERED_FEED)
    return estimates.estimate_arrival_lag_quantiles(
        feed_df, "stamp", "arrived_at", permilles
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transaction in the change log as possibly in the hub or definitely new, using a Bloom filter."""
    hub = TRANSACTIONS.table(TRANSACTION_HUB)
    vault = create_working_vault(spark, data_dir, [hub])
    build_key_filter(vault, hub)
    ids_df = (
        read_table(spark, data_dir, TRANSACTION_FEED).select("id").dropna().distinct()
    )
    return probe_key_filter(
        vault.snapshot(), hub, ids_df.withColumn(TRANSACTION_HUB.key, hash_key("id"))
    )
