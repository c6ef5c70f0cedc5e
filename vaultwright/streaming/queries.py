"""Predefined streaming queries over a data directory. Each processes all available input and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.plans.transactions import (
    DATABASE_SOURCE,
    DELIVERED_FEED,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from vaultwright.sources.folder import (
    create_empty_vault,
    read_table_stream,
    create_working_vault,
)
from vaultwright.streaming import monitors, replication
from vaultwright.streaming.intake import manifest_table, ingest_lines
from vaultwright.streaming.sink import run_available_now


def stream_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the satellite history from a stream whose changes may arrive out of order."""
    vault = create_empty_vault(spark)
    changes = read_table_stream(spark, data_dir, TRANSACTION_FEED)
    run_available_now(
        replication.revise_history(changes, vault, TRANSACTIONS, DATABASE_SOURCE)
    )
    return vault.read(replication.revised_history_table(TRANSACTIONS))


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source transaction table from its change stream and return its current state."""
    vault = create_empty_vault(spark)
    changes = read_table_stream(spark, data_dir, TRANSACTION_FEED)
    run_available_now(replication.replicate(changes, vault, TRANSACTIONS, "id"))
    return replication.read_replica(vault.snapshot(), TRANSACTIONS)


def stream_hub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction, client and category keys in the change stream that are missing from the hubs."""
    vault = create_working_vault(
        spark, data_dir, map(TRANSACTIONS.table, TRANSACTIONS.hubs)
    )
    run_available_now(
        replication.discover_hub_keys(
            read_table_stream(spark, data_dir, TRANSACTION_FEED), vault, TRANSACTIONS
        )
    )
    return vault.read(replication.NEW_HUB_KEYS)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once change stream and return each change exactly once."""
    vault = create_empty_vault(spark)
    changes = read_table_stream(spark, data_dir, TRANSACTION_FEED)
    run_available_now(replication.deduplicate(changes, vault, TRANSACTIONS))
    return vault.read(replication.deduplicated_table(TRANSACTIONS))


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operation counts, delayed row counts and maximum delivery lag per hour of event time."""
    vault = create_empty_vault(spark)
    run_available_now(
        monitors.count_hourly_changes(
            read_table_stream(spark, data_dir, DELIVERED_FEED), vault
        )
    )
    return vault.read(monitors.HOURLY_CHANGES)


def stream_quick_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that were deleted within a day of being inserted."""
    vault = create_empty_vault(spark)
    run_available_now(
        monitors.detect_quick_deletes(
            read_table_stream(spark, data_dir, TRANSACTION_FEED), vault
        )
    )
    return vault.read(monitors.QUICK_DELETES)
