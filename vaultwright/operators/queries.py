"""Example queries that demonstrate the load operators on a data folder without writing to a vault."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from vaultwright.model import ROW_HASH
from vaultwright.operators import mapping
from vaultwright.operators.changes import (
    change_timeline,
    get_latest_versions,
    rank_versions,
)
from vaultwright.plans.transactions import (
    DATABASE_SOURCE,
    DELIVERED_FEED,
    HISTORY,
    HISTORY_TABLE,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from vaultwright.runtime import repartition_small_input
from vaultwright.sources.folder import read_table

# Placeholder for the previous row hash on a key's first change.
NO_PREVIOUS_HASH = "0"

ROW_IMAGE = tuple(
    column for column in TRANSACTION_FEED.columns if column not in ("id", "stamp")
)

# The transactions model with every attribute in the row hash, and timestamp ties broken by arrival time.
ALL_ATTRIBUTES_MODEL = replace(
    TRANSACTIONS,
    feed=DELIVERED_FEED,
    sequence="arrived_at",
    satellites=(replace(HISTORY, attributes=ROW_IMAGE),),
    tracked=ROW_IMAGE,
    prehashed=(),
    delimited=True,
)


def map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business keys, hash keys and row hash of every change log record."""
    feed_df = repartition_small_input(
        read_table(spark, data_dir, TRANSACTION_FEED), "stamp"
    )
    return mapping.map_changes(feed_df, TRANSACTIONS, DATABASE_SOURCE)


def drop_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's numbered change history, excluding no-op log records."""
    timeline = change_timeline(
        read_table(spark, data_dir, TRANSACTION_FEED), TRANSACTIONS, "id"
    )
    changes_df = timeline.first_of_runs(ROW_HASH).numbered("change_no").rows
    previous_hash = coalesce(f"previous.{ROW_HASH}", lit(NO_PREVIOUS_HASH)).alias(
        "prev_row_hash"
    )
    return changes_df.select(
        "id",
        "change_no",
        "stamp",
        "operation",
        "client_id",
        "amount",
        ROW_HASH,
        previous_hash,
    )


def changes_all_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's numbered history, tracking all attributes including client, category and subtype."""
    feed_df = read_table(spark, data_dir, DELIVERED_FEED).dropna(subset=["id"])
    changes_df = (
        change_timeline(feed_df, ALL_ATTRIBUTES_MODEL, "id")
        .first_of_runs(ROW_HASH)
        .numbered("change_no")
        .rows
    )
    return changes_df.select(*TRANSACTION_FEED.columns, "change_no", ROW_HASH)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest satellite row and version count of every transaction, including deleted ones."""
    return get_latest_versions(
        read_table(spark, data_dir, HISTORY_TABLE),
        TRANSACTIONS,
        version_count=count("*"),
    )


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each transaction's distinct stored versions from newest to oldest."""
    return rank_versions(read_table(spark, data_dir, HISTORY_TABLE), TRANSACTIONS)
