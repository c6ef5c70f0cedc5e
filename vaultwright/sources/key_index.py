"""Bucketed key indexes that let a large batch join to a vault table's keys without shuffling those keys.

An index has one row per key per incremental update, so a hot key cannot skew a bucket. It is derived data: it
tracks which of the table's paths it covers, picks up newly appended ones, and is rebuilt after a table rewrite.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vaultwright.operators.ordering import last_per_key
from vaultwright.runtime import (
    is_small_input,
    get_shuffle_partitions,
    get_sort_partitions,
)
from vaultwright.settings import MAX_FILTER_KEYS
from vaultwright.sources.buckets import append_bucketed, read_bucketed, replace_bucketed
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Transaction

INDEX_SUFFIX = "_key_index"

# Maximum number of files per bucket before they are compacted into one.
MAX_INCREMENTAL_UPDATES = 16


def needs_index(spark: SparkSession, batch_rows: int | None) -> bool:
    """Return whether the batch is known to be too large to broadcast a filter of its keys."""
    return (batch_rows or 0) > MAX_FILTER_KEYS.get(spark)


def read_stored_keys(
    transaction: Transaction,
    table: Table,
    key: str,
    batch_rows: int | None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the keys stored before the transaction, with at least the latest ``order_by`` values of each key.

    Reads from the table if it is small or the batch is small enough for a key filter, otherwise from the index.
    """
    stored_keys = transaction.before.read(table).select(key, *order_by)
    if not needs_index(transaction.spark, batch_rows) or is_small_input(stored_keys):
        return stored_keys
    index = Table(f"{table.name}{INDEX_SUFFIX}", dict(stored_keys.dtypes))
    _refresh_index(transaction, table, index, key, order_by, batch_rows)
    return read_bucketed(transaction, index)


def get_index_bucket_count(
    transaction: Transaction, table: Table, batch_rows: int | None
) -> int:
    """Return the bucket count of the index :func:`read_stored_keys` used for a batch of this size, or 0 if none."""
    index_state = transaction.notes.get(f"{table.name}{INDEX_SUFFIX}")
    return (
        index_state["buckets"]
        if index_state and needs_index(transaction.spark, batch_rows)
        else 0
    )


def drop_key_indexes(transaction: Transaction) -> None:
    """Drop all key indexes. The next large load rebuilds the ones it needs."""
    for table in transaction.tables.values():
        if table.name.endswith(INDEX_SUFFIX):
            transaction.drop(table)


def _refresh_index(
    transaction: Transaction,
    table: Table,
    index: Table,
    key: str,
    order_by: Sequence[str],
    batch_rows: int,
) -> None:
    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            last_per_key(df, [key], order_by) if order_by else df.select(key).distinct()
        )

    def compute_digest(indexed_paths: Sequence[str]) -> str:
        return hashlib.sha256(repr((index.columns, indexed_paths)).encode()).hexdigest()

    spark = transaction.spark
    paths = transaction.before.paths[table.name]
    index_state = transaction.notes.get(
        index.name, {"paths": 0, "digest": None, "buckets": 0}
    )
    # With fewer buckets than shuffle partitions, Spark would shuffle the index rather than the batch.
    num_buckets = max(
        index_state["buckets"],
        get_shuffle_partitions(spark),
        get_sort_partitions(spark, batch_rows),
    )
    if (
        index_state["digest"] != compute_digest(paths[: index_state["paths"]])
        or index_state["buckets"] < num_buckets
    ):
        replace_bucketed(
            transaction,
            index,
            deduplicate(transaction.before.read(table)),
            key,
            num_buckets,
        )
    elif new_paths := paths[index_state["paths"] :]:
        if len(transaction.paths[index.name]) >= MAX_INCREMENTAL_UPDATES:
            replace_bucketed(
                transaction,
                index,
                deduplicate(read_bucketed(transaction, index)),
                key,
                num_buckets,
            )
        append_bucketed(
            transaction, index, deduplicate(table.read_unchecked(spark, new_paths))
        )
    transaction.notes[index.name] = {
        "paths": len(paths),
        "digest": compute_digest(paths),
        "buckets": num_buckets,
    }
