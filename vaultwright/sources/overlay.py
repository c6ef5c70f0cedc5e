"""Merge-on-read for tables with one row per key: upserts and deletes go to a side table and are applied on read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from vaultwright.operators.ordering import last_per_key
from vaultwright.operators.pruning import join_to_batch
from vaultwright.sources.tables import Table

MERGE_NO, IS_PRESENT = "_merge_no", "_is_present"


def pending_table(table: Table) -> Table:
    """Return the table of pending upserts and deletes. The vault note of the same name stores ``key`` and ``rows``."""
    return table.named(f"{table.name}_pending").plus(
        **{MERGE_NO: "bigint", IS_PRESENT: "boolean"}
    )


def filter_by_batch_keys(
    rows: DataFrame, batch_df: DataFrame, key: Sequence[str], how: str, batch_rows: int
) -> DataFrame:
    """Apply a null-safe semi or anti join against the keys of a batch with a known row count."""
    batch_keys = batch_df.select(struct(*key).alias("_key")).distinct()
    return join_to_batch(
        rows.withColumn("_key", struct(*key)), batch_keys, ["_key"], how, batch_rows
    ).drop("_key")


def apply_pending_changes(
    base_df: DataFrame, pending_df: DataFrame, key: Sequence[str], rows: int
) -> DataFrame:
    """Apply the latest pending upsert or delete for each key to the base rows."""
    latest_df = last_per_key(
        pending_df, key, [MERGE_NO, IS_PRESENT, *base_df.drop(*key).columns]
    )
    unchanged_df = filter_by_batch_keys(base_df, pending_df, key, "left_anti", rows)
    return unchanged_df.unionByName(latest_df.where(IS_PRESENT).select(base_df.columns))
