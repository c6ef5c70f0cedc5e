"""Upserts into vault tables, with an amortized write volume proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vaultwright.operators.ordering import last_per_key, union_all
from vaultwright.sources.overlay import (
    IS_PRESENT,
    MERGE_NO,
    filter_by_batch_keys,
    pending_table,
)
from vaultwright.sources.tables import Table, WriteResult, materialize
from vaultwright.sources.vault import Snapshot, Transaction

# A table is compacted once its pending rows would exceed this fraction of its base rows. This bounds
# write amplification per merged row and keeps merge-on-read overhead low.
MAX_PENDING_FRACTION = 0.25


def distinct_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows not in ``existing``. Unlike EXCEPT, this deduplicates before the shuffle."""
    flagged = rows.withColumn("_seen", lit(False)).unionByName(
        existing.withColumn("_seen", lit(True))
    )
    return (
        flagged.groupBy(*rows.columns)
        .agg(F.max("_seen").alias("_seen"))
        .where("NOT _seen")
        .drop("_seen")
    )


def detach_files_with_keys(
    transaction: Transaction, table: Table, batch: WriteResult, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Detach the files that contain the batch's keys from a table. Key matching is null-safe.

    Returns the rows that match those keys and the unmatched rows from the same files. The caller
    must append the unmatched rows again.
    """

    def join_batch_keys(stored: DataFrame, how: str) -> DataFrame:
        return filter_by_batch_keys(stored, batch.rows, key, how, batch.count)

    detached = transaction.take_out(
        table, lambda stored: join_batch_keys(stored, "left_semi")
    )
    return join_batch_keys(detached, "left_semi"), join_batch_keys(
        detached, "left_anti"
    )


def read_rows_for_keys(
    snapshot: Snapshot, table: Table, batch: WriteResult, key: Sequence[str]
) -> DataFrame:
    """Read the table's rows that match the batch's keys."""
    return filter_by_batch_keys(
        snapshot.read(table), batch.rows, key, "left_semi", batch.count
    )


def replace_keys(
    transaction: Transaction,
    table: Table,
    batch: WriteResult,
    key: Sequence[str],
    rows: DataFrame,
) -> None:
    """Upsert the single row in ``rows`` for each batch key, and delete batch keys that have no row."""
    pending = pending_table(table)
    rows = table.conform(rows)
    pending_count = transaction.notes.get(pending.name, {"rows": 0})["rows"]
    base_count = (
        transaction.read_as_written(table).count() if transaction.holds(table) else 0
    )
    if pending_count + batch.count > MAX_PENDING_FRACTION * base_count:
        unchanged = filter_by_batch_keys(
            transaction.read(table), batch.rows, key, "left_anti", batch.count
        )
        transaction.replace(table, unchanged.unionByName(rows))
        return
    dfs_by_presence = {True: rows, False: batch.rows.select(*key)}
    candidates = union_all(
        df.withColumn(IS_PRESENT, lit(is_present))
        for is_present, df in dfs_by_presence.items()
    )
    changes = last_per_key(candidates, key, [IS_PRESENT, *rows.drop(*key).columns])
    write_result = transaction.append(
        pending, changes.withColumn(MERGE_NO, lit(pending_count))
    )
    transaction.notes[pending.name] = {
        "key": list(key),
        "rows": pending_count + write_result.count,
    }


def merge_by_key(
    transaction: Transaction,
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    combine: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda stored, updates: updates,
) -> None:
    """Upsert one row per updated key, computed as ``combine(stored rows for those keys, updates)``."""
    if not transaction.holds(table):
        transaction.append(table, combine(table.empty(transaction.spark), updates))
        return
    with materialize(updates, table) as batch:
        if batch.count:
            combined = combine(
                read_rows_for_keys(transaction, table, batch, key), batch.rows
            )
            replace_keys(transaction, table, batch, key, combined)
