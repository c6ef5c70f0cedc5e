"""Purge records that the source deleted by a retention cutoff, and prevent them from being reloaded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vaultwright.functions.hashing import hash_key
from vaultwright.functions.values import is_delete
from vaultwright.maintenance.archive import read_history_since
from vaultwright.model import ACTION, CHANGE_TIME, Hub, VaultModel
from vaultwright.operators.changes import get_latest_versions
from vaultwright.operators.mapping import with_vault_columns
from vaultwright.operators.merge import read_rows_for_keys
from vaultwright.operators.pruning import join_to_batch, prune_to_batch
from vaultwright.operators.skew import lookup
from vaultwright.plans.guards import enforce_key_hash, require_no_partial_load
from vaultwright.plans.ledger import LoadWindow
from vaultwright.plans.load import read_feed_window
from vaultwright.runtime import run_concurrently
from vaultwright.sources.key_index import drop_key_indexes
from vaultwright.sources.tables import Table, WriteResult, materialize
from vaultwright.sources.vault import Snapshot, Transaction, Vault


def purge_deleted(
    vault: Vault, model: VaultModel, deleted_by: datetime
) -> dict[str, int]:
    """Purge keys whose latest version is a delete at or before ``deleted_by``, and return the rows removed per table.

    Rows are deleted from every table that has the key column or the feed's columns, such as the staging,
    quarantine, archive and set-aside tables, and from the satellites of the keys' links. Other hubs and
    reference tables are left intact, since other records may reference their rows. Unparseable export lines
    have no key, so they are not purged.
    """
    key = model.history.key
    parent = model.parent_of(model.history)
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        enforce_key_hash(transaction, model)
        drop_key_indexes(transaction)
        tables = transaction.tables.values()
        key_exprs = {table.name: col(key) for table in tables if key in table.types}
        if isinstance(parent, Hub):
            feed_table_names = [
                table.name
                for table in tables
                if model.feed.types.keys() <= table.types.keys()
            ]
            key_exprs = (
                dict.fromkeys(feed_table_names, hash_key(parent.source, model.key_hash))
                | key_exprs
            )

        latest = get_latest_versions(
            transaction.read(model.table(model.history)), model
        )
        expired = latest.where(
            is_delete(ACTION) & LoadWindow(None, deleted_by).holds(CHANGE_TIME)
        )
        with materialize(expired.select(key).dropna(), "expired_keys") as expired_keys:
            removed_counts = {}
            for link in (
                link
                for link in model.links
                if link.name in key_exprs and link.key != key
            ):
                link_keys = (
                    read_rows_for_keys(
                        transaction, model.table(link), expired_keys, [key]
                    )
                    .select(link.key)
                    .distinct()
                )
                child_table_names = [
                    table.name
                    for table in tables
                    if link.key in table.types and table.name not in key_exprs
                ]
                with materialize(link_keys, "expired_links") as expired_links:
                    removed_counts |= _delete_by_keys(
                        transaction,
                        dict.fromkeys(child_table_names, col(link.key)),
                        expired_links,
                    )
            removed_counts |= _delete_by_keys(transaction, key_exprs, expired_keys)
        note_name = _purge_cutoff_note_name(model)
        transaction.notes[note_name] = max(
            deleted_by.isoformat(), transaction.notes.get(note_name, "")
        )
    return removed_counts


def exclude_purged_rows(
    snapshot: Snapshot, feed: DataFrame, model: VaultModel, window: LoadWindow
) -> DataFrame:
    """Return the feed rows in a window, excluding those that would reinsert a purged record.

    Purged keys aren't stored anywhere, so a row at or before the cutoff is kept only if its key is known
    to have been retained, meaning the vault still has a version of it at or before the cutoff.
    """
    cutoff = snapshot.notes.get(_purge_cutoff_note_name(model))
    rows = read_feed_window(feed, model, window)
    purged_window = LoadWindow.from_text(None, cutoff)
    if not cutoff or purged_window.end <= (window.begin or datetime.min):
        return rows
    key = model.history.key
    pre_cutoff_rows = with_vault_columns(
        rows.where(purged_window.holds(model.change_time)), model
    ).select(*rows.columns, key)
    retained_keys = (
        read_history_since(snapshot, model, purged_window.end)
        .where(purged_window.holds(CHANGE_TIME))
        .select(key)
    )
    retained_rows = lookup(
        pre_cutoff_rows,
        prune_to_batch(retained_keys, pre_cutoff_rows, [key]).distinct(),
        [key],
        "left_semi",
    )
    return rows.where(~purged_window.holds(model.change_time)).unionByName(
        retained_rows.drop(key)
    )


def _delete_by_keys(
    transaction: Transaction, key_exprs: Mapping[str, Column], keys: WriteResult
) -> dict[str, int]:
    """Delete from each table in ``key_exprs`` the rows whose key expression matches one of ``keys``."""

    def delete_rows(table: Table) -> int:
        def join_to_keys(rows: DataFrame, how: str) -> DataFrame:
            keyed = rows.withColumn("_key", key_exprs[table.name])
            return join_to_batch(
                keyed, keys.rows.toDF("_key"), ["_key"], how, keys.count
            )

        detached = transaction.take_out(
            table, lambda stored: join_to_keys(stored, "left_semi")
        )
        transaction.append(table, join_to_keys(detached, "left_anti"))
        return join_to_keys(detached, "left_semi").count()

    return run_concurrently(
        transaction.spark,
        {name: partial(delete_rows, transaction.tables[name]) for name in key_exprs},
    )


def _purge_cutoff_note_name(model: VaultModel) -> str:
    return f"purged:{model.history.name}"
