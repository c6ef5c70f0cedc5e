"""Migrate a vault's hash keys to another hash function, using only the vault's own tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from vaultwright.functions.hashing import MD5
from vaultwright.maintenance.archive import archive_table
from vaultwright.model import Hub, Link, ModelError, Reference, VaultModel
from vaultwright.operators.mapping import compute_hash_key
from vaultwright.operators.skew import salted_join
from vaultwright.plans.guards import (
    KEY_HASH_NOTE,
    enforce_hash_definitions,
    fingerprint_note,
    require_no_partial_load,
)
from vaultwright.runtime import run_concurrently
from vaultwright.sources.key_index import drop_key_indexes
from vaultwright.sources.overlay import pending_table
from vaultwright.sources.tables import Table, materialize
from vaultwright.sources.vault import FILE, ROW_IN_FILE, Vault

REASON = "reason"


def untraced_table(table: Table) -> Table:
    """Return the quarantine table for rows whose keys couldn't be migrated. These rows keep their old keys."""
    return Table(f"{table.name}_untraced", {**table.types, REASON: "string"})


def with_key_hash(model: VaultModel, key_hash: str) -> VaultModel:
    """Return the model to use after :func:`rekey`. Source values replace tracked keys, so row hashes don't change."""
    value_columns = {hub.key: hub.business_key for hub in model.hubs}
    value_columns |= {
        ref.key: ref.hashed[0] for ref in model.references if len(ref.hashed) == 1
    }
    tracked_keys = [
        target.key
        for target in (*model.hubs, *model.links, *model.references)
        if target.key in model.tracked
    ]
    if unsupported_keys := [
        key
        for key in tracked_keys
        if key not in value_columns or key in model.prehashed or model.key_hash != MD5
    ]:
        raise ModelError(
            f"the fingerprint depends on the key {unsupported_keys[0]} and would change with it"
        )
    tracked = tuple(value_columns.get(column, column) for column in model.tracked)
    return replace(
        model,
        key_hash=key_hash,
        tracked=tracked,
        prehashed=(*model.prehashed, *map(value_columns.get, tracked_keys)),
    )


def rekey(vault: Vault, model: VaultModel, key_hash: str) -> dict[str, int]:
    """Replace the model's hash keys in all tables in a single commit, and return the rows written per table.

    Hubs and reference tables are migrated first, since their keys derive from their own values, then links,
    then all remaining tables. A row whose primary key doesn't match its values, or that references a key that
    wasn't migrated, is quarantined in :func:`untraced_table`. Null keys stay null and nothing else changes.
    Afterwards the vault rejects the old model; use :func:`with_key_hash` for subsequent loads.
    """
    new_model = with_key_hash(model, key_hash)
    key_mappings = {}
    row_counts = {}

    def migrate_table(
        table: Table,
        mappings: Mapping[str, DataFrame],
        key_owner: Hub | Link | Reference | None = None,
    ) -> None:
        # Salting by file position spreads even exact duplicates of a hot key. Merge-on-read tables have no positions.
        snapshot = transaction.before
        stored = (
            snapshot.read(table)
            if snapshot.holds(pending_table(table))
            else snapshot.read_located(table)
        )
        mapped, is_migrated = _map_to_new_keys(stored, mappings), isnull(REASON)
        if key_owner:
            mapped = _rekey_primary_key(mapped, key_owner, model, new_model)
            key_pairs = (
                mapped.where(is_migrated)
                .select(_old_key_column(key_owner.key), key_owner.key)
                .dropna()
                .distinct()
            )
            key_mappings[key_owner.key] = exit_stack.enter_context(
                materialize(key_pairs, "new_keys")
            ).rows
        key_columns = [
            key for key in table.columns if _old_key_column(key) in mapped.columns
        ]
        rows = mapped.withColumns(
            {
                key: when(is_migrated, col(key)).otherwise(col(_old_key_column(key)))
                for key in key_columns
            }
        )
        destinations = [table, untraced_table(table)]
        transaction.clear(table)
        write_results = transaction.route(
            rows,
            when(is_migrated, table.name).otherwise(destinations[1].name),
            destinations,
        )
        row_counts.update(
            {name: result.count for name, result in write_results.items()}
        )

    with vault.transaction() as transaction, ExitStack() as exit_stack:
        require_no_partial_load(transaction, model)
        enforce_hash_definitions(transaction, model)
        drop_key_indexes(transaction)
        for key_owners in ((*model.hubs, *model.references), model.links):
            tasks = {
                key_owner.name: partial(
                    migrate_table, model.table(key_owner), dict(key_mappings), key_owner
                )
                for key_owner in key_owners
            }
            run_concurrently(vault.spark, tasks)

        tables = transaction.tables | {table.name: table for table in model.tables}
        if model.history and transaction.holds(archive := archive_table(model)):
            tables[archive.name] = archive
        auxiliary_names = {
            table_factory(table).name
            for table in tables.values()
            for table_factory in (pending_table, untraced_table)
        }
        remaining_tables = [
            tables[name]
            for name in tables.keys() - row_counts - auxiliary_names
            if tables[name].types.keys() & key_mappings
        ]
        run_concurrently(
            vault.spark,
            {
                table.name: partial(migrate_table, table, key_mappings)
                for table in remaining_tables
            },
        )
        transaction.notes[KEY_HASH_NOTE] = key_hash
        if model.history:
            transaction.notes.update([fingerprint_note(new_model)])
    return dict(sorted(row_counts.items()))


def _map_to_new_keys(stored: DataFrame, mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Add the new value of each foreign key alongside the old one, and set ``REASON`` if a key has no mapping."""
    foreign_keys = sorted(set(stored.columns) & mappings.keys())
    rows = renamed = stored.withColumnsRenamed(
        {key: _old_key_column(key) for key in foreign_keys}
    )
    salt_columns = [FILE, ROW_IN_FILE] if FILE in stored.columns else renamed.columns
    for key in foreign_keys:
        rows = salted_join(
            rows,
            mappings[key],
            [_old_key_column(key)],
            "left",
            spread_by=salt_columns,
            skewed_like=renamed,
        )
    unmapped_reasons = (
        when(isnotnull(_old_key_column(key)) & isnull(key), f"untraced_{key}")
        for key in foreign_keys
    )
    return rows.withColumn(
        REASON, coalesce(*unmapped_reasons, lit(None).cast("string"))
    )


def _rekey_primary_key(
    rows: DataFrame,
    key_owner: Hub | Link | Reference,
    model: VaultModel,
    new_model: VaultModel,
) -> DataFrame:
    """Validate each row's primary key against its values under the old model, then compute the new key from them."""
    hub_keys = key_owner.hub_keys if isinstance(key_owner, Link) else ()
    old_key_owner = (
        replace(key_owner, hub_keys=tuple(map(_old_key_column, hub_keys)))
        if hub_keys
        else key_owner
    )
    reason = when(
        col(key_owner.key).eqNullSafe(compute_hash_key(old_key_owner, model)),
        col(REASON),
    ).otherwise("wrong_key")
    validated = rows.withColumn(REASON, reason).withColumnRenamed(
        key_owner.key, _old_key_column(key_owner.key)
    )
    return validated.withColumn(key_owner.key, compute_hash_key(key_owner, new_model))


def _old_key_column(key: str) -> str:
    return f"_old_{key}"
