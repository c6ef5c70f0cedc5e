"""Migrate a live satellite to a different set of tracked columns."""

from __future__ import annotations

from vaultwright.maintenance.archive import archive_table
from vaultwright.model import ROW_HASH, ModelError, VaultModel
from vaultwright.operators.mapping import row_hash
from vaultwright.plans.guards import (
    enforce_key_hash,
    fingerprint_note,
    require_no_partial_load,
)
from vaultwright.sources.vault import Vault


def migrate_row_hash(vault: Vault, model: VaultModel) -> int:
    """Recompute the row hash of all active and archived versions using ``model``, and return the row count.

    Without this, the next change of every key would differ from its stored hash and be loaded.
    Afterwards the vault rejects models with any other hash definition.
    """
    table = model.table(model.history)
    missing_columns = [column for column in model.tracked if column not in table.types]
    if missing_columns:
        raise ModelError(
            f"{table.name} doesn't store {', '.join(missing_columns)}, so its history can't be hashed again"
        )
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        enforce_key_hash(transaction, model)
        note_name, hash_definition = fingerprint_note(model)
        transaction.notes[note_name] = hash_definition
        return sum(
            transaction.replace(
                tier, transaction.read(tier).withColumn(ROW_HASH, row_hash(model))
            ).count
            for tier in filter(transaction.holds, [table, archive_table(model)])
        )
