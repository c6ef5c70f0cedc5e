"""Import an existing vault from a relational data warehouse."""

from __future__ import annotations

from dataclasses import replace

from vaultwright.model import VaultModel
from vaultwright.plans.ledger import LEDGER
from vaultwright.sources.database import SourceTable
from vaultwright.sources.vault import Vault


def import_from_warehouse(
    vault: Vault, warehouse: SourceTable, model: VaultModel
) -> dict[str, int]:
    """Copy a model's tables and ledger, and return row counts. The next load resumes from the copied high-water mark.

    ``warehouse.table`` is a name template such as ``raw_vault.{}``. Stop the warehouse's own loads first.
    """
    tables_to_copy = [
        (LEDGER, "end_dtm"),
        *((model.table(target), target.time_column) for target in model.targets),
    ]
    row_counts = {}
    with vault.transaction() as transaction:
        for table, time_column in tables_to_copy:
            if transaction.holds(table):
                raise ValueError(
                    f"{table.name} already has rows in {vault.folder.location}"
                )
            source = replace(warehouse, table=warehouse.table.format(table.name))
            row_counts[table.name] = transaction.append(
                table, source.read_all(vault.spark, table, time_column)
            ).count
    return row_counts
