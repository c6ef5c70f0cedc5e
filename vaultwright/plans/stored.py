"""Helpers for opening the transaction vault stored in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from vaultwright.model import Target
from vaultwright.plans.ledger import LEDGER
from vaultwright.plans.transactions import LINK_HISTORIES, TRANSACTIONS
from vaultwright.sources.folder import read_snapshot, create_working_vault
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Snapshot, Vault


def open_stored_vault(
    spark: SparkSession, data_dir: str, targets: Sequence[Target] = TRANSACTIONS.targets
) -> Vault:
    """Create a working vault initialized from the directory's ledger and the given target tables."""
    return create_working_vault(spark, data_dir, _tables_with_ledger(targets))


def open_stored_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return a snapshot of the directory's ledger and vault tables for read-only jobs."""
    return read_snapshot(spark, data_dir, _tables_with_ledger(TRANSACTIONS.targets))


def open_vault_with_link_satellites(spark: SparkSession, data_dir: str) -> Vault:
    """Create a working vault initialized from all ten vault tables in the directory."""
    return create_working_vault(spark, data_dir, TRANSACTIONS.tables)


def _tables_with_ledger(targets: Sequence[Target]) -> list[Table]:
    # Loads never read the link satellites, so they are optional in the data directory and start empty.
    return [
        LEDGER,
        *(
            TRANSACTIONS.table(target)
            for target in targets
            if target not in LINK_HISTORIES
        ),
    ]
