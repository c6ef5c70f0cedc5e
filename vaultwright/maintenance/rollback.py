"""Roll back loads so that their windows can be reloaded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vaultwright.maintenance.archive import unarchive_if_needed
from vaultwright.model import SRC_SYSTEM, VaultModel
from vaultwright.plans.guards import require_no_partial_load
from vaultwright.plans.ledger import (
    LEDGER,
    LoadWindow,
    get_high_water_mark,
    ledger_feed_filter,
)
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Vault


@dataclass(frozen=True)
class RollbackResult:
    """The high-water mark restored by a rollback, and the rows removed from each table."""

    restore_point: datetime
    removed: Mapping[str, DataFrame]


def roll_back(
    vault: Vault, model: VaultModel, src_system: str, to: datetime
) -> RollbackResult:
    """Delete a source's rows and ledger entries after the restore point, its last window end at or before ``to``.

    Only files containing such rows are rewritten. The rollback is atomic across all tables.
    """

    def delete_rows(table: Table, condition: Column) -> DataFrame:
        should_delete = coalesce(condition, lit(False))
        detached = transaction.take_out(
            table, lambda stored: stored.where(should_delete)
        )
        transaction.append(table, detached.where(~should_delete))
        return detached.where(should_delete)

    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        restore_point = get_high_water_mark(
            transaction, model.name, src_system, until=to
        )
        if model.history:
            unarchive_if_needed(transaction, model, restore_point)
        rollback_window = LoadWindow(restore_point, None)
        source_filter = col(SRC_SYSTEM) == src_system
        delete_tasks = {
            target.name: partial(
                delete_rows,
                model.table(target),
                source_filter & rollback_window.holds(target.time_column),
            )
            for target in model.targets
        }
        delete_tasks[LEDGER.name] = partial(
            delete_rows,
            LEDGER,
            ledger_feed_filter(model.name, src_system)
            & rollback_window.holds("end_dtm"),
        )
        return RollbackResult(
            restore_point, run_concurrently(vault.spark, delete_tasks)
        )
