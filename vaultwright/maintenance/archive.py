"""Archive superseded satellite versions so that loads no longer scan them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when, xxhash64

from vaultwright.functions.times import timestamp_literal, format_month
from vaultwright.model import CHANGE_TIME, VaultModel
from vaultwright.operators.ordering import union_all
from vaultwright.operators.timeline import Timeline
from vaultwright.plans.guards import require_no_partial_load
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import FILE, ROW_IN_FILE, Snapshot, Transaction, Vault

ARCHIVE_MONTH = "archive_month"


def archive_table(model: VaultModel) -> Table:
    """Return the archive table for the model's history satellite, partitioned by month of change time."""
    active = model.table(model.history)
    return Table(
        f"{active.name}_archive",
        {**active.types, ARCHIVE_MONTH: "string"},
        folders_by=(ARCHIVE_MONTH,),
    )


def archive_satellite(vault: Vault, model: VaultModel, cutoff: datetime) -> int:
    """Archive the versions already superseded as of ``cutoff`` and return the number of rows archived.

    The remaining rows still support point-in-time queries at or after the cutoff. Both tables are updated
    in a single commit, so rerunning an interrupted job neither loses nor duplicates rows.
    """
    key = model.history.key
    active = model.table(model.history)
    archive = archive_table(model)
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        satellite = transaction.read_located(active).withColumn(FILE, xxhash64(FILE))
        is_candidate = coalesce(
            isnotnull(key) & (col(CHANGE_TIME) <= timestamp_literal(cutoff)), lit(False)
        )
        # Break ties by file and row position so that at most one of any exact duplicates stays active.
        timeline = Timeline.of(
            satellite.where(is_candidate),
            [key],
            [*model.version_order, FILE, ROW_IN_FILE],
        ).with_next(CHANGE_TIME)
        candidates = timeline.rows.withColumn(
            ARCHIVE_MONTH, when(isnotnull("next"), format_month(CHANGE_TIME))
        )
        transaction.clear(active)
        destination = when(isnull(ARCHIVE_MONTH), active.name).otherwise(archive.name)
        write_results = transaction.route(
            union_all([candidates, satellite.where(~is_candidate)]),
            destination,
            [active, archive],
        )
        transaction.notes[archive.name] = max(
            cutoff.isoformat(), transaction.notes.get(archive.name, "")
        )
    return write_results[archive.name].count


def read_history_since(
    snapshot: Snapshot, model: VaultModel, as_of: datetime
) -> DataFrame:
    """Read the history satellite, including its archive if ``as_of`` precedes the archive cutoff."""
    active = snapshot.read(model.table(model.history))
    if not _is_archive_needed(snapshot, model, as_of):
        return active
    return active.unionByName(snapshot.read(archive_table(model)).drop(ARCHIVE_MONTH))


def unarchive_if_needed(
    transaction: Transaction, model: VaultModel, as_of: datetime
) -> None:
    """Restore the archived files to the satellite if ``as_of`` precedes the archive cutoff."""
    archive = archive_table(model)
    if _is_archive_needed(transaction, model, as_of):
        transaction.include(model.table(model.history), transaction.paths[archive.name])
        transaction.clear(archive)
        del transaction.notes[archive.name]


def _is_archive_needed(snapshot: Snapshot, model: VaultModel, as_of: datetime) -> bool:
    return as_of.isoformat() < snapshot.notes.get(archive_table(model).name, "")
