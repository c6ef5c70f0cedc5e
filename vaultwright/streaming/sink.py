"""Exactly-once streaming sink that writes to the vault."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vaultwright.maintenance.compaction import compact_small_files
from vaultwright.sources.tables import validate_batch_schema
from vaultwright.sources.vault import Transaction, Vault

BATCHES_BETWEEN_FILE_MERGES = 100


def create_vault_writer(
    stream: DataFrame,
    vault: Vault,
    name: str,
    process_batch: Callable[[Transaction, DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that commits ``process_batch(transaction, batch_df, batch_id)`` exactly once per micro-batch.

    The batch ID is committed atomically with its rows, so a batch that Spark replays after a crash is
    skipped. The checkpoint is stored in the vault under ``name`` to keep it in sync with the data.
    A batch with a missing column fails the stream. The caller sets the trigger and starts the writer.
    """
    last_batch_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > vault.snapshot().notes.get(last_batch_key, -1):
            with vault.transaction() as transaction:
                process_batch(transaction, validate_batch_schema(batch_df), batch_id)
                transaction.notes[last_batch_key] = batch_id
            if (batch_id + 1) % BATCHES_BETWEEN_FILE_MERGES == 0:
                _compact_growing_tables(vault)

    checkpoint_path = f"{vault.folder.location}/_streams/{name}"
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _compact_growing_tables(vault: Vault) -> None:
    """Compact tables with many batch directories. A running stream must do this as its vault's only writer."""
    snapshot = vault.snapshot()
    fragmented_tables = [
        name
        for name, paths in snapshot.paths.items()
        if len(paths) > BATCHES_BETWEEN_FILE_MERGES // 2
    ]
    compact_small_files(vault, [snapshot.tables[name] for name in fragmented_tables])
