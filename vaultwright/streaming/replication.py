"""Tables maintained from a change stream that converge regardless of batch order, boundaries or redelivery.

They accept arbitrarily late data, so state for every key must be retained indefinitely. That state is
stored in Parquet tables rather than in a state store that would grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from vaultwright.functions.hashing import as_text, hash_key
from vaultwright.functions.times import timestamp_literal
from vaultwright.functions.values import is_delete
from vaultwright.model import CHANGE_TIME, FIRST_LOAD, Hub, VaultModel
from vaultwright.operators.changes import detect_changes, get_last_changes
from vaultwright.operators.mapping import with_vault_columns
from vaultwright.operators.merge import merge_by_key, distinct_new_rows
from vaultwright.operators.pruning import join_to_batch, prune_to_batch
from vaultwright.operators.targets import new_keys
from vaultwright.plans.guards import enforce_key_hash
from vaultwright.plans.inspection import union_tables
from vaultwright.runtime import repartition_small_input
from vaultwright.sources.tables import ScratchTable, Table, WriteResult, materialize
from vaultwright.sources.vault import Snapshot, Transaction, Vault
from vaultwright.streaming.sink import create_vault_writer

NEW_HUB_KEYS = Table(
    "new_hub_keys",
    {
        "target": "string",
        "hub_sk": "string",
        "hub_bk": "string",
        FIRST_LOAD: "timestamp_ntz",
    },
)


def replica_table(model: VaultModel) -> Table:
    """Define the table of each key's latest change. Deletes remain as tombstones so late data can't restore a key."""
    return model.feed.named(f"{model.feed.name}_replica")


def read_replica(snapshot: Snapshot, model: VaultModel) -> DataFrame:
    """Return the current state of the replicated source table, excluding tombstones."""
    replica_df = snapshot.read(replica_table(model))
    return replica_df.where(~is_delete(model.action)) if model.action else replica_df


def replicate(
    stream: DataFrame, vault: Vault, model: VaultModel, key: str
) -> DataStreamWriter:
    """Upsert each micro-batch into the replica, keeping the latest change per key in change order."""

    def keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_last_changes(existing_df.unionByName(updates_df), model, key)

    def upsert_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        merge_by_key(
            transaction,
            replica_table(model),
            get_last_changes(batch_df, model, key),
            [key],
            keep_latest,
        )

    return create_vault_writer(stream, vault, replica_table(model).name, upsert_batch)


def revised_history_table(model: VaultModel) -> Table:
    """Define a history satellite that incorporates late-arriving changes in event-time order."""
    return model.table(model.history).named(f"{model.history.name}_revised")


def revise_history(
    stream: DataFrame, vault: Vault, model: VaultModel, src_system: str
) -> DataStreamWriter:
    """Maintain a correct history satellite when changes arrive out of order.

    A late B between A and A turns the second A into a real change, so every input row is logged. Each key
    in a batch is replayed from its earliest change in that batch; in-order rows are simply appended.
    """
    key = model.history.key
    history = revised_history_table(model)
    change_log = model.feed.named(f"{history.name}_log").plus(**{key: "string"})

    def append_changes(transaction: Transaction, source: WriteResult) -> None:
        transaction.append(
            history,
            detect_changes(
                source.rows, transaction.read(history), model, src_system, source.count
            ),
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        enforce_key_hash(transaction, model)
        valid_df = with_vault_columns(
            repartition_small_input(batch_df, model.change_time), model
        ).dropna(subset=[key, model.change_time])
        logged_batch = transaction.append(
            change_log, valid_df, start=F.min(model.change_time)
        )
        if logged_batch.count and transaction.holds(history):
            with _rewind_history(
                transaction, history, change_log, logged_batch, model
            ) as replay_batch:
                append_changes(transaction, replay_batch)
        else:
            append_changes(transaction, logged_batch)

    return create_vault_writer(stream, vault, history.name, process_batch)


def _rewind_history(
    transaction: Transaction,
    history: Table,
    change_log: Table,
    logged_batch: WriteResult,
    model: VaultModel,
) -> ScratchTable:
    """Delete each batch key's history from its earliest new change onward and return the log rows to replay."""
    key = model.history.key

    def with_replay_start(df: DataFrame) -> DataFrame:
        return join_to_batch(df, replay_starts.rows, [key], "left", replay_starts.count)

    def filter_to_replay_range(df: DataFrame, time_col: str) -> DataFrame:
        recent_df = df.where(
            col(time_col) >= timestamp_literal(logged_batch.measures["start"])
        )
        return with_replay_start(recent_df).where(col(time_col) >= col("_start"))

    with materialize(
        logged_batch.rows.groupBy(key).agg(F.min(model.change_time).alias("_start")),
        "starts",
    ) as replay_starts:
        removed_df = transaction.take_out(
            history,
            lambda existing_df: filter_to_replay_range(existing_df, CHANGE_TIME),
        )
        transaction.append(
            history,
            with_replay_start(removed_df).where(
                f"_start IS NULL OR {CHANGE_TIME} < _start"
            ),
        )
        return materialize(
            filter_to_replay_range(transaction.read(change_log), model.change_time),
            change_log,
        )


def discover_hub_keys(
    stream: DataFrame, vault: Vault, model: VaultModel
) -> DataStreamWriter:
    """Upsert keys missing from the vault's hubs into ``NEW_HUB_KEYS``, each with its earliest change time."""

    def find_new_keys(snapshot: Snapshot, batch_df: DataFrame, hub: Hub) -> DataFrame:
        valid_df = batch_df.dropna(subset=[hub.source, model.change_time])
        first_seen_df = valid_df.groupBy(hub.source).agg(
            F.min(model.change_time).alias(FIRST_LOAD)
        )
        hash_key_col = hash_key(hub.source, model.key_hash).alias(hub.key)
        hashed_df = first_seen_df.select(hash_key_col, as_text(hub.source), FIRST_LOAD)
        existing_df = prune_to_batch(
            snapshot.read(model.table(hub)).select(hub.key),
            valid_df.select(hash_key_col),
            [hub.key],
        )
        return new_keys(hashed_df, existing_df, hub.key).toDF(*NEW_HUB_KEYS.columns[1:])

    def keep_earliest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(updates_df)
        return combined_df.groupBy("target", "hub_sk", "hub_bk").agg(
            F.min(FIRST_LOAD).alias(FIRST_LOAD)
        )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        enforce_key_hash(transaction, model)
        new_keys_df = union_tables(
            {hub.name: find_new_keys(transaction, batch_df, hub) for hub in model.hubs}
        )
        merge_by_key(
            transaction, NEW_HUB_KEYS, new_keys_df, ["target", "hub_sk"], keep_earliest
        )

    return create_vault_writer(
        stream, vault, f"{NEW_HUB_KEYS.name}-{model.name}", upsert_batch
    )


def deduplicated_table(model: VaultModel) -> Table:
    """Define an append-only, deduplicated copy of the change feed."""
    return model.feed.named(f"{model.feed.name}_distinct")


def deduplicate(stream: DataFrame, vault: Vault, model: VaultModel) -> DataStreamWriter:
    """Deduplicate an at-least-once stream, no matter how late the duplicates arrive.

    Duplicates share a change time, so existing rows older than the batch's earliest change are not read.
    """
    table = deduplicated_table(model)
    change_time = col(model.change_time)

    def append_new_rows(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        changes_df = table.conform(batch_df)
        existing_df = transaction.read(table)
        if transaction.holds(table):
            row_count, min_change_time = changes_df.agg(
                count("*"), F.min(change_time)
            ).first()
            candidates_df = existing_df.where(
                change_time.isNull()
                | (change_time >= timestamp_literal(min_change_time))
            )
            existing_df = prune_to_batch(
                candidates_df, changes_df, table.columns, row_count
            )
        transaction.append(table, distinct_new_rows(changes_df, existing_df))

    return create_vault_writer(stream, vault, table.name, append_new_rows)
