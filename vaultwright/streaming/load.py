"""Run the end-to-end vault load for each micro-batch of a change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from vaultwright.model import VaultModel
from vaultwright.plans.ledger import LoadWindow, get_high_water_mark, record_load
from vaultwright.plans.load import DELTA, append_targets, stage_delta, stage_window
from vaultwright.runtime import run_concurrently, create_local_df
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Transaction, Vault
from vaultwright.streaming.sink import create_vault_writer

REJECTED = "set_aside"

DELIVERY_STEPS = Table(
    "t_delivery_steps",
    {
        "table_name": "string",
        "src_system": "string",
        "delivery_no": "int",
        "step": "string",
        "end_dtm": "timestamp_ntz",
        "rows_written": "bigint",
    },
)


def rejected_rows_table(model: VaultModel) -> Table:
    """Return the table of feed rows whose change time was null, or at or before the high-water mark on arrival."""
    return model.feed.named(f"{model.feed.name}_set_aside").plus(
        src_system="string", delivery_no="int"
    )


def stream_vault(
    stream: DataFrame, vault: Vault, model: VaultModel, src_system: str
) -> DataStreamWriter:
    """Load each micro-batch as a batch window from the high-water mark to its latest change time.

    Change detection requires a batch to be newer than the stored history, so late rows are quarantined
    for :func:`vaultwright.maintenance.late_rows.backfill`. ``DELIVERY_STEPS`` records each step's row count.
    """

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: int
    ) -> None:
        delivery_no = batch_id + 1
        high_water_mark = get_high_water_mark(transaction, model.name, src_system)
        load_window = LoadWindow(high_water_mark, None)
        audit_columns = {"src_system": lit(src_system), "delivery_no": lit(delivery_no)}
        rejected_df = batch_df.where(~load_window.holds(model.change_time)).withColumns(
            audit_columns
        )
        writes = {
            "staged": partial(stage_window, transaction, batch_df, model, load_window),
            REJECTED: partial(
                transaction.append, rejected_rows_table(model), rejected_df
            ),
        }
        staged, rejected = run_concurrently(transaction.spark, writes).values()
        delta = stage_delta(transaction, staged, model, src_system)
        appended_counts = append_targets(
            transaction, delta.rows, delta.count, model, model.targets
        )

        window_end = staged.measures["latest"] or high_water_mark
        step_counts = {REJECTED: rejected.count, DELTA: delta.count, **appended_counts}
        entries = [
            (model.name, src_system, delivery_no, step, window_end, count)
            for step, count in step_counts.items()
        ]
        transaction.append(
            DELIVERY_STEPS,
            create_local_df(transaction.spark, entries, DELIVERY_STEPS.ddl).coalesce(1),
        )
        record_load(
            transaction, model.name, src_system, LoadWindow(high_water_mark, window_end)
        )

    return create_vault_writer(
        stream, vault, f"{model.name}-{src_system}", process_batch
    )
