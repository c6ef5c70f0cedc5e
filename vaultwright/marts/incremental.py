"""Derived tables updated incrementally per load window, writing roughly as many rows as the window contains."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from vaultwright.functions.times import to_calendar_date
from vaultwright.functions.values import is_delete, to_safe_amount
from vaultwright.marts.state import KEY, get_live_versions
from vaultwright.model import ACTION, ROW_HASH
from vaultwright.operators.changes import get_last_changes
from vaultwright.operators.mapping import map_changes
from vaultwright.operators.merge import merge_by_key, replace_keys, read_rows_for_keys
from vaultwright.plans.ledger import LoadWindow, next_window, record_load
from vaultwright.plans.load import read_feed_window
from vaultwright.plans.transactions import HISTORY_TABLE, TRANSACTIONS
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import Table, WriteResult, materialize
from vaultwright.sources.vault import Transaction, Vault

CURRENT_STATE = HISTORY_TABLE.named("current_transactions")

GROUP = {"business_day": "date", "product_category": "bigint"}
DAILY_TOTALS = Table(
    "daily_totals", {**GROUP, "transaction_count": "bigint", "amount_sum": "bigint"}
)
# Each live transaction's contribution to the totals, stored so it can be retracted without rereading the old log.
CONTRIBUTIONS = Table(
    "daily_totals_contributions", {"id": "bigint", **GROUP, "amount": "bigint"}
)


def initialize_current_state(vault: Vault) -> None:
    """Populate the current-state table with the satellite's live transactions."""
    with vault.transaction() as transaction:
        transaction.replace(
            CURRENT_STATE, get_live_versions(transaction.read(HISTORY_TABLE))
        )


def merge_current_state(
    vault: Vault, feed: DataFrame, src_system: str, window: LoadWindow
) -> None:
    """Apply each transaction's last change in a window: insert, update if the hash differs, or delete."""

    def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sides = [
            df.select(KEY, struct("*").alias(name))
            for name, df in (("new", updates), ("old", existing))
        ]
        joined = sides[0].where(~is_delete(f"new.{ACTION}")).join(sides[1], KEY, "left")
        return joined.selectExpr(
            f"if(old.{ROW_HASH} = new.{ROW_HASH}, old, new) AS kept"
        ).select("kept.*")

    latest = get_last_changes(
        read_feed_window(feed, TRANSACTIONS, window), TRANSACTIONS, "id"
    )
    updates = CURRENT_STATE.conform(map_changes(latest, TRANSACTIONS, src_system))
    with vault.transaction() as transaction:
        merge_by_key(transaction, CURRENT_STATE, updates, [KEY], apply_updates)


def merge_daily_totals(
    vault: Vault, feed: DataFrame, src_system: str, end: datetime | None = None
) -> None:
    """Merge changes up to ``end`` into the totals per business day and category.

    An updated or deleted transaction is retracted from its previous group, and empty groups are removed.
    The totals have their own high-water mark in the ledger, so replaying a batch is idempotent.
    """
    with vault.transaction() as transaction:
        window = next_window(
            transaction, DAILY_TOTALS.name, src_system, end, origin=None
        )
        latest = get_last_changes(
            read_feed_window(feed, TRANSACTIONS, window), TRANSACTIONS, "id"
        ).select(
            "id",
            to_calendar_date("date").alias("business_day"),
            "product_category",
            to_safe_amount("amount").alias("amount"),
            is_delete("operation").alias("deleted"),
        )
        with materialize(latest, "latest_changes") as batch:
            _update_contributions(transaction, batch)
        record_load(transaction, DAILY_TOTALS.name, src_system, window)


def _update_contributions(transaction: Transaction, batch: WriteResult) -> None:
    added = batch.rows.where(~col("deleted")).drop("deleted")
    retracted = read_rows_for_keys(transaction, CONTRIBUTIONS, batch, ["id"])
    deltas = _sum_totals(
        _signed_contributions(added, 1), _signed_contributions(retracted, -1)
    )
    writes = {
        CONTRIBUTIONS.name: partial(
            replace_keys, transaction, CONTRIBUTIONS, batch, ["id"], added
        ),
        DAILY_TOTALS.name: partial(
            merge_by_key, transaction, DAILY_TOTALS, deltas, list(GROUP), _sum_totals
        ),
    }
    run_concurrently(transaction.spark, writes)


def _signed_contributions(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.selectExpr(
        *GROUP, f"{sign} AS transaction_count", f"{sign} * amount AS amount_sum"
    )


def _sum_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("transaction_count", "amount_sum")]
    return (
        totals.unionByName(more)
        .groupBy(*GROUP)
        .agg(*sums)
        .where("transaction_count != 0 OR amount_sum != 0")
    )
