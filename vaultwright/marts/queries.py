"""Business view queries over a data directory. Queries that materialize a table write it to a working vault."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from vaultwright.marts import (
    categories,
    change_log,
    history,
    incremental,
    navigation,
    reports,
    state,
)
from vaultwright.plans.ledger import LoadWindow, get_high_water_mark, get_latest_time
from vaultwright.plans.periods import LOAD_END, MONTH_ENDS
from vaultwright.plans.stored import (
    open_stored_snapshot,
    open_stored_vault,
    open_vault_with_link_satellites,
)
from vaultwright.plans.transactions import (
    CATEGORY_FEED,
    DATABASE_SOURCE,
    HISTORY,
    HISTORY_TABLE,
    TRANSACTION_FEED,
    TRANSACTIONS,
    TYPES,
)
from vaultwright.sources.folder import create_empty_vault, read_table

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live transactions, denormalized from the satellite, links, hubs and lookup tables."""
    return state.current_transactions(open_stored_snapshot(spark, data_dir))


def rebuild_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source change log from the vault, checking each row against its stored row hash."""
    return change_log.rebuild_change_log(
        open_vault_with_link_satellites(spark, data_dir)
    )


def transactions_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = FEBRUARY
) -> DataFrame:
    """Return the state of each transaction that was live at ``as_of``."""
    return state.transactions_as_of(open_stored_snapshot(spark, data_dir), as_of)


def snapshot_diff(
    spark: SparkSession, data_dir: str, old: datetime = FEBRUARY, new: datetime = MARCH
) -> DataFrame:
    """Return the net inserts, updates and deletes between two timestamps as a change feed for downstream systems."""
    return state.snapshot_diff(read_table(spark, data_dir, HISTORY_TABLE), old, new)


def satellite_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert-only satellite with derived end dates."""
    return history.build_validity_intervals(
        read_table(spark, data_dir, HISTORY_TABLE), TRANSACTIONS
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an attribute-level audit trail of transaction changes, with timestamps and old and new values."""
    return history.attribute_change_log(
        read_table(spark, data_dir, HISTORY_TABLE), TRANSACTIONS
    )


def transaction_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lifecycle summary row per transaction."""
    return history.summarize_lifecycles(read_table(spark, data_dir, TRANSACTION_FEED))


def link_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client link's effectivity satellite: each transaction's ownership periods and why they ended."""
    periods = history.build_client_periods(
        read_table(spark, data_dir, TRANSACTION_FEED)
    )
    return create_empty_vault(spark).save("es_transactions_clients", periods)


def point_in_time_table(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 8),
    step: timedelta = timedelta(weeks=1),
    num_snapshots: int = 9,
) -> DataFrame:
    """Build a PIT table that maps each transaction to its version and links at regular snapshot times."""
    pit_df = navigation.build_point_in_time_table(
        open_stored_snapshot(spark, data_dir), start, step, num_snapshots
    )
    return create_empty_vault(spark).save("pit_transactions", pit_df)


def bridge_client_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table that connects clients to categories through both links."""
    bridge = navigation.build_client_category_bridge(
        open_stored_snapshot(spark, data_dir)
    )
    return create_empty_vault(spark).save("b_clients_categories", bridge)


def category_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category change log as an SCD Type 2 dimension."""
    return categories.build_category_periods(read_table(spark, data_dir, CATEGORY_FEED))


def changes_with_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction change with the category name and merchant category code valid at its timestamp."""
    columns = ["id", "stamp", "operation", "amount", "product_category"]
    feed = read_table(spark, data_dir, TRANSACTION_FEED).select(*columns)
    return categories.with_category_as_of(
        feed, read_table(spark, data_dir, CATEGORY_FEED)
    )


def top_companies_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top ``top_n`` merchants per category by total live transaction amount."""
    return reports.rank_top_companies(open_stored_snapshot(spark, data_dir), top_n)


def client_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's daily net change and running balance."""
    return reports.compute_client_balances(
        read_table(spark, data_dir, TRANSACTION_FEED)
    )


def restated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business day's totals as reported at close and as restated after all later corrections."""
    return reports.compute_restated_daily_totals(
        read_table(spark, data_dir, HISTORY_TABLE)
    )


def current_state_upsert(
    spark: SparkSession, data_dir: str, ends: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Initialize the current-state table from the satellite, then merge in each subsequent load window."""
    vault = open_stored_vault(spark, data_dir, [HISTORY])
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    incremental.initialize_current_state(vault)
    for begin, end in pairwise(
        [
            get_high_water_mark(vault.snapshot(), TRANSACTIONS.name, DATABASE_SOURCE),
            *ends,
        ]
    ):
        incremental.merge_current_state(
            vault, feed, DATABASE_SOURCE, LoadWindow(begin, end)
        )
    return vault.read(incremental.CURRENT_STATE)


def daily_totals_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTH_ENDS[:2]
) -> DataFrame:
    """Build the totals per business day and category incrementally from batches of the change log."""
    vault = create_empty_vault(spark)
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    for end in (
        *cutoffs,
        get_latest_time(feed, TRANSACTIONS.change_time, at_least=cutoffs[-1]),
    ):
        incremental.merge_daily_totals(vault, feed, DATABASE_SOURCE, end)
    return vault.read(incremental.DAILY_TOTALS)
