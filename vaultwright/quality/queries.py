"""Predefined data quality queries over a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vaultwright.plans.ledger import LEDGER, LoadWindow, ledger_feed_filter, next_window
from vaultwright.plans.load import load_vault, read_feed_window
from vaultwright.plans.periods import LOAD_END
from vaultwright.plans.stored import open_stored_snapshot, open_stored_vault
from vaultwright.plans.transactions import (
    DATABASE_SOURCE,
    DELIVERED_FEED,
    HISTORY_TABLE,
    TRANSACTION_FEED,
    TRANSACTION_HUB,
    TRANSACTIONS,
)
from vaultwright.quality import drift, integrity, losses, satellites
from vaultwright.runtime import create_local_df, repartition_small_input
from vaultwright.sources.folder import read_table, read_snapshot


def feed_reconciliation(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Reconcile the change log against the next load, summarizing which rows are loaded or skipped and why."""
    tables = open_stored_snapshot(spark, data_dir)
    window = next_window(tables, TRANSACTIONS.name, DATABASE_SOURCE, end)
    return losses.reconcile_feed(
        read_table(spark, data_dir, TRANSACTION_FEED),
        tables.read(HISTORY_TABLE),
        window,
    )


def late_changes(
    spark: SparkSession,
    data_dir: str,
    first_night: datetime = datetime(2024, 3, 2),
    last_night: datetime = LOAD_END,
) -> DataFrame:
    """Return late-arriving changes missed by the loads in the ledger and by subsequent nightly loads."""
    nightly_ends = [
        (first_night + timedelta(days=day),)
        for day in range((last_night - first_night).days + 1)
    ]
    past_ends_df = (
        read_table(spark, data_dir, LEDGER)
        .where(ledger_feed_filter(TRANSACTIONS.name, DATABASE_SOURCE))
        .select("end_dtm")
    )
    load_ends_df = past_ends_df.unionByName(
        create_local_df(spark, nightly_ends, "end_dtm timestamp_ntz")
    )
    return losses.late_changes(
        read_table(spark, data_dir, DELIVERED_FEED), load_ends_df
    )


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client, category and subtype updates that are never loaded because the row hash excludes them."""
    return losses.lost_updates(read_table(spark, data_dir, TRANSACTION_FEED))


def type_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (type, subtype) pair with the number of pairs sharing its key and a unique replacement key."""
    return losses.find_type_key_collisions(
        read_table(spark, data_dir, TRANSACTION_FEED),
        open_stored_snapshot(spark, data_dir),
    )


def vault_source_drift(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Run an end-to-end check: load the next window, then diff the vault against the change log up to ``end``."""
    vault = open_stored_vault(spark, data_dir)
    changes_df = read_table(spark, data_dir, TRANSACTION_FEED)
    load_vault(vault, changes_df, TRANSACTIONS, DATABASE_SOURCE, end)
    return drift.detect_source_drift(
        vault.snapshot(),
        read_feed_window(changes_df, TRANSACTIONS, LoadWindow(None, end)),
    )


def vault_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the satellite and links that are missing from their hub or reference table."""
    return integrity.orphans(open_stored_snapshot(spark, data_dir), TRANSACTIONS)


def link_satellite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions missing from a link satellite, and satellite rows with no matching link or version."""
    return satellites.satellites_out_of_step(
        read_snapshot(spark, data_dir, TRANSACTIONS.tables), TRANSACTIONS
    )


def vault_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and incorrect hash keys in each hub, link and reference table."""
    return integrity.key_audit(open_stored_snapshot(spark, data_dir), TRANSACTIONS)


def ledger_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's high-water marks, gaps, overlaps and replays, with satellite row counts per window."""
    return integrity.ledger_continuity(
        open_stored_snapshot(spark, data_dir), TRANSACTIONS
    )
