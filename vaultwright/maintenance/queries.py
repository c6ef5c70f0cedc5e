"""Predefined maintenance jobs, each run on a working vault initialized from the tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vaultwright.functions.hashing import SHA256
from vaultwright.functions.times import timestamp_literal
from vaultwright.maintenance import archive, compaction, late_rows, migration
from vaultwright.maintenance.orphans import restore_missing_keys
from vaultwright.maintenance.rekey import rekey, untraced_table
from vaultwright.maintenance.retention import purge_deleted
from vaultwright.maintenance.rollback import roll_back
from vaultwright.model import ACTION
from vaultwright.operators.ordering import union_all
from vaultwright.plans.inspection import (
    read_per_run,
    count_rows_per_table,
    list_all_rows,
    union_tables,
)
from vaultwright.plans.ledger import LEDGER, LoadWindow, get_high_water_mark
from vaultwright.plans.load import load_vault
from vaultwright.plans.periods import LOAD_END, MONTH_ENDS
from vaultwright.plans.stored import open_stored_vault, open_vault_with_link_satellites
from vaultwright.plans.transactions import (
    DATABASE_SOURCE,
    DELIVERED_FEED,
    HISTORY,
    HISTORY_TABLE,
    LINK_COLUMNS,
    LINK_HISTORIES,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from vaultwright.runtime import create_local_df
from vaultwright.sources.folder import read_table, create_working_vault

MID_FEBRUARY = datetime(2024, 2, 15)

# Track the hash key of type and subtype, rather than the type alone, so subtype updates are detected as changes.
SUBTYPE_TRACKED = replace(
    TRANSACTIONS, tracked=(*HISTORY.attributes, ACTION), prehashed=()
)


def compact_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite without replayed rows or unchanged versions, with the count of rows collapsed into each."""
    return compaction.compact_satellite(
        create_working_vault(spark, data_dir, [HISTORY_TABLE]), TRANSACTIONS
    )


def compact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both links deduplicated to one row per key, with each key's original row count."""
    vault = create_working_vault(
        spark, data_dir, map(TRANSACTIONS.table, TRANSACTIONS.links)
    )
    links = compaction.compact_links(vault, TRANSACTIONS)
    return union_tables(
        {name: rows.toDF(*LINK_COLUMNS, "stored_rows") for name, rows in links.items()}
    )


def archive_satellite(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_FEBRUARY
) -> DataFrame:
    """Archive old versions and return every satellite row with its storage tier and archive partition."""
    vault = create_working_vault(spark, data_dir, [HISTORY_TABLE])
    archive.archive_satellite(vault, TRANSACTIONS, cutoff)
    tiers = {"active": HISTORY_TABLE, "archive": archive.archive_table(TRANSACTIONS)}
    return union_all(
        vault.read(table).withColumn("tier", lit(tier)) for tier, table in tiers.items()
    )


def rollback_loads(
    spark: SparkSession, data_dir: str, to: datetime = MID_FEBRUARY
) -> DataFrame:
    """Roll back the database source's later loads and return the kept and removed row counts per stored table."""
    vault = open_stored_vault(spark, data_dir)
    rollback = roll_back(vault, TRANSACTIONS, DATABASE_SOURCE, to)
    stored_targets = [
        target for target in TRANSACTIONS.targets if target not in LINK_HISTORIES
    ]
    time_columns = {
        LEDGER.name: "end_dtm",
        **{target.name: target.time_column for target in stored_targets},
    }
    snapshot = vault.snapshot()
    kept_counts = count_rows_per_table(
        {name: snapshot.read(snapshot.tables[name]) for name in time_columns},
        "rows_kept",
    )
    removed_counts = count_rows_per_table(
        {
            name: rollback.removed[name].select(col(time_column).alias("time"))
            for name, time_column in time_columns.items()
        },
        "rows_removed",
        first_removed_dtm=F.min("time"),
    )
    restore_point = timestamp_literal(rollback.restore_point).alias("restore_dtm")
    return kept_counts.select("target", restore_point, "rows_kept").join(
        removed_counts, "target"
    )


def backfill_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired history of every transaction that has changes from before the mark."""
    vault = open_stored_vault(spark, data_dir, [HISTORY])
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    return late_rows.backfill(
        vault, feed, TRANSACTIONS, DATABASE_SOURCE, targets=[HISTORY]
    )


def load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    window_ends: Sequence[datetime] = MONTH_ENDS,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the versions appended by a series of overlapping loads, each reading rows that arrived by its window end."""
    vault = open_stored_vault(spark, data_dir, [HISTORY])
    feed = read_table(spark, data_dir, DELIVERED_FEED)
    reports = []
    for begin, end in pairwise(
        [
            get_high_water_mark(vault.snapshot(), TRANSACTIONS.name, DATABASE_SOURCE),
            *window_ends,
        ]
    ):
        arrived_rows = feed.where(col("arrived_at") <= timestamp_literal(end))
        window = LoadWindow(begin, end)
        reports.append(
            late_rows.load_with_lookback(
                vault,
                arrived_rows,
                TRANSACTIONS,
                DATABASE_SOURCE,
                window,
                lookback,
                [HISTORY],
            )
        )
    return read_per_run(
        vault, reports, lambda added: added.read(HISTORY_TABLE), "run_no"
    )


def migrate_row_hash(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Rehash the history to track the subtype, load the next window and return the resulting satellite."""
    vault = open_stored_vault(spark, data_dir, [HISTORY])
    migration.migrate_row_hash(vault, SUBTYPE_TRACKED)
    migrated = vault.snapshot()
    feed = read_table(spark, data_dir, TRANSACTION_FEED).dropna(subset=["id"])
    report = load_vault(
        vault, feed, SUBTYPE_TRACKED, DATABASE_SOURCE, end, targets=[HISTORY]
    )
    snapshots = {"migrated": migrated, "loaded": vault.added(report.version)}
    return union_all(
        snapshot.read(HISTORY_TABLE).withColumn("origin", lit(origin))
        for origin, snapshot in snapshots.items()
    )


def purge_deleted_transactions(
    spark: SparkSession, data_dir: str, deleted_by: datetime = MID_FEBRUARY
) -> DataFrame:
    """Purge transactions deleted by the cutoff and return the kept and removed row counts per stored table."""
    vault = open_vault_with_link_satellites(spark, data_dir)
    removed_counts = purge_deleted(vault, TRANSACTIONS, deleted_by)
    remaining_rows = {
        table.name: vault.read(table)
        for table in TRANSACTIONS.tables
        if table.name in removed_counts
    }
    removed_counts_df = create_local_df(
        spark, removed_counts.items(), "target string, rows_removed bigint"
    )
    return count_rows_per_table(remaining_rows, "rows_kept").join(
        removed_counts_df, "target"
    )


def rekey_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate to SHA-256 hash keys and return every stored row, either migrated or quarantined with its old keys."""
    vault = open_vault_with_link_satellites(spark, data_dir)
    rekey(vault, TRANSACTIONS, SHA256)
    migrated = vault.snapshot()
    quarantine_paths = {
        table.name: migrated.paths[untraced_table(table).name]
        for table in TRANSACTIONS.tables
    }
    snapshots = {True: migrated, False: replace(migrated, paths=quarantine_paths)}
    return union_all(
        list_all_rows(snapshot, TRANSACTIONS).withColumn(
            "is_migrated", lit(is_migrated)
        )
        for is_migrated, snapshot in snapshots.items()
    )


def restore_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the missing hub and reference rows that can be rebuilt from the change log, and return them."""
    vault = open_stored_vault(spark, data_dir)
    restore_missing_keys(
        vault,
        read_table(spark, data_dir, TRANSACTION_FEED),
        TRANSACTIONS,
        DATABASE_SOURCE,
    )
    return list_all_rows(vault.added(vault.snapshot().version), TRANSACTIONS)
