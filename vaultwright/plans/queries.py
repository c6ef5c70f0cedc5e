"""Built-in load queries over a data directory.

Each runs a job on a working vault initialized from the directory's tables and returns what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from vaultwright.model import (
    ACTION,
    CHANGE_TIME,
    FIRST_LOAD,
    ROW_HASH,
    SRC_SYSTEM,
    Target,
    VaultModel,
)
from vaultwright.operators.ordering import union_all
from vaultwright.operators.skew import lookup, salted_join
from vaultwright.plans import load
from vaultwright.plans.inspection import (
    summarize_keys,
    select_keys_and_times,
    read_per_run,
    count_rows_per_table,
    list_all_rows,
    union_same_shape_tables,
)
from vaultwright.plans.ledger import LEDGER, get_latest_time, next_window
from vaultwright.plans.periods import LOAD_END, MONTH_ENDS
from vaultwright.plans.progress import read_load_log
from vaultwright.plans.stored import open_stored_vault
from vaultwright.plans.tasks import TASKS, run_all_tasks
from vaultwright.plans.transactions import (
    CATEGORIES,
    CATEGORY_FEED,
    CATEGORY_HUB,
    COMPANIES,
    DATABASE_SOURCE,
    EXPORT_SOURCE,
    HISTORY,
    HISTORY_TABLE,
    HUB_COLUMNS,
    LINK_COLUMNS,
    LINK_HISTORIES,
    TRANSACTION_FEED,
    TRANSACTION_HUB,
    TRANSACTIONS,
    TYPES,
)
from vaultwright.runtime import create_local_df
from vaultwright.sources.folder import (
    create_empty_vault,
    read_table,
    create_working_vault,
)
from vaultwright.sources.tables import materialize
from vaultwright.sources.vault import Snapshot, Vault


def load_vault(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Run one incremental load and return all rows appended to the ten vault tables."""
    vault = open_stored_vault(spark, data_dir)
    report = load.load_vault(
        vault,
        read_table(spark, data_dir, TRANSACTION_FEED),
        TRANSACTIONS,
        DATABASE_SOURCE,
        end,
    )
    return list_all_rows(vault.added(report.version), TRANSACTIONS)


def load_vault_initial(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Load an empty vault and return each table's row count, key counts and time range."""
    vault = create_empty_vault(spark)
    load.load_vault(
        vault,
        read_table(spark, data_dir, TRANSACTION_FEED),
        TRANSACTIONS,
        DATABASE_SOURCE,
        end,
    )
    return summarize_keys(select_keys_and_times(vault.snapshot(), TRANSACTIONS))


def incremental_resume(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[datetime] = (*MONTH_ENDS, LOAD_END),
) -> DataFrame:
    """Run successive loads and return the row count of each step. By default the last window is empty."""
    vault = open_stored_vault(spark, data_dir)
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    return load.build_load_audit(
        spark,
        [
            load.load_vault(vault, feed, TRANSACTIONS, DATABASE_SOURCE, end)
            for end in ends
        ],
    )


def _simulate_partial_load(
    vault: Vault, feed: DataFrame, end: datetime, targets: Sequence[Target]
) -> None:
    """Simulate a crash by writing only the given targets and leaving the transaction uncommitted."""
    transaction = vault.begin()
    window = next_window(transaction, TRANSACTIONS.name, DATABASE_SOURCE, end)
    attempt, _, delta = load.begin_load(
        transaction, feed, TRANSACTIONS, DATABASE_SOURCE, window
    )
    load.append_targets(
        transaction, delta.rows, delta.count, TRANSACTIONS, targets, attempt.log_step
    )


def load_progress_log(
    spark: SparkSession,
    data_dir: str,
    failed_load_end: datetime = MONTH_ENDS[1],
    end: datetime = LOAD_END,
) -> DataFrame:
    """Return the log of a load that fails after writing its hubs and links, followed by a successful load."""
    vault = open_stored_vault(spark, data_dir)
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    _simulate_partial_load(
        vault, feed, failed_load_end, [*TRANSACTIONS.hubs, *TRANSACTIONS.links]
    )
    reopened_vault = Vault(spark, vault.folder.location)
    load.load_vault(reopened_vault, feed, TRANSACTIONS, DATABASE_SOURCE, end)
    return read_load_log(reopened_vault).select(
        "attempt_no", "step", "begin_dtm", "end_dtm", "rows_written"
    )


def load_vault_restart(
    spark: SparkSession,
    data_dir: str,
    failed_load_end: datetime = MONTH_ENDS[1],
    end: datetime = LOAD_END,
) -> DataFrame:
    """Simulate crash recovery and return visible row counts before the load, after it fails and after the restart."""
    vault = open_stored_vault(spark, data_dir)
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    before_load = vault.snapshot()
    _simulate_partial_load(
        vault, feed, failed_load_end, [*TRANSACTIONS.hubs, *TRANSACTIONS.links, HISTORY]
    )

    reopened_vault = Vault(spark, vault.folder.location)
    after_failure = reopened_vault.snapshot()
    load.load_vault(reopened_vault, feed, TRANSACTIONS, DATABASE_SOURCE, end)

    def select_keys_with_ledger(snapshot: Snapshot) -> dict[str, DataFrame]:
        ledger_df = (
            snapshot.read(LEDGER).select("table_name", "end_dtm").toDF("key", "time")
        )
        return {**select_keys_and_times(snapshot, TRANSACTIONS), LEDGER.name: ledger_df}

    after_restart_df = summarize_keys(
        select_keys_with_ledger(reopened_vault.snapshot())
    ).select(
        "target",
        col("row_count").alias("rows_after_restart"),
        col("distinct_keys").alias("keys_after_restart"),
    )
    return (
        count_rows_per_table(select_keys_with_ledger(before_load), "rows_before")
        .join(
            count_rows_per_table(
                select_keys_with_ledger(after_failure), "rows_after_stop"
            ),
            "target",
        )
        .join(after_restart_df, "target")
    )


def load_fan_out(
    spark: SparkSession, data_dir: str, end: datetime = LOAD_END
) -> DataFrame:
    """Run the load as four independent tasks and return the added and total row counts per table."""
    vault = open_stored_vault(spark, data_dir)
    report = run_all_tasks(
        vault, read_table(spark, data_dir, TRANSACTION_FEED), DATABASE_SOURCE, end
    )
    target_tasks = [
        (target.name, task) for task, targets in TASKS.items() for target in targets
    ]
    added_df = summarize_keys(
        select_keys_and_times(vault.added(report.version), TRANSACTIONS)
    ).select(
        "target",
        col("row_count").alias("rows_added"),
        col("distinct_keys").alias("keys_added"),
    )
    totals_df = count_rows_per_table(
        select_keys_and_times(vault.snapshot(), TRANSACTIONS), "rows_total"
    )
    return (
        create_local_df(spark, target_tasks, "target string, task string")
        .join(added_df, "target")
        .join(totals_df, "target")
    )


def load_links_deduplicated(
    spark: SparkSession, data_dir: str, ends: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Return the link rows added by successive loads that deduplicate key pairs and skip null keys."""
    links = tuple(
        replace(link, deduplicate=True, skip_null_keys=True)
        for link in TRANSACTIONS.links
    )
    model = replace(TRANSACTIONS, links=links)
    targets = [HISTORY, *links]
    vault = open_stored_vault(spark, data_dir, targets)
    feed = read_table(spark, data_dir, TRANSACTION_FEED)
    reports = [
        load.load_vault(vault, feed, model, DATABASE_SOURCE, end, targets=targets)
        for end in ends
    ]
    return read_per_run(
        vault,
        reports,
        lambda added: union_same_shape_tables(added, model, links, LINK_COLUMNS),
        "run_no",
    )


def load_category_model(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[datetime] = (MONTH_ENDS[0], LOAD_END),
) -> DataFrame:
    """Return the category history after successive loads, flagging categories that are new to the hub."""
    hub, history = CATEGORIES.tables
    vault = create_working_vault(spark, data_dir, [hub])
    feed = read_table(spark, data_dir, CATEGORY_FEED).dropna(subset=["id"])
    reports = [
        load.load_vault(vault, feed, CATEGORIES, DATABASE_SOURCE, end) for end in ends
    ]
    versions_df = read_per_run(
        vault, reports, lambda added: added.read(history).drop(SRC_SYSTEM), "load_no"
    )
    new_keys_df = read_per_run(
        vault,
        reports,
        lambda added: added.read(hub).select(CATEGORY_HUB.key),
        "added_by",
    )
    joined_df = lookup(versions_df, new_keys_df, [CATEGORY_HUB.key])
    return joined_df.select(
        *versions_df.columns, isnotnull("added_by").alias("is_new_key")
    )


def _load_in_two_windows(
    vault: Vault, feed: DataFrame, model: VaultModel, cutoff: datetime
) -> list[load.LoadReport]:
    ends = [cutoff, get_latest_time(feed, model.change_time, at_least=cutoff)]
    return [
        load.load_vault(vault, feed, model, DATABASE_SOURCE, end, origin=None)
        for end in ends
    ]
