"""Compaction jobs that remove redundant rows or merge small files without changing the vault's logical contents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from vaultwright.functions.values import is_distinct_from
from vaultwright.model import FIRST_LOAD, ROW_HASH, SRC_SYSTEM, Link, VaultModel
from vaultwright.operators.changes import version_timeline
from vaultwright.operators.ordering import first_per_key
from vaultwright.plans.guards import require_no_partial_load
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Vault


def collapse_consecutive_duplicates(
    satellite: DataFrame, model: VaultModel
) -> DataFrame:
    """Keep the first row of each run of consecutive versions with the same row hash.

    ``rows_absorbed`` counts the duplicates removed from each run. Rows with a null key belong to no history
    and are all kept.
    """
    key = model.history.key
    timeline = version_timeline(satellite, model, copies="copies").with_previous(
        ROW_HASH
    )
    runs = timeline.with_running_sum(
        "run", is_distinct_from(ROW_HASH, f"previous.{ROW_HASH}").cast("int")
    ).rows
    deduplicated = first_per_key(
        runs, [key, "run"], model.version_order, rows_absorbed=F.sum("copies") - 1
    ).drop("run")
    return deduplicated.unionByName(
        satellite.where(isnull(key)).withColumn("rows_absorbed", lit(0))
    )


def compact_satellite(vault: Vault, model: VaultModel) -> DataFrame:
    """Rewrite the history satellite without replayed rows or unchanged versions, and return the written rows."""
    table = model.table(model.history)
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        collapsed = collapse_consecutive_duplicates(transaction.read(table), model)
        transaction.clear(table)
        return transaction.append(table.plus(rows_absorbed="bigint"), collapsed).rows


def compact_links(vault: Vault, model: VaultModel) -> dict[str, DataFrame]:
    """Deduplicate every link table, keeping the earliest row per key.

    Returns the written rows by link name, with each key's row count before compaction in ``stored_rows``.
    """

    def compact_link(link: Link) -> DataFrame:
        table = model.table(link)
        order_by = [FIRST_LOAD, *link.hub_keys, SRC_SYSTEM]
        deduplicated = first_per_key(
            transaction.read(table), [link.key], order_by, stored_rows=count("*")
        )
        transaction.clear(table)
        return transaction.append(table.plus(stored_rows="bigint"), deduplicated).rows

    with vault.transaction() as transaction:
        return run_concurrently(
            vault.spark,
            {link.name: partial(compact_link, link) for link in model.links},
        )


def compact_small_files(
    vault: Vault, tables: Sequence[Table], smaller_than: int = 32 << 20
) -> dict[str, int]:
    """Merge the small files left by frequent loads into full-sized files, and return the rewritten row count per table."""

    def compact_table(table: Table) -> int:
        small_file_rows = transaction.take_out(
            table, lambda df: df.where(col("_metadata.file_size") < smaller_than)
        )
        return transaction.append(table, small_file_rows.hint("rebalance")).count

    with vault.transaction() as transaction:
        return run_concurrently(
            vault.spark, {table.name: partial(compact_table, table) for table in tables}
        )
