"""Backfill and lookback loads for late-arriving changes whose load window has already closed.

Both insert a late change at its chronological position in the history, rather than after the latest version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from vaultwright.maintenance.archive import archive_table, read_history_since
from vaultwright.maintenance.retention import exclude_purged_rows
from vaultwright.model import (
    ACTION,
    CHANGE_TIME,
    ROW_HASH,
    SRC_SYSTEM,
    Link,
    Satellite,
    Target,
    VaultModel,
)
from vaultwright.operators.mapping import map_changes, with_vault_columns
from vaultwright.operators.merge import read_rows_for_keys, detach_files_with_keys
from vaultwright.operators.ordering import first_per_key, last_per_key, union_all
from vaultwright.operators.pruning import join_to_batch, prune_to_batch
from vaultwright.operators.timeline import Timeline
from vaultwright.plans.guards import enforce_hash_definitions, require_no_partial_load
from vaultwright.plans.ledger import LoadWindow, get_high_water_mark, record_load
from vaultwright.plans.load import (
    LoadReport,
    append_targets,
    append_unstaged,
    report_load,
)
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import Table, WriteResult, materialize
from vaultwright.sources.vault import Transaction, Vault

IS_NEW, IS_KEPT = "is_new", "is_kept"


def backfill(
    vault: Vault,
    feed: DataFrame,
    model: VaultModel,
    src_system: str,
    targets: Sequence[Target] | None = None,
) -> DataFrame:
    """Weave the feed's rows at or before the mark into the histories of their keys; the mark stays.

    The late rows that change something are loaded into every table like any other change. Stored versions
    that now repeat their predecessor leave the satellites of their hub and its links, and only the files
    that hold them are rewritten. Archived versions of these keys become active again, and rows that a
    purge may have removed stay out.

    Returns the repaired histories, each row with its ``version_no`` and its ``origin``, 'stored' or
    'late'. Other keys keep their rows, and repeating the repair changes no history.
    """
    targets = targets or model.targets
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        enforce_hash_definitions(transaction, model)
        closed_window = LoadWindow(
            None, get_high_water_mark(transaction, model.name, src_system)
        )
        mapped = map_changes(
            exclude_purged_rows(transaction, feed, model, closed_window),
            model,
            src_system,
        )
        with materialize(
            mapped.dropna(subset=[model.history.key]), model.mapped
        ) as late_batch:
            _unarchive_late_keys(transaction, late_batch, model)
            merged = _merge_late_rows(transaction, late_batch, model)
        if merged.measures["withdrawn"]:
            _remove_redundant_versions(transaction, merged.rows, model, targets)
        new_versions = merged.rows.where(f"{IS_NEW} AND {IS_KEPT}")
        append_targets(
            transaction, new_versions, merged.measures["added"], model, targets
        )
    origin = when(col(IS_NEW), "late").otherwise("stored").alias("origin")
    return merged.rows.where(IS_KEPT).select(
        *model.table(model.history).columns, "version_no", origin
    )


def _unarchive_late_keys(
    transaction: Transaction, late_batch: WriteResult, model: VaultModel
) -> None:
    archive = archive_table(model)
    if transaction.holds(archive):
        matched_rows, unmatched_rows = detach_files_with_keys(
            transaction, archive, late_batch, [model.history.key]
        )
        transaction.append(archive, unmatched_rows)
        transaction.append(model.table(model.history), matched_rows)


def _merge_late_rows(
    transaction: Transaction, late_batch: WriteResult, model: VaultModel
) -> WriteResult:
    """Merge late rows with the stored versions of their keys, flagging each row with ``is_new`` and ``is_kept``."""
    key = model.history.key
    combined = _union_with_new_flag(
        read_rows_for_keys(transaction, model.table(model.history), late_batch, [key]),
        late_batch.rows,
    )
    order_by = [
        column
        for column in dict.fromkeys([*model.version_order, IS_NEW, *combined.columns])
        if column != key
    ]
    timeline = Timeline.of(combined, [key], order_by, copies="copies").with_previous(
        ROW_HASH
    )
    flagged = timeline.with_columns(
        is_kept=expr(f"NOT {ROW_HASH} <=> previous.{ROW_HASH}")
    )
    numbered = flagged.with_running_sum(
        "version_no", col(IS_KEPT).cast("int")
    ).rows.drop("previous")
    return materialize(
        numbered,
        "woven_histories",
        added=expr(f"count_if({IS_NEW} AND {IS_KEPT})"),
        withdrawn=expr(f"count_if(NOT {IS_NEW} AND copies > int({IS_KEPT}))"),
    )


def _remove_redundant_versions(
    transaction: Transaction,
    merged: DataFrame,
    model: VaultModel,
    targets: Sequence[Target],
) -> None:
    """Delete the stored versions not flagged ``is_kept`` from each satellite, and deduplicate those that are."""
    key = model.history.key
    version_key = struct(
        key,
        SRC_SYSTEM,
        CHANGE_TIME,
        ROW_HASH,
        *filter(None, [model.action and ACTION, model.sequence]),
    )
    stored_by_version = merged.where(f"NOT {IS_NEW}").groupBy(
        key, version_key.alias("_version")
    )
    version_counts = stored_by_version.agg(
        F.max(IS_KEPT).alias("_survives"), F.sum("copies").alias("copies")
    )

    def deduplicate_satellite(satellite: Satellite) -> None:
        table = model.table(satellite)
        parent = model.parent_of(satellite)
        if satellite.key == key:
            rewrite_table(table, lambda rows: rows)
        elif isinstance(parent, Link) and key in parent.hub_keys:
            link_rows = read_rows_for_keys(
                transaction, model.table(parent), redundant, [key]
            )
            with materialize(
                link_rows.groupBy(parent.key).agg(F.min(key).alias(key)), "links"
            ) as links:
                rewrite_table(
                    table,
                    lambda rows: join_to_batch(
                        rows, links.rows, [parent.key], "left", links.count
                    ),
                )

    def rewrite_table(table: Table, with_key: Callable[[DataFrame], DataFrame]) -> None:
        def with_keep_flag(rows: DataFrame) -> DataFrame:
            keep_flags = redundant.rows.select("_version", "_survives")
            return join_to_batch(
                with_key(rows).withColumn("_version", version_key),
                keep_flags,
                ["_version"],
                "left",
                redundant_count,
            )

        detached = with_keep_flag(
            transaction.take_out(
                table, lambda rows: with_keep_flag(rows).where("_survives IS NOT NULL")
            )
        )
        deduplicated = first_per_key(
            detached.where("_survives"), ["_version"], table.columns
        )
        transaction.append(
            table, union_all([detached.where("_survives IS NULL"), deduplicated])
        )

    with materialize(
        version_counts.where("copies > int(_survives)"), "repeats"
    ) as redundant:
        redundant_count = redundant.count
        satellites = [target for target in targets if isinstance(target, Satellite)]
        run_concurrently(
            transaction.spark,
            {
                satellite.name: partial(deduplicate_satellite, satellite)
                for satellite in satellites
            },
        )


def load_with_lookback(
    vault: Vault,
    feed: DataFrame,
    model: VaultModel,
    src_system: str,
    window: LoadWindow,
    lookback: timedelta,
    targets: Sequence[Target] | None = None,
) -> LoadReport:
    """Load a window and the ``lookback`` before it, appending only rows that differ from their predecessor.

    Archived versions also count as predecessors, and rows that may have been purged are excluded.
    """
    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        enforce_hash_definitions(transaction, model)
        read_window = LoadWindow(window.begin - lookback, window.end)
        batch = exclude_purged_rows(transaction, feed, model, read_window)
        history = read_history_since(transaction, model, read_window.begin)
        changes = _detect_lookback_changes(
            batch, history, model, src_system, read_window
        )
        appended = append_unstaged(
            transaction, changes, model, targets or model.targets
        )
        record_load(transaction, model.name, src_system, window)
    return report_load(window, appended, transaction)


def _detect_lookback_changes(
    batch: DataFrame,
    satellite: DataFrame,
    model: VaultModel,
    src_system: str,
    read_window: LoadWindow,
) -> DataFrame:
    """Detect changes in a window that overlaps the stored history. A re-read row sorts just after its stored copy."""
    key = model.history.key
    sort_columns = [CHANGE_TIME, *model.tie_breakers]
    keyed = with_vault_columns(batch, model).dropna(subset=[key])
    incoming = keyed.select(
        *dict.fromkeys([*model.feed.columns, key, *sort_columns])
    ).drop(ROW_HASH)
    stored = prune_to_batch(satellite.select(key, *sort_columns), incoming, [key])
    # Only each key's latest version before the window can be a predecessor, so skip the older history.
    latest_before_window = last_per_key(
        stored.where(LoadWindow(None, read_window.begin).holds(CHANGE_TIME)),
        [key],
        sort_columns,
    )
    baseline = latest_before_window.unionByName(
        stored.where(read_window.holds(CHANGE_TIME))
    ).withColumnRenamed(ROW_HASH, "_stored_hash")

    def derive_columns(rows: DataFrame) -> DataFrame:
        derived = with_vault_columns(
            rows.withColumn(SRC_SYSTEM, lit(src_system)), model, known=rows.columns
        )
        return derived.withColumn(ROW_HASH, coalesce("_stored_hash", ROW_HASH))

    order_by = list(
        dict.fromkeys(
            [*sort_columns, IS_NEW, *model.version_order, *model.feed.columns]
        )
    )
    timeline = Timeline.of(
        _union_with_new_flag(baseline, incoming), [key], order_by, derive=derive_columns
    )
    return timeline.first_of_runs(ROW_HASH).rows.where(IS_NEW)


def _union_with_new_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return union_all(
        [stored.withColumn(IS_NEW, lit(False)), incoming.withColumn(IS_NEW, lit(True))]
    )
