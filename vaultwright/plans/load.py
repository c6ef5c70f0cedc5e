"""Incremental load: stage a time window, detect changes, append them and record the window in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.model import CHANGE_TIME, Satellite, Target, VaultModel
from vaultwright.operators.changes import detect_changes
from vaultwright.operators.mapping import map_changes
from vaultwright.operators.targets import filter_eligible_rows, build_rows_to_append
from vaultwright.plans.guards import enforce_hash_definitions, require_no_partial_load
from vaultwright.plans.ledger import (
    INITIAL_WATERMARK,
    LoadWindow,
    next_window,
    record_load,
)
from vaultwright.plans.progress import FINISHED, LoadAttempt, log_step
from vaultwright.runtime import (
    run_concurrently,
    is_small_input,
    create_local_df,
    repartition_small_input,
)
from vaultwright.sources.database import SourceTable
from vaultwright.sources.key_index import get_index_bucket_count, read_stored_keys
from vaultwright.sources.tables import WriteResult, materialize
from vaultwright.sources.vault import Transaction, Vault

log = logging.getLogger(__name__)

RAW_STAGE, DELTA = "raw_stage", "delta"

Feed = DataFrame | SourceTable


@dataclass(frozen=True)
class LoadReport:
    """Summary of a completed load: its window, row counts per step and the committed vault version."""

    window: LoadWindow
    rows: Mapping[str, int]
    version: int

    def __str__(self) -> str:
        steps = ", ".join(f"{step}={count}" for step, count in self.rows.items())
        return f"version {self.version} covers ({self.window.begin}, {self.window.end}]: {steps}"


def report_load(
    window: LoadWindow, row_counts: Mapping[str, int], transaction: Transaction
) -> LoadReport:
    """Log and return the report of a committed load."""
    report = LoadReport(window, row_counts, transaction.version)
    log.info("%s", report)
    return report


def build_load_audit(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """Build an audit DataFrame from successive load reports, with one row per run and step."""
    entries = [
        (run_no, step, report.window.begin, report.window.end, count)
        for run_no, report in enumerate(reports, start=1)
        for step, count in report.rows.items()
    ]
    schema = "run_no int, step string, begin_dtm timestamp_ntz, end_dtm timestamp_ntz, rows_written bigint"
    return create_local_df(spark, entries, schema)


def read_feed_window(
    feed: DataFrame, model: VaultModel, window: LoadWindow
) -> DataFrame:
    """Conform the feed to its declared schema and filter it to the load window."""
    return model.feed.conform(feed).where(window.holds(model.change_time))


def read_window(
    spark: SparkSession, feed: Feed, model: VaultModel, window: LoadWindow
) -> DataFrame:
    """Read a load window from a DataFrame or a database table, pushing the filter down to the database."""
    if isinstance(feed, SourceTable):
        return feed.read_window(
            spark, model.feed, model.change_time, window.begin, window.end
        )
    return read_feed_window(feed, model, window)


def stage_window(
    transaction: Transaction, feed: Feed, model: VaultModel, window: LoadWindow
) -> WriteResult:
    """Overwrite the raw stage with one window of the feed, collecting its max change time as ``latest``.

    This is the only time a load reads its source. The window and row count are stored in the
    transaction notes under the stage's name.
    """
    require_no_partial_load(transaction, model)
    batch_df = repartition_small_input(
        read_window(transaction.spark, feed, model, window), model.change_time
    )
    staged = transaction.replace(model.feed, batch_df, latest=F.max(model.change_time))
    transaction.notes[model.feed.name] = {
        "window": window.as_text(),
        "rows": staged.count,
    }
    return staged


def compute_delta(
    transaction: Transaction,
    batch_df: DataFrame,
    model: VaultModel,
    src_system: str,
    batch_count: int | None = None,
) -> DataFrame:
    """Detect the changes in a batch relative to the vault snapshot at the start of the transaction."""
    require_no_partial_load(transaction, model)
    enforce_hash_definitions(transaction, model)
    if model.history is None:
        return map_changes(batch_df, model, src_system)
    history_table = model.table(model.history)
    order_columns = [CHANGE_TIME, *model.tie_breakers]
    stored_df = read_stored_keys(
        transaction, history_table, model.history.key, batch_count, order_columns
    )
    num_buckets = get_index_bucket_count(transaction, history_table, batch_count)
    return detect_changes(
        batch_df, stored_df, model, src_system, batch_count, num_buckets
    )


@contextmanager
def unstaged_delta(
    transaction: Transaction,
    feed: Feed,
    model: VaultModel,
    src_system: str,
    window: LoadWindow,
) -> Iterator[DataFrame]:
    """Yield a window's delta, bypassing the raw stage. Unless small, the input is materialized so it is read once."""
    batch_df = read_window(transaction.spark, feed, model, window)
    if is_small_input(batch_df):
        yield compute_delta(transaction, batch_df, model, src_system)
    else:
        with materialize(batch_df, model.feed) as materialized:
            yield compute_delta(
                transaction, materialized.rows, model, src_system, materialized.count
            )


def stage_delta(
    transaction: Transaction,
    staged: WriteResult,
    model: VaultModel,
    src_system: str,
    targets: Sequence[Target] | None = None,
) -> WriteResult:
    """Overwrite the mapped stage with the raw stage's delta, computed once for ``targets`` (default: all)."""
    delta_df = compute_delta(transaction, staged.rows, model, src_system, staged.count)
    return transaction.replace(
        model.mapped_for(targets) if targets else model.mapped, delta_df
    )


def append_targets(
    transaction: Transaction,
    delta_df: DataFrame,
    delta_count: int | None,
    model: VaultModel,
    targets: Sequence[Target],
    on_complete: Callable[[str, int], None] = log_step,
) -> dict[str, int]:
    """Append a delta to the target tables concurrently, passing each table's name and row count to ``on_complete``."""

    def build_new_rows(target: Target) -> DataFrame:
        if isinstance(target, Satellite):
            return filter_eligible_rows(delta_df, model.parent_of(target))
        stored_df = read_stored_keys(
            transaction, model.table(target), target.key, delta_count
        )
        return build_rows_to_append(delta_df, stored_df, target, delta_count, model)

    def append_target(target: Target) -> int:
        transaction.include(model.table(target))
        count = (
            0
            if delta_count == 0
            else transaction.append(model.table(target), build_new_rows(target)).count
        )
        on_complete(target.name, count)
        return count

    return run_concurrently(
        transaction.spark,
        {target.name: partial(append_target, target) for target in targets},
    )


def append_unstaged(
    transaction: Transaction,
    delta_df: DataFrame,
    model: VaultModel,
    targets: Sequence[Target],
) -> dict[str, int]:
    """Append a delta, bypassing the mapped stage. It is computed once, with only the keys the targets need."""
    if len(targets) == 1 and isinstance(targets[0], Satellite):
        return append_targets(transaction, delta_df, None, model, targets)
    with materialize(delta_df, model.mapped_for(targets)) as materialized:
        return append_targets(
            transaction, materialized.rows, materialized.count, model, targets
        )


def begin_load(
    transaction: Transaction,
    feed: Feed,
    model: VaultModel,
    src_system: str,
    window: LoadWindow,
    targets: Sequence[Target] | None = None,
) -> tuple[LoadAttempt, WriteResult, WriteResult]:
    """Start a load attempt and write the raw and mapped stages. Return the attempt and both write results."""
    attempt = LoadAttempt.start(transaction.vault, model.name, src_system, window)
    staged = stage_window(transaction, feed, model, window)
    attempt.log_step(RAW_STAGE, staged.count)
    delta = stage_delta(transaction, staged, model, src_system, targets)
    attempt.log_step(DELTA, delta.count)
    return attempt, staged, delta


def load_vault(
    vault: Vault,
    feed: Feed,
    model: VaultModel,
    src_system: str,
    end: datetime | None = None,
    *,
    origin: datetime | None = INITIAL_WATERMARK,
    targets: Sequence[Target] | None = None,
) -> LoadReport:
    """Load the feed's changes from its high-water mark up to ``end`` (default: now).

    All writes commit atomically with the ledger row, so a failed load is safe to retry.
    The initial load starts after ``origin``. Pass ``targets`` if the vault stores only some tables.
    Each step is logged on completion; see :func:`vaultwright.plans.progress.read_load_log`.
    """
    with vault.transaction() as transaction:
        window = next_window(transaction, model.name, src_system, end, origin)
        attempt, staged, delta = begin_load(
            transaction, feed, model, src_system, window, targets
        )
        load_targets = targets or model.targets
        row_counts = append_targets(
            transaction, delta.rows, delta.count, model, load_targets, attempt.log_step
        )
        record_load(transaction, model.name, src_system, window)
    attempt.log_step(FINISHED)
    return report_load(
        window, {RAW_STAGE: staged.count, DELTA: delta.count, **row_counts}, transaction
    )
