"""Change detection: find the feed rows that differ from the previous version of their key."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from vaultwright.functions.digests import pack_digests, unpack_digests, unpacked
from vaultwright.functions.hashing import hash_key
from vaultwright.model import CHANGE_TIME, ROW_HASH, Hub, VaultModel
from vaultwright.operators.mapping import map_changes, with_row_hash, with_vault_columns
from vaultwright.operators.ordering import first_per_key, last_per_key
from vaultwright.operators.pruning import split_by_overlap
from vaultwright.operators.timeline import Timeline
from vaultwright.runtime import get_sort_partitions, repartition_small_input

ALREADY_STORED = "already_stored"


def change_timeline(feed: DataFrame, model: VaultModel, key: str) -> Timeline:
    """Build a per-key timeline of feed rows with a non-null change time, in change order and with row hashes."""
    timestamped = model.feed.conform(feed).where(col(model.change_time).isNotNull())
    return Timeline.of(
        timestamped,
        [key],
        model.change_order,
        derive=partial(with_row_hash, model=model),
    )


def get_first_changes(feed: DataFrame, model: VaultModel, key: str) -> DataFrame:
    """Return the first feed row in change order for each non-null key."""
    return _select_change_per_key(first_per_key, feed, model, key)


def get_last_changes(feed: DataFrame, model: VaultModel, key: str) -> DataFrame:
    """Return the last feed row in change order for each non-null key, including deletes."""
    return _select_change_per_key(last_per_key, feed, model, key)


def _select_change_per_key(
    selector: Callable[..., DataFrame], feed: DataFrame, model: VaultModel, key: str
) -> DataFrame:
    df = repartition_small_input(feed.dropna(subset=[key, model.change_time]), key)
    order_by = [column for column in model.change_order if column != key]
    selected = unpack_digests(
        selector(pack_digests(with_row_hash(df, model), [ROW_HASH]), [key], order_by),
        [ROW_HASH],
    )
    return selected.select(*dict.fromkeys([*model.feed.columns, key]))


def get_latest_versions(
    satellite: DataFrame, model: VaultModel, **aggregates: Column
) -> DataFrame:
    """Return the latest version of each key in the history satellite, including deletes."""
    latest = last_per_key(
        satellite, [model.history.key], model.version_order, **aggregates
    )
    return latest.select(*model.table(model.history).columns, *aggregates)


def version_timeline(
    satellite: DataFrame, model: VaultModel, copies: str | None = None
) -> Timeline:
    """Build a timeline of the history satellite's rows for each non-null key, in version order."""
    key = model.history.key
    return Timeline.of(
        satellite.where(col(key).isNotNull()), [key], model.version_order, copies
    )


def rank_versions(satellite: DataFrame, model: VaultModel) -> DataFrame:
    """Return the distinct versions of each non-null key with a ``version_rank``, where 1 is the latest."""
    key = model.history.key
    version_counts = (
        satellite.distinct().groupBy(key).agg(count("*").alias("_versions"))
    )
    numbered = (
        version_timeline(satellite, model)
        .first_of_runs(*model.version_order)
        .numbered("_number")
    )
    return numbered.lookup(version_counts).rows.selectExpr(
        *satellite.columns, "_versions - _number + 1 AS version_rank"
    )


def compare_with_history(
    batch: DataFrame,
    satellite: DataFrame,
    model: VaultModel,
    batch_row_count: int | None = None,
    num_buckets: int = 0,
) -> DataFrame:
    """Drop consecutive duplicates per key from a batch and add an ``already_stored`` flag.

    The flag is true for a key's first row if it matches the key's latest stored version. Later rows
    are never compared with the satellite, and a null key never matches a stored row.
    If the satellite is bucketed by key, ``num_buckets`` partitions the batch to match.
    """
    key = model.history.key
    # The other hash keys are derived later, so they are neither shuffled nor computed for dropped rows.
    keyed = with_vault_columns(batch, model).select(*model.feed.columns, key)
    order_by = [CHANGE_TIME, *model.tie_breakers]
    _, stored = split_by_overlap(
        satellite.select(key, *order_by), keyed, [key], batch_row_count
    )[0]
    latest = last_per_key(pack_digests(stored, [ROW_HASH]), [key], order_by).select(
        key, unpacked(ROW_HASH).alias("_stored_hash")
    )

    add_row_hash = partial(with_row_hash, model=model)
    parent = model.parent_of(model.history)
    key_exprs = (
        [hash_key(parent.source, model.key_hash)] if isinstance(parent, Hub) else []
    )
    num_partitions = num_buckets or get_sort_partitions(
        batch.sparkSession, batch_row_count
    )
    timeline = Timeline.of(
        keyed,
        [key],
        model.change_order,
        derive=add_row_hash,
        row_count=batch_row_count,
        key_from=key_exprs,
        partitions=num_partitions,
    )
    changes = timeline.first_of_runs(ROW_HASH).lookup(latest).rows
    matches_stored = col("previous").isNull() & col(ROW_HASH).eqNullSafe(
        col("_stored_hash")
    )
    return changes.withColumn(ALREADY_STORED, matches_stored).drop(
        "previous", "_stored_hash"
    )


def detect_changes(
    batch: DataFrame,
    satellite: DataFrame,
    model: VaultModel,
    src_system: str,
    batch_row_count: int | None = None,
    num_buckets: int = 0,
) -> DataFrame:
    """Return the batch's delta in the mapped stage schema. The batch must be newer than the satellite."""
    changes = compare_with_history(
        batch, satellite, model, batch_row_count, num_buckets
    ).where(~col(ALREADY_STORED))
    return map_changes(changes, model, src_system, known=[model.history.key, ROW_HASH])
