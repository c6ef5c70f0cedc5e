"""Build the rows that a delta appends to each type of vault table. This module performs no writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vaultwright.functions.digests import pack_digests, unpack_digests
from vaultwright.model import (
    CHANGE_TIME,
    FIRST_LOAD,
    SRC_SYSTEM,
    Hub,
    Link,
    Reference,
    VaultModel,
)
from vaultwright.operators.mapping import compute_hash_key
from vaultwright.operators.ordering import union_all
from vaultwright.operators.pruning import split_by_overlap
from vaultwright.operators.skew import lookup
from vaultwright.runtime import is_broadcastable


def get_first_seen(
    delta_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the earliest change time for each distinct combination of ``columns`` and source system."""
    return delta_df.groupBy(*columns, SRC_SYSTEM).agg(
        F.min(CHANGE_TIME).alias(output_col)
    )


def new_keys(candidates_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Anti-join candidates with one row per key against the stored keys. A null key always counts as new."""
    return candidates_df.join(_stored_keys(stored_df, key), key, "left_anti")


def filter_eligible_rows(
    delta_df: DataFrame, target: Hub | Link | Reference
) -> DataFrame:
    """Return the changes to load into a table and its satellites, dropping null keys if the target skips them."""
    keys = target.hub_keys if isinstance(target, Link) else [target.key]
    return delta_df.dropna(subset=list(keys)) if target.skip_null_keys else delta_df


def build_hub_rows(
    delta_df: DataFrame, stored_df: DataFrame, hub: Hub, model: VaultModel | None = None
) -> DataFrame:
    """Return one row per new business key, with its earliest change time."""
    return _first_seen_new_keys(delta_df, stored_df, hub, model)


def build_reference_rows(
    delta_df: DataFrame, stored_df: DataFrame, reference: Reference
) -> DataFrame:
    """Return one row per new key. Conflicting values for a key are resolved by taking each column's minimum."""
    candidates_df = get_first_seen(
        delta_df, [reference.key, *reference.attributes], CHANGE_TIME
    )
    if len({*reference.hashed, *reference.attributes}) > 1:
        min_exprs = [
            F.min(column).alias(column)
            for column in (*reference.attributes, SRC_SYSTEM, CHANGE_TIME)
        ]
        candidates_df = candidates_df.groupBy(reference.key).agg(*min_exprs)
    return new_keys(candidates_df, stored_df, reference.key)


def build_link_rows(
    delta_df: DataFrame,
    stored_df: DataFrame,
    link: Link,
    delta_count: int | None = None,
    skewed_like: DataFrame | None = None,
    model: VaultModel | None = None,
) -> DataFrame:
    """Return the changes with a new combination of hub keys, keeping only the earliest of each if deduplicating."""
    if link.deduplicate:
        return _first_seen_new_keys(delta_df, stored_df, link, model)
    stored_keys_df = _stored_keys(stored_df, link.key)
    hubs = (
        []
        if is_broadcastable(stored_keys_df)
        else _hubs_with_business_keys(delta_df, link, model)
    )
    hub_columns = [hub.business_key for hub in hubs] or link.hub_keys
    changes_df = delta_df.select(
        link.key, *hub_columns, SRC_SYSTEM, col(CHANGE_TIME).alias(FIRST_LOAD)
    )
    # Leave the link key unpacked, since an index of the stored keys is distributed by its string form.
    new_df = lookup(
        changes_df,
        stored_keys_df,
        [link.key],
        "left_anti",
        delta_count,
        skewed_like=skewed_like,
        digests=link.hub_keys,
    )
    return _with_hash_keys(new_df, hubs, model).select(
        link.key, *link.hub_keys, SRC_SYSTEM, FIRST_LOAD
    )


def build_rows_to_append(
    delta_df: DataFrame,
    stored_df: DataFrame,
    target: Hub | Link | Reference,
    delta_count: int | None = None,
    model: VaultModel | None = None,
) -> DataFrame:
    """Return the rows to append to a hub, link or reference table for one source system's delta.

    If the ``model`` that mapped the delta is given, business keys are shuffled instead of their much longer hashes.
    """
    delta_df = filter_eligible_rows(delta_df, target)

    def build_target_rows(part_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        match target:
            case Hub():
                return build_hub_rows(part_df, keys_df, target, model)
            case Link():
                return build_link_rows(
                    part_df,
                    keys_df,
                    target,
                    delta_count,
                    skewed_like=delta_df.select(target.key),
                    model=model,
                )
            case Reference():
                return build_reference_rows(part_df, keys_df, target)

    parts = split_by_overlap(
        stored_df.select(target.key), delta_df, [target.key], delta_count
    )
    return union_all(build_target_rows(part_df, keys_df) for part_df, keys_df in parts)


def _first_seen_new_keys(
    delta_df: DataFrame,
    stored_df: DataFrame,
    target: Hub | Link,
    model: VaultModel | None,
) -> DataFrame:
    """Return one row per hub or link key that isn't stored yet, with its earliest change time."""
    digests = (
        [target.key, *target.hub_keys] if isinstance(target, Link) else [target.key]
    )
    columns = digests if isinstance(target, Link) else [target.key, target.business_key]
    hubs = _hubs_with_business_keys(delta_df, target, model)
    linked_hubs = [hub for hub in hubs if hub != target]

    def aggregate_first_seen(changes_df: DataFrame) -> DataFrame:
        if not hubs:
            return unpack_digests(
                get_first_seen(pack_digests(changes_df, digests), columns, FIRST_LOAD),
                digests,
            )
        return _with_hash_keys(
            get_first_seen(changes_df, [hub.business_key for hub in hubs], FIRST_LOAD),
            [*linked_hubs, target],
            model,
        )

    # A broadcast anti-join drops stored keys before the shuffle. Otherwise aggregate first to collapse hot keys.
    if is_broadcastable(stored_df.select(target.key)):
        new_df = aggregate_first_seen(new_keys(delta_df, stored_df, target.key))
    else:
        # Recomputing a link's hub keys after the join keeps them out of its shuffle.
        new_df = _with_hash_keys(
            new_keys(aggregate_first_seen(delta_df), stored_df, target.key),
            linked_hubs,
            model,
        )
    return new_df.select(*columns, SRC_SYSTEM, FIRST_LOAD)


def _hubs_with_business_keys(
    delta_df: DataFrame, target: Hub | Link, model: VaultModel | None
) -> list[Hub]:
    """Return the hubs whose business keys can replace the target's hash keys, or none if the delta lacks any."""
    hubs = model.hubs_of(target) if model else []
    return hubs if all(hub.business_key in delta_df.columns for hub in hubs) else []


def _with_hash_keys(
    df: DataFrame, targets: Sequence[Hub | Link], model: VaultModel | None
) -> DataFrame:
    """Add the targets' hash keys in order, so a link's key can be derived from those of the hubs before it."""
    for target in targets:
        df = df.withColumn(target.key, compute_hash_key(target, model))
    return df


def _stored_keys(stored_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stored keys. A key can have any number of duplicates, which barely affect the file size."""
    return stored_df.select(key).distinct()
