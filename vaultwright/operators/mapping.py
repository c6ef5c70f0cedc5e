"""Map feed rows to vault columns: renamed columns, business keys, hash keys and the row hash."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from vaultwright.functions.hashing import as_text, composite_key, hash_key
from vaultwright.model import (
    ACTION,
    CHANGE_TIME,
    ROW_HASH,
    SRC_SYSTEM,
    Hub,
    Link,
    Reference,
    VaultModel,
)


def compute_hash_key(target: Hub | Link | Reference, model: VaultModel) -> Column:
    """Compute a table's hash key from its other columns. A single-column key is null if its input is null."""
    match target:
        case Hub():
            return hash_key(target.business_key, model.key_hash)
        case Link():
            return composite_key(
                *target.hub_keys, delimited=model.delimited, digest=model.key_hash
            )
        case Reference(hashed=[column]):
            return hash_key(column, model.key_hash)
        case Reference():
            return composite_key(
                *target.hashed, delimited=model.delimited, digest=model.key_hash
            )


def row_hash(model: VaultModel) -> Column:
    """Return the hash of the tracked columns (the hashdiff), which is never null."""
    return composite_key(
        *model.tracked, delimited=model.delimited, prehashed=model.prehashed
    )


def with_vault_columns(
    feed: DataFrame, model: VaultModel, known: Collection[str] = ()
) -> DataFrame:
    """Add every derived column not listed in ``known``. Spark prunes those that go unused."""
    aliases = {
        CHANGE_TIME: model.change_time,
        ACTION: model.action,
        **{new: old for old, new in model.renames.items()},
    }
    renamed = {new: expr(f"`{old}`") for new, old in aliases.items() if old}
    business_keys = {hub.business_key: as_text(hub.source) for hub in model.hubs}
    hub_and_ref_keys = {
        target.key: compute_hash_key(target, model)
        for target in (*model.hubs, *model.references)
    }
    link_keys = {link.key: compute_hash_key(link, model) for link in model.links}
    hashdiff = {ROW_HASH: row_hash(model)} if model.tracked else {}
    # Order matters: each group of columns depends on the previous ones.
    for column_group in (
        renamed | business_keys,
        hub_and_ref_keys,
        link_keys,
        hashdiff,
    ):
        feed = feed.withColumns(
            {name: column for name, column in column_group.items() if name not in known}
        )
    return feed


def map_changes(
    feed: DataFrame, model: VaultModel, src_system: str, known: Collection[str] = ()
) -> DataFrame:
    """Map each feed row to the mapped stage schema, tagged with its source system."""
    return model.mapped.conform(
        with_vault_columns(feed.withColumn(SRC_SYSTEM, lit(src_system)), model, known)
    )


def with_row_hash(feed: DataFrame, model: VaultModel) -> DataFrame:
    """Add the row hash and any other tie-breaker columns, keeping the feed's column names."""
    columns = dict.fromkeys([*feed.columns, *model.tie_breakers])
    return with_vault_columns(feed, model, known=feed.columns).select(*columns)
