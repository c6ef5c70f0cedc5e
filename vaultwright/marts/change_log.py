"""Reconstruct the source change log using only the vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from vaultwright.marts.state import KEY, build_key_lookup
from vaultwright.model import ACTION, CHANGE_TIME, ROW_HASH, SRC_SYSTEM, Satellite
from vaultwright.operators.mapping import compute_hash_key, row_hash
from vaultwright.operators.skew import salted_join
from vaultwright.plans.transactions import (
    CATEGORY_HUB,
    CLIENT_HUB,
    COMPANIES,
    HISTORY_TABLE,
    LINK_HISTORIES,
    TRANSACTION_HUB,
    TRANSACTIONS,
)
from vaultwright.sources.tables import materialize
from vaultwright.sources.vault import Snapshot, Vault

VERSION_KEY = [KEY, SRC_SYSTEM, CHANGE_TIME, ROW_HASH]

REBUILT_LOG = TRANSACTIONS.table_of(
    "rebuilt_changes",
    [
        *(KEY, TRANSACTION_HUB.business_key, SRC_SYSTEM, CHANGE_TIME, ACTION, ROW_HASH),
        *(CLIENT_HUB.business_key, CATEGORY_HUB.business_key),
        *("company_name", "transaction_type", "subtype", "amount", "transaction_dtm"),
    ],
).plus(links_resolved="boolean", hash_verified="boolean")


def rebuild_change_log(vault: Vault) -> DataFrame:
    """Write and return one row per distinct version with a non-null key, with its client and category at that time.

    The client and category each resolve only if exactly one of the transaction's links records the version;
    ``links_resolved`` is true when both do. ``hash_verified`` is true when the hash of the rebuilt values matches
    the stored row hash. Versions with a missing link or lookup row are kept, with nulls in those columns.
    """
    with vault.transaction() as transaction:
        versions = transaction.read(HISTORY_TABLE).dropna(subset=[KEY]).distinct()
        resolved = lit(True)
        for satellite in LINK_HISTORIES:
            versions = versions.join(
                _unambiguous_linked_keys(transaction, satellite), VERSION_KEY, "left"
            )
            resolved &= isnotnull(satellite.name)
        linked_keys = (f"{satellite.name}.*" for satellite in LINK_HISTORIES)
        linked = versions.select(
            *HISTORY_TABLE.columns, *linked_keys, resolved.alias("links_resolved")
        )
        with materialize(linked, "linked_versions") as materialized:
            df = materialized.rows
            for target in (*TRANSACTIONS.hubs, *TRANSACTIONS.references):
                lookup = build_key_lookup(transaction, target)
                df = salted_join(
                    df,
                    lookup,
                    [target.key],
                    "left",
                    spread_by=VERSION_KEY,
                    skewed_like=materialized.rows,
                )
            rehashed = df.withColumn(
                COMPANIES.key, compute_hash_key(COMPANIES, TRANSACTIONS)
            )
            verified = rehashed.withColumn(
                "hash_verified", row_hash(TRANSACTIONS).eqNullSafe(col(ROW_HASH))
            )
            return transaction.replace(REBUILT_LOG, verified).rows


def _unambiguous_linked_keys(tables: Snapshot, satellite: Satellite) -> DataFrame:
    """Return the versions linked to exactly one hub key. The key may be null, so it is wrapped in a struct."""
    link = TRANSACTIONS.parent_of(satellite)
    satellite_df = tables.read(TRANSACTIONS.table(satellite))
    hub_key = struct(*(key for key in link.hub_keys if key != KEY))
    pairs = (
        tables.read(TRANSACTIONS.table(link))
        .select(link.key, *link.hub_keys)
        .distinct()
    )
    changes = satellite_df.select(link.key, *VERSION_KEY[1:]).distinct()
    joined = salted_join(
        changes,
        pairs,
        [link.key],
        "inner",
        spread_by=VERSION_KEY[1:],
        skewed_like=satellite_df,
    )
    bounds = joined.groupBy(*VERSION_KEY).agg(
        F.min(hub_key).alias(satellite.name), F.max(hub_key).alias("greatest")
    )
    return bounds.where(col(satellite.name) == col("greatest")).drop("greatest")
