"""Current-state and point-in-time views of the transactions in the vault."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from vaultwright.functions.digests import pack_digests, unpack_digests
from vaultwright.functions.times import timestamp_literal
from vaultwright.functions.values import is_distinct_from, is_delete
from vaultwright.model import ACTION, CHANGE_TIME, FIRST_LOAD, Hub, Link, Reference
from vaultwright.operators.changes import get_latest_versions
from vaultwright.operators.ordering import last_per_key
from vaultwright.operators.skew import salted_join
from vaultwright.plans.transactions import (
    CATEGORY_HUB,
    CATEGORY_LINK,
    CLIENT_HUB,
    CLIENT_LINK,
    COMPANIES,
    HISTORY,
    HISTORY_TABLE,
    TRANSACTION_HUB,
    TRANSACTIONS,
    TYPES,
)
from vaultwright.sources.vault import Snapshot

KEY = HISTORY.key
NON_KEY_DIGESTS = [column for column in TRANSACTIONS.digests if column != KEY]


def get_live_versions(satellite: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, excluding null keys and deleted transactions."""
    return get_latest_versions(satellite.where(isnotnull(KEY)), TRANSACTIONS).where(
        ~is_delete(ACTION)
    )


def build_key_lookup(tables: Snapshot, target: Hub | Reference) -> DataFrame:
    """Map each hash key to its business key or attributes, taking each column's minimum for duplicate keys."""
    return _min_values_per_key(tables.read(TRANSACTIONS.table(target)), target)


def current_transactions(tables: Snapshot) -> DataFrame:
    """Return one denormalized row per live transaction, with nulls where a link or lookup row is missing."""
    df = unpack_digests(
        with_client_business_key(get_current_by_packed_key(tables), tables), [KEY]
    )
    keys = [KEY, *(hub.business_key for hub in TRANSACTIONS.hubs)]
    return df.select(
        *keys,
        "company_name",
        "transaction_type",
        "subtype",
        "amount",
        "transaction_dtm",
        CHANGE_TIME,
    )


def get_current_by_packed_key(tables: Snapshot) -> DataFrame:
    """Return the live transactions, still partitioned by packed key, with every lookup joined except the client."""
    sources = (HISTORY, TRANSACTION_HUB, CLIENT_LINK, CATEGORY_LINK)
    source_dfs = {target: tables.read(TRANSACTIONS.table(target)) for target in sources}
    satellite, hub, clients, categories = (
        pack_digests(df, TRANSACTIONS.digests) for df in source_dfs.values()
    )
    # Aggregation leaves all four inputs partitioned by transaction key, so these joins add no shuffle.
    df = (
        get_live_versions(satellite)
        .join(_min_values_per_key(hub, TRANSACTION_HUB), KEY, "left")
        .join(_get_latest_link(clients, CLIENT_LINK), KEY, "left")
        .join(_get_latest_link(categories, CATEGORY_LINK), KEY, "left")
    )
    df = unpack_digests(df, NON_KEY_DIGESTS)
    for target, source in {
        CATEGORY_HUB: CATEGORY_LINK,
        COMPANIES: HISTORY,
        TYPES: HISTORY,
    }.items():
        df = _join_lookup_values(df, tables, target, source_dfs[source])
    return df


def with_client_business_key(df: DataFrame, tables: Snapshot) -> DataFrame:
    """Add the business key of each transaction's client. The client hub is large, so this usually needs a shuffle."""
    return _join_lookup_values(
        df, tables, CLIENT_HUB, tables.read(TRANSACTIONS.table(CLIENT_LINK))
    )


def transactions_as_of(tables: Snapshot, as_of: datetime) -> DataFrame:
    """Return the state of each transaction that was live at ``as_of``."""
    satellite = tables.read(HISTORY_TABLE).where(
        col(CHANGE_TIME) <= timestamp_literal(as_of)
    )
    df = get_live_versions(satellite).join(
        build_key_lookup(tables, TRANSACTION_HUB), KEY, "left"
    )
    enriched = _join_lookup_values(df, tables, COMPANIES, satellite)
    return enriched.select(
        KEY,
        TRANSACTION_HUB.business_key,
        CHANGE_TIME,
        "amount",
        "transaction_dtm",
        "company_name",
    )


def snapshot_diff(satellite: DataFrame, old: datetime, new: datetime) -> DataFrame:
    """Return the net inserts, updates and deletes between two timestamps in a single pass over the satellite."""

    def version_at(as_of: datetime) -> Column:
        return F.max(
            when(
                col(CHANGE_TIME) <= timestamp_literal(as_of),
                struct(*TRANSACTIONS.version_order),
            )
        )

    def live_state(side: str) -> Column:
        is_live = isnotnull(side) & ~is_delete(f"{side}.{ACTION}")
        return when(is_live, struct(*(f"{side}.{name}" for name in HISTORY.attributes)))

    in_range = satellite.where(
        isnotnull(KEY) & (col(CHANGE_TIME) <= timestamp_literal(max(old, new)))
    )
    versions = in_range.groupBy(KEY).agg(
        version_at(old).alias("old"), version_at(new).alias("new")
    )
    diff = versions.withColumns(
        {"old": live_state("old"), "new": live_state("new")}
    ).where(is_distinct_from("old", "new"))
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    values = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in HISTORY.attributes
        for side in ("old", "new")
    ]
    return diff.select(KEY, change_kind.alias("change_kind"), *values)


def _min_values_per_key(df: DataFrame, target: Hub | Reference) -> DataFrame:
    columns = [target.business_key] if isinstance(target, Hub) else target.attributes
    return df.groupBy(target.key).agg(
        *(F.min(column).alias(column) for column in columns)
    )


def _get_latest_link(link_df: DataFrame, link: Link) -> DataFrame:
    return last_per_key(link_df, [KEY], [FIRST_LOAD, link.hub_keys[1]]).drop(FIRST_LOAD)


def _join_lookup_values(
    df: DataFrame, tables: Snapshot, target: Hub | Reference, source_df: DataFrame
) -> DataFrame:
    lookup = build_key_lookup(tables, target)
    return salted_join(
        df,
        lookup,
        [target.key],
        "left",
        spread_by=[KEY],
        skewed_like=source_df,
        digests=NON_KEY_DIGESTS,
    )
