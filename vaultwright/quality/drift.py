"""End-to-end reconciliation of the vault against its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from vaultwright.functions.digests import pack_digests
from vaultwright.functions.hashing import hash_key
from vaultwright.functions.values import is_distinct_from, is_delete
from vaultwright.marts.state import get_current_by_packed_key, with_client_business_key
from vaultwright.operators.changes import get_last_changes
from vaultwright.operators.mapping import with_vault_columns
from vaultwright.plans.transactions import CLIENT_HUB, TRANSACTIONS
from vaultwright.sources.vault import Snapshot

CLIENT_BUSINESS_KEY = CLIENT_HUB.business_key
COMPARED_COLUMNS = (
    "categories_bk",
    "company_name",
    "transaction_type",
    "subtype",
    "amount",
    "transaction_dtm",
)


def detect_source_drift(snapshot: Snapshot, feed: DataFrame) -> DataFrame:
    """Find mismatches between each transaction's current vault state and its latest source change record.

    Returns one row per transaction and mismatched attribute, with both values cast to string. A
    transaction missing from one side yields only an 'is_live' row, as there are no other values to compare.
    """
    key = TRANSACTIONS.history.key
    transaction_hash = hash_key("id", TRANSACTIONS.key_hash)
    # Both sides are partitioned by the same packed key, so the join needs no additional shuffle.
    keyed_df = pack_digests(feed.withColumn(key, transaction_hash), [key])
    latest_df = with_vault_columns(
        get_last_changes(keyed_df, TRANSACTIONS, key), TRANSACTIONS, known=[key]
    )
    after_image = when(~is_delete("operation"), struct(*COMPARED_COLUMNS))
    source_df = latest_df.select(
        "id",
        key,
        after_image.alias("source"),
        col(CLIENT_BUSINESS_KEY).alias("source_client"),
    )
    vault_df = get_current_by_packed_key(snapshot).select(
        key, struct(*COMPARED_COLUMNS).alias("vault"), CLIENT_HUB.key
    )

    in_both = isnotnull("source") & isnotnull("vault")
    presence_check = array(
        _mismatch_struct("is_live", isnotnull("source"), isnotnull("vault"))
    )
    value_checks = array(
        *(
            _mismatch_struct(name, col("source")[name], col("vault")[name])
            for name in COMPARED_COLUMNS
        )
    )
    findings = (
        when(~is_distinct_from("source", "vault"), array())
        .when(in_both, value_checks)
        .otherwise(presence_check)
    )
    # Drop the values of matching records before the shuffle on client key. Rows with no client to compare
    # use their transaction hash as the join key, to avoid skew on the null key.
    compared_df = source_df.join(vault_df, key, "left").select(
        "id",
        key,
        "source_client",
        in_both.alias("in_both"),
        findings.alias("findings"),
        when(in_both, col(CLIENT_HUB.key))
        .otherwise(transaction_hash)
        .alias(CLIENT_HUB.key),
    )
    client_check = _mismatch_struct(
        CLIENT_BUSINESS_KEY, col("source_client"), col(CLIENT_BUSINESS_KEY)
    )
    all_findings = when(
        col("in_both"), concat("findings", array(client_check))
    ).otherwise(col("findings"))
    return (
        with_client_business_key(compared_df, snapshot)
        .select("id", inline(all_findings))
        .where(is_distinct_from("source_value", "vault_value"))
    )


def _mismatch_struct(name: str, source_value: Column, vault_value: Column) -> Column:
    string_values = source_value.cast("string").alias("source_value"), vault_value.cast(
        "string"
    ).alias("vault_value")
    return struct(lit(name).alias("attribute_name"), *string_values)
