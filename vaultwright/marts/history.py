"""Transaction history views: validity intervals, attribute-level changes and lifecycle summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from vaultwright.functions.hashing import hash_key
from vaultwright.functions.times import micros_between
from vaultwright.functions.values import (
    explode_changed_attributes,
    is_distinct_from,
    is_delete,
)
from vaultwright.model import ACTION, CHANGE_TIME, ROW_HASH, VaultModel
from vaultwright.operators.changes import change_timeline, version_timeline
from vaultwright.operators.mapping import compute_hash_key
from vaultwright.plans.transactions import (
    CLIENT_HUB,
    CLIENT_LINK,
    TRANSACTION_HUB,
    TRANSACTIONS,
)


def build_validity_intervals(satellite: DataFrame, model: VaultModel) -> DataFrame:
    """Return each version with its half-open validity interval, keeping the last version on timestamp ties."""
    timeline = (
        version_timeline(satellite, model)
        .last_of_runs(CHANGE_TIME)
        .numbered("version_no")
    )
    return timeline.rows.select(
        model.history.key,
        "version_no",
        col(CHANGE_TIME).alias("valid_from"),
        col(f"next.{CHANGE_TIME}").alias("valid_to"),
        isnull("next").alias("is_current"),
        (is_delete(ACTION) if model.action else lit(False)).alias("is_deleted"),
        ROW_HASH,
        *model.history.attributes,
    )


def attribute_change_log(satellite: DataFrame, model: VaultModel) -> DataFrame:
    """Return one row per changed attribute per version, with the old and new values as strings."""
    attributes = model.history.attributes
    changes = (
        version_timeline(satellite, model)
        .first_of_runs(*attributes)
        .where(isnotnull("previous"))
    )
    metadata_columns = [
        model.history.key,
        "change_no",
        CHANGE_TIME,
        *([ACTION] if model.action else []),
    ]
    return changes.numbered("change_no").rows.select(
        *metadata_columns, explode_changed_attributes(*attributes)
    )


def build_client_periods(feed: DataFrame) -> DataFrame:
    """Return the effectivity periods of each transaction-client relationship.

    Reads the change log because the link never end-dates a pair and misses changes that affect only the client.
    """
    deduplicated = change_timeline(
        feed.dropna(subset=["id"]), TRANSACTIONS, "id"
    ).last_of_runs("stamp")
    with_owner = deduplicated.with_columns(
        owner=when(~is_delete("operation"), col("client_id"))
    )
    periods = (
        with_owner.first_of_runs("owner")
        .with_next("stamp", "operation")
        .rows.where(isnotnull("owner"))
    )
    return periods.withColumns(
        {hub.key: hash_key(hub.source) for hub in (TRANSACTION_HUB, CLIENT_HUB)}
    ).select(
        "id",
        "client_id",
        compute_hash_key(CLIENT_LINK, TRANSACTIONS).alias(CLIENT_LINK.key),
        col("stamp").alias("valid_from"),
        col("next.stamp").alias("valid_to"),
        when(is_delete("next.operation"), "delete")
        .when(isnotnull("next"), "move")
        .alias("closed_by"),
    )


def summarize_lifecycles(feed: DataFrame) -> DataFrame:
    """Summarize each transaction's corrections, deletes, reinserts and status in one row, ignoring no-op changes."""
    timeline = change_timeline(feed.dropna(subset=["id"]), TRANSACTIONS, "id")
    changes = timeline.first_of_runs(ROW_HASH).with_previous("amount", "operation").rows
    is_deleted = is_delete("operation")
    sort_key = struct("stamp", ROW_HASH)
    return changes.groupBy("id").agg(
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
        count("*").alias("version_count"),
        min_by("amount", sort_key).alias("first_amount"),
        max_by("amount", sort_key).alias("last_amount"),
        count_if(
            isnotnull("previous") & is_distinct_from("amount", "previous.amount")
        ).alias("amount_changes"),
        count_if(is_deleted).alias("delete_count"),
        count_if(~is_deleted & is_delete("previous.operation")).alias("return_count"),
        micros_between(F.min("stamp"), F.min(when(is_deleted, col("stamp")))).alias(
            "micros_to_delete"
        ),
        max_by(~is_deleted, sort_key).alias("is_live"),
    )
