"""Point-in-time (PIT) and bridge tables that precompute expensive vault joins for reporting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
)

from vaultwright.functions.times import timestamp_literal, intervals_between
from vaultwright.model import CHANGE_TIME, FIRST_LOAD, ROW_HASH, Link, Target
from vaultwright.operators.ordering import union_all
from vaultwright.operators.skew import salted_join
from vaultwright.plans.transactions import (
    CATEGORY_HUB,
    CATEGORY_LINK,
    CLIENT_HUB,
    CLIENT_LINK,
    HISTORY,
    TRANSACTION_HUB,
    TRANSACTIONS,
)
from vaultwright.sources.vault import Snapshot

KEY = TRANSACTION_HUB.key


def build_point_in_time_table(
    tables: Snapshot, start: datetime, step: timedelta, num_snapshots: int
) -> DataFrame:
    """Return the effective version and links at each snapshot for every transaction loaded by then.

    Rows are first aggregated into the earliest snapshot at or after their timestamp, so the forward fill
    handles at most one row per transaction and snapshot, regardless of history length.
    """
    end = start + step * (num_snapshots - 1)

    def read_pointers(target: Target, name: str, pointer: Column) -> DataFrame:
        time = col(target.time_column)
        snapshot_index = greatest(
            num_snapshots - 1 - intervals_between(time, timestamp_literal(end), step),
            lit(0),
        )
        visible = tables.read(TRANSACTIONS.table(target)).where(
            isnotnull(KEY) & (time <= timestamp_literal(end))
        )
        return visible.select(KEY, snapshot_index.alias("slot"), pointer.alias(name))

    sources = {
        "known": (TRANSACTION_HUB, lit(True)),
        "version": (HISTORY, struct(CHANGE_TIME, ROW_HASH)),
        "client": (CLIENT_LINK, struct(FIRST_LOAD, CLIENT_LINK.key)),
        "category": (CATEGORY_LINK, struct(FIRST_LOAD, CATEGORY_LINK.key)),
    }
    pointers = union_all(
        read_pointers(target, name, pointer)
        for name, (target, pointer) in sources.items()
    )
    per_snapshot = pointers.groupBy(KEY, "slot").agg(
        *(F.max(name).alias(name) for name in sources)
    )
    window = Window.partitionBy(KEY).orderBy("slot")
    forward_filled = per_snapshot.select(
        KEY,
        sequence("slot", lead("slot", default=num_snapshots).over(window) - 1).alias(
            "slots"
        ),
        *(F.max(name).over(window).alias(name) for name in sources),
    )
    return (
        forward_filled.where("known")
        .withColumn("slot", explode("slots"))
        .select(
            (timestamp_literal(start) + lit(step) * col("slot")).alias("snapshot_dtm"),
            KEY,
            col(f"version.{CHANGE_TIME}").alias("version_dtm"),
            f"version.{ROW_HASH}",
            f"client.{CLIENT_LINK.key}",
            f"category.{CATEGORY_LINK.key}",
        )
    )


def build_client_category_bridge(tables: Snapshot) -> DataFrame:
    """Return the transaction count and the first and last link times for each client-category pair.

    Each link is deduplicated by its hub keys before the join, so duplicate link rows don't cause fan-out.
    """

    def read_valid_links(link: Link) -> DataFrame:
        return tables.read(TRANSACTIONS.table(link)).dropna(subset=list(link.hub_keys))

    def dedupe_links(link: Link, time_alias: str) -> DataFrame:
        return (
            read_valid_links(link)
            .groupBy(*link.hub_keys)
            .agg(F.min(FIRST_LOAD).alias(time_alias))
        )

    clients = dedupe_links(CLIENT_LINK, "client_since")
    categories = dedupe_links(CATEGORY_LINK, "category_since")
    joined = salted_join(
        clients,
        categories,
        [KEY],
        "inner",
        spread_by=[CLIENT_HUB.key],
        skewed_like=read_valid_links(CLIENT_LINK),
    )
    linked_at = greatest("client_since", "category_since")
    return joined.groupBy(CLIENT_HUB.key, CATEGORY_HUB.key).agg(
        count("*").alias("transaction_count"),
        F.min(linked_at).alias("first_linked_dtm"),
        F.max(linked_at).alias("last_linked_dtm"),
    )
