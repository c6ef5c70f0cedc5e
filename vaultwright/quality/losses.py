"""Data loss checks: source changes that a load does not write to the vault, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from vaultwright.functions.hashing import composite_key
from vaultwright.functions.times import (
    to_calendar_date,
    micros_between,
    timestamp_literal,
)
from vaultwright.functions.values import explode_changed_attributes, to_safe_amount
from vaultwright.marts.state import build_key_lookup
from vaultwright.model import ROW_HASH
from vaultwright.operators.as_of import with_next_bound
from vaultwright.operators.changes import (
    ALREADY_STORED,
    change_timeline,
    compare_with_history,
)
from vaultwright.operators.mapping import compute_hash_key
from vaultwright.operators.pruning import join_to_batch
from vaultwright.operators.skew import lookup
from vaultwright.plans.ledger import LoadWindow
from vaultwright.plans.load import read_feed_window
from vaultwright.plans.transactions import TRANSACTION_FEED, TRANSACTIONS, TYPES
from vaultwright.sources.tables import materialize
from vaultwright.sources.vault import Snapshot

UNTRACKED_COLUMNS = ("client_id", "product_category", "subtype")


def reconcile_feed(
    feed_df: DataFrame, satellite_df: DataFrame, window: LoadWindow
) -> DataFrame:
    """Return daily change log row counts and amounts by load outcome: loaded, or the reason for skipping."""
    stamp = col("stamp")
    day = to_calendar_date("stamp").alias("change_day")
    amount = to_safe_amount("amount").alias("amount")
    # Count every row in the window as unchanged, then reclassify actual changes with offsetting +1/-1 rows.
    initial_outcome = (
        when(stamp.isNull(), "no_stamp")
        .when(stamp <= timestamp_literal(window.begin), "before_window")
        .when(stamp > timestamp_literal(window.end), "after_window")
        .otherwise("unchanged")
    )
    baseline_df = feed_df.select(
        day, amount, initial_outcome.alias("outcome"), lit(1).alias("sign")
    )
    changes_df = compare_with_history(
        read_feed_window(feed_df, TRANSACTIONS, window), satellite_df, TRANSACTIONS
    )
    change_outcome = when(col(ALREADY_STORED), "already_stored").otherwise("loaded")
    adjustments = stack(
        lit(2), change_outcome, lit(1), lit("unchanged"), lit(-1)
    ).alias("outcome", "sign")
    totals_df = (
        baseline_df.unionByName(changes_df.select(day, amount, adjustments))
        .groupBy("change_day", "outcome")
        .agg(
            F.sum("sign").alias("row_count"),
            F.sum(col("sign") * col("amount")).alias("amount_sum"),
        )
    )
    return totals_df.where("row_count > 0")


def late_changes(feed_df: DataFrame, load_ends_df: DataFrame) -> DataFrame:
    """Return late-arriving rows that no load reads.

    A row is late if it arrived after the first ``end_dtm`` at or after its change timestamp.
    ``has_timely_copy`` is true if a duplicate of the change arrived on time, in which case no data was lost.
    """
    # Use a constant join key: the same load schedule applies to every row with a non-null timestamp.
    schedule_df = load_ends_df.selectExpr("true AS key", "end_dtm AS bound")
    with_deadline_df = with_next_bound(
        feed_df, isnotnull("stamp"), "stamp", schedule_df, "due_dtm"
    )
    change = struct(*TRANSACTION_FEED.columns).alias("change")
    late_batch = materialize(
        with_deadline_df.where("arrived_at > due_dtm").select(
            change, "arrived_at", "due_dtm"
        ),
        "late_changes",
    )

    late_timestamps_df = late_batch.rows.select("change.stamp").distinct()
    candidates_df = join_to_batch(
        with_deadline_df.where("arrived_at <= due_dtm"),
        late_timestamps_df,
        ["stamp"],
        "left_semi",
        late_batch.count,
    )
    on_time_df = candidates_df.select(change).distinct().withColumn("timely", lit(True))
    return lookup(
        late_batch.rows, on_time_df, ["change"], row_count=late_batch.count
    ).select(
        "change.id",
        "change.operation",
        "change.stamp",
        "arrived_at",
        "due_dtm",
        micros_between(col("due_dtm"), col("arrived_at")).alias("late_micros"),
        isnotnull("timely").alias("has_timely_copy"),
    )


def lost_updates(feed_df: DataFrame) -> DataFrame:
    """Return updates to untracked columns that are dropped because the row hash matches the previous row's."""
    timeline = change_timeline(
        feed_df.dropna(subset=["id"]), TRANSACTIONS, "id"
    ).with_previous(ROW_HASH, *UNTRACKED_COLUMNS)
    dropped_df = timeline.rows.where(col(ROW_HASH) == col(f"previous.{ROW_HASH}"))
    return dropped_df.select(
        "id", "stamp", "operation", explode_changed_attributes(*UNTRACKED_COLUMNS)
    )


def find_type_key_collisions(feed_df: DataFrame, tables: Snapshot) -> DataFrame:
    """Return each (type, subtype) pair with the number of pairs sharing its hash key and a unique delimited key."""
    pair = struct(*TYPES.hashed)
    pairs_df = feed_df.groupBy(*TYPES.hashed).agg(count("*").alias("row_count"))
    stored_df = build_key_lookup(tables, TYPES).select(TYPES.key, pair.alias("stored"))
    status = (
        when(isnull("stored"), "missing")
        .when(pair == col("stored"), "same")
        .otherwise("other")
    )
    return (
        pairs_df.withColumn(TYPES.key, compute_hash_key(TYPES, TRANSACTIONS))
        .join(stored_df, TYPES.key, "left")
        .select(
            *pairs_df.columns,
            TYPES.key,
            # String length bounds the number of ways to split it into a pair, so these window partitions are tiny.
            count("*").over(Window.partitionBy(TYPES.key)).alias("pairs_sharing_key"),
            status.alias("stored_status"),
            composite_key(*TYPES.hashed, delimited=True).alias("safe_sk"),
        )
    )
