"""Tests for the physical plan properties that determine how a load scales."""

import re
from datetime import datetime

import pytest
from tests.support import to_multiset, get_executed_plan
from vaultwright import TRANSACTIONS, load_vault, settings
from vaultwright.catalog import discover_queries
from vaultwright.operators.changes import detect_changes
from vaultwright.operators.pruning import prune_to_batch
from vaultwright.plans.ledger import LoadWindow
from vaultwright.plans.load import read_feed_window
from vaultwright.plans.transactions import HISTORY_TABLE, TRANSACTION_FEED
from vaultwright.sources.folder import read_table


def count_shuffles(df):
    return len(
        re.findall(r"\bExchange (?:hash|Single|Round|range)", get_executed_plan(df))
    )


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_load_window_filter_is_pushed_down_to_scan(spark, sample_dir):
    window = LoadWindow(datetime(2024, 3, 1), datetime(2024, 4, 1))
    plan = get_executed_plan(
        read_feed_window(
            read_table(spark, sample_dir, TRANSACTION_FEED), TRANSACTIONS, window
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(stamp.*LessThanOrEqual\(stamp", plan
    )
    assert "arrived_at" not in plan


def test_change_detection_shuffles_each_side_once_and_prunes_satellite_columns(
    no_broadcasts, sample_dir
):
    feed, satellite_df = (
        read_table(no_broadcasts, sample_dir, table)
        for table in (TRANSACTION_FEED, HISTORY_TABLE)
    )
    delta_df = detect_changes(feed, satellite_df, TRANSACTIONS, "PG")
    assert count_shuffles(delta_df) == 2
    assert (
        "ReadSchema: struct<transactions_sk:string,src_change_dtm:timestamp_ntz,row_hash:string>"
        in get_executed_plan(delta_df)
    )
    assert "Python" not in get_executed_plan(delta_df)


@pytest.mark.parametrize(
    "name",
    [
        "drop_unchanged",
        "changes_all_attributes",
        "latest_version",
        "transaction_lifecycle",
        "satellite_validity_intervals",
        "attribute_change_log",
        "category_dimension_history",
        "snapshot_diff",
        "lost_updates",
    ],
)
def test_history_queries_use_single_shuffle(no_broadcasts, sample_dir, name):
    assert count_shuffles(discover_queries()[name](no_broadcasts, sample_dir)) == 1


def test_small_batch_prunes_large_table_before_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(settings.SMALL_INPUT_BYTES.name, "0")
    stored_df = read_table(session, sample_dir, HISTORY_TABLE)
    batch_df = stored_df.where("transactions_sk < '1'")
    pruned_df = prune_to_batch(stored_df, batch_df, ["transactions_sk"])
    assert "BroadcastHashJoin" in get_executed_plan(pruned_df)
    assert (
        to_multiset(batch_df) <= to_multiset(pruned_df)
        and pruned_df.count() < 1.1 * batch_df.count()
    )
    assert (
        prune_to_batch(
            stored_df,
            batch_df,
            ["transactions_sk"],
            settings.MAX_FILTER_KEYS.default + 1,
        )
        is stored_df
    )


def has_dedicated_exchange(plan, table_name):
    """Return whether the plan has an Exchange node whose only leaf is a scan of the given table."""
    leaves = plan.collectLeaves()
    children = plan.children()
    scans_only_table = leaves.size() == 1 and table_name in str(
        leaves.head().relation().location().rootPaths()
    )
    child_results = (
        has_dedicated_exchange(children.apply(index), table_name)
        for index in range(children.size())
    )
    return (scans_only_table and "Exchange" in plan.nodeName()) or any(child_results)
