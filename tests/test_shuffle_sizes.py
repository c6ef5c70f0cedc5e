"""Tests for the number of bytes each load step shuffles per change record."""

from dataclasses import replace

import pytest

from tests.support import (
    to_multiset,
    generate_inserts,
    generate_mapped_inserts,
    measure_shuffle_bytes,
)
from vaultwright import TRANSACTIONS, settings
from vaultwright.operators.changes import detect_changes
from vaultwright.operators.mapping import map_changes
from vaultwright.operators.pruning import prune_to_batch
from vaultwright.operators.skew import lookup
from vaultwright.operators.targets import build_rows_to_append
from vaultwright.plans.inspection import summarize_keys
from vaultwright.plans.transactions import CLIENT_LINK, HISTORY_TABLE, TRANSACTION_HUB
from vaultwright.sources.tables import materialize

NUM_ROWS = 20_000
DIGEST_HEX_LENGTH = 32


@pytest.fixture(scope="module")
def delta(spark_shuffling):
    return generate_mapped_inserts(spark_shuffling, 0, NUM_ROWS)


def test_change_detection_shuffles_batch_without_hash_key(spark_shuffling, delta):
    batch_df = generate_inserts(spark_shuffling, 0, NUM_ROWS)
    history_df = generate_mapped_inserts(spark_shuffling, -10, 0)
    changes_df = detect_changes(batch_df, history_df, TRANSACTIONS, "PG", NUM_ROWS)
    assert measure_shuffle_bytes(changes_df) < DIGEST_HEX_LENGTH * NUM_ROWS
    assert to_multiset(changes_df) == to_multiset(delta)


@pytest.mark.parametrize("older", [NUM_ROWS // 4, 2 * NUM_ROWS])
@pytest.mark.parametrize("target", [TRANSACTION_HUB, CLIENT_LINK], ids=["hub", "link"])
def test_unmatched_keys_bypass_join(spark_shuffling, delta, target, older):
    new_rows_df = build_rows_to_append(
        delta, generate_mapped_inserts(spark_shuffling, -older, 100), target, NUM_ROWS
    )
    assert (
        measure_shuffle_bytes(new_rows_df)
        < (1.5 if target is TRANSACTION_HUB else 0.5) * DIGEST_HEX_LENGTH * NUM_ROWS
    )
    assert to_multiset(new_rows_df.select(target.key)) == to_multiset(
        delta.where("int(transactions_bk) >= 100").select(target.key)
    )


def test_key_summary_shuffles_only_packed_keys(delta):
    summary_df = summarize_keys(
        {
            "changes": delta.selectExpr(
                "transactions_sk AS key", "src_change_dtm AS time"
            )
        }
    )
    assert measure_shuffle_bytes(summary_df) < 0.8 * DIGEST_HEX_LENGTH * NUM_ROWS
    assert summary_df.first()[:4] == ("changes", NUM_ROWS, NUM_ROWS, 0)


def test_stored_row_hashes_are_packed_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = generate_mapped_inserts(session, 0, NUM_ROWS).selectExpr(
        "transactions_sk",
        "src_change_dtm",
        "IF(transactions_bk = '0', row_hash, md5(transactions_sk)) AS row_hash",
    )
    changes_df = detect_changes(
        generate_inserts(session, 0, 2), history_df, TRANSACTIONS, "PG", 2
    )
    assert measure_shuffle_bytes(changes_df) < 2 * DIGEST_HEX_LENGTH * NUM_ROWS
    assert list(to_multiset(changes_df.select("transactions_bk"))) == [("1",)]


def test_link_rows_over_filter_limit_are_shuffled_with_packed_hub_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.MAX_FILTER_KEYS.name, "0")
    new_rows_df = build_rows_to_append(
        generate_mapped_inserts(session, 0, NUM_ROWS),
        generate_mapped_inserts(session, 0, 100),
        CLIENT_LINK,
        NUM_ROWS,
    )
    assert measure_shuffle_bytes(new_rows_df) < 2.5 * DIGEST_HEX_LENGTH * NUM_ROWS
    key_columns = [CLIENT_LINK.key, *CLIENT_LINK.hub_keys]
    assert to_multiset(new_rows_df.select(key_columns)) == to_multiset(
        generate_mapped_inserts(session, 100, NUM_ROWS).select(key_columns)
    )


def test_batch_key_filter_is_not_shuffled_once_per_task(spark_at_scale):
    batch_df = spark_at_scale.range(0, NUM_ROWS, 1, 40)
    stored_df = spark_at_scale.range(-NUM_ROWS, 100)
    pruned_df = prune_to_batch(stored_df, batch_df, ["id"], NUM_ROWS)
    assert measure_shuffle_bytes(pruned_df) < 0.5 * DIGEST_HEX_LENGTH * NUM_ROWS
    assert (
        to_multiset(spark_at_scale.range(100)) <= to_multiset(pruned_df)
        and pruned_df.count() < 200
    )


def test_history_no_larger_than_batch_shuffles_only_overlapping_keys(spark_shuffling):
    batch_df = materialize(
        generate_inserts(spark_shuffling, 0, NUM_ROWS), TRANSACTIONS.feed
    ).rows
    changes_df = detect_changes(
        batch_df,
        generate_mapped_inserts(spark_shuffling, 100 - NUM_ROWS, 100),
        TRANSACTIONS,
        "PG",
        NUM_ROWS,
    )
    assert measure_shuffle_bytes(changes_df) < 1.5 * DIGEST_HEX_LENGTH * NUM_ROWS
    assert to_multiset(changes_df) == to_multiset(
        generate_mapped_inserts(spark_shuffling, 100, NUM_ROWS)
    )


@pytest.mark.parametrize(
    "target",
    [TRANSACTION_HUB, replace(CLIENT_LINK, deduplicate=True)],
    ids=["hub", "deduplicated link"],
)
def test_new_keys_are_shuffled_as_business_keys_and_hashed_afterwards(
    spark_shuffling, target
):
    feed = generate_inserts(spark_shuffling, 0, NUM_ROWS).replace(
        500, None, ["id", "client_id"]
    )
    changes_df = materialize(
        map_changes(feed, TRANSACTIONS, "PG"), TRANSACTIONS.mapped_for([target])
    ).rows
    common_args = (
        changes_df,
        generate_mapped_inserts(spark_shuffling, -100, 100),
        target,
        NUM_ROWS,
    )
    by_business_key_df = build_rows_to_append(*common_args, TRANSACTIONS)
    by_hash_key_df = build_rows_to_append(*common_args)
    assert measure_shuffle_bytes(by_business_key_df) < 0.6 * measure_shuffle_bytes(
        by_hash_key_df
    )
    assert to_multiset(by_business_key_df) == to_multiset(by_hash_key_df)


def test_rows_per_partition_stay_within_sort_limit(spark):
    session = spark.newSession()
    max_sorted_rows = 1_000
    session.conf.set(settings.MAX_SORTED_ROWS.name, str(max_sorted_rows))
    changes_df = detect_changes(
        generate_inserts(session, 0, NUM_ROWS),
        HISTORY_TABLE.empty(session),
        TRANSACTIONS,
        "PG",
        NUM_ROWS,
    )
    rows_per_partition = to_multiset(changes_df.selectExpr("spark_partition_id()"))
    assert (
        max(rows_per_partition.values()) <= max_sorted_rows
        and rows_per_partition.total() == NUM_ROWS
    )
