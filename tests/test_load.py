"""Tests for the incremental load: appended rows, ledger and log entries, and state after a failure."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from tests.awkward_data import md5
from tests.support import to_multiset, change, read_table_contents, create_df
from tests.worked_example import CHANGES, FIRST_END, SECOND_END, at
from vaultwright import TRANSACTIONS, Vault, load_vault
from vaultwright.model import ModelError
from vaultwright.operators.changes import detect_changes
from vaultwright.operators.mapping import map_changes
from vaultwright.plans.ledger import (
    LEDGER,
    INITIAL_WATERMARK,
    LoadWindow,
    get_high_water_mark,
    current_session_time,
)
from vaultwright.plans.progress import read_load_log
from vaultwright.plans.transactions import HISTORY_TABLE, TRANSACTION_FEED
from vaultwright.quality.integrity import key_audit, orphans
from vaultwright.sources.folder import read_table
from vaultwright.sources.tables import SchemaError
from vaultwright.sources.vault import Transaction

ALL_TABLES = [*TRANSACTIONS.tables, LEDGER, TRANSACTION_FEED, TRANSACTIONS.mapped]

STRICT_MODEL = replace(
    TRANSACTIONS,
    hubs=tuple(replace(hub, skip_null_keys=True) for hub in TRANSACTIONS.hubs),
    links=tuple(
        replace(link, skip_null_keys=True, deduplicate=True)
        for link in TRANSACTIONS.links
    ),
    references=tuple(
        replace(table, skip_null_keys=True) for table in TRANSACTIONS.references
    ),
    tracked=(*TRANSACTIONS.tracked, "client_id"),
    delimited=True,
)


def expected_row_counts(raw, delta, hubs, links, companies, types):
    counts = [raw, delta, *hubs, links, links, types, companies, delta, delta, delta]
    return dict(
        zip(
            ["raw_stage", "delta", *(table.name for table in TRANSACTIONS.tables)],
            counts,
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def feed(spark):
    return create_df(spark, CHANGES)


@pytest.fixture(scope="module")
def loaded_at_once(spark, feed, tmp_path_factory):
    vault = Vault(spark, str(tmp_path_factory.mktemp("once")))
    return load_vault(vault, feed, TRANSACTIONS, "PG", SECOND_END), read_table_contents(
        vault, ALL_TABLES
    )


def test_hashes_match_known_values(spark):
    feed = create_df(spark, [*CHANGES, change(transaction_type=None, subtype=None)])
    rows = map_changes(feed, TRANSACTIONS, "PG").collect()
    assert rows[0].transactions_sk == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[0].transactions_clients_sk == "8f6a7871957ba64f88c7829ff7ded81b"
    assert rows[0].row_hash == "c80076ede72cf5ad89c3968f60168297"
    assert {rows[index].row_hash for index in (1, 2, 6, 8)} == {
        "334029221066da802fdf3c1080e911e3"
    }
    assert rows[11].row_hash == "ffc2a1f8f802b7d034c8c69c815a816c"
    assert (rows[11].clients_sk, rows[11].transactions_clients_sk) == (
        None,
        "011ecee7d295c066ae68d4396215c3d0",
    )
    assert rows[4].type_sk == rows[11].type_sk == "900150983cd24fb0d6963f7d28e17f72"
    assert rows[13].type_sk == "d41d8cd98f00b204e9800998ecf8427e"


def test_single_load_covers_both_days(loaded_at_once):
    report, tables = loaded_at_once
    assert report.rows == expected_row_counts(
        raw=12, delta=9, hubs=(4, 3, 2), links=9, companies=3, types=2
    )
    assert (md5(1), "1", "PG", at(1, 9)) in tables["h_transactions"]
    assert (md5("abc"), "bc", "a", "PG", at(1, 9)) in tables["r_transaction_types"]
    assert tables["t_loads"] == Counter(
        [("hs_transactions", "PG", INITIAL_WATERMARK, SECOND_END)]
    )


def test_incremental_loads_resume_from_ledger_watermark(vault, feed, loaded_at_once):
    window_ends = FIRST_END, SECOND_END, SECOND_END
    first, second, third = (
        load_vault(vault, feed, TRANSACTIONS, "PG", end) for end in window_ends
    )
    assert first.rows == expected_row_counts(
        raw=6, delta=5, hubs=(3, 2, 2), links=5, companies=3, types=2
    )
    assert second.rows == expected_row_counts(
        raw=6, delta=4, hubs=(1, 1, 0), links=1, companies=1, types=0
    )
    assert second.window == LoadWindow(FIRST_END, SECOND_END)
    assert set(third.rows.values()) == {0}

    tables = read_table_contents(vault, ALL_TABLES)
    assert tables["t_loads"].total() == 3
    assert not tables["transactions_changes"] and not tables["m_transactions"]
    for name in (
        "hs_transactions",
        "ls_transactions_clients",
        "ls_transactions_categories",
        "h_transactions",
    ):
        assert tables[name] == loaded_at_once[1][name]


def test_change_detection_is_not_idempotent_without_ledger(spark):
    batch_df = create_df(spark, CHANGES[:6])
    stored_df = HISTORY_TABLE.conform(
        detect_changes(batch_df, HISTORY_TABLE.empty(spark), TRANSACTIONS, "PG")
    )
    replayed_df = detect_changes(batch_df, stored_df, TRANSACTIONS, "PG").select(
        "transactions_bk", "src_change_dtm"
    )
    assert to_multiset(replayed_df) == Counter(
        [("1", at(1, 9)), ("1", at(1, 10)), ("3", at(1, 9)), ("3", FIRST_END)]
    )


@pytest.mark.parametrize(
    "failing", ["m_transactions", "ls_transactions_clients", "t_loads"]
)
def test_failed_load_commits_nothing_and_can_be_retried(
    spark, vault, feed, loaded_at_once, monkeypatch, failing
):
    original_append = Transaction.append

    def append_and_fail(transaction, table, rows, **metrics):
        written = original_append(transaction, table, rows, **metrics)
        if table.name == failing:
            raise OSError("lost the cluster")
        return written

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(Transaction, "append", append_and_fail)
        load_vault(vault, feed, TRANSACTIONS, "PG", FIRST_END)
    assert not any(read_table_contents(vault, ALL_TABLES).values())

    restarted_vault = Vault(spark, vault.folder.location)
    report = load_vault(restarted_vault, feed, TRANSACTIONS, "PG", SECOND_END)
    assert read_table_contents(restarted_vault, ALL_TABLES) == loaded_at_once[1]

    log_rows = read_load_log(restarted_vault).collect()
    failed_steps, retry_steps = (
        {row.step: row.rows_written for row in log_rows if row.attempt_no == attempt}
        for attempt in (1, 2)
    )
    assert retry_steps == {"started": None, **report.rows, "finished": None}
    assert failed_steps["raw_stage"] == 6 and not failed_steps.keys() & {
        failing,
        "finished",
    }
    assert ("h_clients" in failed_steps) == (failing != "m_transactions")


def test_watermark_is_per_source_and_window_end_defaults_to_now(spark, vault, feed):
    start_time = current_session_time(spark)
    report = load_vault(vault, feed.limit(0), TRANSACTIONS, "POS")
    assert vault.snapshot().schemas == {table.name: table.types for table in ALL_TABLES}
    assert start_time <= report.window.end <= current_session_time(spark)
    assert (
        get_high_water_mark(vault.snapshot(), TRANSACTIONS.name, "POS")
        == report.window.end
    )
    assert (
        get_high_water_mark(vault.snapshot(), TRANSACTIONS.name, "pos")
        == INITIAL_WATERMARK
    )


def test_strict_model_deduplicates_links_and_skips_null_keys(vault, feed):
    report = load_vault(vault, feed, STRICT_MODEL, "PG", SECOND_END)
    expected = expected_row_counts(
        raw=12, delta=10, hubs=(4, 3, 2), links=4, companies=2, types=3
    )
    # The change with a null client_id is excluded from both the client link and its satellite.
    assert report.rows == expected | {"ls_transactions_clients": 9}
    with pytest.raises(ModelError, match="migrate it first"):
        load_vault(vault, feed, TRANSACTIONS, "PG", datetime(2024, 1, 4))


def test_missing_feed_column_fails_the_load(vault, feed):
    with pytest.raises(SchemaError, match="subtype"):
        load_vault(vault, feed.drop("subtype"), TRANSACTIONS, "PG", FIRST_END)
    assert vault.snapshot().version == 0
