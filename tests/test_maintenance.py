"""Tests that maintenance jobs and merges are idempotent and that subsequent loads remain correct."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tests.awkward_data import WATERMARK, md5, write_tables
from tests.support import to_multiset, change, read_table_contents, create_df
from tests.worked_example import CHANGES, FIRST_END, SECOND_END, at
from vaultwright import TRANSACTIONS, Vault, load_vault
from vaultwright.maintenance.archive import archive_satellite, archive_table
from vaultwright.maintenance.compaction import compact_links, compact_satellite
from vaultwright.maintenance.late_rows import backfill, load_with_lookback
from vaultwright.maintenance.migration import migrate_row_hash
from vaultwright.maintenance.orphans import restore_missing_keys
from vaultwright.maintenance.queries import SUBTYPE_TRACKED
from vaultwright.maintenance.rekey import rekey, with_key_hash
from vaultwright.maintenance.retention import purge_deleted
from vaultwright.maintenance.rollback import roll_back
from vaultwright.marts.incremental import (
    CURRENT_STATE,
    DAILY_TOTALS,
    merge_current_state,
    merge_daily_totals,
)
from vaultwright.marts.state import current_transactions
from vaultwright.model import ModelError
from vaultwright.plans.ledger import LEDGER, LoadWindow
from vaultwright.plans.transactions import HISTORY, HISTORY_TABLE, TRANSACTION_FEED
from vaultwright.quality.queries import vault_source_drift
from vaultwright.quality.satellites import satellites_out_of_step
from vaultwright.sources.folder import read_table

ARCHIVE = archive_table(TRANSACTIONS)
MARCH_WINDOW = LoadWindow(WATERMARK, datetime(2024, 4, 1))

# Job name -> (function that runs the job, tables it modifies).
JOBS = {
    "compact_satellite": (
        lambda vault, feed: compact_satellite(vault, TRANSACTIONS),
        [HISTORY_TABLE],
    ),
    "compact_links": (
        lambda vault, feed: compact_links(vault, TRANSACTIONS),
        [TRANSACTIONS.table(link) for link in TRANSACTIONS.links],
    ),
    "archive": (
        lambda vault, feed: archive_satellite(vault, TRANSACTIONS, WATERMARK),
        [HISTORY_TABLE, ARCHIVE],
    ),
    "backfill": (
        lambda vault, feed: backfill(vault, feed, TRANSACTIONS, "PG"),
        [HISTORY_TABLE, LEDGER],
    ),
    "lookback": (
        lambda vault, feed: load_with_lookback(
            vault, feed, TRANSACTIONS, "PG", MARCH_WINDOW, timedelta(days=7)
        ),
        [HISTORY_TABLE],
    ),
    "rollback": (
        lambda vault, feed: roll_back(vault, TRANSACTIONS, "PG", datetime(2024, 2, 9)),
        [HISTORY_TABLE, LEDGER],
    ),
    "purge": (
        lambda vault, feed: purge_deleted(vault, TRANSACTIONS, WATERMARK),
        [HISTORY_TABLE],
    ),
    "restore_keys": (
        lambda vault, feed: restore_missing_keys(vault, feed, TRANSACTIONS, "PG"),
        TRANSACTIONS.tables,
    ),
    "current_state": (
        lambda vault, feed: merge_current_state(vault, feed, "PG", MARCH_WINDOW),
        [CURRENT_STATE],
    ),
    "daily_totals": (
        lambda vault, feed: merge_daily_totals(vault, feed, "PG", MARCH_WINDOW.end),
        [DAILY_TOTALS],
    ),
}


def test_rolled_back_window_can_be_reloaded_after_archiving(spark, vault):
    feed = create_df(spark, CHANGES)
    tables = [LEDGER, ARCHIVE, *TRANSACTIONS.tables]
    load_vault(vault, feed, TRANSACTIONS, "PG", FIRST_END)
    after_first_load = read_table_contents(vault, tables)
    second_report = load_vault(vault, feed, TRANSACTIONS, "PG", SECOND_END)
    assert archive_satellite(vault, TRANSACTIONS, SECOND_END) == 5
    assert roll_back(vault, TRANSACTIONS, "PG", to=at(2, 23)).restore_point == FIRST_END
    assert read_table_contents(vault, tables) == after_first_load
    assert (
        load_vault(vault, feed, TRANSACTIONS, "PG", SECOND_END).rows
        == second_report.rows
    )


def test_lookback_does_not_duplicate_archived_versions(spark, vault):
    feed = create_df(
        spark, [change(stamp=at(1, hour), amount=hour) for hour in (9, 10, 11)]
    )
    load_vault(vault, feed, TRANSACTIONS, "PG", FIRST_END, targets=[HISTORY])
    assert archive_satellite(vault, TRANSACTIONS, FIRST_END) == 2
    lookback_args = LoadWindow(FIRST_END, SECOND_END), timedelta(days=2)
    assert load_with_lookback(
        vault, feed, TRANSACTIONS, "PG", *lookback_args, [HISTORY]
    ).rows == {HISTORY.name: 0}


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_backfill_keeps_all_satellites_consistent(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    backfilled_vault, expected_vault = (
        Vault(spark, str(tmp_path / name)) for name in ("repaired", "whole")
    )
    on_time_rows = [
        change(stamp=at(1, 9), amount=1),
        change(stamp=at(1, 15), amount=2),
        change(id=2),
    ]
    late_rows = [
        change(
            stamp=at(1, 10), amount=1, client_id=98
        ),  # same row hash as the previous version, so its client is not loaded
        change(stamp=at(1, 11), amount=5, client_id=99),
        change(
            stamp=at(1, 12), amount=2
        ),  # replaces the next stored version, which has the same row hash
    ]
    load_vault(
        expected_vault,
        create_df(spark, on_time_rows + late_rows),
        TRANSACTIONS,
        "PG",
        FIRST_END,
    )
    load_vault(
        backfilled_vault, create_df(spark, on_time_rows), TRANSACTIONS, "PG", FIRST_END
    )
    backfill(backfilled_vault, create_df(spark, late_rows), TRANSACTIONS, "PG")
    tables = [
        TRANSACTIONS.table(target)
        for target in (*TRANSACTIONS.hubs, *TRANSACTIONS.satellites)
    ]
    assert read_table_contents(backfilled_vault, tables) == read_table_contents(
        expected_vault, tables
    )
    assert not to_multiset(
        satellites_out_of_step(backfilled_vault.snapshot(), TRANSACTIONS)
    )


def test_insert_only_backfill_does_not_rewrite_files(spark, vault):
    load_vault(
        vault,
        create_df(spark, CHANGES),
        TRANSACTIONS,
        "PG",
        SECOND_END,
        targets=[HISTORY],
    )
    backfill(
        vault,
        create_df(spark, [*CHANGES, change(stamp=at(1, 12), amount=7)]),
        TRANSACTIONS,
        "PG",
        [HISTORY],
    )
    added_df = (
        vault.added(vault.snapshot().version)
        .read(HISTORY_TABLE)
        .select("src_change_dtm", "amount")
    )
    # The row after the late one was originally dropped as unchanged; it now counts as a change back to the old value.
    assert to_multiset(added_df) == {(at(1, 12), 7): 1, (at(2, 9), 100): 1}


def test_drift_reports_transaction_whose_only_row_arrived_late(spark, tmp_path):
    rows_by_table = {
        LEDGER.name: [
            dict(zip(LEDGER.columns, (TRANSACTIONS.name, "PG", at(1, 0), FIRST_END)))
        ]
    }
    rows_by_table[TRANSACTION_FEED.name] = [
        change(id=1, stamp=at(1, 9)),
        change(id=2, stamp=at(2, 9)),
    ]
    tables = [
        (table, rows_by_table.get(table.name, []))
        for table in (LEDGER, TRANSACTION_FEED, *TRANSACTIONS.tables)
    ]
    assert list(
        to_multiset(vault_source_drift(spark, write_tables(tmp_path, tables)))
    ) == [(1, "is_live", "true", "false")]


def test_rekeyed_vault_matches_vault_created_with_new_key_hash(spark, vault, tmp_path):
    feed = create_df(spark, CHANGES)
    sha256_model = with_key_hash(TRANSACTIONS, "sha256")
    tables = [*TRANSACTIONS.tables, ARCHIVE]
    expected_vault = Vault(spark, str(tmp_path / "new"))
    for target_vault, initial_model in (
        (vault, TRANSACTIONS),
        (expected_vault, sha256_model),
    ):
        load_vault(target_vault, feed, initial_model, "PG", FIRST_END)
        archive_satellite(target_vault, initial_model, FIRST_END)
    rekey(vault, TRANSACTIONS, "sha256")
    assert read_table_contents(vault, [sha256_model.mapped]) == read_table_contents(
        expected_vault, [sha256_model.mapped]
    )
    with pytest.raises(ModelError, match="has sha256 keys"):
        load_vault(vault, feed, TRANSACTIONS, "PG", SECOND_END)
    for target_vault in (vault, expected_vault):
        assert (
            load_vault(target_vault, feed, sha256_model, "PG", SECOND_END).rows["delta"]
            == 4
        )
    assert read_table_contents(vault, tables) == read_table_contents(
        expected_vault, tables
    )


def test_backfill_does_not_modify_other_keys(spark, vault):
    load_vault(
        vault,
        create_df(spark, CHANGES),
        TRANSACTIONS,
        "PG",
        SECOND_END,
        targets=[HISTORY],
    )
    rows_before = to_multiset(vault.read(HISTORY_TABLE))
    backfilled_df = backfill(
        vault, create_df(spark, [change(stamp=at(1, 12), amount=7)]), TRANSACTIONS, "PG"
    )
    assert [row.amount for row in backfilled_df.orderBy("version_no").collect()] == [
        100,
        100,
        7,
        150,
        100,
    ]
    inserted_rows = to_multiset(
        backfilled_df.where("origin = 'late'").select(HISTORY_TABLE.columns)
    )
    assert to_multiset(vault.read(HISTORY_TABLE)) == rows_before + inserted_rows


@pytest.mark.parametrize("remedy", ["backfill", "lookback"])
def test_late_transaction_gets_hub_and_link_rows(spark, vault, remedy):
    load_vault(vault, create_df(spark, [change()]), TRANSACTIONS, "PG", FIRST_END)
    feed = create_df(
        spark, [change(), change(id=2, client_id=20, product_company="Bolt")]
    )
    if remedy == "backfill":
        backfill(vault, feed, TRANSACTIONS, "PG")
    else:
        load_with_lookback(
            vault,
            feed,
            TRANSACTIONS,
            "PG",
            LoadWindow(FIRST_END, SECOND_END),
            timedelta(days=1),
        )
    current_df = current_transactions(vault.snapshot()).select(
        "transactions_bk", "clients_bk", "company_name"
    )
    assert sorted(to_multiset(current_df)) == [("1", "10", "Acme"), ("2", "20", "Bolt")]
    assert vault.read(HISTORY_TABLE).count() == 2


def test_backfill_and_migration_include_archived_versions(spark, vault):
    feed = create_df(
        spark,
        [
            change(id=key, stamp=at(1, hour), amount=hour)
            for key in (1, 2)
            for hour in (10, 11)
        ],
    )
    load_vault(vault, feed, TRANSACTIONS, "PG", FIRST_END, targets=[HISTORY])
    archive_satellite(vault, TRANSACTIONS, FIRST_END)
    backfilled_df = backfill(
        vault,
        create_df(spark, [change(stamp=at(1, 9), amount=11)]),
        TRANSACTIONS,
        "PG",
        [HISTORY],
    )
    assert [row.amount for row in backfilled_df.orderBy("version_no").collect()] == [
        11,
        10,
        11,
    ]
    assert vault.read(ARCHIVE).count() == 1
    assert migrate_row_hash(vault, SUBTYPE_TRACKED) == 5


def test_row_hash_migration_causes_no_spurious_changes(spark, vault):
    feed = create_df(
        spark,
        [change(), change(stamp=at(2, 9)), change(stamp=at(2, 10), subtype="online")],
    )
    load_vault(vault, feed, TRANSACTIONS, "PG", FIRST_END, targets=[HISTORY])
    with pytest.raises(ModelError, match="client_id"):
        migrate_row_hash(vault, replace(SUBTYPE_TRACKED, tracked=("client_id",)))
    migrate_row_hash(vault, SUBTYPE_TRACKED)
    load_vault(vault, feed, SUBTYPE_TRACKED, "PG", SECOND_END, targets=[HISTORY])
    assert sorted(to_multiset(vault.read(HISTORY_TABLE).select("src_change_dtm"))) == [
        (at(1, 9),),
        (at(2, 10),),
    ]
