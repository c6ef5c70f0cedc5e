"""Tests for running a load as named tasks and for the split loader."""

import pytest

from tests.support import read_table_contents, create_df
from tests.worked_example import CHANGES, FIRST_END, SECOND_END, at
from vaultwright import TRANSACTIONS, Vault, load_vault
from vaultwright.plans import tasks
from vaultwright.plans.ledger import LEDGER
from vaultwright.plans.tasks import TASKS, RunStateError, TaskRun, run_all_tasks
from vaultwright.sources.vault import VaultConflictError

TABLES = [*TRANSACTIONS.tables, LEDGER]


def test_running_tasks_separately_matches_single_load(spark, vault, tmp_path):
    feed = create_df(spark, CHANGES)
    expected_vault = Vault(spark, str(tmp_path / "whole"))
    for end in (FIRST_END, SECOND_END):
        load_vault(expected_vault, feed, TRANSACTIONS, "PG", end)

    run_all_tasks(vault, feed, "PG", FIRST_END)
    after_first_load = read_table_contents(vault, TABLES)
    TaskRun.start(vault, feed, "PG", SECOND_END)
    for task_name in [*TASKS, "load_l_transactions"]:
        TaskRun(Vault(spark, vault.folder.location)).run_task(task_name)
    assert read_table_contents(vault, TABLES) == after_first_load
    TaskRun(vault).finish()
    assert read_table_contents(vault, TABLES) == read_table_contents(
        expected_vault, TABLES
    )


def test_task_run_rejects_invalid_operations_and_concurrent_loads(spark, vault):
    feed = create_df(spark, CHANGES)
    run = TaskRun.start(vault, feed, "PG", FIRST_END)
    with pytest.raises(ValueError, match="unknown task"):
        run.run_task("load_everything")
    with pytest.raises(RunStateError, match="load_lookups"):
        run.finish()
    with pytest.raises(VaultConflictError, match="still active"):
        TaskRun.start(vault, feed, "PG", SECOND_END)
    with pytest.raises(VaultConflictError, match="still active"):
        load_vault(vault, feed, TRANSACTIONS, "PG", SECOND_END)

    run.abandon()
    with pytest.raises(VaultConflictError, match="no longer active"):
        run.run_task("load_lookups")
    with pytest.raises(RunStateError, match="no run is active"):
        TaskRun(vault)


def test_failed_task_commits_nothing_and_releases_vault(spark, vault, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(tasks, "append_targets", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        run_all_tasks(vault, create_df(spark, CHANGES), "PG", FIRST_END)
    assert not any(read_table_contents(vault, TABLES).values())
    vault.begin()
