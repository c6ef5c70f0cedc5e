"""End-to-end CLI tests, from attaching a vault to auditing it."""

import pytest

from vaultwright.cli import main
from vaultwright.plans.guards import PartialLoadError
from vaultwright.plans.tasks import TASKS


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_vault_lifecycle(run, sample_dir, tmp_path):
    vault_args = ("--vault", tmp_path / "vault")
    feed_args = ("--feed", f"{sample_dir}/transactions_changes.parquet")
    assert "hs_transactions" in run("attach", *vault_args, "--data", sample_dir)
    assert "2024-04-01 00:00:00]" in run(
        "load", *vault_args, *feed_args, "--end", "2024-04-01"
    )

    run("run-start", *vault_args, *feed_args, "--end", "2024-05-01")
    for task in TASKS:
        run("run-task", *vault_args, task)
    assert "(2024-04-01 00:00:00, 2024-05-01 00:00:00]" in run(
        "run-finish", *vault_args
    )

    assert "back at 2024-04-01 00:00:00" in run(
        "rollback", *vault_args, "--to", "2024-04-15"
    )
    assert "late" in run("repair", *vault_args, *feed_args)
    run("compact", *vault_args, "links")
    assert "l_transactions_clients" in run("audit", *vault_args, "keys")
    assert "2024-05-01" in run(
        "sql", *vault_args, "--version", 4, "SELECT max(end_dtm) FROM t_loads"
    )
    assert "/m_transactions/batch-" in run("unused", *vault_args)

    with pytest.raises(SystemExit, match="before the mark"):
        run("load", *vault_args, *feed_args, "--end", "2024-03-15")
    assert "hs_transactions_untraced" in run("rekey", *vault_args)
    run("load", *vault_args, *feed_args, "--end", "2024-05-01")
    assert "finished" in run("progress", *vault_args)
    assert "[64]" in run(
        "sql",
        *vault_args,
        "SELECT collect_set(length(transactions_sk)) FROM hs_transactions",
    )


def test_loads_exports_into_named_model(run, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.jsonl").write_text(
        '{"id": 1, "stamp": "2024-01-01 00:00:00"}\n'
    )
    path_args = "--vault", tmp_path / "vault", "--exports", tmp_path / "exports"
    assert "hs_categories=1" in run(
        "load", *path_args, "--model", "vaultwright:CATEGORIES"
    )


def test_unknown_task_is_rejected(run, tmp_path):
    with pytest.raises(SystemExit):
        run("run-task", "--vault", tmp_path, "load_everything")


def test_alternative_load_and_maintenance_commands(run, sample_dir, tmp_path):
    vault_args = ("--vault", tmp_path / "vault")
    feed_args = ("--feed", f"{sample_dir}/transactions_changes.parquet")
    category_args = "--categories", f"{sample_dir}/categories_changes.parquet"
    assert "quarantine=" in run(
        "load-validated", *vault_args, *feed_args, *category_args, "--end", "2024-03-01"
    )
    with pytest.raises(PartialLoadError):
        run("load", *vault_args, *feed_args)
    assert "l_transactions_clients=" in run("complete", *vault_args)
    assert "h_clients=" in run(
        "load-overlapping", *vault_args, *feed_args, "--end", "2024-04-01"
    )
    run("stream", *vault_args, "--feed", f"{sample_dir}/transactions_changes.*")
    assert "not_recorded" not in run("audit", *vault_args, "satellites")
    assert "archived" in run("archive", *vault_args, "--cutoff", "2024-04-01")
    assert "hs_transactions_archive" in run(
        "purge", *vault_args, "--deleted-by", "2024-04-01"
    )
    assert "r_companies" in run("restore-keys", *vault_args, *feed_args)
    run("compact", *vault_args, "files")
    assert "hashed again" in run(
        "migrate",
        *vault_args,
        "--model",
        "vaultwright.maintenance.queries:SUBTYPE_TRACKED",
    )
    assert "h_" not in run("audit", *vault_args, "orphans")
