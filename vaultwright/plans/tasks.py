"""The transaction load split into independent tasks, for schedulers that run each in its own process."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from vaultwright.model import VaultModel
from vaultwright.plans.ledger import LoadWindow, next_window, record_load
from vaultwright.plans.load import (
    DELTA,
    RAW_STAGE,
    Feed,
    LoadReport,
    append_targets,
    begin_load,
    report_load,
)
from vaultwright.plans.progress import FINISHED, LoadAttempt
from vaultwright.plans.transactions import (
    CATEGORY_HUB,
    CLIENT_HUB,
    HISTORY,
    LINK_HISTORIES,
    TRANSACTION_HUB,
    TRANSACTIONS,
)
from vaultwright.runtime import run_concurrently
from vaultwright.sources.key_index import read_stored_keys, needs_index
from vaultwright.sources.vault import RESERVED_BY, Vault

TASKS = {
    "load_hs_transactions": (TRANSACTION_HUB, HISTORY),
    "load_l_transactions": TRANSACTIONS.links,
    "load_sat_transactions": LINK_HISTORIES,
    "load_lookups": (CLIENT_HUB, CATEGORY_HUB, *TRANSACTIONS.references),
}

RUN_NOTE = "active_run"


class RunStateError(RuntimeError):
    """Raised when an operation is invalid in the run's current state."""


class TaskRun:
    """A vault's active run. All state is persisted to storage, so any process can attach to it.

    :meth:`start` pins the window, stages the delta and locks out other writers. Tasks are idempotent
    and may run in any order or concurrently. Each writes a manifest of its output paths, which stay
    invisible to readers until :meth:`finish` commits them atomically with the ledger row.
    """

    def __init__(self, vault: Vault):
        notes = vault.snapshot().notes
        if RUN_NOTE not in notes:
            raise RunStateError(f"no run is active on {vault.folder.location}")
        self.vault, run_state = vault, notes[RUN_NOTE]
        self.run_id: str = notes[RESERVED_BY]
        self.src_system: str = run_state["src_system"]
        self.staged: dict[str, int] = run_state["staged"]
        self.window = LoadWindow.from_text(*run_state["window"])
        self.attempt = LoadAttempt(
            vault.folder,
            run_state["attempt"],
            TRANSACTIONS.name,
            self.src_system,
            self.window,
        )

    @classmethod
    def start(
        cls,
        vault: Vault,
        feed: Feed,
        src_system: str,
        end: datetime | None = None,
        model: VaultModel = TRANSACTIONS,
    ) -> TaskRun:
        """Stage the next window and lock the vault. Fails if another run is active.

        ``model`` may use different hash definitions from the built-in model, but must have the same tables.
        """
        with vault.transaction() as transaction:
            window = next_window(transaction, TRANSACTIONS.name, src_system, end)
            attempt, staged, delta = begin_load(
                transaction, feed, model, src_system, window
            )
            # Tasks never commit, so refresh any key indexes they will need here.
            if needs_index(vault.spark, delta.count):
                for target in (*model.hubs, *model.links, *model.references):
                    read_stored_keys(
                        transaction, model.table(target), target.key, delta.count
                    )
            transaction.notes[RESERVED_BY] = uuid.uuid4().hex
            transaction.notes[RUN_NOTE] = {
                "src_system": src_system,
                "window": window.as_text(),
                "attempt": attempt.number,
                "staged": {RAW_STAGE: staged.count, DELTA: delta.count},
            }
        return cls(vault)

    def run_task(self, name: str) -> dict[str, int]:
        """Write a task's tables, unless it already succeeded, and return the appended row count per table."""
        if name not in TASKS:
            raise ValueError(f"unknown task {name!r}; the tasks are {', '.join(TASKS)}")
        folder = self.vault.folder
        if not folder.exists(self._receipt(name)):
            transaction = self.vault.begin(self.run_id)
            delta_df = transaction.read(TRANSACTIONS.mapped)
            row_counts = append_targets(
                transaction,
                delta_df,
                self.staged[DELTA],
                TRANSACTIONS,
                TASKS[name],
                self.attempt.log_step,
            )
            new_paths = {
                table: transaction.paths[table][
                    len(transaction.before.paths.get(table, [])) :
                ]
                for table in row_counts
            }
            folder.publish_json(
                self._receipt(name), {"rows": row_counts, "paths": new_paths}
            )
        return folder.read_json(self._receipt(name))["rows"]

    def pending(self) -> list[str]:
        """Return the names of the tasks that haven't succeeded yet."""
        return [
            name for name in TASKS if not self.vault.folder.exists(self._receipt(name))
        ]

    def finish(self) -> LoadReport:
        """Commit all task output, record the window in the ledger and release the vault lock."""
        if pending := self.pending():
            raise RunStateError(
                f"these tasks haven't succeeded yet: {', '.join(pending)}"
            )
        row_counts = dict(self.staged)
        with self.vault.transaction(self.run_id) as transaction:
            for name, targets in TASKS.items():
                manifest = self.vault.folder.read_json(self._receipt(name))
                row_counts.update(manifest["rows"])
                for target in targets:
                    transaction.include(
                        TRANSACTIONS.table(target), manifest["paths"][target.name]
                    )
            record_load(transaction, TRANSACTIONS.name, self.src_system, self.window)
            del transaction.notes[RESERVED_BY], transaction.notes[RUN_NOTE]
        self.attempt.log_step(FINISHED)
        return report_load(self.window, row_counts, transaction)

    def abandon(self) -> None:
        """Release the vault lock without committing task output. The next run reprocesses the window."""
        with self.vault.transaction(self.run_id) as transaction:
            del transaction.notes[RESERVED_BY], transaction.notes[RUN_NOTE]

    def _receipt(self, name: str) -> str:
        return f"_runs/{self.run_id}/{name}.json"


def run_all_tasks(
    vault: Vault, feed: Feed, src_system: str, end: datetime | None = None
) -> LoadReport:
    """Run all tasks concurrently in this process and commit. If any task fails, nothing is loaded."""
    run = TaskRun.start(vault, feed, src_system, end)
    try:
        run_concurrently(
            vault.spark, {name: partial(run.run_task, name) for name in TASKS}
        )
        return run.finish()
    except BaseException:
        run.abandon()
        raise
