"""Persistent load progress log. Entries are written outside the transaction, so they survive a failed load."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from vaultwright.plans.ledger import LEDGER, LoadWindow
from vaultwright.sources.files import Folder
from vaultwright.sources.vault import Vault

log = logging.getLogger(__name__)

STARTED, FINISHED = "started", "finished"
LOG_FOLDER = "_log"

LOAD_LOG = LEDGER.named("load_log").plus(
    attempt_no="int", step="string", rows_written="bigint", logged_at="timestamp"
)


def log_step(step: str, rows: int | None = None) -> None:
    """Log a completed step to the application logger."""
    log.info("%s%s", step, "" if rows is None else f": {rows} rows")


@dataclass(frozen=True)
class LoadAttempt:
    """A single attempt to load a window. Each log entry is a separate JSON file, readable as soon as it is written."""

    folder: Folder
    number: int
    table_name: str
    src_system: str
    window: LoadWindow

    @classmethod
    def start(
        cls, vault: Vault, table_name: str, src_system: str, window: LoadWindow
    ) -> LoadAttempt:
        """Claim the vault's next attempt number and log the start of the load."""
        log.info(
            "loading %s from %s for (%s, %s]",
            table_name,
            src_system,
            window.begin,
            window.end,
        )
        while True:
            attempt = cls(
                vault.folder,
                _last_attempt_number(vault.folder) + 1,
                table_name,
                src_system,
                window,
            )
            if attempt._write(STARTED, None):
                return attempt

    def log_step(self, step: str, rows: int | None = None) -> None:
        """Record a completed step and the number of rows it wrote."""
        log_step(step, rows)
        self._write(step, rows)

    def _write(self, step: str, rows: int | None) -> bool:
        values = (
            self.table_name,
            self.src_system,
            *self.window.as_text(),
            self.number,
            step,
            rows,
            datetime.now(UTC),
        )
        entry = {
            name: str(value)
            for name, value in zip(LOAD_LOG.columns, values, strict=True)
            if value is not None
        }
        return self.folder.publish_json(_log_entry_path(self.number, step), entry)


def read_load_log(vault: Vault) -> DataFrame:
    """Read the log entries of all load attempts, whether running, failed or finished."""
    if not vault.folder.exists(_log_entry_path(1, STARTED)):
        return LOAD_LOG.empty(vault.spark)
    string_schema = ", ".join(f"{name} string" for name in LOAD_LOG.columns)
    path_glob = f"{vault.folder.location}/{LOG_FOLDER}/*.json"
    return LOAD_LOG.conform(
        vault.spark.read.json(path_glob, schema=string_schema, multiLine=True)
    )


def _last_attempt_number(folder: Folder) -> int:
    """Find the last attempt number by exponential search. Numbers are contiguous, so no directory listing is needed."""
    last, stride = 0, 1
    while stride:
        found = folder.exists(_log_entry_path(last + stride, STARTED))
        last, stride = (last + stride, stride * 2) if found else (last, stride // 2)
    return last


def _log_entry_path(attempt_no: int, step: str) -> str:
    return f"{LOG_FOLDER}/{attempt_no:08d}-{step}.json"
