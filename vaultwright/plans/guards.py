"""Precondition checks that jobs must run before modifying a model's tables, so no job sequence corrupts them."""

from __future__ import annotations

from vaultwright.model import ModelError, VaultModel
from vaultwright.sources.vault import Snapshot, Transaction

KEY_HASH_NOTE = "key_hash"


class PartialLoadError(RuntimeError):
    """Raised when a window is loaded into only some of a model's tables, or was wrongly expected to be."""


def open_window_note_name(model: VaultModel) -> str:
    """Return the name of the vault note that records a partially loaded window."""
    return f"open_window:{model.name}"


def require_no_partial_load(snapshot: Snapshot, model: VaultModel) -> None:
    """Raise if a window is partially loaded, since the satellites can then no longer identify new changes."""
    if open_window := snapshot.notes.get(open_window_note_name(model)):
        raise PartialLoadError(
            f"the window ({open_window['begin']}, {open_window['end']}] is partly loaded; complete it first"
        )


def fingerprint_note(model: VaultModel) -> tuple[str, dict]:
    """Return the name and content of the vault note that records the history satellite's row hash definition."""
    hash_definition = {
        "tracked": list(model.tracked),
        "prehashed": list(model.prehashed),
        "delimited": model.delimited,
    }
    return f"row_hash:{model.history.name}", hash_definition


def enforce_key_hash(transaction: Transaction, model: VaultModel) -> None:
    """Raise if the model's key hash function differs from the vault's, which would make every key appear new."""
    stored_key_hash = transaction.notes.setdefault(KEY_HASH_NOTE, model.key_hash)
    if stored_key_hash != model.key_hash:
        raise ModelError(
            f"the vault has {stored_key_hash} keys, but the model makes {model.key_hash} keys"
        )


def enforce_hash_definitions(transaction: Transaction, model: VaultModel) -> None:
    """Raise if the key hash function or the history satellite's row hash definition differs from the vault's.

    A different row hash definition would make every row appear changed.
    """
    enforce_key_hash(transaction, model)
    if model.history:
        note_name, hash_definition = fingerprint_note(model)
        if transaction.notes.setdefault(note_name, hash_definition) != hash_definition:
            raise ModelError(
                f"{model.history.name} was hashed with {transaction.notes[note_name]}; migrate it first"
            )
