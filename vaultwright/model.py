"""Declarative Data Vault model: the feed's key columns, its tracked columns and the target tables.

The first column of every table is its hash key. Columns keep their feed names unless mapped in ``renames``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar

from vaultwright.functions.hashing import DIGEST_SQL_TEMPLATES, MD5
from vaultwright.sources.tables import Table

# Metadata columns of the vault tables.
SRC_SYSTEM = "src_system"
CHANGE_TIME = "src_change_dtm"
ACTION = "src_action_type"
FIRST_LOAD = "first_load_dtm"
ROW_HASH = "row_hash"


class ModelError(ValueError):
    """Raised when a model is inconsistent with itself, its feed or the target vault."""


@dataclass(frozen=True)
class Hub:
    """A table with one row per distinct value of the feed column ``source``, inserted when first seen.

    A null key never matches a stored key, so every load containing one adds a row unless ``skip_null_keys`` is set.
    """

    name: str
    key: str
    business_key: str
    source: str
    skip_null_keys: bool = False

    time_column: ClassVar[str] = FIRST_LOAD


@dataclass(frozen=True)
class Link:
    """A table of hub key combinations that occur together in the feed.

    The first load containing a combination inserts one row per change, or a single row with ``deduplicate``.
    """

    name: str
    key: str
    hub_keys: tuple[str, ...]
    deduplicate: bool = False
    skip_null_keys: bool = False

    time_column: ClassVar[str] = FIRST_LOAD


@dataclass(frozen=True)
class Reference:
    """A lookup table of ``attributes``, keyed by the hash of the ``hashed`` columns. Rows are never updated."""

    name: str
    key: str
    hashed: tuple[str, ...]
    attributes: tuple[str, ...]
    skip_null_keys: bool = False

    time_column: ClassVar[str] = CHANGE_TIME


@dataclass(frozen=True)
class Satellite:
    """A table with one row per detected change, keyed by its parent hub or link. Skips changes the parent skips."""

    name: str
    key: str
    attributes: tuple[str, ...] = ()

    time_column: ClassVar[str] = CHANGE_TIME


Target = Hub | Link | Reference | Satellite


@dataclass(frozen=True)
class VaultModel:
    """The mapping from one change feed to its vault tables.

    The first satellite is the ``history``: a feed row counts as a change if the hash of its ``tracked``
    columns differs from that of the previous row with the same satellite key. Tracked columns that are also
    ``prehashed`` are hashed individually first. Without satellites, every row counts as a change.

    ``name`` identifies the whole set of tables in the ledger. ``delimited`` makes composite hashes unambiguous.
    ``key_hash`` is the algorithm for hash keys, "md5" or "sha256". Row hashes always use MD5.
    """

    name: str
    feed: Table
    mapped_stage: str
    change_time: str
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...] = ()
    references: tuple[Reference, ...] = ()
    satellites: tuple[Satellite, ...] = ()
    tracked: tuple[str, ...] = ()
    prehashed: tuple[str, ...] = ()
    action: str | None = None
    sequence: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    delimited: bool = False
    key_hash: str = MD5

    def __post_init__(self) -> None:
        source_columns = [
            self.change_time,
            self.action,
            self.sequence,
            *self.renames,
            *(hub.source for hub in self.hubs),
        ]
        _require_known_names(
            source_columns, self.feed.types, f"columns of {self.feed.name}"
        )
        hashed_columns = [
            column for reference in self.references for column in reference.hashed
        ]
        _require_known_names(
            hashed_columns,
            [*self.feed.types, *self.renames.values()],
            f"columns of {self.feed.name}",
        )
        attributes = [
            column
            for target in (*self.references, *self.satellites)
            for column in target.attributes
        ]
        _require_known_names(
            [*attributes, *self.tracked],
            self.types,
            f"columns of {self.feed.name} or derived keys",
        )
        _require_known_names(self.prehashed, self.tracked, "tracked columns")
        _require_known_names(
            [self.key_hash], DIGEST_SQL_TEMPLATES, "known hash functions"
        )
        hub_keys = [hub.key for hub in self.hubs]
        _require_known_names(
            [key for link in self.links for key in link.hub_keys], hub_keys, "hub keys"
        )
        parent_keys = [*hub_keys, *(link.key for link in self.links)]
        _require_known_names(
            [satellite.key for satellite in self.satellites],
            parent_keys,
            "hub or link keys",
        )
        if self.feed.types[self.change_time] != "timestamp_ntz":
            raise ModelError(
                f"the change time {self.change_time} must be a timestamp_ntz"
            )
        if self.satellites and not self.tracked:
            raise ModelError("a model with satellites must track at least one column")
        table_names = [
            self.feed.name,
            self.mapped_stage,
            *(target.name for target in self.targets),
        ]
        if len(set(table_names)) < len(table_names):
            raise ModelError("every stage and table needs a name of its own")

    @property
    def targets(self) -> tuple[Target, ...]:
        return (*self.hubs, *self.links, *self.references, *self.satellites)

    @property
    def history(self) -> Satellite | None:
        return self.satellites[0] if self.satellites else None

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of every feed column and derived column."""
        keys = [target.key for target in (*self.hubs, *self.links, *self.references)]
        string_columns = [
            SRC_SYSTEM,
            self.action and ACTION,
            ROW_HASH,
            *keys,
            *(hub.business_key for hub in self.hubs),
        ]
        return {
            **self.feed.types,
            **{new: self.feed.types[old] for old, new in self.renames.items()},
            **dict.fromkeys(filter(None, string_columns), "string"),
            **dict.fromkeys([CHANGE_TIME, FIRST_LOAD], "timestamp_ntz"),
        }

    @property
    def digests(self) -> list[str]:
        """The hash columns: all hash keys and the row hash."""
        return [
            *(target.key for target in (*self.hubs, *self.links, *self.references)),
            ROW_HASH,
        ]

    def parent_of(self, satellite: Satellite) -> Hub | Link:
        return next(
            parent
            for parent in (*self.hubs, *self.links)
            if parent.key == satellite.key
        )

    def hubs_of(self, target: Hub | Link) -> list[Hub]:
        """Return the hubs whose business keys determine the target's hash key."""
        return (
            [target]
            if isinstance(target, Hub)
            else [hub for hub in self.hubs if hub.key in target.hub_keys]
        )

    def table(self, target: Target) -> Table:
        """Return the schema of one vault table."""
        match target:
            case Hub():
                other_columns = [target.business_key, SRC_SYSTEM, FIRST_LOAD]
            case Link():
                other_columns = [*target.hub_keys, SRC_SYSTEM, FIRST_LOAD]
            case Reference():
                other_columns = [*target.attributes, SRC_SYSTEM, CHANGE_TIME]
            case Satellite():
                other_columns = [*self._change_columns, *target.attributes]
        return self.table_of(target.name, [target.key, *other_columns])

    def table_of(self, name: str, columns: list[str]) -> Table:
        """Build a table schema from a subset of the model's columns."""
        first_hub_columns = [
            column for hub in self.hubs[:1] for column in (hub.key, hub.business_key)
        ]
        high_cardinality = {
            ROW_HASH,
            CHANGE_TIME,
            FIRST_LOAD,
            *first_hub_columns,
            *(link.key for link in self.links),
        }
        types = {column: self.types[column] for column in columns}
        return Table(
            name,
            types,
            rarely_repeated=tuple(
                column for column in types if column in high_cardinality
            ),
        )

    @property
    def tables(self) -> list[Table]:
        return [self.table(target) for target in self.targets]

    @cached_property
    def mapped(self) -> Table:
        """The mapped stage schema: one row per change, with every column the vault tables need."""
        hub_columns = [
            column for hub in self.hubs for column in (hub.key, hub.business_key)
        ]
        ref_columns = [
            column
            for table in self.references
            for column in (table.key, *table.hashed, *table.attributes)
        ]
        attributes = [
            column
            for table in self.satellites
            for column in table.attributes
            if column not in ref_columns
        ]
        link_keys = [link.key for link in self.links]
        columns = [
            *hub_columns[:2],
            *self._change_columns,
            *hub_columns[2:],
            *link_keys,
            *attributes,
            *ref_columns,
        ]
        return self.table_of(self.mapped_stage, columns)

    def mapped_for(self, targets: Sequence[Target]) -> Table:
        """Return the mapped stage schema pruned to the columns that ``targets`` need."""
        required = {
            CHANGE_TIME,
            *(column for target in targets for column in self.table(target).columns),
        }
        deduplicated_links = [
            target
            for target in targets
            if isinstance(target, Link) and target.deduplicate
        ]
        required.update(
            hub.business_key
            for link in deduplicated_links
            for hub in self.hubs_of(link)
        )
        return self.table_of(
            f"{self.mapped_stage}_part",
            [name for name in self.mapped.columns if name in required],
        )

    @property
    def tie_breakers(self) -> list[str]:
        """Sort columns for rows with equal key and time. All are stored, so later loads pick the same latest row."""
        preferred = [self.sequence, *self.history.attributes] if self.sequence else []
        return list(dict.fromkeys([*preferred, ROW_HASH]))

    @property
    def change_order(self) -> list[str]:
        """The sort order of a key's feed rows: change time, tie-breakers, then the remaining columns."""
        return list(
            dict.fromkeys([self.change_time, *self.tie_breakers, *self.feed.columns])
        )

    @property
    def version_order(self) -> list[str]:
        """The equivalent of ``change_order`` for a key's rows in the history satellite."""
        return list(
            dict.fromkeys(
                [CHANGE_TIME, *self.tie_breakers, *self.table(self.history).columns[1:]]
            )
        )

    @property
    def _change_columns(self) -> list[str]:
        optional = [self.action and ACTION, self.sequence, self.history and ROW_HASH]
        return [SRC_SYSTEM, CHANGE_TIME, *filter(None, optional)]


def _require_known_names(names, known_names, description: str) -> None:
    unknown = [name for name in names if name is not None and name not in known_names]
    if unknown:
        raise ModelError(
            f"the model names {', '.join(unknown)}, which are not {description}"
        )
