"""A set of Parquet tables with atomic multi-table commits.

Each batch of rows is written to its own immutable directory. A numbered commit file under
``_commits`` lists the schema and paths of each table, and readers use the latest commit.
A job that fails before publishing its commit therefore has no visible effect and needs no rollback.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from vaultwright.runtime import run_concurrently, is_small_input
from vaultwright.sources.files import Folder, plain_path
from vaultwright.sources.overlay import apply_pending_changes, pending_table
from vaultwright.sources.tables import SchemaError, Table, WriteResult, write_table

COMMITS_DIR = "_commits"
RESERVED_BY = "reserved_by"
FILE, ROW_IN_FILE = "_file", "_row_in_file"
DESTINATION = "destination"


class VaultConflictError(RuntimeError):
    """Another job has reserved the vault or committed first."""


@dataclass
class Snapshot:
    """The state of all tables as of one commit, plus the job metadata stored in ``notes``."""

    spark: SparkSession
    version: int
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def tables(self) -> dict[str, Table]:
        """All declared tables, keyed by name."""
        return {name: Table(name, types) for name, types in self.schemas.items()}

    def holds(self, table: Table) -> bool:
        return bool(self.paths.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read a table with pending merges applied. A table that was never written is empty."""
        rows = self.read_as_written(table)
        pending = pending_table(table)
        return (
            apply_pending_changes(rows, self.read(pending), **self.notes[pending.name])
            if pending.name in self.notes
            else rows
        )

    def read_as_written(self, table: Table) -> DataFrame:
        """Read a table's base files without applying pending merges."""
        return table.read_unchecked(self.spark, self.paths.get(table.name, []))

    def create_views(self) -> None:
        """Register each table in this snapshot as a temporary view of the same name for ``spark.sql``."""
        for table in self.tables.values():
            self.read(table).createOrReplaceTempView(table.name)

    def read_located(self, table: Table) -> DataFrame:
        """Read a table with each row's file path and row index, which distinguish exact duplicates."""
        if not self.holds(table):
            return Table(
                table.name, {**table.types, FILE: "string", ROW_IN_FILE: "bigint"}
            ).empty(self.spark)
        return self.read_as_written(table).withColumns(
            {FILE: col("_metadata.file_path"), ROW_IN_FILE: col("_metadata.row_index")}
        )


class Vault:
    """The tables under one root directory. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._newest: Snapshot | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a version, by default the latest. Version 0 is the empty vault."""
        if version is not None:
            return self._load(version)
        if self._newest is None:
            versions = [
                int(name.partition(".")[0])
                for name in self.folder.children(COMMITS_DIR)
                if name[0].isdigit()
            ]
            self._newest = self._load(max(versions, default=0))
        while self.folder.exists(_commit_path(self._newest.version + 1)):
            self._newest = self._load(self._newest.version + 1)
        return self._newest

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def added(self, version: int) -> Snapshot:
        """Return a snapshot containing only the rows written by the given append commit."""
        before = self._load(version - 1)
        after = self._load(version)
        existing_paths = {path for paths in before.paths.values() for path in paths}
        added_paths = {
            name: [path for path in paths if path not in existing_paths]
            for name, paths in after.paths.items()
        }
        return replace(after, paths=added_paths)

    def begin(self, reservation: str | None = None) -> Transaction:
        """Begin a transaction. While the vault is reserved, only the reservation holder can begin one."""
        before = self.snapshot()
        holder = before.notes.get(RESERVED_BY)
        if holder != reservation:
            reason = (
                f"run {holder} is still active"
                if holder
                else f"run {reservation} is no longer active"
            )
            raise VaultConflictError(f"{reason} on {self.folder.location}")
        return Transaction(self, before)

    @contextmanager
    def transaction(self, reservation: str | None = None) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        transaction = self.begin(reservation)
        yield transaction
        transaction.commit()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``rows`` and return the written data."""
        with self.transaction() as transaction:
            return transaction.replace(Table(name, dict(rows.dtypes)), rows).rows

    def attach(self, sources: Sequence[tuple[Table, str]]) -> None:
        """Initialize tables from existing Parquet data, which is read in place and never modified.

        Every declared column must be stored in the files; values in partition directory names are ignored.
        """

        def validate_schema(table: Table, path: str) -> None:
            table.conform(self.spark.read.parquet(path, recursiveFileLookup=True))

        run_concurrently(
            self.spark,
            {
                table.name: partial(validate_schema, table, path)
                for table, path in sources
            },
        )
        with self.transaction() as transaction:
            for table, path in sources:
                if transaction.holds(table):
                    raise ValueError(
                        f"{table.name} already has rows in {self.folder.location}"
                    )
                transaction.include(table, [Folder(self.spark, path).location])

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories that no retained version references, such as old staging data and aborted loads.

        This does not delete anything. Pass the list to your retention tooling while no job is writing.
        """
        latest_version = self.snapshot().version
        referenced_dirs = {
            "/".join(self._relative(path).split("/")[:2])
            for version in range(
                max(1, latest_version - keep_versions + 1), latest_version + 1
            )
            for paths in self._load(version).paths.values()
            for path in paths
        }
        table_names = [
            name for name in self.folder.children() if not name.startswith(("_", "."))
        ]
        batch_dirs = (
            f"{table}/{batch}"
            for table in table_names
            for batch in self.folder.children(table)
        )
        return [
            f"{self.folder.location}/{name}"
            for name in batch_dirs
            if "/batch-" in name and name not in referenced_dirs
        ]

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a snapshot as the latest version. Fails if another job has already committed that version."""
        table_paths = {
            name: [self._relative(path) for path in paths]
            for name, paths in snapshot.paths.items()
        }
        commit = {
            "tables": table_paths,
            "schemas": snapshot.schemas,
            "notes": snapshot.notes,
        }
        if not self.folder.publish_json(_commit_path(snapshot.version), commit):
            raise VaultConflictError(
                f"another job changed {self.folder.location} first; nothing was committed"
            )

    def _load(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, 0)
        commit = self.folder.read_json(_commit_path(version))
        paths = {
            name: [self._absolute(path) for path in paths]
            for name, paths in commit["tables"].items()
        }
        return Snapshot(self.spark, version, paths, commit["schemas"], commit["notes"])

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.folder.location}/")

    def _absolute(self, path: str) -> str:
        return path if urlsplit(path).scheme else f"{self.folder.location}/{path}"


class Transaction(Snapshot):
    """The uncommitted next version of a vault. It reads its own writes; ``before`` is its base snapshot."""

    def __init__(self, vault: Vault, before: Snapshot):
        super().__init__(
            vault.spark,
            before.version + 1,
            dict(before.paths),
            dict(before.schemas),
            dict(before.notes),
        )
        self.vault = vault
        self.before = before

    def new_folder(self, table_name: str) -> str:
        return f"{self.vault.folder.location}/{table_name}/batch-{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def include(self, table: Table, paths: Sequence[str] = ()) -> None:
        """Add written paths to a table, declaring it if it is new. Existing columns can't be dropped or change type."""
        stored_schema = self.schemas.setdefault(table.name, dict(table.types))
        if conflicts := [
            column
            for column, data_type in stored_schema.items()
            if table.types.get(column) != data_type
        ]:
            raise SchemaError(
                f"{table.name} is stored with other types for {', '.join(conflicts)}"
            )
        self.paths[table.name] = [*self.paths.get(table.name, []), *paths]

    def clear(self, table: Table) -> None:
        """Truncate a table and reset its schema to the given definition."""
        self.paths[table.name], self.schemas[table.name] = [], dict(table.types)
        self.drop(pending_table(table))

    def drop(self, table: Table) -> None:
        """Drop a table if it exists, along with the note of the same name."""
        for entries in (self.paths, self.schemas, self.notes):
            entries.pop(table.name, None)

    def append(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        result = write_table(table, rows, self.new_folder(table.name), **measures)
        self.include(table, result.paths if result.count else [])
        return result

    def replace(self, table: Table, rows: DataFrame, **measures: Column) -> WriteResult:
        """Overwrite a table with ``rows``, which may be derived from its current contents."""
        self.clear(table)
        return self.append(table, rows, **measures)

    def route(
        self, rows: DataFrame, destination: Column, tables: Sequence[Table]
    ) -> Mapping[str, WriteResult]:
        """Append each row to the table named by ``destination``, in a single pass over the data."""
        merged_schema = {
            column: data_type
            for table in tables
            for column, data_type in table.types.items()
        }
        partition_columns = (
            DESTINATION,
            *(column for table in tables for column in table.folders_by),
        )
        output_dir = self.new_folder(tables[0].name)
        counts = write_table(
            Table(
                tables[0].name,
                {**merged_schema, DESTINATION: "string"},
                partition_columns,
            ),
            rows.withColumn(DESTINATION, destination),
            output_dir,
            **{
                table.name: count_if(col(DESTINATION) == table.name) for table in tables
            },
        ).measures
        results = {}
        for table in tables:
            paths = (
                [f"{output_dir}/by_{DESTINATION}={table.name}"]
                if counts[table.name]
                else []
            )
            self.include(table, paths)
            results[table.name] = WriteResult(
                self.spark, table, paths, counts[table.name], {}
            )
        return results

    def take_out(
        self, table: Table, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remove files containing a row selected by ``filter_affected`` from the table, and return all their rows.

        The caller completes the copy-on-write by appending the replacement rows. Unaffected files aren't
        rewritten, unless the table is so small that a full rewrite is cheaper than finding the affected files.
        """
        base_df = self.read_as_written(table)
        if not self.holds(table) or is_small_input(base_df):
            self.paths[table.name] = []
            return base_df
        stored_df = self.read_located(table)
        # This collects only one path per file to the driver, as happens whenever Spark lists the table.
        affected_files = {
            plain_path(row[0])
            for row in filter_affected(stored_df).select(FILE).distinct().collect()
        }
        affected_prefixes = {
            prefix
            for path in affected_files
            for prefix in accumulate(path.split("/"), "{}/{}".format)
        }
        unaffected_paths = [
            path for path in self.paths[table.name] if path not in affected_prefixes
        ]
        candidate_df = table.read_unchecked(
            self.spark,
            [path for path in self.paths[table.name] if path in affected_prefixes],
        )
        candidate_files = set(map(plain_path, candidate_df.inputFiles()))
        if not affected_files <= candidate_files:
            raise RuntimeError(
                f"{min(affected_files - candidate_files)} lies in none of the folders of {table.name}"
            )
        self.paths[table.name] = [
            *unaffected_paths,
            *sorted(candidate_files - affected_files),
        ]
        return table.read_unchecked(self.spark, sorted(affected_files))

    def commit(self) -> None:
        self.vault.publish(self)


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:08d}.json"
