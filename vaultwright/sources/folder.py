"""Read-only access to a data directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vaultwright.runtime import new_scratch_path
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Snapshot, Vault

# Maximum input size per micro-batch, so that a backlog is committed incrementally.
BATCH_BYTES = 256 << 30


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Fails if a declared column is missing."""
    return table.read(spark, table_path(data_dir, table))


def read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a file stream with its declared schema. Fails if a declared column is missing."""
    read_table(spark, data_dir, table)
    # The braces make the path a glob, which unlike a plain path may refer to a single file.
    return table.read_stream(
        spark, f"{data_dir}/{{{table.name}.parquet}}", maxBytesPerTrigger=BATCH_BYTES
    )


def read_snapshot(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> Snapshot:
    """Return the directory's tables as a vault snapshot."""
    paths = {table.name: [table_path(data_dir, table)] for table in tables}
    return Snapshot(
        spark, 0, paths, {table.name: dict(table.types) for table in tables}
    )


def create_empty_vault(spark: SparkSession) -> Vault:
    """Create an empty vault in the shared scratch directory."""
    return Vault(spark, new_scratch_path(spark, "vault"))


def create_working_vault(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> Vault:
    """Create a vault initialized from the directory's tables, without copying or modifying them."""
    vault = create_empty_vault(spark)
    vault.attach([(table, table_path(data_dir, table)) for table in tables])
    return vault
