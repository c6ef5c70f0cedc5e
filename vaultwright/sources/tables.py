"""Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr

from vaultwright.runtime import create_local_df, new_scratch_path
from vaultwright.sources.files import Folder, plain_path

SOURCE_FILE_COLUMN = "_delivered_in"

# Vault data is mostly hex digits, which Snappy cannot compress but Zstandard halves. Higher Zstandard levels only
# find coincidental matches in such data.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class SchemaError(ValueError):
    """The data does not match the table's declared schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name and the SQL type of each column, in column order.

    Output is partitioned by the ``folders_by`` columns. These are also stored in the data files, so
    any subset of files can be read without partition discovery. ``rarely_repeated`` lists high-cardinality
    columns for which dictionary encoding is disabled, since Parquet would fall back from it anyway. If
    ``compact`` is false, the table is written with the session's Parquet compression settings.
    """

    name: str
    types: Mapping[str, str]
    folders_by: tuple[str, ...] = ()
    rarely_repeated: tuple[str, ...] = ()
    compact: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    @property
    def write_options(self) -> dict[str, str]:
        encoding_options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in self.rarely_repeated
        }
        return (
            encoding_options | COMPRESSION_OPTIONS if self.compact else encoding_options
        )

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    def plus(self, **types: str) -> Table:
        """Return a copy with additional columns, which are invisible to readers using the original schema."""
        return replace(self, types={**self.types, **types})

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types. Fails if one is missing."""
        actual_columns = set(rows.columns)
        missing_columns = [
            column for column in self.types if column not in actual_columns
        ]
        if missing_columns:
            raise SchemaError(
                f"{self.name} lacks the column(s) {', '.join(missing_columns)}"
            )
        return rows.selectExpr(
            *(
                f"CAST(`{column}` AS {data_type}) AS `{column}`"
                for column, data_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [], self.ddl)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read externally written files, validating their columns first."""
        return self.conform(spark.read.parquet(path))

    def read_unchecked(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read paths known to contain the declared columns. Return an empty DataFrame if there are no paths."""
        if not paths:
            return self.empty(spark)
        return spark.read.schema(self.ddl).parquet(*paths, recursiveFileLookup=True)

    def read_stream(
        self, spark: SparkSession, path: str, **options: object
    ) -> DataFrame:
        """Stream a Parquet directory or glob. Pass each micro-batch to :func:`validate_batch_schema`."""
        stream = spark.readStream.schema(self.ddl).options(**options).parquet(path)
        return stream.withColumn(SOURCE_FILE_COLUMN, col("_metadata.file_path"))


def validate_batch_schema(batch_df: DataFrame) -> DataFrame:
    """Return the micro-batch after checking its files for missing columns, which Spark would read as null."""
    if SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    rows = batch_df.drop(SOURCE_FILE_COLUMN)
    non_null_counts = batch_df.groupBy(SOURCE_FILE_COLUMN).agg(
        *(F.count(name).alias(name) for name in rows.columns)
    )
    # Only files with an all-null column need their schema checked.
    for file_row in (
        non_null_counts.where(array_contains(array(*rows.columns), 0))
        .select(SOURCE_FILE_COLUMN)
        .toLocalIterator()
    ):
        path = plain_path(file_row[0])
        Table(path, dict(rows.dtypes)).read(rows.sparkSession, path)
    return rows


@dataclass(frozen=True)
class WriteResult:
    """The output paths, row count and observed metrics of a completed write."""

    spark: SparkSession
    table: Table
    paths: Sequence[str]
    count: int
    measures: Mapping[str, object]

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.read_unchecked(self.spark, self.paths)


def write_table(
    table: Table, rows: DataFrame, path: str, **measures: Column
) -> WriteResult:
    """Write rows to a new directory, collecting the row count and aggregate ``measures`` in the same pass."""
    observation = Observation()
    aggregates = [
        expr("count(*) AS _rows"),
        *(measure.alias(name) for name, measure in measures.items()),
    ]
    partition_columns = {f"by_{column}": col(column) for column in table.folders_by}
    rows = table.conform(rows).observe(observation, *aggregates)
    writer = (
        rows.withColumns(partition_columns).write.partitionBy(*partition_columns)
        if partition_columns
        else rows.write
    )
    writer.options(**table.write_options).parquet(path)
    metrics = dict(observation.get)
    return WriteResult(rows.sparkSession, table, [path], metrics.pop("_rows"), metrics)


class ScratchTable(WriteResult):
    """An intermediate result in its own directory. When used as a context manager, it is deleted on exit."""

    def discard(self) -> None:
        """Delete the directory that :func:`materialize` created for this result."""
        parent, _, name = self.paths[0].rpartition("/")
        Folder(self.spark, parent).remove(name)

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(
    rows: DataFrame, table_or_name: Table | str, **measures: Column
) -> ScratchTable:
    """Truncate the lineage by writing rows to the shared scratch directory, where they survive executor loss.

    ``table_or_name`` is the table definition to write, or just a name to keep the DataFrame's own schema.
    """
    table = (
        table_or_name
        if isinstance(table_or_name, Table)
        else Table(table_or_name, dict(rows.dtypes), compact=False)
    )
    result = write_table(
        table, rows, new_scratch_path(rows.sparkSession, table.name), **measures
    )
    return ScratchTable(
        result.spark, table, result.paths, result.count, result.measures
    )
