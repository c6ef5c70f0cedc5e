"""Streaming ingestion of export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from vaultwright.operators.merge import merge_by_key
from vaultwright.operators.ordering import union_all
from vaultwright.sources.exports import INVALID, SKIPPED, VALID, Intake
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Transaction, Vault
from vaultwright.streaming.sink import create_vault_writer

COUNT_COLUMNS = (
    "line_count",
    *(f"{status}_lines" for status in (SKIPPED, VALID, INVALID)),
)


def manifest_table(intake: Intake) -> Table:
    """Return the manifest table: per export file, the line counts by status and the time range of valid changes."""
    time_range_types = {"first_stamp": "timestamp_ntz", "last_stamp": "timestamp_ntz"}
    return Table(
        f"{intake.feed.name}_manifest",
        {
            "file_name": "string",
            **dict.fromkeys(COUNT_COLUMNS, "bigint"),
            **time_range_types,
        },
    )


def ingest_lines(
    stream: DataFrame, vault: Vault, intake: Intake, change_time: str
) -> DataStreamWriter:
    """Land valid lines, quarantine invalid ones and update the manifest. A file may span several micro-batches."""
    manifest = manifest_table(intake)

    def merge_file_stats(stored: DataFrame, updates: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        time_range = [
            F.min("first_stamp").alias("first_stamp"),
            F.max("last_stamp").alias("last_stamp"),
        ]
        return stored.unionByName(updates).groupBy("file_name").agg(*sums, *time_range)

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        results = intake.land(transaction, batch_df)
        status_df = union_all(
            result.rows.withColumn("status", lit(status))
            for status, result in results.items()
        )
        file_stats = status_df.groupBy("file_name").agg(
            count("*").alias("line_count"),
            *(
                count_if(col("status") == status).alias(f"{status}_lines")
                for status in results
            ),
            F.min(change_time).alias("first_stamp"),
            F.max(change_time).alias("last_stamp"),
        )
        merge_by_key(transaction, manifest, file_stats, ["file_name"], merge_file_stats)

    return create_vault_writer(stream, vault, manifest.name, process_batch)
