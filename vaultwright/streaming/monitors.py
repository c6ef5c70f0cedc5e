"""Monitoring jobs for the transaction change stream. Late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from vaultwright.functions.times import (
    MICROSECOND,
    epoch_micros,
    hour_start,
    micros_between,
)
from vaultwright.functions.values import DELETE, INSERT, UPDATE
from vaultwright.operators.merge import merge_by_key, distinct_new_rows
from vaultwright.operators.pruning import prune_to_batch
from vaultwright.operators.skew import salted_join
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import Table, WriteResult
from vaultwright.sources.vault import Transaction, Vault
from vaultwright.streaming.sink import create_vault_writer

HOURLY_CHANGES = Table(
    "hourly_changes",
    {
        "hour_start": "timestamp_ntz",
        **{
            f"{name}_count": "bigint"
            for name in ("change", "insert", "update", "delete", "other", "delayed")
        },
        "max_lag_micros": "bigint",
    },
)

SEEN_DELETES = Table(
    "quick_deletes_deletes", {"id": "bigint", "stamp": "timestamp_ntz"}
)
SEEN_INSERTS = Table(
    "quick_deletes_inserts",
    {**SEEN_DELETES.types, "client_id": "bigint", "amount": "int"},
)
QUICK_DELETES = Table(
    "quick_deletes",
    {
        "id": "bigint",
        "insert_stamp": "timestamp_ntz",
        "delete_stamp": "timestamp_ntz",
        "client_id": "bigint",
        "amount": "int",
        "lifetime_micros": "bigint",
    },
)


def count_hourly_changes(
    stream: DataFrame, vault: Vault, lag_threshold: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Track operation counts, the number of rows over ``lag_threshold`` and the maximum lag per event-time hour.

    Each micro-batch's counts are added to the stored totals, so no watermark is needed and late rows are kept.
    """
    operation = col("operation")
    lag = micros_between(col("stamp"), col("arrived_at"))

    def merge_hourly_stats(stored: DataFrame, updates: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in HOURLY_CHANGES.columns
            if name.endswith("_count")
        ]
        max_lag = F.max("max_lag_micros").alias("max_lag_micros")
        return stored.unionByName(updates).groupBy("hour_start").agg(*sums, max_lag)

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        hourly_stats = (
            batch_df.dropna(subset=["stamp"])
            .groupBy(hour_start("stamp").alias("hour_start"))
            .agg(
                count("*").alias("change_count"),
                count_if(operation == INSERT).alias("insert_count"),
                count_if(operation == UPDATE).alias("update_count"),
                count_if(operation == DELETE).alias("delete_count"),
                count_if(
                    operation.isNull() | ~operation.isin(INSERT, UPDATE, DELETE)
                ).alias("other_count"),
                count_if(lag > lag_threshold // MICROSECOND).alias("delayed_count"),
                F.max(lag).alias("max_lag_micros"),
            )
        )
        merge_by_key(
            transaction,
            HOURLY_CHANGES,
            hourly_stats,
            ["hour_start"],
            merge_hourly_stats,
        )

    return create_vault_writer(stream, vault, HOURLY_CHANGES.name, process_batch)


def detect_quick_deletes(
    stream: DataFrame, vault: Vault, max_lifetime: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Pair each insert with every delete of the same transaction ID that follows within ``max_lifetime``.

    Events may arrive out of order. Each pair is appended exactly once, by the micro-batch that completes it.
    """

    def append_new_events(
        transaction: Transaction, table: Table, events_df: DataFrame
    ) -> WriteResult:
        seen_df = prune_to_batch(transaction.read(table), events_df, ["id", "stamp"])
        return transaction.append(
            table, distinct_new_rows(table.conform(events_df), seen_df)
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame, _: int) -> None:
        valid_df = batch_df.dropna(subset=["id", "stamp"])
        writes = {
            operation: partial(
                append_new_events,
                transaction,
                table,
                valid_df.where(col("operation") == operation),
            )
            for operation, table in ((INSERT, SEEN_INSERTS), (DELETE, SEEN_DELETES))
        }
        inserts, deletes = run_concurrently(transaction.spark, writes).values()
        all_deletes = prune_to_batch(
            transaction.read(SEEN_DELETES), inserts.rows, ["id"], inserts.count
        )
        old_inserts = prune_to_batch(
            transaction.before.read(SEEN_INSERTS), deletes.rows, ["id"], deletes.count
        )
        pairs = _join_inserts_to_deletes(
            inserts.rows, all_deletes, max_lifetime
        ).unionByName(_join_inserts_to_deletes(old_inserts, deletes.rows, max_lifetime))
        transaction.append(QUICK_DELETES, pairs)

    return create_vault_writer(stream, vault, QUICK_DELETES.name, process_batch)


def _join_inserts_to_deletes(
    inserts: DataFrame, deletes: DataFrame, max_lifetime: timedelta
) -> DataFrame:
    """Range join on time bins of width ``max_lifetime``, matching each delete to its own bin and the previous one."""
    max_lifetime_micros = max_lifetime // MICROSECOND
    time_bin = call_function(
        "div", epoch_micros(col("stamp")), lit(max_lifetime_micros)
    )
    binned_inserts = inserts.withColumn("span", time_bin).withColumnRenamed(
        "stamp", "insert_stamp"
    )
    binned_deletes = deletes.withColumn(
        "span", explode(array(time_bin - 1, time_bin))
    ).withColumnRenamed("stamp", "delete_stamp")
    candidate_pairs = salted_join(
        binned_inserts,
        binned_deletes,
        ["id", "span"],
        "inner",
        spread_by=binned_inserts.columns,
        skewed_like=binned_inserts,
    )
    lifetime = micros_between(col("insert_stamp"), col("delete_stamp"))
    return candidate_pairs.withColumn("lifetime_micros", lifetime).where(
        lifetime.between(0, max_lifetime_micros)
    )
