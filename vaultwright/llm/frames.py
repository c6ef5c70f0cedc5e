"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from vaultwright.operators.pruning import bloom_filtered_join
from vaultwright.operators.skew import lookup
from vaultwright.runtime import get_shuffle_partitions
from vaultwright.sources.tables import ScratchTable, WriteResult, materialize

ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Applied while staging a table. Off-heap buffers grow to fit the largest batch sent to Python and never shrink.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    ARROW_MAX_BATCH_BYTES_KEY: "8m",
}

# Target input size per output file, and the minimum factor by which compaction must reduce the file count.
INPUT_BYTES_PER_FILE = 8 << 20
MIN_COMPACTED_FILES = 8

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
ROW_BITS = 33


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for tokenizers and word rules: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_bytes(column: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def staged(rows: DataFrame, name: str, **measures: Column) -> ScratchTable:
    """Materialize rows in the shared scratch directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for conf_key, value in STAGING_SETTINGS.items():
            if (original_value := conf.get(conf_key)) != value:
                stack.callback(conf.set, conf_key, original_value)
                conf.set(conf_key, value)
        return materialize(_compact_partitions(rows), name, **measures)


def _compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a small table to avoid many small files when shuffle partitions are sized for the full corpus.

    Upstream partitions are computed as before and each is shuffled as a unit, so recomputing one is safe.
    """
    spark = rows.sparkSession
    leaf_plans = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaf_plans.apply(i).stats().sizeInBytes()))
        for i in range(leaf_plans.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // INPUT_BYTES_PER_FILE
    )
    if num_files * MIN_COMPACTED_FILES > get_shuffle_partitions(spark):
        return rows
    return rows.repartitionById(num_files, spark_partition_id())


class Workspace(ExitStack):
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def store(self, rows: DataFrame, name: str, **measures: Column) -> ScratchTable:
        return self.enter_context(staged(rows, name, **measures))


def aggregate_by_key(
    rows: DataFrame, *key_cols: str, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, in a form that can be joined to a heavily skewed DataFrame.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by a struct forces
    an extra shuffle of the aggregated rows, which is cheap.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(struct(*key_cols).alias("group"))
        .agg(*agg_exprs)
        .select("group.*", *aggregates)
    )


def join_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_table: WriteResult,
    *,
    few_match: bool = False,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_table``, which must have one row per ``key``, on ``join_key``.

    Lookup columns replace input columns of the same names. Other input columns cannot collide with the join's own.
    Lookup rows can be arbitrarily wide, so the table is broadcast only below the session's threshold in bytes.
    Set ``few_match`` if few rows will match: the input is scanned twice so that unmatched rows can skip the shuffle.
    """
    lookup_cols = [name for name in lookup_table.table.columns if name != "key"]
    passthrough_cols = rows.drop(*lookup_cols).columns
    keyed_df = rows.select(struct("*").alias("row"), join_key.alias("key"))
    if few_match:
        joined_df = bloom_filtered_join(
            keyed_df, lookup_table.rows, ["key"], "left", lookup_table.count
        )
    else:
        joined_df = lookup(keyed_df, lookup_table.rows, ["key"])
    return joined_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *lookup_cols
    )


def numbered(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    range_id: Column | None = None,
    store: Callable[[DataFrame, str], WriteResult] = staged,
) -> DataFrame:
    """Add a global zero-based row number in ``order_by`` order. The result reads from a table written by ``store``.

    Each range of the sort order is sorted and counted in its own task. Only the counts go to a single partition.
    ``range_id`` identifies a row's range, must ascend with the sort order, and must have few values per shuffle
    partition. If it is omitted, the input is scanned a second time to sample range boundaries.
    """
    index_col, range_col, offset_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("serial", "part", "before")
    )
    if range_id is None:
        rows = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *order_by
        ).sortWithinPartitions(*order_by)
        range_id = spark_partition_id()
        local_index = monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    else:
        local_index = (
            row_number().over(Window.partitionBy(range_col).orderBy(*order_by)) - 1
        )
    staged_df = store(
        rows.withColumn(range_col, range_id).withColumn(index_col, local_index),
        "numbered",
    ).rows
    counts_df = staged_df.groupBy(range_col).count()
    offsets_df = counts_df.select(
        range_col,
        (F.sum("count").over(Window.orderBy(range_col)) - col("count")).alias(
            offset_col
        ),
    )
    joined_df = staged_df.join(broadcast(offsets_df), range_col)
    return joined_df.withColumn(name, col(offset_col) + col(index_col)).drop(
        index_col, range_col, offset_col
    )
