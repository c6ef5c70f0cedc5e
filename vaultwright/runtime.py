"""Session helpers for shared scratch directories, concurrent actions and size estimates."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultwright.settings import MAX_SORTED_ROWS, SMALL_INPUT_BYTES

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
MIN_TASK_BYTES = 512 << 10


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="vaultwright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/vaultwright/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, so that it runs without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Suitable for choosing between plans, but not as a memory bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split but large enough to benefit from several cores.

    Other inputs are returned without a shuffle.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if size_bytes > SMALL_INPUT_BYTES.get(spark) or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions, partition_column)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is cheap to scan. It may still have many rows, since duplicates compress well."""
    return estimate_size_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_sort_partitions(spark: SparkSession, row_count: int | None) -> int:
    """Return the partition count needed to sort ``row_count`` rows in memory, or 0 if Spark's default is enough.

    The shuffle partition count is doubled until it is sufficient, so similarly sized batches get the same count.
    """
    required_partitions = (row_count or 0) / MAX_SORTED_ROWS.get(spark)
    num_partitions = get_shuffle_partitions(spark)
    if required_partitions <= spark.sparkContext.defaultParallelism:
        return 0
    while num_partitions < required_partitions:
        num_partitions *= 2
    return num_partitions
