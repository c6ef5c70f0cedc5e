"""Skew-aware joins that spread a hot key across multiple tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but the
stored side of our joins nearly always comes from an aggregation, so hot keys are detected up front.
The sample used to detect them affects only the query plan: every row is processed regardless.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    create_map,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vaultwright.functions.digests import pack_digests, unpack_digests
from vaultwright.runtime import is_small_input, get_shuffle_partitions, is_broadcastable
from vaultwright.settings import MIN_SLICE_ROWS, SMALL_INPUT_ROWS

SAMPLES_PER_SLICE = 40
SAMPLE_SEED = 1
SLICES_PER_PARTITION = 4

# Salts are hash-partitioned, so many small salt buckets are needed to balance the partitions.
SALTS_PER_SLICE = 8


def may_be_skewed(df: DataFrame, row_count: int | None = None) -> bool:
    """Check whether there are enough rows for one key to overload a task. A small byte size doesn't rule that out."""
    spark = df.sparkSession
    if is_small_input(df):
        return (df.count() if row_count is None else row_count) > SMALL_INPUT_ROWS.get(
            spark
        )
    return row_count is None or row_count > 2 * MIN_SLICE_ROWS.get(spark)


def sample_fraction(spark: SparkSession) -> float:
    return min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS.get(spark))


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys and compute their slice boundaries."""
    return df.sample(sample_fraction(df.sparkSession), SAMPLE_SEED)


@dataclass(frozen=True)
class HotKeys:
    """Keys that have more rows than the average shuffle partition.

    Their number is bounded by the number of shuffle partitions, regardless of data size.
    ``slices`` maps each key's 64-bit hash to the number of slices of ``slice_rows`` rows it needs.
    """

    key: tuple[str, ...]
    slices: Mapping[int, int]
    slice_rows: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        row_count: int | None = None,
        packed: Collection[str] = (),
    ) -> HotKeys:
        """Detect hot keys, including null. A known ``row_count`` may allow detection to be skipped.

        ``packed`` lists the columns that will be in packed form when rows are matched against the hot keys.
        """
        if not may_be_skewed(df, row_count):
            return cls(tuple(key), {}, 0)
        return cls.in_sample(pack_digests(sample_rows(df), packed), key)

    @classmethod
    def in_sample(cls, sample_df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Estimate the hot keys of a dataset from a sample produced by :func:`sample_rows`."""
        spark = sample_df.sparkSession
        min_slice_rows = MIN_SLICE_ROWS.get(spark)
        num_partitions = get_shuffle_partitions(spark)
        fraction = sample_fraction(spark)
        digests_df = sample_df.select(xxhash64(*key).alias("digest"))
        top_counts = (
            digests_df.rollup("digest")
            .count()
            .orderBy(desc("count"))
            .limit(num_partitions + 1)
            .collect()
        )
        estimates = {
            digest: sample_count / fraction for digest, sample_count in top_counts
        }
        avg_partition_rows = estimates.pop(None, 0) / num_partitions
        slice_rows = max(min_slice_rows, avg_partition_rows / SLICES_PER_PARTITION)
        hot_counts = {
            digest: estimate
            for digest, estimate in estimates.items()
            if estimate > max(avg_partition_rows, 2 * min_slice_rows)
        }
        return cls(
            tuple(key),
            {
                digest: math.ceil(size / slice_rows)
                for digest, size in hot_counts.items()
            },
            slice_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def digest(self) -> Column:
        return xxhash64(*self.key)

    @property
    def matches(self) -> Column:
        return self.digest.isin(list(self.slices))

    def lookup(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join to a DataFrame with one row per key. Hot keys use a broadcast join to avoid the shuffle."""
        key = list(self.key)
        if not self:
            return df.join(lookup_df, key, how)
        regular_df = df.where(~self.matches).join(lookup_df, key, how)
        hot_df = df.where(self.matches).join(
            broadcast(lookup_df.where(self.matches)), key, how
        )
        return regular_df.unionByName(hot_df)

    def salted_join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join by salting hot keys on a hash of ``spread_by`` and replicating their right-side rows for every salt.

        Unlike :meth:`lookup`, this evaluates ``left_df`` only once and allows multiple matches per key.
        """
        if not self:
            return left_df.join(right_df, list(self.key), how)
        slice_counts = create_map(
            *(
                lit(value).cast("bigint")
                for entry in self.slices.items()
                for value in entry
            )
        )
        num_salts = when(
            self.matches, element_at(slice_counts, self.digest) * SALTS_PER_SLICE
        ).otherwise(1)
        left_df = left_df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
        right_df = right_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return left_df.join(right_df, [*self.key, "_salt"], how).drop("_salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    *,
    skewed_like: DataFrame | None = None,
    digests: Collection[str] = (),
) -> DataFrame:
    """Join a possibly skewed DataFrame, which should be cheap to scan twice, to one with a single row per key.

    Hot keys are detected in ``skewed_like`` if it is given. The ``digests`` columns are packed for the shuffle.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(key), how)
    hot_keys = HotKeys.of(
        df if skewed_like is None else skewed_like, key, row_count, digests
    )
    return unpack_digests(
        hot_keys.lookup(
            pack_digests(df, digests), pack_digests(lookup_df, digests), how
        ),
        digests,
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame,
    digests: Collection[str] = (),
) -> DataFrame:
    """Join a DataFrame that is expensive to compute, salting the hot keys detected in the cheaper ``skewed_like``.

    The ``digests`` columns are packed for the shuffle.
    """
    if is_broadcastable(right_df):
        return left_df.join(right_df, list(key), how)
    hot_keys = HotKeys.of(skewed_like, key, packed=digests)
    return unpack_digests(
        hot_keys.salted_join(
            pack_digests(left_df, digests),
            pack_digests(right_df, digests),
            how,
            spread_by,
        ),
        digests,
    )
