"""A Bloom filter stored as a DataFrame, so that it can scale to any size.

It is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters"): each key hashes to one block, stored as a row, and sets one bit in each of the block's words.
The filter is built with an aggregation and probed with a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned, xxhash64

# 32 keys in 512 bits: a little over 2 bytes per key, with a false positive rate of about 1 in 1,000.
WORD_COLUMNS = [f"word_{number}" for number in range(8)]
KEYS_PER_BLOCK = 32

BLOCK_COLUMN_TYPES = {"block": "bigint", **dict.fromkeys(WORD_COLUMNS, "bigint")}

# With 20 million keys, collisions at this hash length add 2 false positives per 100,000 probes.
SHORT_HASH, SHORT_HASH_BITS = "_short_hash", 40


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter parameters: the key columns and the number of blocks, which bounds the filter's row count."""

    key: Sequence[str]
    blocks: int

    @classmethod
    def sized_for(cls, key: Sequence[str], key_count: int) -> BloomFilter:
        return cls(key, max(1, math.ceil(key_count / KEYS_PER_BLOCK)))

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter's blocks from the keys in ``df``."""
        words = [expr(f"bit_or({bit}) AS {word}") for word, bit in self._bits.items()]
        return df.groupBy(self._block).agg(*words)

    def probe(self, df: DataFrame, blocks: DataFrame, output_col: str) -> DataFrame:
        """Add a flag that is true for every key in the filter and, barring false positives, false otherwise."""
        all_bits_set = " AND ".join(
            f"({word} & {bit}) != 0" for word, bit in self._bits.items()
        )
        joined = df.select("*", self._block).join(blocks, "block", "left")
        return joined.withColumn(
            output_col, expr(f"coalesce({all_bits_set}, false)")
        ).drop(*BLOCK_COLUMN_TYPES)

    @property
    def _columns(self) -> str:
        return ", ".join(f"`{column}`" for column in self.key)

    @property
    def _block(self) -> Column:
        return expr(f"pmod(xxhash64({self._columns}), {self.blocks}) AS block")

    @property
    def _bits(self) -> dict[str, str]:
        # Consecutive six-bit slices of a second hash select the key's bit in each word.
        return {
            word: f"shiftleft(1L, int(shiftright(xxhash64('bits', {self._columns}), {6 * index}) & 63))"
            for index, word in enumerate(WORD_COLUMNS)
        }


class _PartitionAlignedFilter(BloomFilter):
    """A Bloom filter that assigns keys to blocks with the hash Spark uses for shuffle partitioning.

    If the block count is a multiple of the partition count, all keys of a block land in the same partition.
    """

    @property
    def _block(self) -> Column:
        return expr(f"pmod(bigint(hash({self._columns})), {self.blocks}) AS block")


def flag_bloom_matches(
    df: DataFrame, other: DataFrame, key: Sequence[str], key_count: int, output_col: str
) -> DataFrame:
    """Flag rows whose key may be in ``other``, using a broadcast Bloom filter sized for up to ``key_count`` keys.

    If every task that reads ``other`` built its own copy of the filter, the shuffle would grow with tasks times
    keys. Short hashes of the keys are shuffled instead, so each block is built only once.
    """
    partitions = int(other.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bloom = _PartitionAlignedFilter(
        [SHORT_HASH],
        partitions * max(1, math.ceil(key_count / KEYS_PER_BLOCK / partitions)),
    )
    short_hash = shiftrightunsigned(xxhash64(*key), 64 - SHORT_HASH_BITS).alias(
        SHORT_HASH
    )
    # Without the coalesce, the optimizer removes the distinct because duplicates don't affect bit_or.
    hashes = other.select(short_hash).distinct().coalesce(partitions)
    return bloom.probe(
        df.select("*", short_hash), broadcast(bloom.build(hashes)), output_col
    ).drop(SHORT_HASH)
