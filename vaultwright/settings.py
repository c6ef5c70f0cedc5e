"""Tuning thresholds read from the Spark session config. They affect plan selection, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = IntSetting("spark.vaultwright.minSliceRows", 50_000)

# An input within both the byte and row limits fits in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = IntSetting("spark.vaultwright.smallInputBytes", 8 << 20)
SMALL_INPUT_ROWS = IntSetting("spark.vaultwright.smallInputRows", 500_000)

# Maximum number of batch keys to broadcast when scanning a stored table.
MAX_BROADCAST_KEYS = IntSetting("spark.vaultwright.maxBroadcastKeys", 1_000_000)

# Maximum number of batch keys for which a Bloom filter (2 to 3 bytes per key) is broadcast instead.
# A load with more rows joins against bucketed indexes of the stored keys.
MAX_FILTER_KEYS = IntSetting("spark.vaultwright.maxFilterKeys", 20_000_000)

# The Bloom filter is built only if the stored table has at least this many bytes per batch row.
MIN_FILTERED_BYTES_PER_KEY = IntSetting("spark.vaultwright.minFilteredBytesPerKey", 32)

# Maximum measured size of a history table that an as-of join will broadcast.
MAX_BROADCAST_BYTES = IntSetting("spark.vaultwright.maxBroadcastBytes", 32 << 20)

# Approximate maximum rows sorted per task. Change detection repartitions larger batches to avoid spilling.
MAX_SORTED_ROWS = IntSetting("spark.vaultwright.maxSortedRows", 500_000)
