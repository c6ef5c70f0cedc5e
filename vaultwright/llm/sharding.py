"""Assign indivisible groups of rows to shards of near-equal byte size using Karmarkar-Karp differencing.

Each group starts as its own partial partition. The two partitions with the largest spread are merged, pairing
the heaviest subset with the lightest, until one remains. A task can only do this for a bounded block of groups,
so there are three phases: first the heavy groups, then the blocks of light groups in parallel, each correcting
its share of the imbalance left by the heavy groups, and finally one reserved block that corrects the remainder.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from vaultwright.llm.frames import Workspace, numbered, text_bytes, join_lookup
from vaultwright.operators.ordering import union_all

NUM_SHARDS = 16

# Approximate number of groups per shard in each block.
GROUPS_PER_SHARD = 256

# A group is heavy if its weight exceeds this fraction of a block's average weight per shard.
HEAVY_GROUP_FRACTION = 0.25


def text_group_key(text_col: str = "text") -> Column:
    """Return a hash key that groups identical texts. Null is treated as an empty string."""
    return unhex(sha2(text_bytes(text_col), 256))


def text_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the trailing separator."""
    return length(text_bytes(text_col)).cast("bigint") + 1


def write_shards(docs: DataFrame, path: str, shards: int = NUM_SHARDS) -> None:
    """Write documents to a new ``shard=N`` directory per shard, keeping identical texts in the same shard."""
    assign_shards(
        docs, text_group_key(), text_size(), ["doc_id"], shards
    ).write.partitionBy("shard").parquet(path)


def assign_shards(
    df: DataFrame,
    group_key: Column,
    row_size: Column,
    order_by: Sequence[str],
    shards: int = NUM_SHARDS,
    groups_per_shard: int = GROUPS_PER_SHARD,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. ``slot`` is the 0-based position in the shard by ``order_by``.

    A group is never split, even if it exceeds the average shard size; the other shards are then balanced among
    themselves. Null group keys form one group, a null size counts as 0, and duplicate rows each get a slot. The
    result depends only on the rows, not on how they are partitioned. Empty input gives an empty result.
    """
    if shards < 1 or groups_per_shard * HEAVY_GROUP_FRACTION < 4:
        raise ValueError(
            f"needs at least 1 shard and {math.ceil(4 / HEAVY_GROUP_FRACTION)} groups per shard and block"
        )
    key = struct(group_key.alias("group"))
    row_sizes = df.select(key.alias("key"), coalesce(row_size, lit(0)).alias("size"))
    with Workspace() as workspace:
        groups = row_sizes.groupBy("key").agg(F.sum("size").alias("weight"))
        assignments = _balance_shards(
            workspace, groups, shards, groups_per_shard * shards
        )
        shard_lookup = workspace.store(
            assignments.select("key", "shard"), "shard_of_group"
        )
        ranked_df = numbered(
            join_lookup(df, key, shard_lookup), ["shard", *order_by], "slot"
        )
    shard_offsets = dict(ranked_df.groupBy("shard").agg(F.min("slot")).collect())
    first_slot = array(
        *(lit(shard_offsets.get(shard, 0)).cast("bigint") for shard in range(shards))
    )[col("shard")]
    return ranked_df.withColumn("slot", col("slot") - first_slot)


def largest_differencing(weights: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard assigned to each weight, given the shards' existing loads."""
    # A subset is a (sum, members) pair. The shards themselves are encoded as members -1, -2 and so on.
    partitions = [
        sorted(((load, [~shard]) for shard, load in enumerate(loads)), reverse=True)
    ]
    partitions += [
        [(weight, [index]), *((0, []) for _ in loads[1:])]
        for index, weight in enumerate(weights)
    ]
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = sorted(
            map(_merge_subsets, first, reversed(second)), key=lambda subset: -subset[0]
        )
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))

    shard_ids = np.empty(len(weights), np.int32)
    for _, members in heap[0][2]:
        shard_ids[[member for member in members if member >= 0]] = ~min(members)
    return shard_ids


def _merge_subsets(
    one: tuple[int, list[int]], other: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    shorter, longer = sorted((one[1], other[1]), key=len)
    longer += shorter
    return one[0] + other[0], longer


def _balance_shards(
    workspace: Workspace, group_weights: DataFrame, shards: int, groups_per_block: int
) -> DataFrame:
    """Assign a ``shard`` to each ``(key, weight)`` row."""
    groups = workspace.store(group_weights, "groups", weight=F.sum("weight"))
    num_blocks = math.ceil(groups.count / groups_per_block)
    if num_blocks <= 1:
        return _partition_blocks(groups.rows.withColumn("block", lit(0)), [0] * shards)

    def materialize_with_loads(assignments: DataFrame) -> tuple[DataFrame, list[int]]:
        stored_df = workspace.store(assignments, "placed_groups").rows
        load_by_shard = dict(stored_df.groupBy("shard").agg(F.sum("weight")).collect())
        return stored_df, [load_by_shard.get(shard, 0) for shard in range(shards)]

    total_weight = groups.measures["weight"]
    is_heavy = col("weight") > HEAVY_GROUP_FRACTION * total_weight / num_blocks / shards
    heavy_df, heavy_loads = materialize_with_loads(
        _balance_shards(
            workspace, groups.rows.where(is_heavy), shards, groups_per_block
        )
    )
    light_df = groups.rows.where(~is_heavy).withColumn(
        "block", pmod(xxhash64("key"), num_blocks)
    )
    bulk_df, bulk_loads = materialize_with_loads(
        _partition_blocks(
            light_df.where("block > 0"), heavy_loads, total_weight - sum(heavy_loads)
        )
    )
    reserved_df = _partition_blocks(
        light_df.where("block = 0"),
        [heavy + bulk for heavy, bulk in zip(heavy_loads, bulk_loads)],
    )
    return union_all([heavy_df, bulk_df, reserved_df])


def _partition_blocks(
    groups: DataFrame, loads: list[int], total_weight: int = 0
) -> DataFrame:
    """Partition each block on top of ``loads``, scaled by the block's share of ``total_weight`` if that is nonzero."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("weight", "descending"), ("tie", "ascending")])
        weights = block["weight"].to_pylist()
        block_weight = sum(weights)
        block_loads = (
            [load * block_weight // total_weight for load in loads]
            if total_weight
            else loads
        )
        # Rotate the starting shard for each block so that tie-breaking doesn't skew the first shards.
        offset = block["block"][0].as_py() % len(loads)
        shard_ids = (
            largest_differencing(weights, block_loads[offset:] + block_loads[:offset])
            + offset
        ) % len(loads)
        return block.select(["key", "weight"]).append_column(
            "shard", pa.array(shard_ids)
        )

    schema = f"key {dict(groups.dtypes)['key']}, weight bigint, shard int"
    return (
        groups.withColumn("tie", xxhash64("key"))
        .groupBy("block")
        .applyInArrow(partition_block, schema)
    )
