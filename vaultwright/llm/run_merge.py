"""External k-way merge of sorted runs of text lines, using loser trees.

A run is stored as blocks of consecutive lines, with each block's first and last line as its fence keys. Each
pass merges the runs in groups of about ``fan_in``. Only the fence keys are sorted, to range-partition each
group, and each key range is merged by a separate task from the blocks that overlap it. A task therefore holds
a bounded number of blocks, even when a single URL spans many ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    pmod,
    sequence,
    xxhash64,
)

from vaultwright.llm.frames import Workspace, numbered, staged
from vaultwright.sources.tables import ScratchTable

BLOCK_SCHEMA = "run string, part bigint, position bigint, first string, last string, lines array<string>"

FAN_IN = 256
BLOCK_LINES = 256
SPLITTERS_PER_RANGE = 512


def split_run_into_blocks(
    run_id: str, lines: Iterable[str], part: int = 0, size: int = BLOCK_LINES
) -> Iterator[pa.RecordBatch]:
    """Split a sorted run into blocks, each with the ``position`` of its first line within the ``part``."""
    for block_index, block in enumerate(batched(lines, size)):
        row = {
            "run": run_id,
            "part": part,
            "position": block_index * size,
            "first": block[0],
            "last": block[-1],
        }
        yield pa.RecordBatch.from_pylist([{**row, "lines": list(block)}])


def merge_runs(
    blocks: DataFrame, fan_in: int = FAN_IN, fences_per_range: int = SPLITTERS_PER_RANGE
) -> ScratchTable:
    """Merge all runs into a single run whose lines ascend in ``part``, then ``position`` order."""
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    runs_table = staged(blocks, "runs", runs=count_if(col("position") == 0))
    num_runs = runs_table.measures["runs"]
    while num_runs > 1:
        num_runs = math.ceil(num_runs / fan_in)
        with runs_table as input_table, Workspace() as workspace:
            runs_table = staged(
                _merge_pass(workspace, input_table.rows, num_runs, fences_per_range),
                "runs",
            )
    return runs_table


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Yield the lines of the sorted runs in order, using one comparison per tree level for each line.

    Each internal node stores the losing run, so advancing the winner replays only its leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_pass(
    workspace: Workspace, blocks: DataFrame, num_groups: int, fences_per_range: int
) -> DataFrame:
    block_key = ["run", "part", "position"]
    grouped_blocks = blocks.withColumn("group", pmod(xxhash64("run"), num_groups))
    fences = grouped_blocks.select(
        "group", explode(array("first", "last")).alias("fence"), *block_key
    )
    ranked_fences = numbered(
        fences.select("group", "fence").distinct(),
        ["group", "fence"],
        "rank",
        store=workspace.store,
    )
    fence_ranges = ranked_fences.selectExpr(
        "group", "fence", f"rank div {fences_per_range} AS range"
    )

    lower_bounds = fence_ranges.groupBy("group", "range").agg(
        F.min("fence").alias("low")
    )
    bounds = lower_bounds.join(
        lower_bounds.selectExpr("group", "range - 1 AS range", "low AS high"),
        ["group", "range"],
        "left",
    )
    block_ranges = (
        fences.join(fence_ranges, ["group", "fence"])
        .groupBy(*block_key)
        .agg(sequence(F.min("range"), F.max("range")))
    )
    blocks_by_range = grouped_blocks.join(
        block_ranges.toDF(*block_key, "ranges"), block_key
    ).selectExpr("group", "explode(ranges) AS range", *block_key, "lines")
    return (
        blocks_by_range.join(bounds, ["group", "range"])
        .groupBy("group", "range")
        .applyInArrow(_merge_range, BLOCK_SCHEMA)
    )


def _merge_range(blocks: pa.Table) -> pa.Table:
    group, part, low, high = (
        blocks[name][0].as_py() for name in ("group", "range", "low", "high")
    )
    sorted_blocks = blocks.sort_by(
        [(name, "ascending") for name in ("run", "part", "position")]
    )
    runs = []
    for _, rows in groupby(
        sorted_blocks.select(["run", "lines"]).to_pylist(), itemgetter("run")
    ):
        lines = list(chain.from_iterable(row["lines"] for row in rows))
        runs.append(
            lines[
                bisect_left(lines, low) : (
                    None if high is None else bisect_left(lines, high)
                )
            ]
        )
    return pa.Table.from_batches(
        split_run_into_blocks(str(group), loser_tree_merge(runs), part)
    )
