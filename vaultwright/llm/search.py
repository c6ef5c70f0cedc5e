"""Exact top-k search by integer inner product.

Item vectors are sorted by norm and split into blocks. Each query is first scored against the block with the
largest norms to get a score threshold, and then only against blocks whose norms are large enough to reach it.
A task processes one tile, a query block paired with an item block (see ``norm_buckets``), and returns at most
k rows per query.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vaultwright.llm.frames import Workspace, numbered, staged
from vaultwright.llm.norm_buckets import EPSILON, top_k_in_block
from vaultwright.runtime import get_shuffle_partitions

TOP_K = 20
QUANTIZATION_SCALE = 64
BLOCK_ROWS = 4096


def quantize(vector: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if the vector or any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = TOP_K, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's ``k`` highest-scoring items as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an integer ``id`` and a ``vector`` of integers; other columns are ignored. An item with
    the same id as the query is excluded, and ties are broken by the smaller id. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    treated as zero-padded, and scores that overflow 64 bits are clamped. A query with fewer than ``k``
    candidates returns all of them, so the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    with Workspace() as workspace:
        query_table = workspace.store(_prepare_vectors(queries), "queries")
        item_table = workspace.store(_prepare_vectors(items), "vectors")
        item_blocks = _assign_blocks(
            workspace, item_table.rows, [desc("norm"), "id"], "item_block", block_rows
        )

        num_query_blocks = max(1, math.ceil(query_table.count / block_rows))
        unbounded_queries = query_table.rows.withColumns(
            {
                "threshold": lit(None).cast("bigint"),
                "query_block": pmod(xxhash64("id"), num_query_blocks),
            }
        )
        first_tiles = items.sparkSession.range(num_query_blocks).selectExpr(
            "id AS query_block", "0L AS item_block"
        )
        hits = workspace.store(
            _search_tiles(unbounded_queries, item_blocks, first_tiles, k), "first_hits"
        ).rows

        if item_table.count > block_rows:
            thresholds = (
                hits.groupBy("query_id")
                .agg(when(count("*") == k, F.min("score")))
                .toDF("id", "threshold")
            )
            min_item_norm = coalesce(try_divide("threshold", "norm"), lit(-math.inf))
            bounded_queries = query_table.rows.join(
                thresholds, "id", "left"
            ).withColumn("shortest", min_item_norm)
            bounded_queries = _assign_blocks(
                workspace,
                bounded_queries,
                ["shortest", "id"],
                "query_block",
                block_rows,
            )
            tiles = _find_candidate_tiles(
                bounded_queries, item_blocks, (item_table.count - 1) // block_rows
            )
            hits = hits.union(
                _search_tiles(
                    bounded_queries,
                    item_blocks,
                    workspace.store(tiles, "tiles").rows,
                    k,
                )
            )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        top_hits = hits.select("query_id", rank.alias("rank"), "id", "score").where(
            col("rank") <= k
        )
        return staged(top_hits, "top_inner_products").rows


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(id AS bigint) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return deduplicated_df.selectExpr(
        "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
    )


def _assign_blocks(
    workspace: Workspace,
    df: DataFrame,
    order_by: list[Column | str],
    block_col: str,
    block_rows: int,
) -> DataFrame:
    return numbered(df, order_by, block_col, store=workspace.store).withColumn(
        block_col, expr(f"{block_col} div {block_rows}")
    )


def _find_candidate_tiles(
    queries: DataFrame, items: DataFrame, last_block: int
) -> DataFrame:
    """Pair each query block with the remaining item blocks whose maximum norm could reach one of its thresholds."""
    required_norms = queries.groupBy("query_block").agg(
        F.min("shortest").alias("shortest")
    )
    max_norms = items.groupBy("item_block").agg(F.max("norm").alias("longest"))
    tiles = required_norms.selectExpr(
        "*", f"explode(sequence(1L, {last_block})) AS item_block"
    ).join(max_norms, "item_block")
    return tiles.where(col("longest") * (1 + EPSILON) >= col("shortest")).select(
        "query_block", "item_block"
    )


def _search_tiles(
    queries: DataFrame, items: DataFrame, tiles: DataFrame, k: int
) -> DataFrame:
    def search_tile(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return top_k_in_block(query_rows, item_rows, k)

    # Tiles are small but compute-heavy, so set the partition count to stop Spark coalescing them into a few tasks.
    tile_key = ["query_block", "item_block"]
    num_partitions = get_shuffle_partitions(items.sparkSession)
    tile_queries = queries.join(tiles.toDF(*tile_key), "query_block").select(
        *tile_key, "id", "vector", "threshold"
    )
    tile_items = items.join(tiles.toDF(*tile_key), "item_block").select(
        *tile_key, "id", "vector"
    )
    tile_queries, tile_items = (
        df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
        for df in (tile_queries, tile_items)
    )
    return tile_queries.cogroup(tile_items).applyInArrow(
        search_tile, "query_id bigint, id bigint, score bigint"
    )
