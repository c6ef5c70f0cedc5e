"""Tests that sharding co-locates each group, balances shard sizes and assigns contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset
from vaultwright.llm import queries
from vaultwright.llm.sharding import assign_shards, largest_differencing, write_shards
from vaultwright.sources.folder import read_table


def check_and_get_shard_sizes(rows, group_key):
    """Assert that no group spans shards and that slots are contiguous, then return the shard sizes in ascending order."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert len({(group_key(row), row.shard) for row in rows}) == len(
        set(map(group_key, rows))
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return sorted(
        sum(row.size or 0 for row in shard_rows)
        for shard_rows in rows_by_shard.values()
    )


def test_largest_differencing_beats_greedy_assignment():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(largest_differencing(weights, [0, 0]), weights)) == [
        14,
        16,
    ]


@given(
    st.lists(st.integers(0, 1000), min_size=1, max_size=60),
    st.lists(st.integers(0, 1000), min_size=1, max_size=6),
)
def test_imbalance_is_bounded_by_max_weight_or_initial_imbalance(
    weights, initial_loads
):
    final_loads = initial_loads + np.bincount(
        largest_differencing(weights, initial_loads), weights, len(initial_loads)
    )
    assert np.ptp(final_loads) <= max(*weights, np.ptp(initial_loads))


def test_shards_are_balanced_around_skewed_group_regardless_of_partitioning(
    spark, spark_at_scale
):
    rng = random.Random(1)
    rows = [
        (doc_id, f"text {doc_id}", int(rng.lognormvariate(5, 1.3)) + 1)
        for doc_id in range(3000)
    ]
    rows += [
        *((3000 + doc_id, "giant", 400) for doc_id in range(1500)),
        (None, None, None),
        *[(1, None, 70_000)] * 2,
    ]
    assignments = []
    for session, num_partitions in ((spark, 1), (spark_at_scale, 5)):
        df = documents(
            session, rows, "doc_id bigint, text string, size bigint"
        ).repartition(num_partitions)
        assignments.append(
            assign_shards(
                df, col("text"), col("size"), ["doc_id", "size"], 8, 32
            ).collect()
        )
    *other_sizes, largest_size = check_and_get_shard_sizes(
        assignments[0], lambda row: row.text
    )
    assert Counter(assignments[0]) == Counter(assignments[1]) and len(
        assignments[0]
    ) == len(rows)
    assert (
        largest_size == 600_000
        and len(other_sizes) == 7
        and other_sizes[-1] - other_sizes[0] < 0.0005 * other_sizes[0]
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    write_shards(documents(spark, rows), str(tmp_path / "shards"), shards=4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("doc_id", "text")) == Counter(rows)
    assert written_df.select("text", "shard").distinct().count() == len(EDGE_CASE_TEXTS)


def test_balanced_shards_query_on_sample_data(spark, sample_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, queries.DOCUMENTS).collect()
    }
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    assert Counter((*row[:4], row.grown_shard) for row in assignments) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    shard_sizes = check_and_get_shard_sizes(assignments, lambda row: texts[row.doc_id])
    max_group_size = max(
        count * (len(text) + 1) for text, count in Counter(texts.values()).items()
    )
    assert len(shard_sizes) == 16 and shard_sizes[-1] <= max(
        max_group_size, 1.01 * shard_sizes[0]
    )
