"""Tests for top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from vaultwright.llm import norm_buckets
from vaultwright.llm.search import quantize, top_inner_products
from vaultwright.runtime import create_local_df

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(queries, items, k):
    results = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), item_id)
            for item_id, vector in items
            if item_id != query_id
        ]
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def search_single_block(queries, items, k):
    def to_arrow_table(rows):
        ids, vectors = zip(*rows)
        vector_array = pa.array(vectors, pa.list_(pa.int64()))
        return pa.table(
            {
                "id": ids,
                "vector": vector_array,
                "threshold": pa.nulls(len(ids), pa.int64()),
            }
        )

    results = norm_buckets.top_k_in_block(
        to_arrow_table(queries), to_arrow_table(items), k
    )
    return sorted(tuple(row.values()) for row in results.to_pylist())


def drop_ranks(results):
    return sorted((query_id, item_id, score) for query_id, _, item_id, score in results)


def generate_random_vectors(count, dimensions, norm_sigma, seed):
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(count, dimensions))
    scales = rng.lognormal(5, norm_sigma, (count, 1)) / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    return list(enumerate((directions * scales).astype(int).tolist()))


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 6),
    st.sampled_from([0, 0.3, 2]),
    st.integers(1, 40),
    st.integers(0, 1000),
)
def test_pruned_search_matches_brute_force(dimensions, norm_sigma, k, seed):
    items = generate_random_vectors(300, dimensions, norm_sigma, seed)
    assert search_single_block(items[::30], items, k) == drop_ranks(
        brute_force_top_k(items[::30], items, k)
    )


def test_both_pruning_strategies_skip_most_inner_products(monkeypatch):
    product_counts = {1: 0, 2: 0}
    original_as_scores = norm_buckets._as_scores

    def counting_as_scores(scores):
        product_counts[scores.ndim] += scores.size
        return original_as_scores(scores)

    monkeypatch.setattr(norm_buckets, "_as_scores", counting_as_scores)
    items = generate_random_vectors(4000, 4, 0.5, 1)
    assert search_single_block(items[:50], items, 3) == drop_ranks(
        brute_force_top_k(items[:50], items, 3)
    )
    assert (
        all(product_counts.values()) and sum(product_counts.values()) < 0.1 * 50 * 4000
    )


def test_scores_beyond_double_precision_are_exact():
    items = [(item_id, [2**30, item_id - 2**30, 1]) for item_id in range(1, 80)] + [
        (0, [2**30, 0, 1]),
        (99, [2**30, 0, 2]),
    ]
    assert search_single_block(items[-2:], items, 2) == drop_ranks(
        brute_force_top_k(items[-2:], items, 2)
    )


def test_multi_block_search_handles_ties_zero_vectors_and_invalid_rows(spark_at_scale):
    items = [
        *generate_random_vectors(400, 5, 1, 2),
        *((item_id, [90, -40, 0, 7, 1]) for item_id in range(400, 600)),
    ]
    items += [(600, [0] * 5), (620, []), (640, [300]), (-20, [1, 1, 1, 1, 1, 900])]
    ignored_rows = [
        (None, [9999] * 5),
        (700, None),
        (720, [9999, None]),
        items[0],
        (640, [299]),
    ]
    vectors_df = documents(
        spark_at_scale,
        random.Random(1).sample([*items, *ignored_rows], 609),
        VECTOR_SCHEMA,
    )
    result_df = top_inner_products(
        vectors_df.where("id % 20 = 0"), vectors_df, k=20, block_rows=25
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        [row for row in items if row[0] % 20 == 0], items, 20
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    items = [(1, [1, 0]), (2, [-5, 0]), (3, [0, 2]), (4, [0, 0])]
    vectors_df = create_local_df(spark, items, VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df, vectors_df, block_rows=2)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        items, items, 20
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.999, -0.001, 1 / 64],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e300],
    ]
    quantized_df = create_local_df(
        spark, [(vector,) for vector in vectors], "v array<double>"
    ).select(quantize("v"))
    assert [row[0] for row in quantized_df.collect()] == [
        [63, -1, 1],
        [],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]
