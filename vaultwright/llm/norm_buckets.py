"""Top-k maximum inner product search of a block of queries against a block of vectors, using norm buckets.

Vectors are sorted by norm and split into buckets of similar norm (Teflioudi, Gemulla and Mykytiuk, "LEMP").
A query's current k-th best score, divided by its own norm and the bucket's maximum norm, is the minimum cosine
that a vector in that bucket must reach. If it exceeds 1, the bucket is skipped. If it is high, the query's
largest coordinates prune most directions. Otherwise only norm-based pruning applies. The remaining candidates
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vaultwright.llm.batches import value_lengths, ranges, run_bounds

MIN_BUCKET, MAX_BUCKET = 32, 1024

# A bucket ends where norms fall below this fraction of its maximum norm.
LENGTH_RATIO = 0.9

# Below this cosine, the coordinate bounds are so wide that they prune almost nothing.
MIN_COSINE_FOR_COORDINATE_PRUNING = 0.8
NUM_FOCUS_COORDINATES = 4

# Bounds are computed in floating point, so widen them by a tolerance well above the rounding error.
EPSILON = 1e-6

VERIFY_BATCH_SIZE = 1 << 20
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int) -> _VectorBatch:
        vectors = rows["vector"].combine_chunks()
        values = np.zeros((len(rows), dimensions), np.int64)
        values.ravel()[
            ranges(np.arange(len(rows)) * dimensions, value_lengths(vectors))
        ] = vectors.flatten().to_numpy()
        norms = np.linalg.norm(values.astype(float), axis=1)
        return cls(
            rows["id"].to_numpy(), values, norms, values / np.maximum(norms, 1)[:, None]
        )

    def part(self, rows: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(*(column[rows] for column in self))


def top_k_in_block(query_rows: pa.Table, item_rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items that score at least its ``threshold``, excluding its own id."""
    dimensions = max(
        value_lengths(rows["vector"].combine_chunks()).max(initial=1)
        for rows in (query_rows, item_rows)
    )
    queries = _VectorBatch.of(query_rows, dimensions)
    items = _VectorBatch.of(item_rows, dimensions)
    thresholds = query_rows["threshold"].fill_null(LOWEST).to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    for bucket in _bucket_by_norm(items.part(np.argsort(-items.norms))):
        min_cosines = (
            thresholds / np.maximum(queries.norms * bucket.norms[0], EPSILON) - EPSILON
        )
        by_coordinates = np.flatnonzero(
            (min_cosines >= MIN_COSINE_FOR_COORDINATE_PRUNING) & (min_cosines <= 1)
        )
        by_length = np.flatnonzero(min_cosines < MIN_COSINE_FOR_COORDINATE_PRUNING)
        if not len(by_coordinates) and not len(by_length):
            break
        hits = [top_k]
        for query_indices, (rows, columns, scores) in (
            (
                by_coordinates,
                _prune_by_coordinates(
                    queries.part(by_coordinates), min_cosines[by_coordinates], bucket
                ),
            ),
            (
                by_length,
                _prune_by_length(
                    queries.part(by_length), thresholds[by_length], bucket, k
                ),
            ),
        ):
            rows, item_ids = query_indices[rows], bucket.ids[columns]
            hits.append(
                np.stack([rows, item_ids, scores])[
                    :, (scores >= thresholds[rows]) & (item_ids != queries.ids[rows])
                ]
            )
        top_k, ranks = _top_k_per_query(np.concatenate(hits, axis=1), k)
        queries_with_k_hits, _, kth_scores = top_k[:, ranks == k - 1]
        thresholds[queries_with_k_hits] = kth_scores
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
    )


def _bucket_by_norm(items: _VectorBatch) -> Iterator[_VectorBatch]:
    start, negated_norms = 0, -items.norms
    while start < len(negated_norms):
        similar_count = (
            np.searchsorted(negated_norms, LENGTH_RATIO * negated_norms[start], "right")
            - start
        )
        stop = start + int(np.clip(similar_count, MIN_BUCKET, MAX_BUCKET))
        yield items.part(slice(start, stop))
        start = stop


def _prune_by_length(
    queries: _VectorBatch, thresholds: np.ndarray, bucket: _VectorBatch, k: int
) -> tuple[np.ndarray, ...]:
    """Score the prefix of the bucket whose norms are large enough to reach at least one query's threshold."""
    min_norm = (thresholds / np.maximum(queries.norms, EPSILON)).min(initial=np.inf)
    candidates = bucket.part(bucket.norms * (1 + EPSILON) >= min_norm)
    dtype = _select_exact_dtype(queries, bucket)
    scores = _as_scores(
        queries.values.astype(dtype) @ candidates.values.astype(dtype).T
    )
    if len(candidates.ids) > k + 1:
        # Keep k + 1 candidates, since one of them may be the query itself.
        thresholds = np.maximum(
            thresholds, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    return rows, columns, scores[rows, columns]


def _prune_by_coordinates(
    queries: _VectorBatch, min_cosines: np.ndarray, bucket: _VectorBatch
) -> tuple[np.ndarray, ...]:
    """Score the vectors whose angle to each focus axis differs from the query's by at most ``arccos(min_cosines)``."""
    candidate_mask = np.ones((len(min_cosines), len(bucket.ids)), bool)
    max_angles = np.arccos(min_cosines)
    for axes in np.argsort(-np.abs(queries.directions), axis=1).T[
        :NUM_FOCUS_COORDINATES
    ]:
        angles = np.arccos(queries.directions[np.arange(len(axes)), axes].clip(-1, 1))
        low, high = (
            np.cos((angles + delta).clip(0, np.pi))[:, None]
            for delta in (max_angles, -max_angles)
        )
        coordinates = bucket.directions.T[axes]
        candidate_mask &= (coordinates >= low - EPSILON) & (
            coordinates <= high + EPSILON
        )
    rows, columns = np.nonzero(candidate_mask)
    scores = np.empty(len(rows), np.int64)
    dtype = _select_exact_dtype(queries, bucket)
    batch_size = max(1, VERIFY_BATCH_SIZE // bucket.values.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        terms = queries.values[rows[batch]].astype(dtype) * bucket.values[
            columns[batch]
        ].astype(dtype)
        scores[batch] = _as_scores(terms.sum(axis=1))
    return rows, columns, scores


def _select_exact_dtype(queries: _VectorBatch, bucket: _VectorBatch) -> type:
    """Return ``float`` if no partial sum can lose precision, otherwise ``object`` to use Python integers."""
    return float if queries.norms.max(initial=0) * bucket.norms[0] < 2**52 else object


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(LOWEST, HIGHEST) if products.dtype == object else products
    ).astype(np.int64)


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and their zero-based ranks. Each hit is a ``(query, id, score)`` column."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    bounds = run_bounds(hits[0])
    ranks = np.arange(hits.shape[1]) - bounds[:-1].repeat(np.diff(bounds))
    return hits[:, ranks < k], ranks[ranks < k]
