"""Executor-side word shingling: shingle hashes, MinHash signatures and exact Jaccard similarity checks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vaultwright.llm.batches import (
    Words,
    build_binary_array,
    build_list_array,
    flatten_binary,
    mix64,
    sizes_to_offsets,
    ranges,
    releases_memory,
    run_bounds,
    slice_by_size,
    rebatch_by_key,
)

SUMMARY_SCHEMA = "n_shingles bigint, digest binary, signature binary"
EDGE_SCHEMA = "a bigint, b bigint"

# Signatures store only the low bits of each MinHash value, which is enough for equality comparisons.
MINHASH_DTYPE = np.dtype("<u2")

# Probability that the signature filter rejects two sets whose similarity is exactly at the threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7

HASH_BATCH_SIZE = 1 << 16
PAIR_BATCH_SIZE = 1 << 12
TILE_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. With the default 48 bands of 5 rows, two sets exactly at the threshold share no band
    with a probability of about 2e-6.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 1

    @property
    def band_bytes(self) -> int:
        return self.rows * MINHASH_DTYPE.itemsize

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching MinHash values for a pair to pass, from the binomial distribution's lower tail."""
        trials = self.bands * self.rows
        p = self.percent / 100
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return sum(tail <= SIGNATURE_FALSE_NEGATIVE_RATE for tail in accumulate(pmf))

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        shingle_sets = self._hashed_sets(texts)
        return build_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets(np.fromiter(map(len, shingle_sets), np.int64)),
        )

    def summarize(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, digest and MinHash signature of each text's shingle set."""
        shingle_sets = self._hashed_sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        signatures = np.zeros(
            (len(shingle_sets), self.bands * self.rows), MINHASH_DTYPE
        )
        non_empty = np.flatnonzero(sizes)
        for chunk in slice_by_size(sizes[non_empty], HASH_BATCH_SIZE):
            rows = non_empty[chunk]
            signatures[rows] = self._minima(
                np.concatenate([shingle_sets[row] for row in rows]),
                sizes_to_offsets(sizes[rows])[:-1],
            )
        packed = build_binary_array(
            signatures.view(np.uint8).ravel(),
            np.arange(len(shingle_sets) + 1) * signatures.strides[0],
        )
        digests = pa.array(
            [xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, packed], ["n_shingles", "digest", "signature"]
        )

    def minima_of(self, signatures: pa.Array) -> np.ndarray:
        """Unpack binary signatures into a matrix with one row per signature."""
        return (
            flatten_binary(signatures)[0]
            .view(MINHASH_DTYPE)
            .reshape(-1, self.bands * self.rows)
        )

    @releases_memory
    def spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest that connects components with near-duplicate texts.

        Input must be sorted by ``tile`` and ``asks``. Each tile's probe rows (``asks``) are compared with its
        other rows. A pair must pass the signature filter and then the exact Jaccard check.
        """
        for batch in rebatch_by_key(batches, "tile", "text", TILE_BATCH_BYTES):
            components, shingle_sets, parents = (
                batch["component"].to_pylist(),
                self._exact_sets(batch["text"]),
                {},
            )
            for a, b in self._passing_pairs(batch):
                root_a = _find_root(parents, components[a])
                root_b = _find_root(parents, components[b])
                if root_a != root_b and self._alike(shingle_sets[a], shingle_sets[b]):
                    parents[max(root_a, root_b)] = min(root_a, root_b)
            if parents:
                yield pa.record_batch(
                    {
                        "a": list(parents),
                        "b": [_find_root(parents, node) for node in parents],
                    }
                )

    def _passing_pairs(self, batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield pairs of row indices that share a tile, belong to different components and pass the signature filter.

        Two rows that are both flagged ``stray`` are compared only once. If tiles have a ``band``, a pair is
        emitted only for the first band it shares.
        """
        components = batch["component"].to_numpy()
        bands = batch["band"].fill_null(-1).to_numpy()
        is_probe = batch["asks"].to_numpy(False)
        is_stray = batch["stray"].to_numpy(False)
        signatures = self.minima_of(batch["signature"])
        tile_bounds = run_bounds(batch["tile"].to_numpy())
        probe_rows = np.flatnonzero(is_probe)
        min_matches = self.min_agreement
        tile_indices = np.searchsorted(tile_bounds, probe_rows, "right") - 1
        tile_starts = tile_bounds[tile_indices]
        candidate_counts = np.diff(sizes_to_offsets(~is_probe)[tile_bounds])[
            tile_indices
        ]
        for chunk in slice_by_size(candidate_counts, PAIR_BATCH_SIZE):
            a = probe_rows[chunk].repeat(candidate_counts[chunk])
            b = ranges(tile_starts[chunk], candidate_counts[chunk])
            should_compare = np.where(
                is_stray[b],
                components[a] > components[b],
                components[a] != components[b],
            )
            a, b = a[should_compare], b[should_compare]
            matches = signatures[a] == signatures[b]
            passed = matches.sum(axis=1) >= min_matches
            first_band = (
                matches[passed]
                .reshape(-1, self.bands, self.rows)
                .all(axis=2)
                .argmax(axis=1)
            )
            a, b = a[passed], b[passed]
            should_emit = first_band >= bands[a]
            yield from zip(a[should_emit].tolist(), b[should_emit].tolist())

    def _alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = Words.of(pc.ascii_lower(texts))
        vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return self._sets(
            word_hashes[tokens.numbers],
            tokens.per_text,
            lambda acc, word: mix64(acc + word),
        )

    def _exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's set of collision-free shingle IDs. IDs are comparable only within one call."""
        tokens = Words.of(pc.ascii_lower(texts))
        base = len(tokens.vocabulary) + 1
        return self._sets(
            tokens.numbers + 1,
            tokens.per_text,
            lambda acc, word: pd.factorize(acc * base + word)[0],
        )

    def _sets(
        self, word_ids: np.ndarray, word_counts: np.ndarray, combine: Callable
    ) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle IDs, built by folding ``combine`` over each shingle's words."""
        # Zero-pad each text so that one shorter than the shingle length still forms a single shingle.
        starts = sizes_to_offsets(word_counts + self.words)
        padded, shingles = np.zeros(starts[-1] + self.words, word_ids.dtype), np.zeros(
            starts[-1], word_ids.dtype
        )
        padded[ranges(starts[:-1], word_counts)] = word_ids
        for offset in range(self.words):
            shingles = combine(shingles, padded[offset : offset + len(shingles)])
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), shingle_counts.tolist())
        )
        return [values[run_bounds(values)[:-1]] for values in sorted_shingles]

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each multiply-add permutation of the 32-bit integers."""
        num_perm = self.bands * self.rows
        coefficients = mix64(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        ).astype(np.uint32)
        values = hashes.astype(np.uint32)
        minima = np.empty((num_perm, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for perm_minima, multiplier, increment in zip(
            minima, coefficients[:num_perm] | 1, coefficients[num_perm:]
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=perm_minima)
        return minima.T.astype(MINHASH_DTYPE)


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return a node's union-find root, using path halving to speed up later lookups."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
