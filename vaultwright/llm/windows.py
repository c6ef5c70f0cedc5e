"""Per-partition functions for duplicate substring detection; see ``repeats`` for the full job.

A text is a row of ``doc_id``, ``origin`` and ``data``, where ``data`` holds the bytes starting at offset
``origin`` in the document. A window is a substring of ``width`` bytes, identified by its start offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vaultwright.llm.batches import (
    GOLDEN_RATIO_64,
    breaks_to_offsets,
    build_binary_array,
    flatten_binary,
    value_lengths,
    mix64,
    sizes_to_offsets,
    owners,
    ranges,
    releases_memory,
    run_bounds,
    slice_by_size,
    rebatch_by_key,
)
from vaultwright.llm.suffix_array import build_suffix_arrays

SEGMENT_SCHEMA = (
    "key bigint, weight int, doc_id bigint, origin bigint, offset int, windows int"
)
REGION_SCHEMA = "home bigint, doc_id bigint, origin bigint, size int, data binary"
SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint"

WORD_BYTES = 8
SCAN_BATCH_SIZE = 64 << 10
SEGMENT_BATCH_SIZE = 1 << 18
SPLIT_BATCH_SIZE = 512 << 10
SORT_BATCH_SIZE = 2 << 20
COMPARE_BATCH_SIZE = 1 << 12
SUFFIX_ARRAY_BYTES = 1 << 10


def max_stride(width: int) -> int:
    """Return the maximum number of windows that one segment can cover."""
    return max(1, (width - WORD_BYTES + 1) // 2)


@releases_memory
def keyed_pieces(
    batches: Iterator[pa.RecordBatch], width: int, stride: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Group windows into segments of up to ``stride`` consecutive windows, keyed by a hash of their shared core bytes.

    A window's key depends only on its bytes, so identical windows have the same key. Hot keys, shared by more
    than ``crowd`` segments in one batch, are salted. The earliest segment of each hot key is also emitted under
    the unsalted key, with ``weight`` set to the number of segments it represents.
    """
    for batch in batches:
        for rows in slice_by_size(
            value_lengths(batch["data"]) - width + 1, SEGMENT_BATCH_SIZE * stride
        ):
            texts = batch[rows].sort_by(
                [("doc_id", "ascending"), ("origin", "ascending")]
            )
            data, offsets = flatten_binary(texts["data"])
            scan_slices = slice_by_size(np.diff(offsets), SCAN_BATCH_SIZE)
            segments = [
                _split_into_segments(
                    data, offsets[scan.start : scan.stop + 1], width, stride
                )
                for scan in scan_slices
            ]
            starts, counts, keys = map(np.concatenate, zip(*segments))
            row_indices = owners(np.diff(np.searchsorted(starts, offsets)))

            codes, _ = pd.factorize(keys)
            weights = np.bincount(codes)[codes]
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            representatives = np.flatnonzero(is_first & (weights > crowd))
            salt = np.uint64(
                hash((texts["doc_id"][0].as_py(), texts["origin"][0].as_py())) % 2**64
            )
            output_indices = np.concatenate([np.arange(len(keys)), representatives])
            yield pa.record_batch(
                {
                    "key": np.concatenate(
                        [
                            np.where(weights > crowd, keys ^ salt, keys),
                            keys[representatives],
                        ]
                    ).view(np.int64),
                    "weight": np.concatenate(
                        [np.ones_like(weights), weights[representatives]]
                    ).astype(np.int32),
                    "doc_id": texts["doc_id"].take(row_indices[output_indices]),
                    "origin": texts["origin"].take(row_indices[output_indices]),
                    "offset": (starts - offsets[row_indices])[output_indices].astype(
                        np.int32
                    ),
                    "windows": counts[output_indices].astype(np.int32),
                }
            )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, window count and key of each segment in the texts delimited by ``offsets``."""
    base = offsets[0]
    data = data[base : offsets[-1]]
    offsets = offsets - base
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
    starts = ranges(offsets[:-1], np.diff(offsets) - width + 1)
    core_starts = (
        starts + _minimizer_offsets(words, starts, stride) if stride > 1 else starts
    )
    bounds = run_bounds(core_starts)
    core_starts = core_starts[bounds[:-1]]
    core_bytes = width - stride + 1
    keys = np.zeros(len(core_starts), np.uint64)
    for word_offset in (
        *range(0, core_bytes - WORD_BYTES, WORD_BYTES),
        core_bytes - WORD_BYTES,
    ):
        keys = mix64(keys + words[core_starts + word_offset])
    return base + starts[bounds[:-1]], np.diff(bounds), keys


def _minimizer_offsets(
    words: np.ndarray, starts: np.ndarray, stride: int
) -> np.ndarray:
    """Return each window's core offset: the position of its minimum-hash word, modulo the stride.

    This is the mod-minimizer of Groot Koerkamp and Pibiri, under which adjacent windows tend to share a core.
    """
    min_hashes = (words * GOLDEN_RATIO_64) & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(words), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, 2 * stride - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    offsets = (min_hashes[starts] & np.uint64(0xFFFFFFFF)).view(np.int64) - starts
    return np.where(offsets < stride, offsets, offsets - stride)


@releases_memory
def cut_regions(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Extract each text's ``pieces`` as regions, merging adjacent segments with the same non-null ``home`` bucket."""
    for batch in batches:
        for rows in slice_by_size(value_lengths(batch["data"]), SPLIT_BATCH_SIZE):
            texts = batch[rows]
            data, offsets = flatten_binary(texts["data"])
            segments = pa.RecordBatch.from_struct_array(texts["pieces"].flatten())
            segments = segments.append_column(
                "row", pa.array(owners(value_lengths(texts["pieces"])))
            )
            segments = segments.sort_by(
                [(column, "ascending") for column in ("row", "home", "offset")]
            )
            row_indices = segments["row"].to_numpy()
            buckets = segments["home"].fill_null(0).to_numpy()
            is_unassigned = segments["home"].is_null().to_numpy(False)
            starts = offsets[row_indices] + segments["offset"].to_numpy()
            stops = starts + segments["windows"].to_numpy()

            bounds = breaks_to_offsets(
                (starts[1:] > stops[:-1])
                | (buckets[1:] != buckets[:-1])
                | is_unassigned[1:],
                len(starts),
            )
            first_indices = bounds[:-1]
            row_indices = row_indices[first_indices]
            sizes = stops[bounds[1:] - 1] - starts[first_indices] + width - 1
            yield pa.record_batch(
                {
                    "home": segments["home"].take(first_indices),
                    "doc_id": texts["doc_id"].take(row_indices),
                    "origin": texts["origin"].to_numpy()[row_indices]
                    + starts[first_indices]
                    - offsets[row_indices],
                    "size": sizes.astype(np.int32),
                    "data": build_binary_array(
                        data[ranges(starts[first_indices], sizes)],
                        sizes_to_offsets(sizes),
                    ),
                }
            )


@releases_memory
def repeated_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by windows that duplicate an earlier window in the same ``home`` bucket.

    The input regions must be sorted by ``home``. Each bucket's regions are concatenated and indexed with a
    suffix array, in which identical windows are adjacent. Small buckets share a suffix array, which may find
    additional duplicates but never false positives.
    """
    for regions in rebatch_by_key(batches, "home", "data", SORT_BATCH_SIZE):
        data, offsets = flatten_binary(regions["data"])
        sizes = np.diff(offsets)
        bucket_offsets = offsets[run_bounds(regions["home"].to_numpy())]
        suffixes = build_suffix_arrays(
            data, bucket_offsets[run_bounds(bucket_offsets[:-1] // SUFFIX_ARRAY_BYTES)]
        )

        doc_ids = regions["doc_id"].to_numpy()
        origins = regions["origin"].to_numpy()
        ranks = np.full(len(data), -1)
        ranks[ranges(offsets[:-1], sizes - width + 1)] = ranges(
            _region_order_offsets(doc_ids, origins, sizes), sizes - width + 1
        )
        windows = suffixes[ranks[suffixes] >= 0]
        ranks = ranks[windows]
        group_bounds = _find_equal_runs(data, windows, width)
        duplicates = np.sort(
            windows[
                ranks
                > np.minimum.reduceat(ranks, group_bounds[:-1]).repeat(
                    np.diff(group_bounds)
                )
            ]
        )

        span_bounds = breaks_to_offsets(np.diff(duplicates) >= width, len(duplicates))
        first_windows = duplicates[span_bounds[:-1]]
        last_windows = duplicates[span_bounds[1:] - 1]
        row_indices = np.searchsorted(offsets, first_windows, "right") - 1
        shift = origins[row_indices] - offsets[row_indices]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices],
                "start": first_windows + shift,
                "stop": last_windows + shift + width,
            }
        )


def _region_order_offsets(
    doc_ids: np.ndarray, origins: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each region's base rank in corpus order, such that overlapping regions rank shared windows equally."""
    order = np.lexsort((origins, doc_ids))
    max_size = sizes.max()
    same_doc = doc_ids[order][1:] == doc_ids[order][:-1]
    base_ranks = np.empty(len(order), np.int64)
    base_ranks[order] = sizes_to_offsets(
        np.where(same_doc, np.minimum(np.diff(origins[order]), max_size), max_size)
    )
    return base_ranks


def _find_equal_runs(data: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Return the boundaries of each run of byte-identical windows."""
    window_view = sliding_window_view(data, width)
    differs = np.empty(len(windows) - 1, bool)
    for start in range(0, len(differs), COMPARE_BATCH_SIZE):
        batch = (
            window_view[windows[start : start + COMPARE_BATCH_SIZE + 1]]
            .view(f"V{width}")
            .ravel()
        )
        differs[start : start + COMPARE_BATCH_SIZE] = batch[1:] != batch[:-1]
    return breaks_to_offsets(differs, len(windows))
