"""Utilities for processing Arrow columns in size-bounded batches within a Spark task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 2 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# 2**64 divided by the golden ratio, the standard multiplier for 64-bit Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def batched(
    step: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap ``step`` in an Arrow UDF over non-null values, passing about ``batch_size`` bytes or list elements per call."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in slice_by_size(value_lengths(array), batch_size):
                yield step(array[row_slice])
        release_memory()

    apply.__name__ = step.__name__
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each use of its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, whose allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def releases_memory(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to call :func:`release_memory` after it is exhausted and its locals are freed."""

    @wraps(step)
    def wrapper(*args: object, **kwargs: object) -> Iterator:
        yield from step(*args, **kwargs)
        release_memory()

    return wrapper


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key_col`` to about ``batch_bytes`` of ``payload_col``, never splitting a key's rows."""
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        group_offsets = run_bounds(batch[key_col].to_numpy())
        group_sizes = np.add.reduceat(
            value_lengths(batch[payload_col]), group_offsets[:-1]
        )
        *complete, last = (
            batch[group_offsets[groups.start] : group_offsets[groups.stop]]
            for groups in slice_by_size(group_sizes, batch_bytes)
        )
        yield from complete
        pending = [last]
    yield from pending


def value_lengths(array: pa.Array) -> np.ndarray:
    """Return the length of each value, in bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).to_numpy().astype(np.int64)


def flatten_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, and the value offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ids_to_bytes(ids: pa.ListArray) -> pa.Array:
    """Serialize each list as little-endian uint32 values, the token format that trainers memory-map."""
    values = ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE)
    return build_binary_array(
        values.view(np.uint8),
        sizes_to_offsets(value_lengths(ids)) * TOKEN_ID_DTYPE.itemsize,
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element, given the item sizes."""
    return np.arange(len(sizes)).repeat(sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values."""
    return breaks_to_offsets(values[1:] != values[:-1], len(values))


def breaks_to_offsets(breaks: np.ndarray, count: int) -> np.ndarray:
    """Return the run offsets for ``count`` items, given a mask of the breaks between adjacent items."""
    is_boundary = np.ones(count + 1, bool)
    is_boundary[1:-1] = breaks
    return is_boundary.nonzero()[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with a bijective bit mixer."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


class Words(NamedTuple):
    """The words of a batch of texts, as indices into ``vocabulary``. Words are split on ASCII whitespace only."""

    vocabulary: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        non_empty = (value_lengths(encoded.dictionary) > 0)[word_ids]
        return cls(
            encoded.dictionary,
            word_ids[non_empty],
            np.diff(
                sizes_to_offsets(non_empty)[sizes_to_offsets(value_lengths(words))]
            ),
        )
