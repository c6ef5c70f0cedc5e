"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting - A New Approach").

Phase one sorts suffixes into groups that share their longest Lyndon prefix. Groups are processed in descending
order; each appends its prefix to those of its members' previous smaller suffixes, which splits their groups.
Phase two processes the groups in ascending order and sorts each by the suffixes that follow the prefix.

Both phases are sequential over one text's groups, so the work is vectorized across many short texts: each step
processes the next group of every text. Few steps are needed when texts are short or repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vaultwright.llm.batches import (
    breaks_to_offsets,
    sizes_to_offsets,
    ranges,
    run_bounds,
)

ALPHABET_SIZE = 256


class _LyndonStep(NamedTuple):
    """One finalized group per text, with the runs of members whose Lyndon prefixes are adjacent in the text."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    run_bounds: np.ndarray
    after_runs: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each byte string delimited by ``offsets``, as positions in ``data``."""
    num_bytes = len(data)
    groups = _SuffixGroups(data, offsets)
    steps = list(_lyndon_groups(groups, offsets))
    group_of = groups.group_of
    del groups

    # Position ``num_bytes`` is the end-of-text sentinel for every text, and sorts first.
    rank = np.full(num_bytes + 1, -1, np.int32)
    suffix_array = np.empty(num_bytes, np.int32)
    while steps:
        step = steps.pop()
        members = step.members.astype(np.int64)
        run_sizes = step.run_bounds[1:] - step.run_bounds[:-1]
        # Sort by number of prefix repetitions, then by the rank of the suffix after them, which is in a lower group.
        repetitions = step.run_bounds[1:].repeat(run_sizes) - np.arange(
            1, len(members) + 1
        )
        sort_keys = (group_of[members] + repetitions) * (num_bytes + 1) + rank[
            step.after_runs
        ].repeat(run_sizes)
        members = members[sort_keys.argsort(kind="stable")]
        slots = ranges(step.groups, step.sizes)
        rank[members], suffix_array[slots] = slots, members
    return suffix_array


def _lyndon_groups(groups: _SuffixGroups, offsets: np.ndarray) -> Iterator[_LyndonStep]:
    """Finalize each text's groups in descending order.

    The prefixes of the unprocessed suffixes cover their text without gaps or overlaps, so a linked list of
    them gives each finalized suffix its previous smaller suffix in constant time.
    """
    num_bytes = offsets[-1]
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    prev_suffix = np.arange(-1, num_bytes, dtype=np.int32)
    next_suffix = np.arange(1, num_bytes + 2, dtype=np.int32)
    prev_suffix[starts], next_suffix[ends - 1] = -1, num_bytes
    while len(ends):
        current_groups = groups.ending_at[ends].astype(np.int64)
        members = groups.members(current_groups)
        predecessors = prev_suffix[members]
        run_offsets = breaks_to_offsets(predecessors[1:] != members[:-1], len(members))
        prev_smaller = predecessors[run_offsets[:-1]].astype(np.int64)
        after_runs = next_suffix[members[run_offsets[1:] - 1]]
        next_suffix[prev_smaller], prev_suffix[after_runs] = after_runs, prev_smaller
        yield _LyndonStep(
            current_groups,
            ends - current_groups,
            members.astype(np.int32),
            run_offsets.astype(np.int32),
            after_runs,
        )

        has_prev_smaller = prev_smaller >= 0
        groups.split_off(
            prev_smaller[has_prev_smaller],
            (run_offsets[1:] - run_offsets[:-1])[has_prev_smaller],
        )
        unfinished = current_groups > starts
        starts = starts[unfinished]
        ends = current_groups[unfinished]


class _SuffixGroups:
    """Groups of suffixes, initially one per text and first byte. A group's ID is its first slot in the suffix array.

    Each group's member list is written once, in text order, when the group is created. Suffixes that move to
    another group remain in the list as stale entries.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        num_bytes, num_texts = len(data), len(offsets) - 1
        bucket_ids = (np.arange(num_texts, dtype=np.int32) * ALPHABET_SIZE).repeat(
            np.diff(offsets)
        ) + data
        sizes = np.bincount(bucket_ids, minlength=num_texts * ALPHABET_SIZE)
        bucket_starts = sizes_to_offsets(sizes)[:-1].astype(np.int32)
        list_starts = (
            sizes_to_offsets(sizes.reshape(num_texts, ALPHABET_SIZE).T.ravel())[:-1]
            .reshape(ALPHABET_SIZE, num_texts)
            .T.ravel()
        )

        self.group_of = bucket_starts[bucket_ids]
        self.size, self.list_start, self.list_size, self.ending_at = np.zeros(
            (num_bytes + 1, 4), np.int32
        ).T
        self.lists = np.empty(2 * num_bytes, np.int32)
        self.listed = num_bytes
        self.lists[:num_bytes] = data.argsort(kind="stable")
        non_empty = sizes > 0
        self._declare(
            bucket_starts[non_empty], sizes[non_empty], list_starts[non_empty]
        )

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes that currently belong to the given groups."""
        sizes = self.list_size[groups].astype(np.int64)
        entries = self.lists[ranges(self.list_start[groups], sizes)].astype(np.int64)
        return entries[self.group_of[entries] == groups.repeat(sizes)]

    def split_off(self, suffixes: np.ndarray, repetitions: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current groups, in ascending order of prefix repetitions."""
        sort_keys = self.group_of[suffixes].astype(np.int64) << 32 | repetitions
        order = sort_keys.argsort(kind="stable")
        suffixes = suffixes[order]
        sort_keys = sort_keys[order]
        bounds = run_bounds(sort_keys)
        sizes = bounds[1:] - bounds[:-1]
        source_groups = sort_keys[bounds[:-1]] >> 32

        source_bounds = run_bounds(source_groups)
        old_groups = source_groups[source_bounds[:-1]]
        moved_offsets = bounds[source_bounds]
        remaining = self.size[old_groups] - (moved_offsets[1:] - moved_offsets[:-1])
        self.size[old_groups] = remaining
        self.ending_at[(old_groups + remaining)[remaining > 0]] = old_groups[
            remaining > 0
        ]

        new_groups = (old_groups + remaining - moved_offsets[:-1]).repeat(
            source_bounds[1:] - source_bounds[:-1]
        ) + bounds[:-1]
        self.group_of[suffixes] = new_groups.repeat(sizes)
        self._declare(new_groups, sizes, self.listed + bounds[:-1])
        self.lists[self.listed : self.listed + len(suffixes)] = suffixes
        self.listed += len(suffixes)

    def _declare(
        self, groups: np.ndarray, sizes: np.ndarray, list_starts: np.ndarray
    ) -> None:
        self.size[groups], self.list_size[groups], self.list_start[groups] = (
            sizes,
            sizes,
            list_starts,
        )
        self.ending_at[groups + sizes] = groups
