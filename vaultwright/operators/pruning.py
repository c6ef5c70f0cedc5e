"""Join a batch with a much larger stored table without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from vaultwright.operators.bloom import flag_bloom_matches
from vaultwright.operators.ordering import union_all
from vaultwright.operators.skew import lookup
from vaultwright.runtime import estimate_size_bytes, is_small_input, is_broadcastable
from vaultwright.settings import (
    MAX_BROADCAST_KEYS,
    MAX_FILTER_KEYS,
    MIN_FILTERED_BYTES_PER_KEY,
)

MAY_MATCH = "_may_match"


def prune_to_batch(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    batch_count: int | None = None,
) -> DataFrame:
    """Return every stored row whose key is in the batch, possibly with false positives.

    A Bloom filter of the batch's keys is broadcast to the scan, so the join input scales with the batch
    rather than with the stored history. The batch is counted first unless ``batch_count`` is given.
    If it is too large for a filter, or not small relative to the table, the table is returned unfiltered.
    """
    flagged_df = _flag_batch_matches(stored_df, batch_df, key, batch_count)
    return (
        stored_df if flagged_df is None else flagged_df.where(MAY_MATCH).drop(MAY_MATCH)
    )


def split_by_overlap(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    batch_count: int | None = None,
) -> list[tuple[DataFrame, DataFrame]]:
    """Split a batch into parts with disjoint keys, each paired with the stored rows it may match.

    A Bloom filter of the smaller side's keys is applied to the larger side, and a filter of the result is
    applied to the smaller side. The first part therefore approximates the overlap, and the rest of the batch
    is paired with no stored rows. The batch is not split if the join is already cheap or neither side fits a filter.
    """
    skip_split = (
        batch_count is None or is_small_input(batch_df) or is_broadcastable(stored_df)
    )
    min_count = None if skip_split else min(batch_count, stored_df.count())
    if min_count is None or min_count > MAX_FILTER_KEYS.get(stored_df.sparkSession):
        return [(batch_df, prune_to_batch(stored_df, batch_df, key, batch_count))]

    def flag_matches(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
        return flag_bloom_matches(probe_df, build_df, key, min_count, MAY_MATCH)

    if min_count == batch_count:
        pruned_df = flag_matches(stored_df, batch_df).where(MAY_MATCH)
        flagged_df = flag_matches(batch_df, pruned_df)
    else:
        flagged_df = flag_matches(batch_df, stored_df)
        pruned_df = flag_matches(stored_df, flagged_df.where(MAY_MATCH)).where(
            MAY_MATCH
        )
    candidates_df = flagged_df.where(MAY_MATCH)
    unmatched_df = flagged_df.where(~col(MAY_MATCH))
    return [
        (candidates_df.drop(MAY_MATCH), pruned_df.drop(MAY_MATCH)),
        (unmatched_df.drop(MAY_MATCH), stored_df.limit(0)),
    ]


def join_to_batch(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    how: str,
    batch_count: int,
) -> DataFrame:
    """Left, semi or anti join a large table to a batch of known size with one row per key.

    A batch with few keys is broadcast, so its rows must be narrow. Larger ones use :func:`bloom_filtered_join`.
    """
    if batch_count <= MAX_BROADCAST_KEYS.get(stored_df.sparkSession):
        return stored_df.join(broadcast(batch_df), list(key), how)
    return bloom_filtered_join(stored_df, batch_df, key, how, batch_count)


def bloom_filtered_join(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    how: str,
    batch_count: int,
) -> DataFrame:
    """Join like :func:`join_to_batch`, but for a batch of any row width.

    Only stored rows that pass a Bloom filter of the batch's keys are shuffled. The table is scanned twice:
    once for those rows and once for the rest, which bypass the shuffle.
    """
    flagged_df = (
        None
        if is_broadcastable(batch_df)
        else _flag_batch_matches(stored_df, batch_df, key, batch_count)
    )
    if flagged_df is None:
        return lookup(stored_df, batch_df, key, how)
    joined_df = lookup(flagged_df.where(MAY_MATCH), batch_df, key, how)
    unmatched_dfs = [] if how == "left_semi" else [flagged_df.where(~col(MAY_MATCH))]
    return union_all([joined_df, *unmatched_dfs]).drop(MAY_MATCH)


def _flag_batch_matches(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    batch_count: int | None,
) -> DataFrame | None:
    spark = stored_df.sparkSession
    if is_small_input(stored_df):
        return None
    if batch_count is None:
        batch_count = batch_df.count()
    is_worth_filtering = estimate_size_bytes(
        stored_df
    ) >= batch_count * MIN_FILTERED_BYTES_PER_KEY.get(spark)
    if not is_worth_filtering or batch_count > MAX_FILTER_KEYS.get(spark):
        return None
    return flag_bloom_matches(stored_df, batch_df, key, batch_count, MAY_MATCH)
