"""Tests that skew-aware operators split hot keys and match simple reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tests.support import to_multiset, track_row_reads, get_executed_plan
from vaultwright.operators.as_of import as_of_join
from vaultwright.operators.skew import HotKeys, lookup, salted_join
from vaultwright.operators.timeline import SLICE, Timeline
from vaultwright.runtime import create_local_df

SCHEMA = "key int, time int, value int"


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def rows():
    """Return rows with three hot keys: 1 (many timestamps), null (one timestamp) and 2 (exact duplicates)."""
    rng = random.Random(3)
    varied_time_rows = [
        (1, rng.choice([None, *range(150)]), rng.choice([None, None, 0, 1]))
        for _ in range(400)
    ]
    same_time_rows = [(None, 5, value) for value in range(300)]
    unskewed_rows = [
        (rng.randrange(3, 90), rng.randrange(5), rng.choice([None, 0, 1]))
        for _ in range(200)
    ]
    return varied_time_rows + same_time_rows + [(2, 1, 1)] * 300 + unskewed_rows


@pytest.fixture(scope="module")
def skewed(spark_at_scale, rows):
    return create_local_df(spark_at_scale, rows, SCHEMA)


@pytest.fixture(scope="module")
def distinct_timeline(spark_at_scale, rows):
    return Timeline.of(
        create_local_df(spark_at_scale, set(rows), SCHEMA), ["key"], ["time", "value"]
    )


def group_histories_by_key(rows):
    return [
        list(history)
        for _, history in groupby(
            sorted(set(rows), key=nulls_first), key=lambda row: row[0]
        )
    ]


def test_detects_hot_keys_including_null(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert set(to_multiset(skewed.where(hot_keys.matches).select("key"))) == {
        (1,),
        (2,),
        (None,),
    }


def test_small_input_skips_skew_handling(spark, rows):
    assert (
        Timeline.of(
            create_local_df(spark, rows, SCHEMA), ["key"], ["time", "value"]
        ).sliced
        is None
    )


def test_detects_hot_key_in_highly_compressed_duplicates(spark, tmp_path):
    spark.range(20_000_000).selectExpr("7 AS key").write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert HotKeys.of(duplicates_df, ["key"], 20_000_000) and HotKeys.of(
        duplicates_df, ["key"]
    )


def test_skewed_rows_are_read_at_most_three_times(spark_at_scale, skewed, rows):
    rows_read = spark_at_scale.sparkContext.accumulator(0)
    timeline = Timeline.of(
        track_row_reads(skewed, rows_read), ["key"], ["time", "value"]
    )
    changes_df = timeline.first_of_runs("value").rows
    assert changes_df.collect() and SLICE in get_executed_plan(changes_df)
    assert rows_read.value <= 3 * len(rows)


def test_hot_keys_are_split_into_small_window_partitions(skewed, rows):
    timeline = Timeline.of(skewed, ["key"], ["time", "value"], copies="copies")
    assert (
        max(to_multiset(timeline.sliced.select("key", SLICE)).values()) < len(rows) / 8
    )
    assert max(to_multiset(timeline.ordinary.select("key")).values()) < len(rows) / 8
    counts_df = timeline.rows.groupBy("key", "time", "value").agg(F.sum("copies"))
    assert {row[:3]: row[3] for row in to_multiset(counts_df)} == Counter(rows)


def test_window_operations_preserve_slice_partitioning(distinct_timeline):
    sliced_df = distinct_timeline.with_previous("value").numbered("number").sliced
    assert all(
        slice_id % 8 == partition_id
        for slice_id, partition_id in to_multiset(
            sliced_df.select(SLICE, spark_partition_id())
        )
    )


def test_window_operations_span_slice_boundaries(distinct_timeline, rows):
    expected = Counter()
    for history in group_histories_by_key(rows):
        values = [row[2] for row in history]
        padded = [None, *((value,) for value in values), None]
        running_sums = accumulate(value or 0 for value in values)
        forward_filled = accumulate(
            values, lambda previous, value: previous if value is None else value
        )
        expected.update(
            (*row, *rest)
            for row, *rest in zip(
                history, padded, padded[2:], running_sums, forward_filled
            )
        )

    timelines_by_column = {
        "previous": distinct_timeline.with_previous("value"),
        "next": distinct_timeline.with_next("value"),
        "sum": distinct_timeline.with_running_sum("sum", coalesce("value", lit(0))),
        "known": distinct_timeline.with_last_known("known", "value"),
    }
    for index, (column, timeline) in enumerate(timelines_by_column.items(), start=3):
        actual = to_multiset(timeline.rows.select("key", "time", "value", column))
        assert actual == Counter((*row[:3], row[index]) for row in expected)


def test_chained_operations_skip_slices_emptied_by_filter(distinct_timeline, rows):
    expected = Counter()
    for history in group_histories_by_key(
        row for row in rows if row[1] is not None and not 10 < row[1] < 140
    ):
        run_starts = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        expected.update(
            (*row, row_number) for row_number, row in enumerate(run_starts, start=1)
        )
    filtered_timeline = (
        distinct_timeline.where(~col("time").between(11, 139))
        .first_of_runs("value")
        .numbered("number")
    )
    assert to_multiset(filtered_timeline.rows.drop("previous")) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_matches_regular_join(spark_at_scale, skewed, how):
    lookup_df = create_local_df(
        spark_at_scale,
        [(key, f"#{key}") for key in (None, 1, *range(3, 40))],
        "key int, label string",
    )
    assert to_multiset(lookup(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(spark_at_scale, skewed, how):
    right_df = create_local_df(
        spark_at_scale,
        [(1, "a"), (1, "b"), (None, "c"), (5, "d"), (5, "d")],
        "key int, label string",
    )
    joined_df = salted_join(
        skewed, right_df, ["key"], how, spread_by=["time"], skewed_like=skewed
    )
    assert to_multiset(joined_df) == to_multiset(skewed.join(right_df, "key", how))


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_as_of_join_finds_the_latest_entry(request, session, rows):
    spark = request.getfixturevalue(session)
    entries = [(1, time, f"one at {time}") for time in range(20, 140, 7)] + [
        (2, 1, "two"),
        (4, 3, "four"),
    ]

    def get_value_as_of(key, time):
        candidates = [
            entry
            for entry in entries
            if entry[0] == key and time is not None and entry[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    history_df = create_local_df(spark, entries, "key int, time int, value string")
    joined_df = as_of_join(
        create_local_df(spark, rows, SCHEMA),
        col("key"),
        col("time"),
        history_df,
        "found",
    )
    assert to_multiset(joined_df) == Counter(
        (*row, get_value_as_of(*row[:2])) for row in rows
    )
