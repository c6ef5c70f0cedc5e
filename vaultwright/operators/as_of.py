"""As-of join: look up the value of a slowly changing history at each row's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
)

from vaultwright.functions.times import epoch_micros
from vaultwright.operators.ordering import union_all, with_sorted_position
from vaultwright.operators.skew import lookup
from vaultwright.operators.timeline import Timeline
from vaultwright.settings import MAX_BROADCAST_BYTES
from vaultwright.sources.tables import materialize

KEY, TIME = "_as_of_key", "_as_of_time"


def as_of_join(
    df: DataFrame, key: Column, time: Column, history: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the key's latest history entry at or before each row's time.

    ``history`` must have the non-null columns ``key``, ``time`` and ``value``, and one row per key and time.
    Unmatched rows get null; no row is dropped or duplicated. If its measured size allows, the history is
    broadcast and binary-searched, which avoids shuffling ``df``. Otherwise a sort-merge is used.
    """
    df = df.withColumns({KEY: key, TIME: time})
    entries = history.select(col("key").alias(KEY), col("time").alias(TIME), "value")
    materialized = materialize(
        entries,
        "history",
        size=F.sum(octet_length(to_json(struct(KEY, TIME, "value")))),
    )
    if (materialized.measures["size"] or 0) <= MAX_BROADCAST_BYTES.get(df.sparkSession):
        return _as_of_binary_search(
            df, materialized.rows, materialized.count, output_col
        ).drop(KEY, TIME)
    return _as_of_sort_merge(df, materialized.rows, output_col).drop(KEY, TIME)


def with_next_bound(
    df: DataFrame, key: Column, time_col: str, bounds: DataFrame, output_col: str
) -> DataFrame:
    """Add the earliest ``bound`` for each row's ``key`` at or after its time (a forward as-of join)."""
    reversed_history = (
        bounds.distinct()
        .select("key", -epoch_micros(col("bound")), "bound")
        .toDF("key", "time", "value")
    )
    return as_of_join(
        df, key, -epoch_micros(col(time_col)), reversed_history, output_col
    )


def _as_of_binary_search(
    df: DataFrame, entries: DataFrame, entry_count: int, output_col: str
) -> DataFrame:
    sorted_entries = entries.groupBy(KEY).agg(
        sort_array(collect_list(struct(TIME, "value"))).alias("entries")
    )
    per_key = sorted_entries.select(
        KEY,
        col(f"entries.{TIME}").alias("_times"),
        col("entries.value").alias("_values"),
    )
    joined = df.join(broadcast(per_key), KEY, "left")
    with_position = with_sorted_position(
        joined, "_passed", col(TIME), "_times", entry_count
    )
    return with_position.select(
        *df.columns, get("_values", col("_passed") - 1).alias(output_col)
    )


def _as_of_sort_merge(df: DataFrame, entries: DataFrame, output_col: str) -> DataFrame:
    probes = df.select(KEY, TIME).dropna().distinct()
    points = union_all(
        [entries.withColumn("asks", lit(False)), probes.withColumn("asks", lit(True))]
    )
    timeline = Timeline.of(points, [KEY], [TIME, "asks"]).with_last_known(
        output_col, "value"
    )
    return lookup(
        df, timeline.rows.where("asks").select(KEY, TIME, output_col), [KEY, TIME]
    )
