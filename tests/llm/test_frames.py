"""Test the DataFrame helpers shared by the corpus operators: staging, skew-tolerant lookup joins and row numbering."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.support import get_executed_plan
from vaultwright.llm.frames import (
    STAGING_SETTINGS,
    Workspace,
    aggregate_by_key,
    numbered,
    staged,
    join_lookup,
)
from vaultwright.settings import MAX_FILTER_KEYS, SMALL_INPUT_BYTES


def test_workspace_deletes_staged_tables_and_restores_config(spark):
    session = spark.newSession()
    original_conf = {name: session.conf.get(name) for name in STAGING_SETTINGS}
    with Workspace() as workspace:
        table_dir = Path(
            urlparse(workspace.store(session.range(3), "numbers").paths[0]).path
        )
        assert table_dir.exists()
    assert not table_dir.exists()
    assert (
        {name: session.conf.get(name) for name in STAGING_SETTINGS}
        == original_conf
        != STAGING_SETTINGS
    )


def test_small_table_is_staged_in_few_files_despite_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    with staged(session.range(1000).repartition(100, "id"), "numbers") as staged_table:
        assert (
            len(staged_table.rows.inputFiles()) <= spark.sparkContext.defaultParallelism
        )
        assert sorted(row.id for row in staged_table.rows.collect()) == list(
            range(1000)
        )
    numbered_df = numbered(session.range(1000), [desc("id")], "number")
    assert sorted(map(tuple, numbered_df.collect())) == [
        (key, 999 - key) for key in range(1000)
    ]


def test_lookup_table_with_few_wide_rows_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    wide_df = session.range(10).selectExpr(
        "id AS key", "transform(sequence(1, 5000), n -> xxhash64(n, id)) AS numbers"
    )
    with staged(wide_df, "facts") as lookup:
        assert "Broadcast" not in get_executed_plan(
            join_lookup(session.range(100), col("id"), lookup)
        )


@pytest.mark.parametrize(("filter_keys", "stay"), [(100, True), (99, False)])
def test_unmatched_rows_stay_in_one_partition_when_keys_fit_filter(
    spark, filter_keys, stay
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(SMALL_INPUT_BYTES.name, 0)
    session.conf.set(MAX_FILTER_KEYS.name, filter_keys)
    df = session.range(0, 10_000, numPartitions=1).withColumn("block", lit("mine"))
    with staged(
        session.range(0, 10_000, 100).selectExpr("id AS key", "-id AS fact"), "facts"
    ) as lookup:
        joined_df = join_lookup(df, expr("nullif(id, 0)"), lookup, few_match=True)
        rows = joined_df.withColumn("partition", spark_partition_id()).collect()
    expected = [
        (key, "mine", -key if key and key % 100 == 0 else None) for key in range(10_000)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert (max(Counter(row.partition for row in rows).values()) > 9_800) == stay


def test_aqe_splits_hot_key_when_joining_to_group_aggregates(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for conf_key in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "4k")
    df = session.range(40_000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
    joined_df = df.join(
        aggregate_by_key(df, "key", least=F.min("id")), "key"
    ).selectExpr("count_if(id > least)")
    assert joined_df.collect()[0][0] == 29_999
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("ranges", [None, "id div 70"])
def test_row_numbers_follow_sort_order_across_ranges(spark, ranges):
    df = spark.range(0, 3000, 3).repartition(5)
    numbered_df = numbered(df, ["id"], "number", ranges and expr(ranges))
    assert sorted(map(tuple, numbered_df.collect())) == [
        (3 * row_number, row_number) for row_number in range(1000)
    ]
