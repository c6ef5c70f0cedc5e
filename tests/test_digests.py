"""Tests that packed digests round-trip, preserve sort order and reduce the shuffle size of joins."""

from itertools import product

from pyspark.sql import functions as F

from tests.support import to_multiset, measure_shuffle_bytes
from vaultwright.functions.digests import packed, unpacked
from vaultwright.operators.mapping import map_changes
from vaultwright.operators.skew import salted_join
from vaultwright.runtime import create_local_df

NUM_ROWS = 20_000


def test_packing_round_trips_any_string_and_preserves_sort_order(spark):
    # Synthetic digests that are truncated, too long, or contain characters on either side of each hex digit range.
    prefixes = [digit * length for digit in "09af" for length in (0, 1, 30, 31, 32, 63)]
    suffixes = ["", "\0", "\n", " ", "/", "0", "9", ":", "A", "`", "a", "f", "g", "é"]
    texts = sorted({"".join(parts) for parts in product(prefixes, suffixes, suffixes)})
    packed_df = create_local_df(
        spark, [(text,) for text in (None, *texts)], "text string"
    ).select(packed("text").alias("code"))
    results = (
        packed_df.distinct()
        .orderBy("code")
        .select(unpacked("code"), F.length("code"))
        .collect()
    )
    assert [text for text, _ in results] == [None, *texts]
    assert dict(results)["a" * 32] == 17


def test_join_on_packed_keys_matches_plain_join_with_smaller_shuffle(spark_shuffling):
    key_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN 'no digest' ELSE md5(string(id % 5000)) END AS key"
    left_df = spark_shuffling.range(NUM_ROWS).selectExpr(
        key_expr, "md5(string(-id)) AS own"
    )
    right_df = left_df.selectExpr("key", "length(key) AS size").distinct()
    packed_join_df = salted_join(
        left_df,
        right_df,
        ["key"],
        "left",
        spread_by=["own"],
        skewed_like=left_df,
        digests=["key", "own"],
    )
    plain_join_df = left_df.join(right_df, "key", "left")
    assert to_multiset(packed_join_df) == to_multiset(plain_join_df)
    assert measure_shuffle_bytes(packed_join_df) < 0.8 * measure_shuffle_bytes(
        plain_join_df
    )
