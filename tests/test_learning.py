"""Tests that evaluate the ML models on held-out rows against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.awkward_data import write_tables
from tests.support import to_multiset, change, create_df, run_sql
from vaultwright.learning import deletions, queries
from vaultwright.learning.anomalies import score_histories
from vaultwright.learning.segments import segment_clients
from vaultwright.operators.sql import CHANGE_WINDOW, VALID_CHANGES, LIVE_CHANGES
from vaultwright.plans.transactions import TRANSACTION_FEED

APRIL = datetime(2024, 4, 1)
MAY = datetime(2024, 5, 1)

FIRST_CHANGES_SQL = f"""
    SELECT id, product_company, product_category FROM {VALID_CHANGES} QUALIFY row_number() OVER {CHANGE_WINDOW} = 1"""

LABELLED_INSERTS_SQL = f"""
    SELECT id, stamp, transaction_type, subtype, EXISTS (
        SELECT * FROM transactions_changes d
        WHERE d.id = i.id AND d.operation = 'D' AND d.stamp BETWEEN i.stamp AND i.stamp + INTERVAL 30 DAY)
    FROM (SELECT * FROM {VALID_CHANGES} WHERE operation = 'I' QUALIFY row_number() OVER {CHANGE_WINDOW} = 1) i"""

CLIENT_FEATURES_SQL = f"""
    SELECT client_id, ln(count(*)), avg(ln(1 + abs(coalesce(amount::BIGINT, 0))))
    FROM {LIVE_CHANGES} WHERE client_id IS NOT NULL GROUP BY client_id"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def write_modified_feed(data_dir, output_dir, transform):
    rows = pq.read_table(f"{data_dir}/transactions_changes.parquet").to_pylist()
    return write_tables(output_dir, [(TRANSACTION_FEED, transform(rows))])


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_category_model_matches_merchant_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    first_changes = list(run_sql(FIRST_CHANGES_SQL, data_dir)[1])
    category_counts = defaultdict(Counter)
    for transaction_id, company, category in first_changes:
        if category is not None and transaction_id % 5:
            for group_key in {company, None}:
                category_counts[group_key][category] += 1
    top_category = {
        group_key: max(sorted(counts), key=counts.get)
        for group_key, counts in category_counts.items()
    }
    held_out = [row for row in first_changes if row[2] is None or row[0] % 5 == 0]
    baseline_correct = sum(
        top_category.get(company, top_category[None]) == category
        for _, company, category in held_out
    )

    predictions = sorted(queries.predict_missing_category(spark, data_dir).collect())
    assert [row[:2] for row in predictions] == sorted(
        (transaction_id, category) for transaction_id, _, category in held_out
    )
    assert {row.predicted_category for row in predictions} <= set(category_counts[None])
    assert (
        sum(row.actual_category == row.predicted_category for row in predictions)
        >= baseline_correct
    )

    def mask_labels(rows):
        return [
            {**row, "product_category": -1} if row["id"] and row["id"] % 5 == 0 else row
            for row in rows
        ]

    masked_predictions_df = queries.predict_missing_category(
        spark, write_modified_feed(data_dir, tmp_path, mask_labels)
    )
    assert [row[::2] for row in sorted(masked_predictions_df.collect())] == [
        row[::2] for row in predictions
    ]


def test_deletion_model_beats_type_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    inserts = sorted(run_sql(LABELLED_INSERTS_SQL, data_dir)[1])
    train_labels = defaultdict(list)
    for _, timestamp, transaction_type, subtype, deleted in inserts:
        if timestamp < APRIL:
            train_labels[transaction_type, subtype].append(deleted)
            train_labels["all"].append(deleted)
    held_out = [row for row in inserts if APRIL <= row[1] < MAY]
    labels = [row[4] for row in held_out]
    baseline_scores = [
        np.mean(train_labels.get(row[2:4], train_labels["all"])) for row in held_out
    ]

    predictions = sorted(queries.predict_deletion(spark, data_dir).collect())
    probabilities = [row.delete_probability for row in predictions]
    assert [row[:2] for row in predictions] == [(row[0], row[4]) for row in held_out]
    assert compute_roc_auc(labels, probabilities) > compute_roc_auc(
        labels, baseline_scores
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.02)

    def mask_labels(rows):
        held_out_ids = {row[0] for row in held_out}
        return [
            row
            for row in rows
            if not (row["operation"] == "D" and row["id"] in held_out_ids)
        ]

    masked_predictions_df = queries.predict_deletion(
        spark, write_modified_feed(data_dir, tmp_path, mask_labels)
    )
    assert [
        row.delete_probability for row in sorted(masked_predictions_df.collect())
    ] == probabilities


def test_segments_are_compact_and_deterministic(spark, data_dir, tmp_path):
    clients = sorted(queries.client_segments(spark, data_dir).collect())
    client_matrix = np.array(clients)
    assert client_matrix[:, :3] == pytest.approx(
        np.array(sorted(run_sql(CLIENT_FEATURES_SQL, data_dir)[1])), rel=1e-12
    )

    points = client_matrix[:, 1:3]
    segment_ids = client_matrix[:, 3]
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segment_ids) > 0.99
    quintiles = np.array_split(points[np.argsort(points[:, 0], kind="stable")], 5)
    assert squared_distances.min(axis=1).sum() < sum(
        quintile.var(axis=0).sum() * len(quintile) for quintile in quintiles
    )

    reversed_dir = write_modified_feed(data_dir, tmp_path, reversed)
    assert sorted(queries.client_segments(spark, reversed_dir).collect()) == clients


def test_injected_anomalies_score_highest(spark_at_scale):
    rng = random.Random(2)
    start = datetime(2024, 3, 1)

    def build_history(transaction_id, **overrides):
        updated_at = start + timedelta(seconds=rng.randrange(1000, 90_000))
        update = change(
            id=transaction_id, stamp=updated_at, amount=rng.randrange(90, 99)
        )
        return [
            change(id=transaction_id, operation="I", stamp=start),
            update | overrides,
        ]

    normal_rows = [
        row for transaction_id in range(300) for row in build_history(transaction_id)
    ]
    anomalous_rows = [
        *build_history(-1, amount=900_000),
        *build_history(-2, client_id=99),
        *build_history(-3, operation="I"),
    ]
    scores = score_histories(
        create_df(spark_at_scale, normal_rows + normal_rows[:2] * 200 + anomalous_rows)
    ).collect()
    assert len(scores) == 303 and {row.change_count for row in scores} == {2}
    assert {
        row.id: row.reason for row in sorted(scores, key=lambda row: -row.score)[:3]
    } == {
        -1: "amount_jump: about 2^13 times",
        -2: "client: changed",
        -3: "step: I to I",
    }


def test_single_merchant_example_outweighs_majority_category(spark, tmp_path):
    majority_rows = [change(id=transaction_id) for transaction_id in range(3000)]
    rare_merchant_rows = [
        change(
            id=5000 + 5 * merchant_id + offset,
            product_company=f"shop {merchant_id}",
            product_category=2 + merchant_id % 9,
        )
        for merchant_id in range(600)
        for offset in (0, 1)
    ]
    predictions_df = queries.predict_missing_category(
        spark,
        write_tables(
            tmp_path, [(TRANSACTION_FEED, majority_rows + rare_merchant_rows)]
        ),
    )
    assert to_multiset(
        predictions_df.selectExpr("actual_category = predicted_category")
    ) == {(True,): 1200}


def test_segments_at_scale_are_independent_of_shuffle_partition_count(spark):
    def compute_segments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        feed_df = session.range(400_000).withColumns(
            {name: lit(value) for name, value in change().items() if name != "id"}
            | {
                "client_id": expr("pmod(hash(id), 600000)"),
                "amount": expr("hash(id, 1) >> pmod(hash(id, 2), 30)"),
            }
        )
        return (
            segment_clients(TRANSACTION_FEED.conform(feed_df), 5)
            .toArrow()
            .sort_by("client_id")
        )

    baseline = compute_segments(4)
    assert len(baseline) > 250_000 and len(baseline["segment_no"].unique()) == 5
    assert compute_segments(200).equals(baseline)


def test_uses_all_segments_when_outlier_collapses_other_clients_into_one_grid_cell(
    spark,
):
    rows = [
        change(id=i, client_id=i, amount=i and 10**9 + 1000 * i) for i in range(120)
    ]
    assert (
        segment_clients(create_df(spark, rows), 5)
        .select("segment_no")
        .distinct()
        .count()
        == 5
    )


def test_logs_when_fit_does_not_converge(spark, sample_dir, monkeypatch, caplog):
    monkeypatch.setattr(deletions, "MAX_ITERATIONS", 2)
    queries.predict_deletion(spark, sample_dir)
    assert "not converged" in caplog.text
