"""Built-in machine learning queries over a data directory. Predictions are returned alongside held-out labels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from vaultwright.functions.times import timestamp_literal
from vaultwright.learning.anomalies import score_histories
from vaultwright.learning.categories import (
    train_category_model,
    with_predicted_category,
)
from vaultwright.learning.deletions import labelled_inserts, train_deletion_model
from vaultwright.learning.segments import segment_clients
from vaultwright.operators.changes import get_first_changes
from vaultwright.plans.periods import MONTH_ENDS
from vaultwright.plans.transactions import TRANSACTION_FEED, TRANSACTIONS
from vaultwright.sources.folder import read_table
from vaultwright.sources.tables import materialize


def predict_missing_category(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a category for every uncategorized transaction and for a holdout set of categorized ones."""
    feed_df = read_table(spark, data_dir, TRANSACTION_FEED)
    first_changes_df = materialize(
        get_first_changes(feed_df, TRANSACTIONS, "id").drop(
            "stamp", "date", "client_id"
        ),
        "firsts",
    ).rows
    is_training_row = isnotnull("product_category") & (col("id") % hold_out_every != 0)
    model = materialize(
        train_category_model(first_changes_df.where(is_training_row)), "category_model"
    ).rows
    predictions_df = with_predicted_category(
        first_changes_df.where(~is_training_row), model
    )
    return predictions_df.selectExpr(
        "id", "product_category AS actual_category", "predicted_category"
    )


def predict_deletion(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = MONTH_ENDS[0],
    score_before: datetime = MONTH_ENDS[1],
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Train on earlier inserts and predict the probability that each later one is deleted within the horizon."""
    inserted_at = col("stamp")
    inserts_df = labelled_inserts(
        read_table(spark, data_dir, TRANSACTION_FEED), horizon
    )
    examples_df = materialize(
        inserts_df.where(inserted_at < timestamp_literal(score_before)),
        "labelled_inserts",
    ).rows
    model = train_deletion_model(
        examples_df.where(inserted_at < timestamp_literal(train_before))
    )
    return model.score(
        examples_df.where(inserted_at >= timestamp_literal(train_before))
    ).select("id", "was_deleted", "delete_probability")


def client_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Segment clients by the count and typical amount of their active transactions."""
    return segment_clients(read_table(spark, data_dir, TRANSACTION_FEED), num_segments)


def unusual_change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason per transaction, to flag unusual corrections and reassignments for review."""
    return score_histories(read_table(spark, data_dir, TRANSACTION_FEED))
