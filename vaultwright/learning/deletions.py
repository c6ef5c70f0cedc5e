"""Predict the probability that a newly inserted transaction is deleted within a time horizon."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    from_json,
    lit,
    log1p,
    signum,
    struct,
    to_json,
    unwrap_udt,
    zip_with,
)

from vaultwright.functions.values import INSERT, is_delete, to_safe_amount
from vaultwright.operators.changes import get_first_changes
from vaultwright.operators.skew import lookup
from vaultwright.plans.transactions import TRANSACTIONS

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 1 << 14

# Training runs until the loss converges. The iteration limit is only a safeguard, and reaching it logs a warning.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

EXAMPLES_PER_TASK = 250_000

# L2 regularization expressed as a prior, so that rare feature values have little effect on the odds.
PRIOR_PRECISION = 10.0


def labelled_inserts(feed: DataFrame, horizon: timedelta) -> DataFrame:
    """Return each transaction's first insert, labelled ``was_deleted`` if a delete followed within the horizon."""
    inserts_df = feed.where(col("operation") == INSERT)
    first_insert_times_df = inserts_df.groupBy("id").agg(F.min("stamp").alias("born"))
    deletes_df = lookup(
        feed.where(is_delete("operation")).select("id", "stamp"),
        first_insert_times_df,
        ["id"],
        "inner",
    )
    deletes_in_horizon_df = deletes_df.where(
        col("stamp").between(col("born"), col("born") + lit(horizon))
    )
    labels_df = (
        deletes_in_horizon_df.select("id")
        .distinct()
        .withColumn("was_deleted", lit(True))
    )
    return (
        get_first_changes(inserts_df, TRANSACTIONS, "id")
        .join(labels_df, "id", "left")
        .fillna({"was_deleted": False})
    )


@dataclass(frozen=True)
class DeletionModel:
    """Logistic regression coefficients: an intercept and one weight per hashed feature."""

    intercept: float
    weights: Sequence[float]

    def score(self, inserts_df: DataFrame) -> DataFrame:
        """Add a ``delete_probability`` column."""
        features = unwrap_udt("features")
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        terms = zip_with(
            features["indices"],
            features["values"],
            lambda index, value: weights[index] * value,
        )
        odds_against = exp(
            -aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        )
        return _with_hashed_features(inserts_df).select(
            *inserts_df.columns, (1 / (1 + odds_against)).alias("delete_probability")
        )


def train_deletion_model(training_df: DataFrame) -> DeletionModel:
    """Fit the model to labelled inserts, falling back to the smoothed base rate for empty or single-class data."""
    total_count, deleted_count = training_df.agg(
        count("*"), count_if("was_deleted")
    ).first()
    if deleted_count in (0, total_count):
        return DeletionModel(
            math.log((deleted_count + 1) / (total_count - deleted_count + 1)),
            [0.0] * NUM_HASHED_FEATURES,
        )

    # Partition and sort deterministically, so the model doesn't depend on file layout or session config.
    partitioned_df = training_df.repartition(
        math.ceil(total_count / EXAMPLES_PER_TASK), "id"
    ).sortWithinPartitions("id")
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / total_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(
        _with_hashed_features(partitioned_df).withColumn(
            "label", col("was_deleted").cast("double")
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the deletion model had not converged after %d iterations", MAX_ITERATIONS
        )
    return DeletionModel(model.intercept, model.coefficients.toArray().tolist())


def _with_hashed_features(inserts_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector. Feature hashing needs no vocabulary, so it also handles unseen values and nulls."""
    features = {
        "_type": to_json(struct("transaction_type")),
        "_subtype": to_json(struct("subtype")),
        "_kind": to_json(struct("transaction_type", "subtype")),
        "_category": to_json(struct("product_category")),
        "_company": to_json(struct("product_company")),
        "_sign": to_json(struct(signum("amount"))),
        "_size": log1p(F.abs(to_safe_amount("amount"))),
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(inserts_df.withColumns(features))
