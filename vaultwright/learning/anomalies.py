"""Anomaly scoring for transaction change histories.

Each change is described by its operation transition (``step``) and a few coarse features: the relative
change in amount, the time since the previous change, and whether the client, merchant or date changed.
The model is the frequency of each feature value given the transition. A change's score is the sum of the
surprisals of its transition and features, in bits, and a history's score is the maximum over its changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    struct,
    when,
)

from vaultwright.functions.times import intervals_between
from vaultwright.functions.values import (
    DELETE,
    INSERT,
    UPDATE,
    is_distinct_from,
    is_delete,
    to_safe_amount,
)
from vaultwright.operators.changes import change_timeline
from vaultwright.operators.ordering import last_per_key
from vaultwright.plans.transactions import TRANSACTION_FEED, TRANSACTIONS
from vaultwright.sources.tables import materialize

STEP_COLUMN = "step"
FEATURE_COLUMNS = ("amount_jump", "pause", "client", "company", "business_date")


def extract_change_features(feed_df: DataFrame) -> DataFrame:
    """Return the transition (``step``) and features of each change, excluding redelivered duplicates."""
    timeline = change_timeline(feed_df.dropna(subset=["id"]), TRANSACTIONS, "id")
    changes_df = timeline.first_of_runs(*TRANSACTION_FEED.columns).rows
    # Deletes often contain only the id, which must not be treated as a change to every other column.
    is_comparable = (
        isnotnull("previous")
        & ~is_delete("operation")
        & ~is_delete("previous.operation")
    )

    def normalize_operation(column: str) -> Column:
        return when(col(column).isin(INSERT, UPDATE, DELETE), col(column)).otherwise(
            "other"
        )

    def label_change(column: str) -> Column:
        return when(
            is_comparable & is_distinct_from(column, f"previous.{column}"), "changed"
        ).otherwise("same")

    new_amount = to_safe_amount("amount")
    old_amount = to_safe_amount("previous.amount")
    log2_ratio = bround(log2((F.abs(new_amount) + 1) / (F.abs(old_amount) + 1))).cast(
        "int"
    )
    amount_jump = (
        when(~is_comparable | (new_amount == old_amount), "none")
        .when(new_amount * old_amount < 0, "sign flipped")
        .otherwise(concat(lit("about 2^"), log2_ratio, lit(" times")))
    )
    gap_digits = length(
        intervals_between(
            col("previous.stamp"), col("stamp"), timedelta(seconds=1)
        ).cast("string")
    )
    previous_operation = when(isnull("previous"), "start").otherwise(
        normalize_operation("previous.operation")
    )
    return changes_df.select(
        "id",
        "stamp",
        concat_ws(" to ", previous_operation, normalize_operation("operation")).alias(
            STEP_COLUMN
        ),
        amount_jump.alias("amount_jump"),
        coalesce(concat(lit("under 10^"), gap_digits, lit(" s")), lit("none")).alias(
            "pause"
        ),
        label_change("client_id").alias("client"),
        label_change("product_company").alias("company"),
        label_change("date").alias("business_date"),
    )


def fit_surprisal_scores(features_df: DataFrame) -> DataFrame:
    """Return the surprisal (``surprise``) and top contributor (``reason``) of each observed step and feature pattern.

    Each transaction counts once per pattern, so one with many changes can't skew the baseline frequencies.
    """
    counts_df = features_df.groupBy(STEP_COLUMN, *FEATURE_COLUMNS).agg(
        count_distinct("id").alias("seen")
    )
    patterns = materialize(counts_df, "change_patterns", seen=F.sum("seen"))

    def count_by(*partition_columns: str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*partition_columns))

    def surprisal_term(column: str, probability: Column) -> Column:
        return struct(
            (-log2(probability)).alias("bits"),
            concat_ws(": ", lit(column), column).alias("reason"),
        )

    # There are fewer than 200,000 possible patterns regardless of log size, which bounds the windows and the broadcast.
    step_term = surprisal_term(
        STEP_COLUMN, count_by(STEP_COLUMN) / patterns.measures["seen"]
    )
    feature_terms = [
        surprisal_term(feature, count_by(STEP_COLUMN, feature) / count_by(STEP_COLUMN))
        for feature in FEATURE_COLUMNS
    ]
    terms_df = patterns.rows.withColumn("parts", array(step_term, *feature_terms))
    surprisal = aggregate("parts.bits", lit(0.0), lambda acc, bits: acc + bits)
    return terms_df.select(
        STEP_COLUMN,
        *FEATURE_COLUMNS,
        surprisal.alias("surprise"),
        array_max("parts")["reason"].alias("reason"),
    )


def score_histories(feed_df: DataFrame) -> DataFrame:
    """Return each transaction's change count and the ``score``, timestamp and reason of its most anomalous change."""
    features_df = materialize(
        extract_change_features(feed_df), "described_changes"
    ).rows
    scored_df = features_df.join(
        broadcast(fit_surprisal_scores(features_df)), [STEP_COLUMN, *FEATURE_COLUMNS]
    )
    most_anomalous_df = last_per_key(
        scored_df, ["id"], ["surprise", "stamp", "reason"], change_count=count("*")
    )
    return most_anomalous_df.selectExpr(
        "id", "change_count", "surprise AS score", "stamp AS worst_stamp", "reason"
    )
