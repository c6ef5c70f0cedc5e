"""Category prediction for uncategorized transactions.

The model is a frequency table, so training is an aggregation and scoring is a few joins, for any number
of merchants. Each transaction belongs to several contexts, each with a most frequent category. The merchant's
category is used if it was seen in training; otherwise the broader context with the highest confidence is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    to_json,
)

from vaultwright.operators.ordering import first_per_key
from vaultwright.operators.skew import salted_join

# Pseudo-count added to the confidence denominator at each context level. A broad context needs
# strong evidence before it overrides the overall most frequent category.
SMOOTHING_BY_CONTEXT = {"merchant": 0, "kind_and_size": 1000, "overall": 0}


def _context_columns() -> dict[str, Column]:
    amount_digits = length(F.abs(col("amount").cast("bigint")).cast("string"))
    return {
        "merchant": col("product_company"),
        "kind_and_size": to_json(struct("transaction_type", "subtype", amount_digits)),
        "overall": isnotnull("id").cast("string"),
    }


def train_category_model(training_df: DataFrame) -> DataFrame:
    """Return each context's most frequent ``product_category`` and its ``confidence``. Ties go to the lowest category."""
    contexts = [
        struct(
            lit(level).alias("level"),
            lit(SMOOTHING_BY_CONTEXT[level]).alias("doubt"),
            context.alias("context"),
        )
        for level, context in _context_columns().items()
    ]
    observations_df = training_df.select(
        inline(array(*contexts)), "product_category"
    ).dropna()
    counts_df = (
        observations_df.groupBy(*observations_df.columns)
        .count()
        .withColumn("rarity", -col("count"))
    )
    context_keys = ["level", "doubt", "context"]
    top_categories_df = first_per_key(
        counts_df, context_keys, ["rarity", "product_category"], seen=F.sum("count")
    )
    return top_categories_df.selectExpr(
        "level", "context", "product_category", "-rarity / (seen + doubt) AS confidence"
    )


def with_predicted_category(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with a distinct ``id``. It is null only if the model is empty."""
    contexts_df = joined_df = df.withColumns(_context_columns())
    for level in SMOOTHING_BY_CONTEXT:
        predictions_df = model.where(col("level") == level).select(
            col("context").alias(level),
            struct("confidence", "product_category").alias(f"by_{level}"),
        )
        joined_df = salted_join(
            joined_df,
            predictions_df,
            [level],
            "left",
            spread_by=["id"],
            skewed_like=contexts_df,
        )
    best_prediction = coalesce(
        "by_merchant", greatest("by_kind_and_size", "by_overall")
    )
    return joined_df.select(
        *df.columns, best_prediction["product_category"].alias("predicted_category")
    )
