"""Categories modeled as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from vaultwright.functions.times import epoch_micros
from vaultwright.functions.values import is_delete
from vaultwright.operators.as_of import as_of_join
from vaultwright.operators.ordering import union_all
from vaultwright.operators.timeline import Timeline

CATEGORY_ATTRIBUTES = ("name", "description", "mcc_code")
MIN_TIMESTAMP = -(2**63)


def build_category_periods(category_feed: DataFrame) -> DataFrame:
    """Return one row per maximal validity period in which a category's name, description and code were unchanged."""
    periods = (
        _category_state_timeline(category_feed)
        .with_next("stamp")
        .rows.where(isnotnull("state"))
    )
    return periods.selectExpr(
        "id AS category_id", "stamp AS valid_from", "next.stamp AS valid_to", "state.*"
    )


def with_category_as_of(feed: DataFrame, category_feed: DataFrame) -> DataFrame:
    """Enrich each change with its category's name and code as of the change time, and a ``match_status``.

    Unmatched changes get the status 'no_key' if the category ID or timestamp is null, 'unknown' if the
    category never existed, 'early' if it didn't exist yet, or 'deleted'.
    """
    changes = _category_state_timeline(category_feed).rows.where(
        isnotnull("state") | isnotnull("previous")
    )
    versions = changes.select(
        "id",
        epoch_micros(col("stamp")).alias("time"),
        when(isnull("state"), "deleted").otherwise("matched").alias("status"),
        col("state.name").alias("category_name"),
        "state.mcc_code",
    )
    sentinel_rows = (
        changes.select("id")
        .distinct()
        .withColumns({"time": lit(MIN_TIMESTAMP), "status": lit("early")})
    )
    history = union_all([versions, sentinel_rows]).selectExpr(
        "id AS key", "time", "struct(status, category_name, mcc_code) AS value"
    )

    joined = as_of_join(
        feed, col("product_category"), epoch_micros(col("stamp")), history, "category"
    )
    no_key_status = when(isnull("product_category") | isnull("stamp"), "no_key")
    match_status = coalesce(no_key_status, "category.status", lit("unknown")).alias(
        "match_status"
    )
    return joined.select(
        *feed.columns, "category.category_name", "category.mcc_code", match_status
    )


def _category_state_timeline(category_feed: DataFrame) -> Timeline:
    """Build the timeline of each category's ``state`` changes. A delete sets it to null and wins timestamp ties."""
    valid_rows = category_feed.dropna(subset=["id", "stamp"])
    rows = valid_rows.select(
        "id", "stamp", is_delete("operation").alias("gone"), *CATEGORY_ATTRIBUTES
    )
    deduplicated = Timeline.of(
        rows, ["id"], ["stamp", "gone", *CATEGORY_ATTRIBUTES]
    ).last_of_runs("stamp")
    return deduplicated.with_columns(
        state=when(~col("gone"), struct(*CATEGORY_ATTRIBUTES))
    ).first_of_runs("state")
