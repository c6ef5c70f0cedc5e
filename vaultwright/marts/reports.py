"""Aggregate and ranking reports. Amounts are summed as 64-bit integers, with nulls treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from vaultwright.functions.times import start_of_next_day, to_calendar_date
from vaultwright.functions.values import is_delete, to_safe_amount, total
from vaultwright.marts.state import (
    current_transactions,
    get_live_versions,
    build_key_lookup,
)
from vaultwright.model import ACTION, CHANGE_TIME
from vaultwright.operators.changes import change_timeline, version_timeline
from vaultwright.operators.ordering import union_all
from vaultwright.plans.transactions import HISTORY_TABLE, TRANSACTIONS, TYPES
from vaultwright.sources.vault import Snapshot


def compute_type_totals(tables: Snapshot) -> DataFrame:
    """Roll up live transaction counts and amounts by type and subtype, with type subtotals and a grand total."""
    per_key = (
        get_live_versions(tables.read(HISTORY_TABLE))
        .groupBy(TYPES.key)
        .agg(
            count("*").alias("transactions"),
            F.sum(to_safe_amount("amount")).alias("amount"),
        )
        .join(build_key_lookup(tables, TYPES), TYPES.key, "left")
    )
    # A rollup over empty input produces no grand total row, so add a zero-count placeholder.
    padded = union_all(
        [per_key, tables.spark.range(1).select(lit(0).alias("transactions"))]
    )
    level = when(grouping("transaction_type") == 1, "all").when(
        grouping("subtype") == 1, "type"
    )
    totals = padded.rollup("transaction_type", "subtype").agg(
        level.otherwise("subtype").alias("total_level"),
        total("transactions").alias("transaction_count"),
        total("amount").alias("amount_sum"),
    )
    filtered = totals.where("transaction_count > 0 OR total_level = 'all'")
    return filtered.select(
        "total_level", "transaction_type", "subtype", "transaction_count", "amount_sum"
    )


def rank_top_companies(tables: Snapshot, top_n: int) -> DataFrame:
    """Return the top ``top_n`` merchants per category by total live transaction amount."""
    totals = (
        current_transactions(tables)
        .dropna(subset=["categories_bk", "company_name"])
        .groupBy("categories_bk", "company_name")
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("clients_bk").alias("client_count"),
            F.sum(to_safe_amount("amount")).alias("amount_sum"),
        )
    )
    # Filtering on the rank lets Spark keep only each task's top rows per group before the shuffle (WindowGroupLimit).
    rank = row_number().over(
        Window.partitionBy("categories_bk").orderBy(desc("amount_sum"), "company_name")
    )
    ranked = totals.select(
        "categories_bk", rank.alias("company_rank"), *totals.columns[1:]
    )
    return ranked.where(col("company_rank") <= top_n)


def compute_client_balances(feed: DataFrame) -> DataFrame:
    """Return each client's net change and running balance for every day with a nonzero net change.

    Each change posts its value to its client and reverses the previous version's value for that version's client.
    """
    value = when(is_delete("operation"), 0).otherwise(to_safe_amount("amount"))
    timeline = change_timeline(
        feed.dropna(subset=["id"]), TRANSACTIONS, "id"
    ).with_columns(value=value)
    reversal = struct("previous.client_id", (-col("previous.value")).alias("value"))
    postings = timeline.with_previous("client_id", "value").rows.select(
        to_calendar_date("stamp").alias("change_day"),
        inline(array(struct("client_id", "value"), reversal)),
    )
    daily = postings.groupBy("client_id", "change_day").agg(
        F.sum("value").alias("net_change")
    )
    # After aggregation each client has at most one row per calendar day, which limits skew in this window.
    balance = F.sum("net_change").over(
        Window.partitionBy("client_id").orderBy("change_day")
    )
    return daily.where("client_id IS NOT NULL AND net_change != 0").withColumn(
        "balance", balance
    )


def compute_restated_daily_totals(satellite: DataFrame) -> DataFrame:
    """Return each business day's totals as reported at close and as restated after all later corrections."""
    versions = version_timeline(satellite, TRANSACTIONS).with_next(CHANGE_TIME).rows
    day_end = start_of_next_day("transaction_dtm")
    is_final = isnull("next")
    amount = to_safe_amount("amount")
    is_reported = (col(CHANGE_TIME) <= day_end) & (
        is_final | (col(f"next.{CHANGE_TIME}") > day_end)
    )
    eligible = versions.where(
        ~is_delete(ACTION) & isnotnull("transaction_dtm") & (is_reported | is_final)
    )
    totals = eligible.groupBy(
        to_calendar_date("transaction_dtm").alias("business_day")
    ).agg(
        count_if(is_reported).alias("reported_count"),
        total(when(is_reported, amount)).alias("reported_sum"),
        count_if(is_final).alias("final_count"),
        total(when(is_final, amount)).alias("final_sum"),
    )
    return totals.withColumn("restatement", col("final_sum") - col("reported_sum"))
