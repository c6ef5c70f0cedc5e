"""Views that union multiple vault tables for inspecting the results of a load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, when

from vaultwright.functions.digests import packed
from vaultwright.functions.values import total
from vaultwright.model import Target, VaultModel
from vaultwright.operators.ordering import union_all
from vaultwright.plans.load import LoadReport
from vaultwright.runtime import run_concurrently, create_local_df
from vaultwright.sources.vault import Snapshot, Vault


def read_per_run(
    vault: Vault,
    reports: Sequence[LoadReport],
    read: Callable[[Snapshot], DataFrame],
    run_col: str,
) -> DataFrame:
    """Apply ``read`` to the rows appended by each load and union the results, adding a 1-based run number."""
    return union_all(
        read(vault.added(report.version)).withColumn(run_col, lit(run))
        for run, report in enumerate(reports, start=1)
    )


def union_tables(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables, prepending a ``target`` column with each row's table name."""
    return union_all(
        df.selectExpr(f"'{name}' AS target", "*") for name, df in dfs_by_name.items()
    )


def union_same_shape_tables(
    snapshot: Snapshot,
    model: VaultModel,
    targets: Sequence[Target],
    columns: Sequence[str],
) -> DataFrame:
    """Union tables with the same column layout, renaming their columns by position to ``columns``."""
    return union_tables(
        {
            target.name: snapshot.read(model.table(target)).toDF(*columns)
            for target in targets
        }
    )


def list_all_rows(snapshot: Snapshot, model: VaultModel) -> DataFrame:
    """Return every row of every table as its key, its timestamp and a '|'-delimited payload of the other columns."""

    def build_select_exprs(target: Target) -> list[str]:
        payload_columns = [
            column
            for column in model.table(target).columns
            if column not in (target.key, target.time_column)
        ]
        string_casts = ", ".join(
            f"CAST(`{column}` AS STRING)" for column in payload_columns
        )
        payload = f"array_join(array({string_casts}), '|', '') AS payload"
        return [
            f"`{target.key}` AS hash_key",
            f"{target.time_column} AS change_dtm",
            payload,
        ]

    return union_tables(_select_from_each_table(snapshot, model, build_select_exprs))


def select_keys_and_times(
    snapshot: Snapshot, model: VaultModel
) -> dict[str, DataFrame]:
    """Select the ``key`` and ``time`` columns from each of a model's tables."""
    return _select_from_each_table(
        snapshot,
        model,
        lambda target: [f"`{target.key}` AS key", f"{target.time_column} AS time"],
    )


def _select_from_each_table(
    snapshot: Snapshot,
    model: VaultModel,
    build_select_exprs: Callable[[Target], list[str]],
) -> dict[str, DataFrame]:
    """Select from all of a model's tables, listing their files concurrently."""

    def select_from_table(target: Target) -> DataFrame:
        return snapshot.read(model.table(target)).selectExpr(
            *build_select_exprs(target)
        )

    return run_concurrently(
        snapshot.spark,
        {target.name: partial(select_from_table, target) for target in model.targets},
    )


def union_tables_weighted(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables' rows with weight 1, plus a weight-0 placeholder per table so empty tables are reported."""
    weighted_df = union_tables(dfs_by_name).withColumn("weight", lit(1))
    placeholders_df = create_local_df(
        weighted_df.sparkSession,
        [(name, 0) for name in dfs_by_name],
        "target string, weight int",
    )
    return union_all([weighted_df, placeholders_df])


def count_rows_per_table(
    dfs_by_name: Mapping[str, DataFrame], count_col: str, **aggregates: Column
) -> DataFrame:
    """Return each table's row count and any additional aggregates, which must ignore nulls."""
    agg_exprs = [aggregate.alias(alias) for alias, aggregate in aggregates.items()]
    return (
        union_tables_weighted(dfs_by_name)
        .groupBy("target")
        .agg(F.sum("weight").alias(count_col), *agg_exprs)
    )


def summarize_keys(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct and null key counts, and time range of each table of ``key`` and ``time``."""
    null_keys = total(when(isnull("key"), col("weight")))
    totals_df = count_rows_per_table(
        dfs_by_name,
        "row_count",
        null_keys=null_keys,
        first_dtm=F.min("time"),
        last_dtm=F.max("time"),
    )
    # Only the distinct count shuffles a row per key, so it runs in a separate pass with no other columns.
    # Count each table separately, or a task would have to hold its share of every table's keys at once.
    distinct_keys = count_distinct(packed("key")).alias("distinct_keys")
    key_counts_df = union_tables(
        {name: df.agg(distinct_keys) for name, df in dfs_by_name.items()}
    )
    summary_df = totals_df.join(key_counts_df, "target")
    return summary_df.select(
        "target", "row_count", "distinct_keys", "null_keys", "first_dtm", "last_dtm"
    )
