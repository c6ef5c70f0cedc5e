"""Key, referential integrity and load ledger checks, derived from the vault model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from vaultwright.functions.values import total
from vaultwright.model import (
    CHANGE_TIME,
    SRC_SYSTEM,
    Hub,
    Link,
    Reference,
    Target,
    VaultModel,
)
from vaultwright.operators.as_of import with_next_bound
from vaultwright.operators.mapping import compute_hash_key
from vaultwright.operators.ordering import union_all
from vaultwright.operators.targets import new_keys
from vaultwright.plans.inspection import union_tables_weighted
from vaultwright.plans.ledger import LEDGER
from vaultwright.sources.vault import Snapshot


def orphans(tables: Snapshot, model: VaultModel) -> DataFrame:
    """Return non-null foreign keys in satellites and links that are missing from their parent table."""

    def find_missing_keys(child: Target, parent: Hub | Link | Reference) -> DataFrame:
        foreign_keys_df = (
            tables.read(model.table(child))
            .where(isnotnull(parent.key))
            .groupBy(parent.key)
            .agg(
                count("*").alias("child_rows"),
                F.min(child.time_column).alias("first_dtm"),
            )
        )
        return new_keys(
            foreign_keys_df, tables.read(model.table(parent)), parent.key
        ).select(
            lit(child.name).alias("child_table"),
            lit(parent.key).alias("child_column"),
            lit(parent.name).alias("parent_table"),
            col(parent.key).alias("missing_key"),
            "child_rows",
            "first_dtm",
        )

    return union_all(
        find_missing_keys(child, parent)
        for child in (*model.satellites, *model.links)
        for parent in (*model.hubs, *model.references, *model.links)
        if parent != child and parent.key in model.table(child).types
    )


def key_audit(tables: Snapshot, model: VaultModel) -> DataFrame:
    """Count null, duplicate and incorrectly hashed keys in each hub, link and reference table."""

    def validate_hash_keys(target: Hub | Link | Reference) -> DataFrame:
        key = col(target.key)
        return (
            tables.read(model.table(target))
            .select(key, ~key.eqNullSafe(compute_hash_key(target, model)))
            .toDF("key", "wrong")
        )

    keys_df = union_tables_weighted(
        {
            target.name: validate_hash_keys(target)
            for target in (*model.hubs, *model.links, *model.references)
        }
    )
    key_counts_df = keys_df.groupBy("target", "key").agg(
        F.sum("weight").alias("rows"), count_if("wrong").alias("wrong")
    )
    has_key = isnotnull("key")
    row_count = col("rows")
    return key_counts_df.groupBy("target").agg(
        F.sum(row_count).alias("row_count"),
        total(when(~has_key, row_count)).alias("null_keys"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        total(when(has_key, row_count - 1)).alias("surplus_rows"),
        F.sum("wrong").alias("wrong_keys"),
        F.min(when(col("wrong") > 0, col("key"))).alias("first_wrong_key"),
    )


def ledger_continuity(tables: Snapshot, model: VaultModel) -> DataFrame:
    """Check each distinct load window for gaps or overlaps with its feed's earlier ones, and count its versions."""
    loads_df = (
        tables.read(LEDGER).groupBy(*LEDGER.columns).agg(count("*").alias("copies"))
    )
    # The ledger grows by one row per load, not with data volume, so each feed fits in one window partition.
    feed_window = Window.partitionBy("table_name", SRC_SYSTEM)
    preceding_window = feed_window.orderBy("begin_dtm", "end_dtm").rowsBetween(
        Window.unboundedPreceding, -1
    )
    begin = col("begin_dtm")
    max_previous_end = F.max("end_dtm").over(preceding_window)
    continuity = (
        when(begin == max_previous_end, "contiguous")
        .when(begin > max_previous_end, "gap")
        .when(begin < max_previous_end, "overlap")
        .otherwise("first")
    )
    audit_df = loads_df.withColumns(
        {
            "continuity": continuity,
            "is_mark": col("end_dtm") == F.max("end_dtm").over(feed_window),
        }
    )

    joined_df = audit_df
    cumulative_counts_df = _count_versions_up_to_bounds(tables, model)
    for side in ("begin", "end"):
        join_keys = [SRC_SYSTEM, f"{side}_dtm"]
        joined_df = joined_df.join(
            cumulative_counts_df.toDF(*join_keys, f"by_{side}"), join_keys, "left"
        )
    versions_in_window = greatest(col("by_end") - coalesce("by_begin", lit(0)), lit(0))
    satellite_rows = when(col("table_name") == model.name, versions_in_window)
    return joined_df.select(*audit_df.columns, satellite_rows.alias("satellite_rows"))


def _count_versions_up_to_bounds(tables: Snapshot, model: VaultModel) -> DataFrame:
    """Count versions at or before each window bound, per source. Overlapping windows cause no join fan-out."""
    loads_df = tables.read(LEDGER).where(col("table_name") == model.name)
    bounds_df = loads_df.select(
        SRC_SYSTEM, explode(array("begin_dtm", "end_dtm")).alias("bound")
    ).distinct()
    versions_df = tables.read(model.table(model.history)).select(
        SRC_SYSTEM, CHANGE_TIME
    )
    with_bound_df = with_next_bound(
        versions_df,
        col(SRC_SYSTEM),
        CHANGE_TIME,
        bounds_df.toDF("key", "bound"),
        "bound",
    )
    bound_counts_df = (
        union_all([with_bound_df.dropna(subset=["bound"]), bounds_df])
        .groupBy(SRC_SYSTEM, "bound")
        .agg(count(CHANGE_TIME).alias("versions"))
    )
    return bound_counts_df.withColumn(
        "versions",
        F.sum("versions").over(Window.partitionBy(SRC_SYSTEM).orderBy("bound")),
    )
