"""Restore the missing hub and reference rows of orphaned keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from vaultwright.model import CHANGE_TIME, SRC_SYSTEM, Hub, Reference, VaultModel
from vaultwright.operators.mapping import with_vault_columns
from vaultwright.operators.pruning import join_to_batch
from vaultwright.operators.targets import build_rows_to_append
from vaultwright.plans.guards import enforce_key_hash, require_no_partial_load
from vaultwright.quality.integrity import orphans
from vaultwright.runtime import run_concurrently
from vaultwright.sources.tables import materialize
from vaultwright.sources.vault import Vault

MISSING_KEY_COLUMNS = ["parent_table", "missing_key"]


def restore_missing_keys(
    vault: Vault, feed: DataFrame, model: VaultModel, src_system: str
) -> dict[str, int]:
    """Append the missing hub and reference rows that satellites and links refer to, and return counts per table.

    Hash keys are not reversible, so the source values are looked up in a single full scan of the feed, and
    only rows matching an orphaned key are shuffled. A restored row is timestamped with its key's first use
    in the vault. Keys not found in the feed remain orphaned.
    """
    columns_by_parent = {hub: [hub.business_key] for hub in model.hubs} | {
        ref: ref.attributes for ref in model.references
    }
    value_columns = list(
        dict.fromkeys(
            column
            for parent_columns in columns_by_parent.values()
            for column in parent_columns
        )
    )

    def build_candidate(parent: Hub | Reference) -> Column:
        value_fields = (
            when(lit(column in columns_by_parent[parent]), col(column)).alias(column)
            for column in value_columns
        )
        return struct(
            lit(parent.name).alias(MISSING_KEY_COLUMNS[0]),
            col(parent.key).alias(MISSING_KEY_COLUMNS[1]),
            *value_fields,
        )

    def restore_parent_rows(parent: Hub | Reference) -> int:
        table = model.table(parent)
        parent_rows = recovered.rows.where(col("parent_table") == parent.name)
        changes = parent_rows.withColumns(
            {parent.key: col("missing_key"), SRC_SYSTEM: lit(src_system)}
        )
        return transaction.append(
            table, build_rows_to_append(changes, table.empty(vault.spark), parent)
        ).count

    with vault.transaction() as transaction:
        require_no_partial_load(transaction, model)
        enforce_key_hash(transaction, model)
        first_seen = (
            orphans(transaction, model)
            .groupBy(*MISSING_KEY_COLUMNS)
            .agg(F.min("first_dtm").alias(CHANGE_TIME))
        )
        with materialize(first_seen, "orphans") as missing_keys:
            candidates = with_vault_columns(feed, model).select(
                inline(array(*map(build_candidate, columns_by_parent)))
            )
            matched = join_to_batch(
                candidates,
                missing_keys.rows.select(MISSING_KEY_COLUMNS),
                MISSING_KEY_COLUMNS,
                "left_semi",
                missing_keys.count,
            )
            with materialize(
                matched.distinct().join(missing_keys.rows, MISSING_KEY_COLUMNS),
                "restored_values",
            ) as recovered:
                return run_concurrently(
                    vault.spark,
                    {
                        parent.name: partial(restore_parent_rows, parent)
                        for parent in columns_by_parent
                    },
                )
