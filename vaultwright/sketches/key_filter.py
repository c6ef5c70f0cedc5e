"""A persisted Bloom filter of a hub's keys, used to skip the hub lookup for keys that are definitely new."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwright.operators.bloom import BLOCK_COLUMN_TYPES, BloomFilter
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Snapshot, Vault


def key_filter_table(hub: Table) -> Table:
    return Table(f"{hub.name}_key_filter", BLOCK_COLUMN_TYPES)


def build_key_filter(vault: Vault, hub: Table) -> None:
    """Build and write a Bloom filter of the hub's keys, using a little over 2 bytes per hub row."""
    key_columns = hub.columns[:1]
    filter_table = key_filter_table(hub)
    with vault.transaction() as transaction:
        hub_df = transaction.read(hub)
        bloom = BloomFilter.sized_for(key_columns, hub_df.count())
        transaction.replace(
            filter_table, bloom.build(hub_df.dropna(subset=key_columns))
        )
        transaction.notes[filter_table.name] = bloom.blocks


def probe_key_filter(tables: Snapshot, hub: Table, keys_df: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` column to distinct keys, reading only the Bloom filter.

    False means the key was not in the hub when the filter was built.
    """
    filter_table = key_filter_table(hub)
    bloom = BloomFilter(hub.columns[:1], tables.notes[filter_table.name])
    return bloom.probe(keys_df, tables.read(filter_table), "maybe_stored")
