"""Predefined queries that find same-as candidates in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwright.matching import clients, companies
from vaultwright.plans.transactions import TRANSACTION_FEED
from vaultwright.sources.folder import read_table


def client_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of clients connected, directly or transitively, by transferred transactions."""
    return clients.find_transfer_groups(read_table(spark, data_dir, TRANSACTION_FEED))


def client_transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable client's transfer hops from the most active client, to scope a misattribution."""
    return clients.compute_transfer_hops(read_table(spark, data_dir, TRANSACTION_FEED))


def company_same_as_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a same-as link from each spelling of a merchant name to its master name."""
    return companies.build_same_as_links(read_table(spark, data_dir, TRANSACTION_FEED))
