"""Predefined ingestion queries for the export lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwright.operators.ordering import union_all
from vaultwright.plans.transactions import TRANSACTION_FEED
from vaultwright.sources.folder import create_empty_vault, read_table
