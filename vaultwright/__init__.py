"""Incremental Data Vault loading on PySpark."""

from vaultwright.model import Hub, Link, Reference, Satellite, VaultModel
from vaultwright.plans.load import LoadReport, load_vault
from vaultwright.plans.transactions import CATEGORIES, TRANSACTIONS
from vaultwright.sources.database import SourceTable
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Vault

__all__ = [
    "CATEGORIES",
    "TRANSACTIONS",
    "Hub",
    "Link",
    "LoadReport",
    "Reference",
    "Satellite",
    "SourceTable",
    "Table",
    "Vault",
    "VaultModel",
    "load_vault",
]
