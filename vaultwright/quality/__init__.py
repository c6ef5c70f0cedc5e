"""Data quality checks for the change log, the vault and the ledger."""
