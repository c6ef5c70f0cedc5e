"""Vault model definitions, the load ledger and the jobs that load a model from its feed."""
