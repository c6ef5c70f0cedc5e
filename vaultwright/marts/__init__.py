"""Business views and derived tables over the transaction vault and its change log."""
