"""Entity resolution for same-as links: find clients and merchant names that may be duplicates in the vault."""
