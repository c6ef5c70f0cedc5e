"""Column expressions for hash keys, row hashes and time-zone-independent timestamp arithmetic."""
