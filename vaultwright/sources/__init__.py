"""Data sources and sinks: Parquet tables, export files, source databases and the vault."""
