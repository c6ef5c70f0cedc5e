"""CLI entry point for ``python -m vaultwright`` and ``spark-submit``."""

from vaultwright.cli import main

main()
