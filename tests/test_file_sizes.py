"""Tests for the on-disk size of the files written by a load."""

from datetime import datetime

from tests.support import generate_inserts
from vaultwright import TRANSACTIONS, Vault, load_vault

NUM_ROWS = 20_000


def test_stages_and_tables_compress_digests_to_about_half_their_hex_length(
    spark, tmp_path
):
    load_vault(
        Vault(spark, str(tmp_path)),
        generate_inserts(spark, 0, NUM_ROWS),
        TRANSACTIONS,
        "PG",
        datetime(2024, 2, 1),
    )
    # Across the mapped stage and the tables, each change record adds 15 digests that are unique within their column.
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 15 * 24 * NUM_ROWS
    )
