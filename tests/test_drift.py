"""Tests for the shuffle cost of detecting drift between a vault and its source."""

from datetime import datetime

from pyspark.sql.functions import expr

from tests.support import to_multiset, generate_inserts, measure_shuffle_bytes
from vaultwright import TRANSACTIONS, Vault, load_vault
from vaultwright.quality.drift import detect_source_drift

NUM_ROWS = 20_000


def test_drift_join_reuses_aggregation_partitioning(spark, tmp_path):
    session = spark.newSession()
    # High enough to broadcast the categories, merchants and types, but not the clients.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    vault = Vault(session, str(tmp_path))
    load_vault(
        vault,
        generate_inserts(session, 0, NUM_ROWS),
        TRANSACTIONS,
        "PG",
        datetime(2024, 2, 1),
    )
    modified_columns = {
        "client_id": expr("IF(id = 7, NULL, client_id)"),
        "amount": expr("IF(id IN (7, 8), 5, amount)"),
    }
    drift_df = detect_source_drift(
        vault.snapshot(),
        generate_inserts(session, 0, NUM_ROWS + 1).withColumns(modified_columns),
    )
    assert measure_shuffle_bytes(drift_df) < 280 * NUM_ROWS
    assert sorted(to_multiset(drift_df).elements()) == [
        (7, "amount", "5", "100"),
        (7, "clients_bk", None, "0"),
        (8, "amount", "5", "100"),
        (NUM_ROWS, "is_live", "true", "false"),
    ]
