"""Tests for streaming with out-of-order input, restarts between micro-batches, and replay of committed batches."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import write_rows
from tests.support import to_multiset, change, read_table_contents, create_df
from tests.worked_example import CHANGES, FIRST_END, at
from vaultwright import TRANSACTIONS, Table, Vault, load_vault
from vaultwright.plans.ledger import LEDGER
from vaultwright.plans.transactions import TRANSACTION_FEED
from vaultwright.streaming import replication, sink, sql
from vaultwright.streaming.load import DELIVERY_STEPS, rejected_rows_table, stream_vault
from vaultwright.streaming.sink import run_available_now


class CrashesBeforeCommit(Vault):
    def publish(self, snapshot):
        raise OSError("crashed")


class CrashesAfterCommit(Vault):
    def publish(self, snapshot):
        super().publish(snapshot)
        raise OSError("crashed")


def test_long_running_stream_compacts_small_files(spark, vault, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_BETWEEN_FILE_MERGES", 3)
    (tmp_path / "inbox").mkdir()
    for key in range(3):
        write_rows(
            tmp_path / "inbox" / f"{key}.parquet",
            TRANSACTION_FEED,
            [change(id=key), change(id=0)],
        )
    stream_df = TRANSACTION_FEED.read_stream(
        spark, str(tmp_path / "inbox"), maxFilesPerTrigger=1
    )
    run_available_now(replication.deduplicate(stream_df, vault, TRANSACTIONS))
    deduplicated_df = vault.read(replication.deduplicated_table(TRANSACTIONS))
    assert len(deduplicated_df.inputFiles()) == 1
    assert to_multiset(deduplicated_df.select("id")) == Counter([(0,), (1,), (2,)])


def test_streaming_load_matches_batch_loads_and_quarantines_late_rows(
    spark, vault, tmp_path
):
    input_dir = tmp_path / "inbox"
    vault_path = vault.folder.location
    input_dir.mkdir()
    late_rows = [
        change(stamp=at(1, 12), amount=1),
        change(stamp=FIRST_END, amount=2),
        change(stamp=None),
    ]

    def run_stream(vault_cls):
        run_available_now(
            stream_vault(
                TRANSACTION_FEED.read_stream(spark, str(input_dir)),
                vault_cls(spark, vault_path),
                TRANSACTIONS,
                "PG",
            )
        )

    write_rows(input_dir / "1.parquet", TRANSACTION_FEED, CHANGES[:6])
    for vault_cls in (CrashesBeforeCommit, CrashesAfterCommit):
        with pytest.raises(StreamingQueryException, match="crashed"):
            run_stream(vault_cls)
    for file_number, batch_rows in ((2, CHANGES[6:12] + late_rows), (3, [])):
        write_rows(input_dir / f"{file_number}.parquet", TRANSACTION_FEED, batch_rows)
        run_stream(Vault)

    batch_vault = Vault(spark, str(tmp_path / "batched"))
    for end in (FIRST_END, at(2, 11), at(2, 11)):
        load_vault(batch_vault, create_df(spark, CHANGES), TRANSACTIONS, "PG", end)
    assert read_table_contents(
        vault, [LEDGER, *TRANSACTIONS.tables]
    ) == read_table_contents(batch_vault, [LEDGER, *TRANSACTIONS.tables])
    assert to_multiset(vault.read(rejected_rows_table(TRANSACTIONS))) == Counter(
        (*row.values(), "PG", 2) for row in late_rows
    )
    delta_steps_df = (
        vault.read(DELIVERY_STEPS)
        .where("step = 'delta'")
        .select("delivery_no", "end_dtm", "rows_written")
    )
    assert sorted(to_multiset(delta_steps_df)) == [
        (1, FIRST_END, 5),
        (2, at(2, 11), 4),
        (3, at(2, 11), 0),
    ]


def test_micro_batch_with_missing_column_fails_and_commits_nothing(
    spark, vault, tmp_path
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def run_stream():
        run_available_now(
            stream_vault(
                TRANSACTION_FEED.read_stream(spark, str(input_dir)),
                vault,
                TRANSACTIONS,
                "PG",
            )
        )

    write_rows(input_dir / "1.parquet", TRANSACTION_FEED, [change(amount=None)])
    run_stream()
    table_without_amount = Table(
        "narrow",
        {
            name: data_type
            for name, data_type in TRANSACTION_FEED.types.items()
            if name != "amount"
        },
    )
    for file_number, table in ((2, TRANSACTION_FEED), (3, table_without_amount)):
        write_rows(
            input_dir / f"{file_number}.parquet",
            table,
            [change(id=file_number, stamp=at(2, 9))],
        )
    with pytest.raises(
        StreamingQueryException, match=r"3.parquet lacks the column\(s\) amount"
    ):
        run_stream()
    assert vault.snapshot().version == 1
