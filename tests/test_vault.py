"""Tests for vault storage and atomic multi-table transactions."""

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.awkward_data import write_rows
from tests.support import to_multiset
from vaultwright import Table, Vault
from vaultwright.maintenance.compaction import compact_small_files
from vaultwright.operators.merge import merge_by_key, detach_files_with_keys
from vaultwright.runtime import create_local_df, new_scratch_path
from vaultwright.sources.tables import SchemaError, materialize
from vaultwright.sources.vault import VaultConflictError

PAIRS = Table("pairs", {"key": "int", "value": "string"})


def append(vault, *rows):
    with vault.transaction() as transaction:
        return transaction.append(
            PAIRS, create_local_df(vault.spark, rows, PAIRS.ddl).coalesce(1)
        )


def test_unwritten_table_is_empty_with_its_schema(vault):
    assert vault.read(PAIRS).dtypes == list(PAIRS.types.items())
    assert vault.read(PAIRS).isEmpty()


def test_changes_are_visible_to_readers_only_after_commit(spark, vault):
    append(vault, (1, "old"))
    transaction = vault.begin()
    transaction.replace(PAIRS, create_local_df(spark, [(2, "new")], PAIRS.ddl))
    assert list(to_multiset(transaction.read(PAIRS))) == [(2, "new")]
    assert list(to_multiset(vault.read(PAIRS))) == [(1, "old")]
    transaction.commit()
    assert list(to_multiset(vault.read(PAIRS))) == [(2, "new")]
    assert list(to_multiset(vault.snapshot(1).read(PAIRS))) == [(1, "old")]


def test_vault_persists_schemas_and_rejects_type_mismatches(spark, vault):
    append(vault)
    assert Vault(spark, vault.folder.location).snapshot().tables == {"pairs": PAIRS}
    with pytest.raises(SchemaError, match="key"), vault.transaction() as transaction:
        transaction.append(PAIRS.plus(key="string"), PAIRS.empty(spark))


def test_only_one_concurrent_writer_commits(spark, vault):
    transactions = [Vault(spark, vault.folder.location).begin() for _ in range(6)]
    with ThreadPoolExecutor(len(transactions)) as pool:
        futures = [pool.submit(transaction.commit) for transaction in transactions]
    assert Counter(type(future.exception()) for future in futures) == {
        type(None): 1,
        VaultConflictError: 5,
    }


def test_deleting_keys_rewrites_only_matching_files(spark_at_scale, tmp_path):
    spark = spark_at_scale
    vault = Vault(spark, str(tmp_path / "a name with spaces, é and 100%"))
    unaffected = append(vault, (1, "a"), (2, "b"))
    affected = append(vault, (3, "c"), (None, "d"))
    with vault.transaction() as transaction, materialize(
        create_local_df(spark, [(None,), (5,)], "key int"), "keys"
    ) as keys:
        matched_df, unmatched_df = detach_files_with_keys(
            transaction, PAIRS, keys, ["key"]
        )
        assert list(to_multiset(matched_df)) == [(None, "d")]
        transaction.append(PAIRS, unmatched_df)
    assert to_multiset(vault.read(PAIRS)) == Counter([(1, "a"), (2, "b"), (3, "c")])
    assert vault.snapshot().paths[PAIRS.name][:1] == unaffected.paths
    assert vault.unused_folders() == affected.paths
    assert vault.unused_folders(keep_versions=2) == []


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_merges_write_only_deltas_until_pending_threshold_is_reached(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    vault = Vault(spark, str(tmp_path))
    expected = dict.fromkeys([None, *range(3999)], "a")
    with vault.transaction() as transaction:
        transaction.append(
            PAIRS,
            create_local_df(spark, expected.items(), PAIRS.ddl).repartition(32, "key"),
        )

    def merge_and_count_writes(updates):
        """Merge the updates and return the number of rows written. A null value deletes its key."""
        with vault.transaction() as transaction:
            batch_df = create_local_df(spark, updates.items(), PAIRS.ddl)
            merge_by_key(
                transaction,
                PAIRS,
                batch_df,
                ["key"],
                lambda _, updates_df: updates_df.dropna(subset=["value"]),
            )
        expected.update(updates)
        assert to_multiset(vault.read(PAIRS)) == Counter(
            pair for pair in expected.items() if pair[1]
        )
        added = vault.added(transaction.version)
        return sum(
            added.read_as_written(table).count() for table in added.tables.values()
        )

    assert (
        merge_and_count_writes(
            {key: "z" if key % 40 else None for key in range(0, 4000, 20)}
        )
        == 200
    )
    assert (
        merge_and_count_writes(
            {0: "back", 20: "b", 60: None, None: "null", 9000: "new"}
        )
        == 5
    )
    assert merge_and_count_writes(dict.fromkeys(range(1000, 2000), "c")) > 3900
    assert list(vault.snapshot().tables) == [PAIRS.name]


def test_small_file_compaction_preserves_rows(spark_at_scale, tmp_path):
    vault = Vault(spark_at_scale, str(tmp_path))
    for key in (1, 1, 2):
        append(vault, (key, None))
    assert compact_small_files(vault, [PAIRS]) == {"pairs": 3}
    assert len(vault.read(PAIRS).inputFiles()) == 1
    assert to_multiset(vault.read(PAIRS)) == {(1, None): 2, (2, None): 1}


def test_attached_data_is_validated_and_never_modified(spark, vault, tmp_path):
    source_path = tmp_path / "pairs.parquet"
    write_rows(source_path, PAIRS, [{"key": 1, "value": "a"}])
    original_bytes = source_path.read_bytes()
    with pytest.raises(SchemaError, match="extra"):
        vault.attach([(PAIRS.plus(extra="int"), str(source_path))])
    vault.attach([(PAIRS, str(source_path))])
    with pytest.raises(ValueError, match="already has rows"):
        vault.attach([(PAIRS, str(source_path))])
    with vault.transaction() as transaction:
        merge_by_key(
            transaction, PAIRS, create_local_df(spark, [(1, "b")], PAIRS.ddl), ["key"]
        )
    assert list(to_multiset(vault.read(PAIRS))) == [(1, "b")]
    assert source_path.read_bytes() == original_bytes


def test_vault_on_another_hadoop_file_system(spark_at_scale, tmp_path):
    spark = spark_at_scale
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    vault = Vault(spark, "viewfs://cluster/shared/vault")
    stale_transaction = vault.begin()
    append(vault, (1, "a"))
    append(vault, (2, "b"))
    with pytest.raises(VaultConflictError):
        stale_transaction.commit()
    with vault.transaction() as transaction:
        merge_by_key(
            transaction, PAIRS, create_local_df(spark, [(2, "B")], PAIRS.ddl), ["key"]
        )
    compact_small_files(vault, [PAIRS])
    assert sorted(to_multiset(vault.read(PAIRS))) == [(1, "a"), (2, "B")]


def test_copied_vault_reads_its_own_files(spark, vault, tmp_path):
    append(vault, (1, "a"))
    copied_vault = Vault(
        spark, str(shutil.copytree(tmp_path / "vault", tmp_path / "elsewhere"))
    )
    assert all("/elsewhere/" in path for path in copied_vault.read(PAIRS).inputFiles())
    assert list(to_multiset(copied_vault.read(PAIRS))) == [(1, "a")]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_materialized_result_cleans_up_only_its_own_folder(spark):
    retained = materialize(spark.range(3), "kept")
    with materialize(spark.range(2), "passing") as temporary:
        folder = Path(urlsplit(temporary.paths[0]).path)
        assert folder.exists() and temporary.count == 2
    assert not folder.exists()
    assert retained.rows.count() == 3
