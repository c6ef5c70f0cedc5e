"""Vault tables bucketed by a key, so that grouping by that key needs no shuffle.

Spark reads bucketing metadata only from its catalog. The external tables registered here exist for
a single write or read, so the catalog never points at files that the vault hasn't committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vaultwright.functions.digests import pack_digests, unpack_digests, unpacked
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Snapshot, Transaction


def replace_bucketed(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    key: str,
    num_buckets: int,
    digest_columns: Collection[str] = (),
) -> None:
    """Overwrite a table with one sorted file per bucket of ``key``. ``digest_columns`` are packed for the shuffle."""
    transaction.clear(table)
    transaction.notes[_bucket_metadata_key(table)] = {
        "key": key,
        "buckets": num_buckets,
    }
    append_bucketed(transaction, table, df, digest_columns)


def append_bucketed(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    digest_columns: Collection[str] = (),
) -> None:
    """Append one file per bucket to a table created by :func:`replace_bucketed`."""
    bucket_spec = transaction.notes[_bucket_metadata_key(table)]
    output_dir = transaction.new_folder(table.name)
    key = bucket_spec["key"]
    num_buckets = bucket_spec["buckets"]
    repartitioned_df = pack_digests(table.conform(df), digest_columns).repartition(
        num_buckets, unpacked(key) if key in digest_columns else key
    )
    writer = (
        unpack_digests(repartitioned_df, digest_columns)
        .write.options(**table.write_options)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    with _temp_catalog_table(transaction.spark, table) as name:
        writer.saveAsTable(name, format="parquet", path=output_dir)
    transaction.include(table, [output_dir])


def read_bucketed(tables: Snapshot, table: Table) -> DataFrame:
    """Read a bucketed table, exposing its bucketing to the query planner."""
    bucket_spec = tables.notes[_bucket_metadata_key(table)]
    paths = tables.paths[table.name]
    batch_dirs = ",".join(path.rpartition("/")[2] for path in paths)
    with _temp_catalog_table(tables.spark, table) as name:
        tables.spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet "
            f"CLUSTERED BY (`{bucket_spec['key']}`) SORTED BY (`{bucket_spec['key']}`) INTO {bucket_spec['buckets']} BUCKETS "
            "LOCATION :folders",
            {
                "folders": (
                    paths[0]
                    if len(paths) == 1
                    else f"{paths[0].rpartition('/')[0]}/{{{batch_dirs}}}"
                )
            },
        )
        return tables.spark.table(name)


@contextmanager
def _temp_catalog_table(spark: SparkSession, table: Table) -> Iterator[str]:
    name = f"{table.name}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _bucket_metadata_key(table: Table) -> str:
    return f"buckets:{table.name}"
