"""Tests for JDBC extraction, using an in-memory Derby database in the test JVM as the source."""

import json
import traceback
from collections import Counter
from contextlib import closing
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import to_multiset, read_table_contents
from vaultwright import CATEGORIES, SourceTable, load_vault
from vaultwright.cli import main
from vaultwright.plans.ledger import LEDGER, INITIAL_WATERMARK
from vaultwright.plans.transactions import CATEGORY_FEED
from vaultwright.sources.database import SourceUnavailableError

JDBC_URL = "jdbc:derby:memory:categories"
DERBY_TYPES = {
    "string": "VARCHAR(99)",
    "bigint": "BIGINT",
    "timestamp_ntz": "TIMESTAMP",
}
BEGIN = datetime(2024, 3, 9)
END = datetime(2024, 3, 13)

ROWS_IN_WINDOW = [
    ("I", datetime(2024, 3, 9, 0, 0, 0, 1), 1, "Café", "two\nlines", "0042 "),
    ("U", datetime(2024, 3, 10), None, "", None, None),
    ("U", datetime(2024, 3, 10, 2, 30), 1, "In the gap", None, "n/a"),
    ("U", datetime(2024, 3, 10, 2, 30), 1, "In the gap", None, "n/a"),
    ("D", END, 1, None, None, None),
]
ROWS_OUTSIDE_WINDOW = [
    ("I", timestamp, 2, None, None, None)
    for timestamp in (None, BEGIN, END.replace(microsecond=1))
]


def literal(value):
    return (
        "NULL"
        if value is None
        else str(value) if isinstance(value, int) else f"'{value}'"
    )


@pytest.fixture(scope="module")
def create_table(spark, tmp_path_factory):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    # Derby can't store a timestamp in a DST gap of the JVM's default time zone. The session time zone still has its gap.
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("UTC"))

    def create_table(name, column_types, rows):
        columns_ddl = ", ".join(
            f'"{column}" {DERBY_TYPES[data_type]}'
            for column, data_type in column_types.items()
        )
        connection.createStatement().execute(f"CREATE TABLE {name} ({columns_ddl})")
        for row in rows:
            connection.createStatement().execute(
                f"INSERT INTO {name} VALUES ({', '.join(map(literal, row))})"
            )

    with closing(
        java.sql.DriverManager.getConnection(f"{JDBC_URL};create=true")
    ) as connection:
        yield create_table


@pytest.fixture(scope="module")
def source(create_table):
    column_mapping = {"mcc_code": "mcc-code"}
    column_types = {
        column_mapping.get(column, column): data_type
        for column, data_type in CATEGORY_FEED.types.items()
    }
    create_table("LOG", column_types, ROWS_IN_WINDOW + ROWS_OUTSIDE_WINDOW)
    return SourceTable(JDBC_URL, "LOG", source_names=column_mapping, connections=4)


def test_partitioned_read_returns_exactly_the_rows_in_window(spark, source):
    df = source.read_window(spark, CATEGORY_FEED, "stamp", BEGIN, END)
    assert df.rdd.getNumPartitions() == 4
    assert to_multiset(df) == Counter(ROWS_IN_WINDOW)
    assert source.read_window(spark, CATEGORY_FEED, "stamp", END, END).isEmpty()
    assert (
        source.read_window(spark, CATEGORY_FEED, "stamp", None, END).count()
        == len(ROWS_IN_WINDOW) + 1
    )


def test_initial_load_and_full_read_balance_rows_across_connections(
    spark, create_table
):
    timestamps = [
        datetime(1970, 1, 1),
        *(BEGIN + timedelta(minutes=30 * step) for step in range(160)),
    ]
    create_table(
        "LONG_LOG",
        CATEGORY_FEED.types,
        [("I", timestamp, 1, None, None, None) for timestamp in timestamps],
    )
    source = SourceTable(JDBC_URL, "LONG_LOG")
    read_args = spark, CATEGORY_FEED, "stamp"
    for df in (
        source.read_window(*read_args, INITIAL_WATERMARK, datetime.now()),
        source.read_all(*read_args),
    ):
        partition_sizes = list(to_multiset(df.select(spark_partition_id())).values())
        assert (
            len(partition_sizes) == source.connections
            and sum(partition_sizes) == len(timestamps)
            and max(partition_sizes) <= 22
        )


def test_loads_vault_from_jdbc_source(vault, source):
    report = load_vault(vault, source, CATEGORIES, "PG", END)
    assert report.rows == {
        "raw_stage": 6,
        "delta": 5,
        "h_categories": 2,
        "hs_categories": 4,
    }


def test_vault_copied_from_warehouse_resumes_from_watermark(
    vault, source, create_table, tmp_path
):
    timestamps = [None, INITIAL_WATERMARK, BEGIN, datetime.now(), datetime(2999, 1, 1)]
    warehouse_rows = {
        "t_loads": [("hs_categories", "PG", INITIAL_WATERMARK, BEGIN)],
        "h_categories": [("key", None, "PG", timestamp) for timestamp in timestamps],
        "hs_categories": [],
    }
    tables = [LEDGER, *CATEGORIES.tables]
    for table in tables:
        create_table(f"raw_vault.{table.name}", table.types, warehouse_rows[table.name])
    config_path = tmp_path / "warehouse.json"
    config_path.write_text(json.dumps({"url": JDBC_URL, "table": "raw_vault.{}"}))

    path_args = ["--vault", vault.folder.location, "--database", str(config_path)]
    main(["copy-from", *path_args, "--model", "vaultwright:CATEGORIES"])
    assert read_table_contents(vault, tables) == {
        name: Counter(rows) for name, rows in warehouse_rows.items()
    }
    assert load_vault(vault, source, CATEGORIES, "PG", END).rows["raw_stage"] == len(
        ROWS_IN_WINDOW
    )


def test_unreachable_source_raises_without_leaking_credentials(vault):
    # This is a dummy password.
    source = SourceTable(
        "jdbc:derby:memory:absent;password=opensesame",
        "LOG",
        {"password": "opensesame"},
    )
    with pytest.raises(SourceUnavailableError, match="cannot read LOG") as exc_info:
        load_vault(vault, source, CATEGORIES, "PG", END)
    assert "opensesame" not in "".join(
        traceback.format_exception(exc_info.value)
    ) + repr(source)
    assert vault.snapshot().version == 0
