"""Helpers for building inputs and comparing results as multisets of rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from vaultwright.operators.mapping import map_changes
from vaultwright.plans.transactions import TRANSACTION_FEED, TRANSACTIONS
from vaultwright.runtime import run_concurrently, create_local_df
from vaultwright.sources.tables import materialize

DEFAULT_CHANGE = {
    "operation": "U",
    "stamp": datetime(2024, 1, 1, 9),
    "id": 1,
    "client_id": 10,
    "product_category": 1,
    "product_company": "Acme",
    "subtype": "card",
    "amount": 100,
    "date": datetime(2023, 12, 31, 10),
    "transaction_type": "debit",
}


def change(**overrides):
    return {**DEFAULT_CHANGE, **overrides}


def create_df(spark, rows, table=TRANSACTION_FEED):
    return create_local_df(
        spark,
        [tuple(row.get(name) for name in table.columns) for row in rows],
        table.ddl,
    )


def to_multiset(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def track_row_reads(df, accumulator):
    """Return the same rows, incrementing the accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def read_table_contents(vault, tables):
    """Return each table's rows in the current snapshot as a multiset, keyed by table name."""
    snapshot = vault.snapshot()
    return run_concurrently(
        vault.spark,
        {
            table.name: lambda table=table: to_multiset(snapshot.read(table))
            for table in tables
        },
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return the column names and a multiset of rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(plan):
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(plan.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        metric = plan.metrics().get("shuffleBytesWritten")
        children = plan.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def generate_inserts(spark, start_id, end_id):
    """Generate synthetic transaction inserts for IDs in ``[start_id, end_id)``, one second apart, ten per client."""
    timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01 00:00:00')"
    base_df = spark.range(start_id, end_id, numPartitions=2).selectExpr(
        "id", "id DIV 10 AS client_id", f"{timestamp_expr} AS stamp"
    )
    default_columns = {
        name: lit(str(value))
        for name, value in DEFAULT_CHANGE.items()
        if name not in base_df.columns
    }
    return TRANSACTION_FEED.conform(base_df.withColumns(default_columns))


def generate_mapped_inserts(spark, start_id, end_id):
    """Return the output of ``generate_inserts`` as a materialized mapped stage."""
    return materialize(
        map_changes(generate_inserts(spark, start_id, end_id), TRANSACTIONS, "PG"),
        TRANSACTIONS.mapped,
    ).rows
