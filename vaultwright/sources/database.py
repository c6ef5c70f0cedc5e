"""JDBC source for change logs stored in a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from vaultwright.sources.tables import Table

JDBC_FETCH_SIZE = 10_000

ROWS_PER_DAY = Table(
    "rows_per_day",
    {"first": "timestamp_ntz", "last": "timestamp_ntz", "rows": "bigint"},
)


class SourceUnavailableError(ConnectionError):
    """The source database is unreachable, or the table or one of its columns is missing."""


@dataclass(frozen=True)
class SourceTable:
    """A change log table read over JDBC. The URL and properties may contain secrets, so they are never printed.

    ``source_names`` maps feed columns to their database names where the two differ,
    as in ``{"mcc_code": "mcc-code"}``. ``connections`` limits the number of parallel connections to the database.

    Partition boundaries are derived from daily row counts, so each connection reads a similar number of rows
    regardless of how far back the window starts.

    Timestamps are transferred as strings, because JDBC would convert them using the reader's local time zone.
    ``time_as_text`` is the SQL template that formats a timestamp as ISO text; the default works for PostgreSQL.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    source_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    time_as_text: str = "CAST({0} AS VARCHAR(32))"

    def read_window(
        self,
        spark: SparkSession,
        feed: Table,
        time_column: str,
        begin: datetime | None,
        end: datetime,
    ) -> DataFrame:
        """Read the rows with ``begin < time_column <= end``, using one time-range partition per connection."""
        window_predicate = _time_range_predicate(begin or datetime.min, end)
        bounds = [
            begin or datetime.min,
            *self._cuts(spark, time_column, window_predicate),
            end,
        ]
        return self._read(
            spark,
            feed,
            time_column,
            [_time_range_predicate(low, high) for low, high in pairwise(bounds)],
        )

    def read_all(
        self, spark: SparkSession, table: Table, time_column: str
    ) -> DataFrame:
        """Read all rows, including those with a null timestamp."""
        bounds = self._cuts(spark, time_column, '"_time" IS NOT NULL') or [datetime.min]
        first = f'"_time" <= {_timestamp_literal(bounds[0])} OR "_time" IS NULL'
        last = f'"_time" > {_timestamp_literal(bounds[-1])}'
        return self._read(
            spark,
            table,
            time_column,
            [
                first,
                *(_time_range_predicate(low, high) for low, high in pairwise(bounds)),
                last,
            ],
        )

    def _cuts(
        self, spark: SparkSession, time_column: str, predicate: str
    ) -> list[datetime]:
        """Return partition boundaries that split the matching rows evenly, assuming a uniform rate within each day."""
        min_expr, max_expr = (
            self.time_as_text.format(f'{agg_func}("_time")')
            for agg_func in ("MIN", "MAX")
        )
        daily_counts_query = (
            f'(SELECT {min_expr} AS "first", {max_expr} AS "last", COUNT(*) AS "rows" '
            f'FROM (SELECT {self._quoted(time_column)} AS "_time" FROM {self.table}) change_log '
            f'WHERE {predicate} GROUP BY CAST("_time" AS DATE)) per_day'
        )
        daily_counts = sorted(
            ROWS_PER_DAY.conform(self._open(spark, daily_counts_query)).collect()
        )
        rows_per_partition = sum(day.rows for day in daily_counts) / self.connections
        cumulative_rows = 0
        bounds = []
        for earliest, latest, row_count in daily_counts:
            while (
                len(bounds) + 1 < self.connections
                and (offset := (len(bounds) + 1) * rows_per_partition - cumulative_rows)
                <= row_count
            ):
                bounds.append(earliest + (latest - earliest) * (offset / row_count))
            cumulative_rows += row_count
        return sorted(set(bounds))

    def _read(
        self, spark: SparkSession, feed: Table, time_column: str, predicates: list[str]
    ) -> DataFrame:
        def build_select_expr(name: str) -> str:
            column = self._quoted(name)
            value = (
                self.time_as_text.format(column)
                if feed.types[name] == "timestamp_ntz"
                else column
            )
            return f'{value} AS "{name}"'

        columns = ", ".join(map(build_select_expr, feed.columns))
        query = f'(SELECT {columns}, {self._quoted(time_column)} AS "_time" FROM {self.table}) change_log'
        return feed.conform(self._open(spark, query, predicates))

    def _open(
        self, spark: SparkSession, query: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": str(JDBC_FETCH_SIZE), **self.properties}
        try:
            return spark.read.jdbc(
                self.url, query, predicates=predicates, properties=properties
            )
        except (Py4JJavaError, PySparkException) as error:
            raise SourceUnavailableError(
                f"cannot read {self.table} from the source: {self._redact(error)}"
            ) from None

    def _quoted(self, column: str) -> str:
        name = self.source_names.get(column, column).replace('"', '""')
        return f'"{name}"'

    def _redact(self, error: Exception) -> str:
        message = str(getattr(error, "java_exception", error)).partition("\n")[0]
        for secret in filter(None, (self.url, *self.properties.values())):
            message = message.replace(secret, "***")
        return message


def _time_range_predicate(low: datetime, high: datetime) -> str:
    return (
        f'"_time" > {_timestamp_literal(low)} AND "_time" <= {_timestamp_literal(high)}'
    )


def _timestamp_literal(timestamp: datetime) -> str:
    return f"CAST('{timestamp.isoformat(' ', 'microseconds')}' AS TIMESTAMP)"
