"""The load ledger, which records each completed window and provides the high-water mark for the next one."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest

from vaultwright.functions.times import timestamp_literal
from vaultwright.runtime import create_local_df
from vaultwright.sources.tables import Table
from vaultwright.sources.vault import Snapshot, Transaction

LEDGER = Table(
    "t_loads",
    {
        "table_name": "string",
        "src_system": "string",
        "begin_dtm": "timestamp_ntz",
        "end_dtm": "timestamp_ntz",
    },
)

# High-water mark for a feed that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class LoadWindow:
    """The range of change times ``begin < time <= end``. A bound of None means unbounded."""

    begin: datetime | None
    end: datetime | None

    @classmethod
    def from_text(cls, begin: str | None, end: str | None) -> LoadWindow:
        return cls(*(bound and datetime.fromisoformat(bound) for bound in (begin, end)))

    def as_text(self) -> list[str | None]:
        """Return the bounds as ISO strings, the format stored in vault notes."""
        return [bound and bound.isoformat(" ") for bound in (self.begin, self.end)]

    def holds(self, time_col: str) -> Column:
        """Return a pushdown-friendly predicate for whether ``time_col`` is in the window. Nulls never match."""
        predicate = col(time_col).isNotNull()
        if self.begin is not None:
            predicate &= col(time_col) > timestamp_literal(self.begin)
        if self.end is not None:
            predicate &= col(time_col) <= timestamp_literal(self.end)
        return predicate


def ledger_feed_filter(table_name: str, src_system: str) -> Column:
    """Return a predicate for one feed's ledger rows. Both names must match exactly."""
    return (col("table_name") == table_name) & (col("src_system") == src_system)


def get_high_water_mark(
    snapshot: Snapshot,
    table_name: str,
    src_system: str,
    origin: datetime | None = INITIAL_WATERMARK,
    until: datetime | None = None,
) -> datetime | None:
    """Return the feed's latest window end, optionally at or before ``until``, or ``origin`` if there is none."""
    if not snapshot.holds(LEDGER):
        return origin
    loads_df = snapshot.read(LEDGER).where(
        ledger_feed_filter(table_name, src_system)
        & LoadWindow(None, until).holds("end_dtm")
    )
    latest_load = loads_df.select("end_dtm").orderBy(desc("end_dtm")).first()
    return latest_load.end_dtm if latest_load else origin


def current_session_time(spark: SparkSession) -> datetime:
    """Return the wall-clock time in the session time zone, which should match that of the source's timestamps."""
    return spark.sql("VALUES (localtimestamp())").first()[0]


def next_window(
    snapshot: Snapshot,
    table_name: str,
    src_system: str,
    end: datetime | None = None,
    origin: datetime | None = INITIAL_WATERMARK,
) -> LoadWindow:
    """Return the window from the feed's high-water mark to ``end``, which defaults to the current time, read once."""
    return LoadWindow(
        get_high_water_mark(snapshot, table_name, src_system, origin),
        end or current_session_time(snapshot.spark),
    )


def get_latest_time(feed_df: DataFrame, time_col: str, at_least: datetime) -> datetime:
    """Return a window end that covers the whole feed: its maximum timestamp, or ``at_least`` if that is later."""
    return feed_df.agg(greatest(F.max(time_col), timestamp_literal(at_least))).first()[
        0
    ]


def record_load(
    transaction: Transaction, table_name: str, src_system: str, window: LoadWindow
) -> None:
    """Append a completed window to the ledger, even if it contained no rows."""
    entry = (table_name, src_system, window.begin, window.end)
    transaction.append(LEDGER, create_local_df(transaction.spark, [entry], LEDGER.ddl))
