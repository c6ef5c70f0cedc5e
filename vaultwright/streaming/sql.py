"""DuckDB reference queries that the tests use to verify the final output of each streaming query."""

from vaultwright.operators.sql import (
    FEED_COLUMNS,
    VALID_CHANGES,
    LIVE_CHANGES,
    SATELLITE_COLUMNS,
    keyed_feed_sql,
    changed_rows_sql,
)
from vaultwright.plans.sql import union
from vaultwright.sources.sql import SCAN_CSV_CHANGES, SCAN_JSON_CHANGES

STREAM_CHANGE_HISTORY = (
    f"SELECT {SATELLITE_COLUMNS} FROM {changed_rows_sql(VALID_CHANGES)}"
)

STREAM_CURRENT_STATE = f"SELECT {FEED_COLUMNS} FROM {LIVE_CHANGES}"

STREAM_HUB_KEYS = union(
    f"""
    SELECT 'h_{name}' AS target, {name}_sk AS hub_sk, {name}_bk AS hub_bk, min(stamp) AS first_load_dtm
    FROM {keyed_feed_sql()} ANTI JOIN h_{name} USING ({name}_sk)
    WHERE stamp IS NOT NULL AND hub_sk IS NOT NULL GROUP BY ALL"""
    for name in ("transactions", "clients", "categories")
)

STREAM_DEDUPLICATE = f"SELECT DISTINCT {FEED_COLUMNS} FROM transactions_changes"

STREAM_HOURLY_CHANGES = """
    SELECT date_trunc('hour', stamp) AS hour_start, count(*) AS change_count,
           count(*) FILTER (operation = 'I') AS insert_count, count(*) FILTER (operation = 'U') AS update_count,
           count(*) FILTER (operation = 'D') AS delete_count,
           change_count - insert_count - update_count - delete_count AS other_count,
           count(*) FILTER (arrived_at > stamp + INTERVAL 1 HOUR) AS delayed_count,
           max(epoch_us(arrived_at) - epoch_us(stamp)) AS max_lag_micros
    FROM transactions_changes WHERE stamp IS NOT NULL GROUP BY hour_start"""

STREAM_QUICK_DELETES = """
    SELECT DISTINCT id, i.stamp AS insert_stamp, d.stamp AS delete_stamp, i.client_id, i.amount,
           epoch_us(d.stamp) - epoch_us(i.stamp) AS lifetime_micros
    FROM transactions_changes i JOIN transactions_changes d USING (id)
    WHERE i.operation = 'I' AND d.operation = 'D' AND d.stamp BETWEEN i.stamp AND i.stamp + INTERVAL 24 HOUR"""

STREAM_FILE_INTAKE = f"""
    SELECT file_name, count(*) AS line_count, count(*) - count(is_valid) AS skipped_lines,
           count(*) FILTER (is_valid) AS valid_lines, count(*) FILTER (NOT is_valid) AS invalid_lines,
           min(stamp) AS first_stamp, max(stamp) AS last_stamp
    FROM change_lines LEFT JOIN ({SCAN_CSV_CHANGES} UNION ALL {SCAN_JSON_CHANGES}) USING (line_id)
    GROUP BY file_name"""
