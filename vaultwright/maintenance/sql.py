"""DuckDB SQL reference implementations of the maintenance jobs, used by the tests to verify results."""

from vaultwright.operators.sql import (
    VERSION_WINDOW,
    SATELLITE_COLUMNS,
    VERSION_ORDER,
    ascending,
    descending,
    keyed_feed_sql,
    latest_versions_sql,
)
from vaultwright.plans.sql import (
    APRIL,
    JUNE,
    LINK_SATELLITES,
    LINKS,
    MAY,
    STORED_TABLES,
    TABLES,
    key_column,
    listed,
    high_water_mark_sql,
    time_column,
    union,
)
from vaultwright.quality.sql import VAULT_ORPHANS

COMPACT_SATELLITE = f"""
    WITH placed AS (
        SELECT *, row_number() OVER {VERSION_WINDOW} AS place, count(*) OVER (PARTITION BY transactions_sk) AS key_rows
        FROM hs_transactions),
    kept AS (
        SELECT * FROM placed
        QUALIFY transactions_sk IS NULL
            OR row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY transactions_sk ORDER BY place))
    SELECT {SATELLITE_COLUMNS},
           coalesce(lead(place) OVER (PARTITION BY transactions_sk ORDER BY place) - 1, key_rows) - place
               AS rows_absorbed
    FROM kept"""

COMPACT_LINKS = union(
    f"""
    SELECT '{table}' AS target, *, count(*) OVER (PARTITION BY link_sk) AS stored_rows
    FROM {table} link(link_sk, transactions_sk, other_sk)
    QUALIFY row_number() OVER (
        PARTITION BY link_sk ORDER BY {ascending("first_load_dtm, transactions_sk, other_sk, src_system")}) = 1"""
    for table in LINKS
)

ARCHIVE_SATELLITE = f"""
    SELECT {SATELLITE_COLUMNS}, CASE WHEN moved THEN 'archive' ELSE 'active' END AS tier,
           CASE WHEN moved THEN strftime(src_change_dtm, '%Y-%m') END AS archive_month
    FROM (SELECT *, is_old AND row_number() OVER (
                        PARTITION BY transactions_sk, is_old ORDER BY {descending(VERSION_ORDER)}) > 1 AS moved
          FROM (SELECT *, transactions_sk IS NOT NULL AND src_change_dtm <= TIMESTAMP '2024-02-15' AS is_old
                FROM hs_transactions))"""

_ROLLBACK_TARGETS = {
    table: (time_column(table), "src_system = 'PG'") for table in STORED_TABLES
}
_ROLLBACK_TARGETS["t_loads"] = (
    "end_dtm",
    "src_system = 'PG' AND table_name = 'hs_transactions'",
)

ROLLBACK_LOADS = """
    WITH restore AS (
        SELECT coalesce(max(end_dtm), TIMESTAMP '1900-01-01') AS point FROM t_loads
        WHERE table_name = 'hs_transactions' AND src_system = 'PG' AND end_dtm <= TIMESTAMP '2024-02-15')""" + union(
    f"""
    SELECT '{table}' AS target, (SELECT point FROM restore) AS restore_dtm, count(*) FILTER (NOT undone) AS rows_kept,
           count(*) FILTER (undone) AS rows_removed, min({time_col}) FILTER (undone) AS first_removed_dtm
    FROM (SELECT *, {source_filter} AND {time_col} > (SELECT point FROM restore) AS undone FROM {table})"""
    for table, (time_col, source_filter) in _ROLLBACK_TARGETS.items()
)

BACKFILL_LATE_CHANGES = f"""
    WITH late AS (SELECT {SATELLITE_COLUMNS} FROM {keyed_feed_sql()} WHERE id IS NOT NULL AND stamp <= {high_water_mark_sql()}),
    together AS (
        SELECT {SATELLITE_COLUMNS}, max(origin) AS origin
        FROM (SELECT *, 'late' AS origin FROM late
              UNION ALL SELECT *, 'stored' FROM hs_transactions SEMI JOIN late USING (transactions_sk))
        GROUP BY ALL)
    SELECT {SATELLITE_COLUMNS}, row_number() OVER {VERSION_WINDOW} AS version_no, origin
    FROM (SELECT * FROM together QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER {VERSION_WINDOW})"""


def _lookback_run_cte(run_no: int, begin: str, end: str) -> str:
    order_by = ascending(
        f"src_change_dtm, row_hash, run_no = {run_no}, {SATELLITE_COLUMNS}"
    )
    return f"""run_{run_no} AS MATERIALIZED (
        SELECT * FROM (SELECT * FROM run_{run_no - 1}
                       UNION ALL SELECT {SATELLITE_COLUMNS}, {run_no} FROM {keyed_feed_sql()}
                       WHERE id IS NOT NULL AND arrived_at <= {end}
                         AND stamp > {begin} - INTERVAL 7 DAY AND stamp <= {end})
        QUALIFY run_no < {run_no}
            OR row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY transactions_sk ORDER BY {order_by}))"""


LOAD_WITH_LOOKBACK = f"""
    WITH run_0 AS (SELECT *, 0 AS run_no FROM hs_transactions),
    {_lookback_run_cte(1, high_water_mark_sql(), APRIL)}, {_lookback_run_cte(2, APRIL, MAY)}, {_lookback_run_cte(3, MAY, JUNE)}
    SELECT * FROM run_3 WHERE run_no > 0"""

_REHASHED_COLUMNS = "* REPLACE (md5(concat(amount, transaction_dtm, type_sk, company_sk, src_action_type)) AS row_hash)"

MIGRATE_ROW_HASH = f"""
    WITH migrated AS (SELECT {_REHASHED_COLUMNS} FROM hs_transactions),
    batch AS (
        SELECT {_REHASHED_COLUMNS}
        FROM (SELECT {SATELLITE_COLUMNS} FROM {keyed_feed_sql()} WHERE id IS NOT NULL AND stamp > {high_water_mark_sql()} AND stamp <= {JUNE}))
    SELECT *, 'migrated' AS origin FROM migrated
    UNION ALL
    SELECT {SATELLITE_COLUMNS}, 'loaded'
    FROM batch LEFT JOIN (SELECT transactions_sk, row_hash AS stored_hash FROM {latest_versions_sql("migrated")})
        USING (transactions_sk)
    QUALIFY row_hash IS DISTINCT FROM coalesce(lag(row_hash) OVER {VERSION_WINDOW}, stored_hash)"""

_IS_EXPIRED = "transactions_sk IN (FROM expired)"

_PURGE_CONDITIONS = {
    **dict.fromkeys(("h_transactions", *LINKS, "hs_transactions"), _IS_EXPIRED),
    **{
        satellite: f"{key_column(link)} IN (SELECT {key_column(link)} FROM {link} WHERE {_IS_EXPIRED})"
        for satellite, link in zip(LINK_SATELLITES, LINKS)
    },
}

PURGE_DELETED_TRANSACTIONS = f"""
    WITH expired AS (
        SELECT transactions_sk FROM {latest_versions_sql()}
        WHERE src_action_type = 'D' AND src_change_dtm <= TIMESTAMP '2024-02-15')""" + union(
    f"""
    SELECT '{table}' AS target, count(*) FILTER (purged IS NOT TRUE) AS rows_kept,
           count(*) FILTER (purged) AS rows_removed
    FROM (SELECT {condition} AS purged FROM {table})"""
    for table, condition in _PURGE_CONDITIONS.items()
)

# Hash input of each hub, reference and link key, listed in dependency order for migration.
_KEY_INPUTS = {
    **{f"h_{name}": f"{name}_bk" for name in ("transactions", "clients", "categories")},
    "r_companies": "company_name",
    "r_transaction_types": "concat(transaction_type, subtype)",
    **{
        f"l_transactions_{name}": f"concat({{0}}transactions_sk, {{0}}{name}_sk)"
        for name in ("clients", "categories")
    },
}


def _rekey_ctes(table: str) -> str:
    """Build the ``rekeyed_<table>`` CTE and, for a table that defines a key, the ``new_<key>s`` mapping CTE."""
    table_key = key_column(table)
    key_columns = [
        column for column in TABLES[table].split(", ") if column.endswith("_sk")
    ]
    foreign_keys = [
        key for key in key_columns if key != table_key or table not in _KEY_INPUTS
    ]
    from_clause = " ".join(
        [table, *(f"LEFT JOIN new_{key}s USING ({key})" for key in foreign_keys)]
    )
    validity_checks = [
        f"({key} IS NULL OR new_{key} IS NOT NULL)" for key in foreign_keys
    ]
    if table in _KEY_INPUTS:
        validity_checks.append(
            f"({table_key} IS NOT DISTINCT FROM md5({_KEY_INPUTS[table].format('')}))"
        )
        from_clause = f"(SELECT *, sha256({_KEY_INPUTS[table].format('new_')}) AS new_{table_key} FROM {from_clause})"
    flagged_subquery = (
        f"(SELECT *, {' AND '.join(validity_checks)} AS is_migrated FROM {from_clause})"
    )
    key_replacements = ", ".join(
        f"if(is_migrated, new_{key}, {key}) AS {key}" for key in key_columns
    )
    mapping_cte = f", new_{table_key}s AS (SELECT DISTINCT {table_key}, new_{table_key} FROM {flagged_subquery} WHERE is_migrated)"
    return f"rekeyed_{table} AS (SELECT * REPLACE ({key_replacements}) FROM {flagged_subquery}){mapping_cte * (table in _KEY_INPUTS)}"


REKEY_VAULT = f"WITH {', '.join(map(_rekey_ctes, _KEY_INPUTS | TABLES))} " + union(
    f"SELECT *, {is_migrated} AS is_migrated FROM ({listed(table, f'rekeyed_{table} WHERE is_migrated = {is_migrated}')})"
    for table in TABLES
    for is_migrated in (True, False)
)

_RESTORED_VALUES = {
    "h_transactions": "min(transactions_bk)",
    "h_clients": "min(clients_bk)",
    "h_categories": "min(categories_bk)",
    "r_companies": "min(company_name)",
    "r_transaction_types": "concat(min(subtype), '|', min(transaction_type))",
}

RESTORE_ORPHAN_KEYS = f"WITH orphans AS ({VAULT_ORPHANS})" + union(
    f"""
    SELECT parent_table AS target, missing_key AS hash_key, min(first_dtm) AS change_dtm, {payload_expr} || '|PG' AS payload
    FROM orphans JOIN {keyed_feed_sql()} ON missing_key = {key_column(table)} AND parent_table = '{table}'
    GROUP BY parent_table, missing_key"""
    for table, payload_expr in _RESTORED_VALUES.items()
)
