"""DuckDB SQL reference implementations of the loads, used to verify results in tests.

Successive loads are expressed as a chain of CTEs. Load ``n`` defines ``window_n``, ``raw_stage_n``,
``delta_n`` and, per vault table, ``new_<table>_n`` (appended rows) and ``<table>_n`` (state after the load).
"""

from vaultwright.operators.sql import (
    FEED_COLUMNS,
    MAPPED_COLUMNS,
    SATELLITE_COLUMNS,
    ascending,
    keyed_feed_sql,
    latest_versions_sql,
    changed_rows_sql,
)
from vaultwright.sources.sql import SCAN_CSV_CHANGES, SCAN_JSON_CHANGES

APRIL = "TIMESTAMP '2024-04-01'"
MAY = "TIMESTAMP '2024-05-01'"
JUNE = "TIMESTAMP '2024-06-01'"

HUBS = {
    f"h_{name}": f"{name}_sk, {name}_bk, src_system, first_load_dtm"
    for name in ("transactions", "clients", "categories")
}
LINKS = {
    f"l_transactions_{name}": f"transactions_{name}_sk, transactions_sk, {name}_sk, src_system, first_load_dtm"
    for name in ("clients", "categories")
}
REFERENCES = {
    "r_companies": "company_sk, company_name, src_system, src_change_dtm",
    "r_transaction_types": "type_sk, subtype, transaction_type, src_system, src_change_dtm",
}
LINK_SATELLITES = {
    f"ls_transactions_{name}": f"transactions_{name}_sk, src_system, src_change_dtm, src_action_type, row_hash"
    for name in ("clients", "categories")
}
STORED_TABLES = {**HUBS, **LINKS, **REFERENCES, "hs_transactions": SATELLITE_COLUMNS}
TABLES = {**STORED_TABLES, **LINK_SATELLITES}


def key_column(table: str) -> str:
    return TABLES[table].partition(",")[0]


def time_column(table: str) -> str:
    return "first_load_dtm" if table in HUBS or table in LINKS else "src_change_dtm"


def union(selects) -> str:
    return " UNION ALL ".join(selects)


def high_water_mark_sql(src_system: str = "PG") -> str:
    return f"""(
        SELECT coalesce(max(end_dtm) FILTER (table_name = 'hs_transactions' AND src_system = '{src_system}'),
                        TIMESTAMP '1900-01-01')
        FROM t_loads)"""


def _start(src_system: str, stored: bool) -> list[str]:
    empty_relation = (
        f"(SELECT *, stamp AS first_load_dtm FROM {keyed_feed_sql()} LIMIT 0)"
    )
    table_ctes = [
        f"{table}_0 AS (SELECT {columns} FROM {table if stored and table in STORED_TABLES else empty_relation})"
        for table, columns in TABLES.items()
    ]
    watermark = high_water_mark_sql(src_system) if stored else "TIMESTAMP '1900-01-01'"
    return [
        f"window_0 AS (SELECT {watermark} AS begin_dtm, {watermark} AS end_dtm)",
        *table_ctes,
    ]


def _new_rows_sql(table: str, n: int) -> str:
    key = key_column(table)
    changes = f"(SELECT {TABLES[table]} FROM delta_{n})"
    if table not in HUBS | LINKS | REFERENCES:
        return changes
    unmatched = f"{changes} ANTI JOIN {table}_{n - 1} USING ({key})"
    if table in LINKS:
        return f"(SELECT * FROM {unmatched})"
    return (
        f"(SELECT {key}, min(COLUMNS(* EXCLUDE {key})) FROM {unmatched} GROUP BY {key})"
    )


def _load(n: int, feed: str, end: str, src_system: str) -> list[str]:
    ctes = [
        f"window_{n} AS (SELECT greatest(w.begin_dtm, w.end_dtm) AS begin_dtm, {end} AS end_dtm FROM window_{n - 1} w)",
        f"""raw_stage_{n} AS (
            SELECT {FEED_COLUMNS} FROM {feed} JOIN window_{n} ON stamp > begin_dtm AND stamp <= end_dtm)""",
        f"changes_{n} AS MATERIALIZED {changed_rows_sql(keyed_feed_sql(f'raw_stage_{n}', src_system))}",
        f"""delta_{n} AS MATERIALIZED (
            SELECT c.*, stamp AS first_load_dtm FROM changes_{n} c
            LEFT JOIN {latest_versions_sql(f"hs_transactions_{n - 1}")} stored USING (transactions_sk)
            WHERE c.row_hash IS DISTINCT FROM coalesce(hash_before, stored.row_hash))""",
    ]
    for table in TABLES:
        ctes.append(f"new_{table}_{n} AS {_new_rows_sql(table, n)}")
        ctes.append(
            f"{table}_{n} AS (SELECT * FROM {table}_{n - 1} UNION ALL SELECT * FROM new_{table}_{n})"
        )
    return ctes


def load_ctes(
    *ends: str, feeds: tuple[str, ...] = (), src_system: str = "PG", stored: bool = True
) -> str:
    """Build the WITH clause for successive loads, optionally with a separate feed per load."""
    ctes = _start(src_system, stored)
    for n, end in enumerate(ends, start=1):
        ctes += _load(
            n, feeds[n - 1] if feeds else "transactions_changes", end, src_system
        )
    return "WITH " + ",\n".join(ctes)


def listed(table: str, rows: str = "") -> str:
    """Build a SELECT of a table's rows as key, time and payload. Defaults to the rows added by the first load."""
    key, time = key_column(table), time_column(table)
    payload_exprs = [
        f"coalesce({column}::VARCHAR, '')"
        for column in TABLES[table].split(", ")
        if column not in (key, time)
    ]
    return f"""
        SELECT '{table}' AS target, {key} AS hash_key, {time} AS change_dtm,
               concat_ws('|', {", ".join(payload_exprs)}) AS payload
        FROM {rows or f"new_{table}_1"}"""


def _union_new_rows(tables: dict[str, str], columns: str) -> str:
    return union(
        f"SELECT '{table}' AS target, * FROM new_{table}_1 added({columns})"
        for table in tables
    )


STAGE_TRANSACTIONS = f"SELECT {FEED_COLUMNS} FROM transactions_changes WHERE stamp > {high_water_mark_sql()} AND stamp <= {JUNE}"

STAGE_CATEGORIES = f"SELECT * FROM categories_changes WHERE stamp > {high_water_mark_sql()} AND stamp <= {JUNE}"

DELTA_WIDE = f"{load_ctes(JUNE)} SELECT {MAPPED_COLUMNS} FROM delta_1"

DELTA_NARROW = f"""{load_ctes(JUNE)}
    SELECT transactions_sk, transactions_bk, {SATELLITE_COLUMNS.partition(", ")[2]},
           CASE WHEN transactions_sk IS NULL THEN 'null_key' WHEN src_action_type IS NULL THEN 'null_action'
                WHEN length(src_action_type) > 1 THEN 'long_action' WHEN transaction_dtm IS NULL THEN 'null_date'
           END AS violation
    FROM delta_1"""

LOAD_HUB_SATELLITE = f"""
    SELECT {SATELLITE_COLUMNS},
           CASE WHEN (transactions_sk IN (SELECT transactions_sk FROM h_transactions)) IS NOT TRUE
                THEN min(src_change_dtm) OVER (PARTITION BY transactions_sk) END AS hub_first_load_dtm
    FROM ({DELTA_NARROW}) WHERE violation IS NULL"""

LOAD_VAULT = f"{load_ctes(JUNE)} {union(map(listed, TABLES))}"

_EXPORTED_CHANGES = (
    f"(SELECT * FROM ({SCAN_CSV_CHANGES} UNION ALL {SCAN_JSON_CHANGES}) WHERE is_valid)"
)

LOAD_SECOND_SOURCE = f"{load_ctes(JUNE, feeds=(_EXPORTED_CHANGES,), src_system='POS')} {union(map(listed, TABLES))}"

LOAD_VAULT_INITIAL = load_ctes(JUNE, stored=False) + union(f"""
    SELECT '{table}' AS target, count(*) AS row_count, count(DISTINCT {key_column(table)}) AS distinct_keys,
           count(*) - count({key_column(table)}) AS null_keys,
           min({time_column(table)}) AS first_dtm, max({time_column(table)}) AS last_dtm
    FROM {table}_1""" for table in TABLES)

STEP_RELATIONS = {"delta": "delta", **{table: f"new_{table}" for table in TABLES}}

INCREMENTAL_RESUME = load_ctes(APRIL, MAY, JUNE, JUNE) + union(
    f"""
    SELECT {n} AS run_no, '{step}' AS step, begin_dtm, end_dtm, (SELECT count(*) FROM {relation}_{n}) AS rows_written
    FROM window_{n}"""
    for n in range(1, 5)
    for step, relation in {"raw_stage": "raw_stage", **STEP_RELATIONS}.items()
)

_LOGGED_STEPS = {
    "started": None,
    "raw_stage": "raw_stage",
    **STEP_RELATIONS,
    "finished": None,
}


def _attempt_log_sql(attempt_no: int, end: str, steps) -> str:
    counts = {
        step: f"(SELECT count(*) FROM {relation}_1)" if relation else "NULL"
        for step, relation in _LOGGED_STEPS.items()
    }
    entries = union(
        f"SELECT {attempt_no} AS attempt_no, '{step}' AS step, *, {counts[step]} AS rows_written FROM window_1"
        for step in steps
    )
    return f"({load_ctes(end)} {entries})"


LOAD_PROGRESS_LOG = union(
    [
        _attempt_log_sql(1, MAY, ["started", "raw_stage", "delta", *HUBS, *LINKS]),
        _attempt_log_sql(2, JUNE, _LOGGED_STEPS),
    ]
)

_RESTARTED_TABLES = union(f"""
    SELECT '{table}' AS target, (SELECT count(*) FROM {table}_0) AS rows_before,
           (SELECT count(*) FROM {table}_0) AS rows_after_stop,
           count(*) AS rows_after_restart, count(DISTINCT {key_column(table)}) AS keys_after_restart
    FROM {table}_1""" for table in TABLES)

LOAD_VAULT_RESTART = f"""{load_ctes(JUNE)} {_RESTARTED_TABLES}
    UNION ALL SELECT 't_loads', count(*), count(*), count(*) + 1,
                     count(DISTINCT nullif(table_name, 'hs_transactions')) + 1
    FROM t_loads"""

_TASK_TABLES = {
    "load_hs_transactions": ["h_transactions", "hs_transactions"],
    "load_l_transactions": LINKS,
    "load_sat_transactions": LINK_SATELLITES,
    "load_lookups": ["h_clients", "h_categories", *REFERENCES],
}

LOAD_FAN_OUT = load_ctes(JUNE) + union(f"""
    SELECT '{table}' AS target, '{task}' AS task, count(*) AS rows_added,
           count(DISTINCT {key_column(table)}) AS keys_added, (SELECT count(*) FROM {table}_1) AS rows_total
    FROM new_{table}_1""" for task, tables in _TASK_TABLES.items() for table in tables)

LOAD_HUBS = f"{load_ctes(JUNE)} {_union_new_rows(HUBS, 'hub_sk, hub_bk')}"

LOAD_LINKS = (
    f"{load_ctes(JUNE)} {_union_new_rows(LINKS, 'link_sk, transactions_sk, other_sk')}"
)

LOAD_LINK_SATELLITES = (
    f"{load_ctes(JUNE)} {_union_new_rows(LINK_SATELLITES, 'link_sk')}"
)

SAT_TRANSACTIONS = f"{load_ctes(JUNE)} SELECT * FROM new_hs_transactions_1"

REF_COMPANIES = f"{load_ctes(JUNE)} SELECT * FROM new_r_companies_1"

REF_TRANSACTION_TYPES = f"{load_ctes(JUNE)} SELECT * FROM new_r_transaction_types_1"

LOAD_LINKS_DEDUPLICATED = load_ctes(APRIL, MAY, JUNE) + union(
    f"""
    SELECT '{table}' AS target, link_sk, transactions_sk, other_sk, src_system,
           min(first_load_dtm) AS first_load_dtm, {n} AS run_no
    FROM new_{table}_{n} added(link_sk, transactions_sk, other_sk)
    WHERE transactions_sk IS NOT NULL AND other_sk IS NOT NULL GROUP BY ALL"""
    for n in range(1, 4)
    for table in LINKS
)

LOAD_CATEGORY_MODEL = f"""
    SELECT md5(id::VARCHAR) AS categories_sk, stamp AS src_change_dtm, operation AS src_action_type, row_hash,
           name, description, mcc_code, CASE WHEN stamp <= {APRIL} THEN 1 ELSE 2 END AS load_no,
           (md5(id::VARCHAR) IN (SELECT categories_sk FROM h_categories)) IS NOT TRUE AS is_new_key
    FROM (SELECT *, md5(concat(name, description, mcc_code, operation)) AS row_hash FROM categories_changes
          WHERE id IS NOT NULL AND stamp > TIMESTAMP '1900-01-01' AND stamp <= {JUNE})
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash)
        OVER (PARTITION BY id ORDER BY {ascending("stamp, row_hash, operation, name, description, mcc_code")})"""

LOAD_EVENTS_MODEL = f"""
    SELECT md5(user_id::VARCHAR) AS user_sk, ts AS src_change_dtm, event_id, row_hash, event_type,
           CASE WHEN ts <= TIMESTAMP '2024-01-16' THEN 1 ELSE 2 END AS load_no,
           user_id::VARCHAR AS user_bk, min(ts) OVER (PARTITION BY user_id) AS first_load_dtm
    FROM (SELECT *, md5(coalesce(event_type, '')) AS row_hash FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash)
        OVER (PARTITION BY user_id ORDER BY {ascending("ts, event_id, event_type")})"""

LOAD_LINEITEM_MODEL = """
    SELECT md5(order_sk || part_sk || supplier_sk) AS link_sk, order_sk, part_sk, supplier_sk,
           min(l_shipdate) AS first_load_dtm, order_first_dtm, part_first_dtm, supplier_first_dtm
    FROM (SELECT md5(l_orderkey::VARCHAR) AS order_sk, md5(l_partkey::VARCHAR) AS part_sk,
                 md5(l_suppkey::VARCHAR) AS supplier_sk, l_shipdate,
                 min(l_shipdate) OVER (PARTITION BY l_orderkey) AS order_first_dtm,
                 min(l_shipdate) OVER (PARTITION BY l_partkey) AS part_first_dtm,
                 min(l_shipdate) OVER (PARTITION BY l_suppkey) AS supplier_first_dtm
          FROM lineitem WHERE l_shipdate IS NOT NULL)
    WHERE order_sk || part_sk || supplier_sk IS NOT NULL
    GROUP BY ALL"""
