"""DuckDB SQL reference implementations of the data quality checks, used by the tests to verify results."""

from vaultwright.marts.sql import CURRENT_TRANSACTIONS
from vaultwright.operators.sql import (
    CHANGE_WINDOW,
    CHANGE_ORDER,
    FEED_COLUMNS,
    VALID_CHANGES,
    ascending,
    descending,
    keyed_feed_sql,
    latest_versions_sql,
)
from vaultwright.plans.sql import (
    JUNE,
    STORED_TABLES,
    key_column,
    load_ctes,
    high_water_mark_sql,
    time_column,
    union,
)

FEED_PROFILE = union(
    f"""
    SELECT '{column.strip('"')}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count, count(text) AS distinct_count,
           max(length(text))::INT AS max_length,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
    FROM (SELECT {column}::VARCHAR AS text, count(*) AS n FROM transactions_changes GROUP BY ALL)"""
    for column in FEED_COLUMNS.split(", ")
)

AMBIGUOUS_CHANGE_ORDER = f"""
    SELECT id, stamp, count(*) AS row_count, count(DISTINCT ({FEED_COLUMNS})) AS image_count,
           count(DISTINCT row_hash) AS hash_count,
           hash_count > 1 AND stamp = max(stamp) OVER (PARTITION BY id) AS decides_current
    FROM {VALID_CHANGES} GROUP BY id, stamp QUALIFY image_count > 1"""

OPERATION_SEQUENCE_FAULTS = """
    WITH steps AS (
        SELECT DISTINCT id, stamp, operation, list_position(['I', 'U', 'D'], operation) AS turn
        FROM transactions_changes WHERE id IS NOT NULL AND stamp IS NOT NULL),
    followed AS (
        SELECT *, lag(operation) OVER life AS previous_operation, lag(stamp) OVER life AS previous_stamp,
               md5(id::VARCHAR) IN (SELECT transactions_sk FROM h_transactions) AS in_hub
        FROM steps WHERE turn IS NOT NULL WINDOW life AS (PARTITION BY id ORDER BY stamp, turn))
    SELECT id, stamp, operation,
           CASE WHEN previous_operation IS NULL AND operation <> 'I' AND in_hub IS NOT TRUE THEN 'missing_insert'
                WHEN operation = 'I' AND previous_operation IN ('I', 'U') THEN 'double_insert'
                WHEN operation <> 'I' AND previous_operation = 'D' THEN 'after_delete' END AS fault,
           previous_operation, previous_stamp
    FROM followed WHERE fault IS NOT NULL
    UNION ALL SELECT id, stamp, operation, 'unknown_operation', NULL, NULL FROM steps WHERE turn IS NULL"""

FEED_RECONCILIATION = f"""
    WITH placed AS (
        SELECT *, CASE WHEN stamp IS NULL THEN 'no_stamp' WHEN stamp <= {high_water_mark_sql()} THEN 'before_window'
                       WHEN stamp > {JUNE} THEN 'after_window' END AS outside
        FROM {keyed_feed_sql()}),
    followed AS (
        SELECT *, lag(row_hash) OVER (PARTITION BY id, outside ORDER BY {ascending(CHANGE_ORDER)}) AS hash_before
        FROM placed LEFT JOIN (SELECT transactions_sk, row_hash AS stored_hash FROM {latest_versions_sql()}) USING (transactions_sk))
    SELECT stamp::DATE AS change_day,
           coalesce(outside, CASE WHEN row_hash = hash_before THEN 'unchanged'
                                  WHEN hash_before IS NULL AND row_hash = stored_hash THEN 'already_stored'
                                  ELSE 'loaded' END) AS outcome,
           count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS amount_sum
    FROM followed GROUP BY ALL"""

LATE_CHANGES = f"""
    WITH ends AS (
        SELECT end_dtm FROM t_loads WHERE table_name = 'hs_transactions' AND src_system = 'PG'
        UNION SELECT * FROM generate_series(TIMESTAMP '2024-03-02', {JUNE}, INTERVAL 1 DAY))
    SELECT id, operation, stamp, arrived_at, end_dtm AS due_dtm,
           epoch_us(arrived_at) - epoch_us(end_dtm) AS late_micros, first_arrival <= end_dtm AS has_timely_copy
    FROM (SELECT *, min(arrived_at) OVER (PARTITION BY {FEED_COLUMNS}) AS first_arrival FROM transactions_changes)
    ASOF JOIN ends ON stamp <= end_dtm
    WHERE arrived_at > end_dtm"""

LOST_UPDATES = union(
    f"""
    SELECT id, stamp, operation, '{column}' AS attribute_name, before.seen AS old_value, {column}::VARCHAR AS new_value
    FROM (SELECT *, lag({{'row_hash': row_hash, 'seen': {column}::VARCHAR}}) OVER {CHANGE_WINDOW} AS before
          FROM {VALID_CHANGES})
    WHERE row_hash = before.row_hash AND old_value IS DISTINCT FROM new_value"""
    for column in ("client_id", "product_category", "subtype")
)

TYPE_KEY_COLLISIONS = """
    SELECT pair.*, count(*) OVER (PARTITION BY type_sk) AS pairs_sharing_key,
           CASE WHEN stored.type_sk IS NULL THEN 'missing'
                WHEN stored.transaction_type IS NOT DISTINCT FROM pair.transaction_type
                 AND stored.subtype IS NOT DISTINCT FROM pair.subtype THEN 'same' ELSE 'other' END AS stored_status,
           md5(coalesce(length(pair.transaction_type) || ':' || pair.transaction_type, '-')
               || coalesce(length(pair.subtype) || ':' || pair.subtype, '-')) AS safe_sk
    FROM (SELECT transaction_type, subtype, count(*) AS row_count, md5(concat(transaction_type, subtype)) AS type_sk
          FROM transactions_changes GROUP BY ALL) pair
    LEFT JOIN r_transaction_types stored USING (type_sk)"""

_PARENT_TABLES = {
    "hs_transactions": ["h_transactions", "r_transaction_types", "r_companies"],
    "l_transactions_clients": ["h_transactions", "h_clients"],
    "l_transactions_categories": ["h_transactions", "h_categories"],
}

VAULT_ORPHANS = union(
    f"""
    SELECT '{child}' AS child_table, '{key_column(parent)}' AS child_column, '{parent}' AS parent_table,
           {key_column(parent)} AS missing_key, count(*) AS child_rows, min({time_column(child)}) AS first_dtm
    FROM {child} ANTI JOIN {parent} USING ({key_column(parent)})
    WHERE missing_key IS NOT NULL GROUP BY ALL"""
    for child, parents in _PARENT_TABLES.items()
    for parent in parents
)

_HASH_INPUTS = {
    "h_transactions": "transactions_bk",
    "h_clients": "clients_bk",
    "h_categories": "categories_bk",
    "l_transactions_clients": "concat(transactions_sk, clients_sk)",
    "l_transactions_categories": "concat(transactions_sk, categories_sk)",
    "r_companies": "company_name",
    "r_transaction_types": "concat(transaction_type, subtype)",
}

VAULT_KEY_AUDIT = union(f"""
    SELECT '{table}' AS target, count(*) AS row_count, count(*) - count(sk) AS null_keys,
           count(DISTINCT sk) FILTER (copies > 1) AS repeated_keys, count(sk) - count(DISTINCT sk) AS surplus_rows,
           count(*) FILTER (wrong) AS wrong_keys, min(sk) FILTER (wrong) AS first_wrong_key
    FROM (SELECT {key_column(table)} AS sk, sk IS DISTINCT FROM md5({hash_input}) AS wrong,
                 count(*) OVER (PARTITION BY sk) AS copies
          FROM {table})""" for table, hash_input in _HASH_INPUTS.items())

LEDGER_CONTINUITY = """
    SELECT table_name, src_system, begin_dtm, end_dtm, copies,
           CASE WHEN reached IS NULL THEN 'first' WHEN begin_dtm = reached THEN 'contiguous'
                WHEN begin_dtm > reached THEN 'gap' ELSE 'overlap' END AS continuity,
           end_dtm = max(end_dtm) OVER (PARTITION BY table_name, src_system) AS is_mark,
           CASE WHEN table_name = 'hs_transactions' THEN (
               SELECT count(*) FROM hs_transactions stored
               WHERE stored.src_system = entry.src_system AND src_change_dtm > begin_dtm AND src_change_dtm <= end_dtm
           ) END AS satellite_rows
    FROM (SELECT *, max(end_dtm) OVER (PARTITION BY table_name, src_system ORDER BY begin_dtm, end_dtm
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
          FROM (SELECT *, count(*) AS copies FROM t_loads GROUP BY ALL)) entry"""

_COMPARED_COLUMNS = (
    "clients_bk",
    "categories_bk",
    "company_name",
    "transaction_type",
    "subtype",
    "amount",
    "transaction_dtm",
)
_COLUMN_DIFFS = union(
    f"SELECT id, '{name}', logged.{name}::VARCHAR, held.{name}::VARCHAR FROM pairs WHERE in_source AND in_vault"
    for name in _COMPARED_COLUMNS
)

VAULT_SOURCE_DRIFT = f"""{load_ctes(JUNE)},
    held AS (WITH {", ".join(f"{table} AS (FROM {table}_1)" for table in STORED_TABLES)} {CURRENT_TRANSACTIONS}),
    logged AS (
        SELECT * FROM {keyed_feed_sql()} WHERE id IS NOT NULL AND stamp <= {JUNE}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {descending(CHANGE_ORDER)}) = 1),
    pairs AS MATERIALIZED (
        SELECT id, logged, held, operation IS DISTINCT FROM 'D' AS in_source,
               held.transactions_sk IS NOT NULL AS in_vault
        FROM logged LEFT JOIN held USING (transactions_sk))
    SELECT * FROM (
        SELECT id, 'is_live' AS attribute_name, in_source::VARCHAR AS source_value, in_vault::VARCHAR AS vault_value
        FROM pairs UNION ALL {_COLUMN_DIFFS})
    WHERE source_value IS DISTINCT FROM vault_value"""


def _link_satellite_audit_sql(name: str) -> str:
    link = f"l_transactions_{name}"
    key = f"transactions_{name}_sk"
    match_columns = ("src_system", "src_change_dtm", "src_action_type", "row_hash")
    column_pairs = [
        (f"l.{key}", f"r.{key}"),
        ("l.transactions_sk", "v.transactions_sk"),
    ]
    column_pairs += [(f"r.{column}", f"v.{column}") for column in match_columns]
    join_condition = " AND ".join(
        f"({left} IS NOT DISTINCT FROM {right})" for left, right in column_pairs
    )
    return f"""
    SELECT 'ls_transactions_{name}' AS target, fault, hash_key, src_change_dtm, row_hash, count(*) AS row_count
    FROM (SELECT if({key} IN (SELECT {key} FROM {link}), 'no_version', 'no_link') AS fault, {key} AS hash_key,
                 src_change_dtm, row_hash
          FROM ls_transactions_{name} r WHERE NOT EXISTS (FROM {link} l, hs_transactions v WHERE {join_condition})
          UNION ALL
          SELECT 'not_recorded', transactions_sk, src_change_dtm, row_hash
          FROM hs_transactions v WHERE NOT EXISTS (FROM {link} l, ls_transactions_{name} r WHERE {join_condition}))
    GROUP BY ALL"""


LINK_SATELLITE_AUDIT = union(map(_link_satellite_audit_sql, ("clients", "categories")))
