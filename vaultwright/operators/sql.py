"""DuckDB SQL reference implementations of the load operators, used to verify them in tests.

The functions return subqueries that are reused by the SQL in other packages.
"""

FEED_COLUMNS = 'operation, stamp, id, client_id, product_category, product_company, subtype, amount, "date", transaction_type'
SATELLITE_COLUMNS = (
    "transactions_sk, src_system, src_change_dtm, src_action_type, row_hash, "
    "amount, transaction_dtm, type_sk, company_sk"
)
MAPPED_COLUMNS = (
    "transactions_sk, transactions_bk, src_system, src_change_dtm, src_action_type, row_hash, "
    "clients_sk, clients_bk, categories_sk, categories_bk, transactions_clients_sk, transactions_categories_sk, "
    "amount, transaction_dtm, type_sk, transaction_type, subtype, company_sk, company_name"
)


def ascending(columns: str) -> str:
    return ", ".join(f"{column} ASC NULLS FIRST" for column in columns.split(", "))


def descending(columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split(", "))


CHANGE_ORDER = f"stamp, row_hash, {FEED_COLUMNS}"
VERSION_ORDER = f"src_change_dtm, row_hash, {SATELLITE_COLUMNS}"
CHANGE_WINDOW = f"(PARTITION BY id ORDER BY {ascending(CHANGE_ORDER)})"
VERSION_WINDOW = f"(PARTITION BY transactions_sk ORDER BY {ascending(VERSION_ORDER)})"


def keyed_feed_sql(feed: str = "transactions_changes", src_system: str = "PG") -> str:
    """Build a subquery that adds all derived vault columns to a feed's rows."""
    return f"""(
        SELECT *,
               md5(concat(transactions_sk, clients_sk)) AS transactions_clients_sk,
               md5(concat(transactions_sk, categories_sk)) AS transactions_categories_sk,
               md5(concat(amount, transaction_dtm, md5(transaction_type), company_sk, src_action_type)) AS row_hash
        FROM (SELECT *, '{src_system}' AS src_system, stamp AS src_change_dtm, operation AS src_action_type,
                     "date" AS transaction_dtm, product_company AS company_name, md5(company_name) AS company_sk,
                     CAST(id AS VARCHAR) AS transactions_bk, md5(transactions_bk) AS transactions_sk,
                     CAST(client_id AS VARCHAR) AS clients_bk, md5(clients_bk) AS clients_sk,
                     CAST(product_category AS VARCHAR) AS categories_bk, md5(categories_bk) AS categories_sk,
                     md5(concat(transaction_type, subtype)) AS type_sk
              FROM {feed}))"""


def latest_versions_sql(relation: str = "hs_transactions") -> str:
    """Build a subquery for the latest satellite row per key."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY {descending(VERSION_ORDER)}) = 1)"""


def live_versions_sql(relation: str = "hs_transactions") -> str:
    """Build a subquery for the latest satellite row of each non-deleted transaction."""
    return f"(SELECT * FROM {latest_versions_sql(relation)} WHERE transactions_sk IS NOT NULL AND src_action_type IS DISTINCT FROM 'D')"


def changed_rows_sql(relation: str) -> str:
    """Build a subquery for keyed rows whose hash differs from the previous row's, including that previous hash."""
    return f"""(
        SELECT *, lag(row_hash) OVER {CHANGE_WINDOW} AS hash_before FROM {relation}
        QUALIFY row_hash IS DISTINCT FROM hash_before)"""


VALID_CHANGES = (
    f"(SELECT * FROM {keyed_feed_sql()} WHERE id IS NOT NULL AND stamp IS NOT NULL)"
)

LIVE_CHANGES = f"""(
    SELECT * FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {descending(CHANGE_ORDER)}) = 1
        AND operation IS DISTINCT FROM 'D')"""

MAP_CHANGES = f"SELECT {MAPPED_COLUMNS} FROM {keyed_feed_sql()}"

DROP_UNCHANGED = f"""
    SELECT id, row_number() OVER {CHANGE_WINDOW} AS change_no, stamp, operation, client_id, amount, row_hash,
           coalesce(hash_before, '0') AS prev_row_hash
    FROM {changed_rows_sql(f"{keyed_feed_sql()} WHERE stamp IS NOT NULL")}"""

CHANGES_ALL_ATTRIBUTES = f"""
    WITH imaged AS (
        SELECT *, [operation, client_id::VARCHAR, product_category::VARCHAR, product_company, subtype,
                   amount::VARCHAR, "date"::VARCHAR, transaction_type] AS image
        FROM transactions_changes WHERE id IS NOT NULL AND stamp IS NOT NULL),
    kept AS (
        SELECT * FROM imaged
        QUALIFY image IS DISTINCT FROM
            lag(image) OVER (PARTITION BY id ORDER BY {ascending(f"stamp, arrived_at, {FEED_COLUMNS}")}))
    SELECT {FEED_COLUMNS},
           row_number() OVER (PARTITION BY id ORDER BY {ascending(f"stamp, arrived_at, {FEED_COLUMNS}")}) AS change_no,
           md5(array_to_string([coalesce(length(part) || ':' || part, '-') FOR part IN image], '')) AS row_hash
    FROM kept"""

LATEST_VERSION = f"""
    SELECT {SATELLITE_COLUMNS}, version_count
    FROM {latest_versions_sql("(SELECT *, count(*) OVER (PARTITION BY transactions_sk) AS version_count FROM hs_transactions)")}"""

VERSION_RANK = f"""
    SELECT *, row_number() OVER (PARTITION BY transactions_sk ORDER BY {descending(VERSION_ORDER)}) AS version_rank
    FROM (SELECT DISTINCT * FROM hs_transactions WHERE transactions_sk IS NOT NULL)"""
