"""The business views in DuckDB SQL, against which the tests check them."""

from vaultwright.operators.sql import (
    CHANGE_WINDOW,
    VERSION_WINDOW,
    CHANGE_ORDER,
    DROP_UNCHANGED,
    VALID_CHANGES,
    LIVE_CHANGES,
    SATELLITE_COLUMNS,
    VERSION_ORDER,
    descending,
    live_versions_sql,
)
from vaultwright.plans.sql import APRIL, JUNE, MAY, load_ctes, high_water_mark_sql

_ATTRIBUTES = ("amount", "transaction_dtm", "type_sk", "company_sk")


def _join_min_values(table: str, key: str, *columns: str) -> str:
    values = ", ".join(f"min({column}) AS {column}" for column in columns)
    return (
        f"LEFT JOIN (SELECT {key}, {values} FROM {table} GROUP BY {key}) USING ({key})"
    )


def _join_latest_link(name: str) -> str:
    return f"""LEFT JOIN (
        SELECT transactions_sk, {name}_sk FROM l_transactions_{name}
        QUALIFY row_number() OVER (PARTITION BY transactions_sk ORDER BY {descending(f"first_load_dtm, {name}_sk")}) = 1
    ) USING (transactions_sk)"""


def _live_versions_as_of(moment: str) -> str:
    return live_versions_sql(
        f"(SELECT * FROM hs_transactions WHERE src_change_dtm <= TIMESTAMP '{moment}')"
    )


CURRENT_TRANSACTIONS = f"""
    SELECT transactions_sk, transactions_bk, clients_bk, categories_bk, company_name, transaction_type, subtype,
           amount, transaction_dtm, src_change_dtm
    FROM {live_versions_sql()} {_join_latest_link("clients")} {_join_latest_link("categories")}
    {_join_min_values("h_transactions", "transactions_sk", "transactions_bk")}
    {_join_min_values("h_clients", "clients_sk", "clients_bk")}
    {_join_min_values("h_categories", "categories_sk", "categories_bk")}
    {_join_min_values("r_companies", "company_sk", "company_name")}
    {_join_min_values("r_transaction_types", "type_sk", "transaction_type", "subtype")}"""


def _join_link_at_version(name: str) -> str:
    return f"""LEFT JOIN (
        SELECT transactions_sk, r.src_system, src_change_dtm, row_hash, count(DISTINCT [{name}_sk]) AS {name},
               CASE WHEN count(DISTINCT [{name}_sk]) = 1 THEN min({name}_sk) END AS {name}_sk
        FROM l_transactions_{name} JOIN ls_transactions_{name} r USING (transactions_{name}_sk) GROUP BY 1, 2, 3, 4
    ) USING (transactions_sk, src_system, src_change_dtm, row_hash)"""


REBUILD_CHANGE_LOG = f"""
    SELECT transactions_sk, transactions_bk, src_system, src_change_dtm, src_action_type, row_hash, clients_bk,
           categories_bk, company_name, transaction_type, subtype, amount, transaction_dtm,
           coalesce(clients = 1 AND categories = 1, false) AS links_resolved,
           row_hash = md5(concat(amount, transaction_dtm, md5(transaction_type), md5(company_name), src_action_type))
               AS hash_verified
    FROM (SELECT DISTINCT * FROM hs_transactions WHERE transactions_sk IS NOT NULL)
    {_join_link_at_version("clients")} {_join_link_at_version("categories")}
    {_join_min_values("h_transactions", "transactions_sk", "transactions_bk")}
    {_join_min_values("h_clients", "clients_sk", "clients_bk")}
    {_join_min_values("h_categories", "categories_sk", "categories_bk")}
    {_join_min_values("r_companies", "company_sk", "company_name")}
    {_join_min_values("r_transaction_types", "type_sk", "transaction_type", "subtype")}"""

TRANSACTIONS_AS_OF = f"""
    SELECT transactions_sk, transactions_bk, src_change_dtm, amount, transaction_dtm, company_name
    FROM {_live_versions_as_of("2024-02-01")}
    {_join_min_values("h_transactions", "transactions_sk", "transactions_bk")}
    {_join_min_values("r_companies", "company_sk", "company_name")}"""

SNAPSHOT_DIFF = f"""
    SELECT transactions_sk,
           CASE WHEN o.row_hash IS NULL THEN 'insert' WHEN n.row_hash IS NULL THEN 'delete' ELSE 'update' END
               AS change_kind,
           {", ".join(f"o.{name} AS old_{name}, n.{name} AS new_{name}" for name in _ATTRIBUTES)}
    FROM {_live_versions_as_of("2024-02-01")} o FULL JOIN {_live_versions_as_of("2024-03-01")} n USING (transactions_sk)
    WHERE change_kind <> 'update' OR {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in _ATTRIBUTES)}"""

SATELLITE_VALIDITY_INTERVALS = f"""
    SELECT transactions_sk, row_number() OVER in_time AS version_no, src_change_dtm AS valid_from,
           lead(src_change_dtm) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
           src_action_type IS NOT DISTINCT FROM 'D' AS is_deleted, row_hash, {", ".join(_ATTRIBUTES)}
    FROM (SELECT * FROM hs_transactions WHERE transactions_sk IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY transactions_sk, src_change_dtm ORDER BY {descending(VERSION_ORDER)}) = 1)
    WINDOW in_time AS (PARTITION BY transactions_sk ORDER BY src_change_dtm)"""

ATTRIBUTE_CHANGE_LOG = f"""
    WITH paired AS (
        SELECT *, [{", ".join(f"{name}::VARCHAR" for name in _ATTRIBUTES)}] AS new_values,
               lag(new_values) OVER {VERSION_WINDOW} AS old_values
        FROM hs_transactions WHERE transactions_sk IS NOT NULL),
    changes AS (
        SELECT *, row_number() OVER {VERSION_WINDOW} AS change_no FROM paired
        WHERE old_values IS NOT NULL AND old_values IS DISTINCT FROM new_values)
    SELECT * FROM (
        SELECT transactions_sk, change_no, src_change_dtm, src_action_type,
               unnest({list(_ATTRIBUTES)}) AS attribute_name, unnest(old_values) AS old_value,
               unnest(new_values) AS new_value
        FROM changes)
    WHERE old_value IS DISTINCT FROM new_value"""

TRANSACTION_LIFECYCLE = f"""
    SELECT id, min(stamp) AS first_stamp, max(stamp) AS last_stamp, count(*) AS version_count,
           first(amount ORDER BY change_no) AS first_amount, last(amount ORDER BY change_no) AS last_amount,
           count(*) FILTER (change_no > 1 AND amount IS DISTINCT FROM amount_before) AS amount_changes,
           count(*) FILTER (deletes) AS delete_count, count(*) FILTER (was_deleted AND NOT deletes) AS return_count,
           epoch_us(min(stamp) FILTER (deletes)) - epoch_us(min(stamp)) AS micros_to_delete,
           NOT last(deletes ORDER BY change_no) AS is_live
    FROM (SELECT *, operation IS NOT DISTINCT FROM 'D' AS deletes, lag(amount) OVER life AS amount_before,
                 lag(deletes) OVER life AS was_deleted
          FROM ({DROP_UNCHANGED}) WHERE id IS NOT NULL WINDOW life AS (PARTITION BY id ORDER BY change_no))
    GROUP BY id"""

LINK_EFFECTIVITY = f"""
    WITH settled AS (
        SELECT *, CASE WHEN operation IS DISTINCT FROM 'D' THEN client_id END AS holder FROM {VALID_CHANGES}
        QUALIFY row_number() OVER (PARTITION BY id, stamp ORDER BY {descending(CHANGE_ORDER)}) = 1),
    handovers AS (SELECT * FROM settled QUALIFY holder IS DISTINCT FROM lag(holder) OVER {CHANGE_WINDOW})
    SELECT id, client_id, transactions_clients_sk, stamp AS valid_from, lead(stamp) OVER {CHANGE_WINDOW} AS valid_to,
           lead(CASE WHEN operation = 'D' THEN 'delete' ELSE 'move' END) OVER {CHANGE_WINDOW} AS closed_by
    FROM handovers QUALIFY holder IS NOT NULL"""


def _value_at_snapshot(table: str, time: str, value: str) -> str:
    return f"""(
        SELECT max({{'at': {time}, 'value': {value}}}) FROM {table} stored
        WHERE stored.transactions_sk = known.transactions_sk AND {time} <= snapshot_dtm)"""


POINT_IN_TIME_TABLE = f"""
    SELECT snapshot_dtm, transactions_sk,
           {_value_at_snapshot("hs_transactions", "src_change_dtm", "row_hash")}['at'] AS version_dtm,
           {_value_at_snapshot("hs_transactions", "src_change_dtm", "row_hash")}['value'] AS row_hash,
           {_value_at_snapshot("l_transactions_clients", "first_load_dtm", "transactions_clients_sk")}['value']
               AS transactions_clients_sk,
           {_value_at_snapshot("l_transactions_categories", "first_load_dtm", "transactions_categories_sk")}['value']
               AS transactions_categories_sk
    FROM (SELECT transactions_sk, min(first_load_dtm) AS since FROM h_transactions
          WHERE transactions_sk IS NOT NULL GROUP BY ALL) known
    JOIN generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-03-04', INTERVAL 7 DAY) mondays(snapshot_dtm)
        ON since <= snapshot_dtm"""

BRIDGE_CLIENT_CATEGORY = """
    SELECT clients_sk, categories_sk, count(*) AS transaction_count,
           min(greatest(a.since, b.since)) AS first_linked_dtm, max(greatest(a.since, b.since)) AS last_linked_dtm
    FROM (SELECT transactions_sk, clients_sk, min(first_load_dtm) AS since FROM l_transactions_clients GROUP BY ALL) a
    JOIN (SELECT transactions_sk, categories_sk, min(first_load_dtm) AS since
          FROM l_transactions_categories GROUP BY ALL) b USING (transactions_sk)
    WHERE clients_sk IS NOT NULL AND categories_sk IS NOT NULL
    GROUP BY ALL"""

CATEGORY_DIMENSION_HISTORY = f"""
    WITH settled AS (
        SELECT *, operation IS NOT DISTINCT FROM 'D' AS gone,
               CASE WHEN NOT gone THEN [name, description, mcc_code] END AS state
        FROM categories_changes WHERE id IS NOT NULL AND stamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, stamp ORDER BY {descending("gone, name, description, mcc_code")}) = 1),
    turns AS (SELECT * FROM settled QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY stamp))
    SELECT id AS category_id, stamp AS valid_from, lead(stamp) OVER (PARTITION BY id ORDER BY stamp) AS valid_to,
           name, description, mcc_code
    FROM turns QUALIFY NOT gone"""

CHANGES_WITH_CATEGORY_AS_OF = f"""
    WITH periods AS MATERIALIZED ({CATEGORY_DIMENSION_HISTORY})
    SELECT id, stamp, operation, amount, product_category, name AS category_name, mcc_code,
           CASE WHEN product_category IS NULL OR stamp IS NULL THEN 'no_key' WHEN valid_from IS NOT NULL THEN 'matched'
                WHEN born IS NULL THEN 'unknown' WHEN stamp < born THEN 'early' ELSE 'deleted' END AS match_status
    FROM transactions_changes
    LEFT JOIN (SELECT category_id AS product_category, min(valid_from) AS born FROM periods GROUP BY ALL)
        USING (product_category)
    LEFT JOIN periods
        ON category_id = product_category AND valid_from <= stamp AND stamp < coalesce(valid_to, 'infinity')"""

TYPE_TOTALS_AFTER_LOAD = f"""{load_ctes(JUNE)}
    SELECT CASE grouping(transaction_type, subtype) WHEN 0 THEN 'subtype' WHEN 1 THEN 'type' ELSE 'all' END
               AS total_level,
           transaction_type, subtype, count(*) AS transaction_count, coalesce(sum(amount), 0)::BIGINT AS amount_sum
    FROM {live_versions_sql("hs_transactions_1")} LEFT JOIN r_transaction_types_1 USING (type_sk)
    GROUP BY ROLLUP (transaction_type, subtype)"""

TOP_COMPANIES_PER_CATEGORY = f"""
    SELECT categories_bk,
           row_number() OVER (PARTITION BY categories_bk ORDER BY amount_sum DESC, company_name)::INT AS company_rank,
           company_name, transaction_count, client_count, amount_sum
    FROM (SELECT categories_bk, company_name, count(*) AS transaction_count,
                 count(DISTINCT clients_bk) AS client_count, coalesce(sum(amount), 0)::BIGINT AS amount_sum
          FROM ({CURRENT_TRANSACTIONS}) WHERE categories_bk IS NOT NULL AND company_name IS NOT NULL GROUP BY ALL)
    QUALIFY company_rank <= 5"""

CLIENT_RUNNING_BALANCE = f"""
    WITH valued AS (
        SELECT *, stamp::DATE AS change_day,
               CASE WHEN operation = 'D' THEN 0 ELSE coalesce(amount::BIGINT, 0) END AS worth
        FROM {VALID_CHANGES}),
    postings AS (
        SELECT client_id, change_day, worth FROM valued
        UNION ALL SELECT lag(client_id) OVER {CHANGE_WINDOW}, change_day, -lag(worth) OVER {CHANGE_WINDOW} FROM valued)
    SELECT client_id, change_day, sum(worth)::BIGINT AS net_change,
           sum(sum(worth)) OVER (PARTITION BY client_id ORDER BY change_day)::BIGINT AS balance
    FROM postings WHERE client_id IS NOT NULL GROUP BY client_id, change_day HAVING sum(worth) <> 0"""

RESTATED_DAILY_TOTALS = f"""
    WITH at_close AS (
        SELECT * FROM hs_transactions
        JOIN (SELECT DISTINCT transactions_sk, transaction_dtm::DATE AS business_day FROM hs_transactions)
            USING (transactions_sk)
        WHERE src_change_dtm <= business_day + INTERVAL 1 DAY
        QUALIFY row_number() OVER (
            PARTITION BY transactions_sk, business_day ORDER BY {descending(VERSION_ORDER)}) = 1),
    states AS (
        SELECT business_day, amount, true AS reported FROM at_close
        WHERE src_action_type IS DISTINCT FROM 'D' AND transaction_dtm::DATE = business_day
        UNION ALL SELECT transaction_dtm::DATE, amount, false FROM {live_versions_sql()} WHERE transaction_dtm IS NOT NULL)
    SELECT business_day, count(*) FILTER (reported) AS reported_count,
           coalesce(sum(amount) FILTER (reported), 0)::BIGINT AS reported_sum,
           count(*) FILTER (NOT reported) AS final_count,
           coalesce(sum(amount) FILTER (NOT reported), 0)::BIGINT AS final_sum, final_sum - reported_sum AS restatement
    FROM states GROUP BY business_day"""


def _upsert_ctes(n: int, begin: str, end: str) -> str:
    return f"""last_{n} AS MATERIALIZED (
        SELECT {SATELLITE_COLUMNS} FROM {VALID_CHANGES} WHERE stamp > {begin} AND stamp <= {end}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {descending(CHANGE_ORDER)}) = 1),
    upserts_{n} AS (SELECT * FROM last_{n} WHERE src_action_type IS DISTINCT FROM 'D'),
    state_{n} AS MATERIALIZED (
        SELECT * FROM state_{n - 1} ANTI JOIN last_{n} USING (transactions_sk)
        UNION ALL SELECT * FROM state_{n - 1} SEMI JOIN upserts_{n} USING (transactions_sk, row_hash)
        UNION ALL SELECT * FROM upserts_{n} ANTI JOIN state_{n - 1} USING (transactions_sk, row_hash))"""


CURRENT_STATE_UPSERT = f"""
    WITH state_0 AS {live_versions_sql()}, {_upsert_ctes(1, high_water_mark_sql(), APRIL)}, {_upsert_ctes(2, APRIL, MAY)}, {_upsert_ctes(3, MAY, JUNE)}
    SELECT * FROM state_3"""

DAILY_TOTALS_MERGE = f"""
    SELECT "date"::DATE AS business_day, product_category, count(*) AS transaction_count,
           coalesce(sum(amount), 0)::BIGINT AS amount_sum
    FROM {LIVE_CHANGES} GROUP BY ALL"""
