"""Built-in Data Vault model for payment transactions and their clients, categories, merchants and types."""

from __future__ import annotations

from vaultwright.model import (
    ACTION,
    FIRST_LOAD,
    SRC_SYSTEM,
    Hub,
    Link,
    Reference,
    Satellite,
    VaultModel,
)
from vaultwright.sources.tables import Table

# Source systems: the transaction database and the point-of-sale exports.
DATABASE_SOURCE = "PG"
EXPORT_SOURCE = "POS"

TRANSACTION_FEED = Table(
    "transactions_changes",
    {
        "operation": "string",
        "stamp": "timestamp_ntz",
        "id": "bigint",
        "client_id": "bigint",
        "product_category": "bigint",
        "product_company": "string",
        "subtype": "string",
        "amount": "int",
        "date": "timestamp_ntz",
        "transaction_type": "string",
    },
    rarely_repeated=("stamp", "id", "date"),
)

# The transaction feed plus each row's arrival time, i.e. when it became visible to readers.
DELIVERED_FEED = TRANSACTION_FEED.plus(arrived_at="timestamp_ntz")

CATEGORY_FEED = Table(
    "categories_changes",
    {
        "operation": "string",
        "stamp": "timestamp_ntz",
        "id": "bigint",
        "name": "string",
        "description": "string",
        "mcc_code": "string",
    },
)

TRANSACTION_HUB = Hub(
    "h_transactions", "transactions_sk", "transactions_bk", source="id"
)
CLIENT_HUB = Hub("h_clients", "clients_sk", "clients_bk", source="client_id")
CATEGORY_HUB = Hub(
    "h_categories", "categories_sk", "categories_bk", source="product_category"
)

CLIENT_LINK = Link(
    "l_transactions_clients",
    "transactions_clients_sk",
    (TRANSACTION_HUB.key, CLIENT_HUB.key),
)
CATEGORY_LINK = Link(
    "l_transactions_categories",
    "transactions_categories_sk",
    (TRANSACTION_HUB.key, CATEGORY_HUB.key),
)

TYPES = Reference(
    "r_transaction_types",
    "type_sk",
    hashed=("transaction_type", "subtype"),
    attributes=("subtype", "transaction_type"),
)
COMPANIES = Reference(
    "r_companies", "company_sk", hashed=("company_name",), attributes=("company_name",)
)

HISTORY = Satellite(
    "hs_transactions",
    TRANSACTION_HUB.key,
    ("amount", "transaction_dtm", TYPES.key, COMPANIES.key),
)
LINK_HISTORIES = (
    Satellite("ls_transactions_clients", CLIENT_LINK.key),
    Satellite("ls_transactions_categories", CATEGORY_LINK.key),
)

# Client, category and subtype aren't tracked, so change detection ignores updates to only those columns.
TRANSACTIONS = VaultModel(
    name=HISTORY.name,
    feed=TRANSACTION_FEED,
    mapped_stage="m_transactions",
    change_time="stamp",
    action="operation",
    renames={"date": "transaction_dtm", "product_company": "company_name"},
    hubs=(TRANSACTION_HUB, CLIENT_HUB, CATEGORY_HUB),
    links=(CLIENT_LINK, CATEGORY_LINK),
    references=(TYPES, COMPANIES),
    satellites=(HISTORY, *LINK_HISTORIES),
    tracked=("amount", "transaction_dtm", "transaction_type", COMPANIES.key, ACTION),
    prehashed=("transaction_type",),
)

HISTORY_TABLE = TRANSACTIONS.table(HISTORY)

# Common column names for unioning all hubs or all links.
HUB_COLUMNS = ("hub_sk", "hub_bk", SRC_SYSTEM, FIRST_LOAD)
LINK_COLUMNS = ("link_sk", TRANSACTION_HUB.key, "other_sk", SRC_SYSTEM, FIRST_LOAD)

# The category model shares its hub with the transaction model and has its own history satellite.
CATEGORIES = VaultModel(
    name="hs_categories",
    feed=CATEGORY_FEED,
    mapped_stage="m_categories",
    change_time="stamp",
    action="operation",
    hubs=(
        Hub(
            CATEGORY_HUB.name,
            CATEGORY_HUB.key,
            CATEGORY_HUB.business_key,
            source="id",
            skip_null_keys=True,
        ),
    ),
    satellites=(
        Satellite(
            "hs_categories", CATEGORY_HUB.key, ("name", "description", "mcc_code")
        ),
    ),
    tracked=("name", "description", "mcc_code", ACTION),
)
