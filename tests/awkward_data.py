"""Generators for a small dataset dense in edge cases. All data, including malformed lines, is synthetic.

One hot transaction id accounts for a third of the rows; null ids and duplicates of one row make up much of the rest.
Timestamps tie, land on window boundaries and fall into a DST gap. Every nullable column contains frequent nulls.
"""

import csv
import hashlib
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from vaultwright.plans.ledger import LEDGER
from vaultwright.plans.transactions import LINK_HISTORIES, TRANSACTIONS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

WATERMARK = datetime(2024, 3, 1, 0, 0, 25, 700)
WINDOW_BOUNDS = [
    WATERMARK,
    datetime(2024, 3, 10, 2, 30),
    *(datetime(2024, month, 1) for month in (4, 5, 6)),
]
STORED_WINDOW_BOUNDS = [
    datetime(2024, 1, 8),
    datetime(2024, 2, 1),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
    WATERMARK,
]
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=24),
]

OPERATIONS = ["I", "I", "U", "U", "U", "U", "D", "D", None, "", "u", "DEL"]
COMPANIES = [
    "Acme",
    "Acme",
    "acme ",
    "",
    None,
    'Quote "and", comma',
    "Café",
    "Café",
    "Ａ",
    "\U0001f600",
]
COLLIDING_TYPE_PAIRS = [
    ("ab", "c"),
    ("a", "bc"),
    ("a", None),
    (None, "a"),
    (None, None),
    ("", ""),
]
TYPE_PAIRS = [("debit", "card"), ("debit", "online"), *COLLIDING_TYPE_PAIRS]
AMOUNTS = [100, 100, 100, -50, 0, None, 2**31 - 1, -(2**31)]
DATES = [
    datetime(2024, 1, 31, 10),
    datetime(2024, 3, 10, 2, 30, 0, 120000),
    datetime(1969, 12, 31, 23, 59, 59, 5),
    None,
]

HOT_ID = 7


def write_rows(path, table, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, tables):
    for table, rows in tables:
        write_rows(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def md5(value):
    return None if value is None else hashlib.md5(as_text(value).encode()).hexdigest()


def as_text(value):
    return (
        str(value).rstrip("0")
        if isinstance(value, datetime) and value.microsecond
        else str(value)
    )


def concat_non_null(*values):
    return "".join(as_text(value) for value in values if value is not None)


def compute_vault_columns(change, src_system="PG"):
    """Compute all Data Vault columns for a change record in plain Python, without Spark."""
    row = {
        **change,
        "src_system": src_system,
        "src_change_dtm": change["stamp"],
        "first_load_dtm": change["stamp"],
        "src_action_type": change["operation"],
        "transaction_dtm": change["date"],
        "company_name": change["product_company"],
        "company_sk": md5(change["product_company"]),
        "type_sk": md5(concat_non_null(change["transaction_type"], change["subtype"])),
    }
    for hub, column in (
        ("transactions", "id"),
        ("clients", "client_id"),
        ("categories", "product_category"),
    ):
        row[f"{hub}_sk"] = md5(change[column])
        row[f"{hub}_bk"] = None if change[column] is None else str(change[column])
        row[f"transactions_{hub}_sk"] = md5(
            concat_non_null(row["transactions_sk"], row[f"{hub}_sk"])
        )
    hash_inputs = (
        change["amount"],
        change["date"],
        md5(change["transaction_type"]),
        row["company_sk"],
        change["operation"],
    )
    return {**row, "row_hash": md5(concat_non_null(*hash_inputs))}


def _random_timestamp(rng, bounds):
    if rng.random() < 0.3:
        return rng.choice(bounds) + rng.choice(BOUNDARY_OFFSETS)
    return min(bounds) + timedelta(
        hours=rng.randrange(-24 * 10, 24 * ((max(bounds) - min(bounds)).days + 2), 6)
    )


def _generate_changes(rng, count, bounds, ids):
    latest_by_key, changes = {}, []
    for timestamp in sorted(_random_timestamp(rng, bounds) for _ in range(count)):
        key = rng.choices([HOT_ID, None, rng.choice(ids)], [7, 4, 9])[0]
        type_pair = rng.choice(TYPE_PAIRS)
        new_values = {
            "operation": rng.choice(OPERATIONS),
            "client_id": rng.choice([1, 1, None, key, rng.randrange(30)]),
            "product_category": rng.choice([1, 1, None, rng.randrange(12)]),
            "product_company": rng.choice(COMPANIES),
            "amount": rng.choice(AMOUNTS),
            "date": rng.choice([*DATES, timestamp]),
            "transaction_type": type_pair[0],
            "subtype": type_pair[1],
        }
        updates = {
            name: value
            for name, value in new_values.items()
            if rng.random() < (0.5 if name == "operation" else 0.15)
        }
        latest_by_key[key] = {
            **latest_by_key.get(key, new_values),
            **updates,
            "id": key,
            "stamp": timestamp,
        }
        changes += [latest_by_key[key]] * rng.choice([1, 1, 1, 1, 2])
    return changes + [
        next(change for change in changes[count // 3 :] if change["id"] == HOT_ID)
    ] * (count // 6)


def generate_change_feed(rng):
    delays = [
        timedelta(0),
        timedelta(seconds=-3),
        timedelta(hours=1),
        timedelta(days=3),
        timedelta(days=20),
    ]
    rows = [
        {
            **change,
            "arrived_at": change["stamp"] + rng.choice(delays),
            "stamp": None if rng.random() < 0.02 else change["stamp"],
        }
        for change in _generate_changes(rng, 600, WINDOW_BOUNDS, range(-5, 90))
    ]
    return rng.sample(rows, len(rows))


def _generate_vault_tables(rng, change_feed):
    changes = _generate_changes(rng, 240, STORED_WINDOW_BOUNDS, range(40))
    # Make some stored versions match the first change that the next load will process.
    pending = sorted(
        (row for row in change_feed if row["stamp"] and row["stamp"] > WATERMARK),
        key=lambda row: row["stamp"],
    )
    first_change_by_id = {
        row["id"]: row
        for row in reversed(pending)
        if row["id"] in (None, HOT_ID, *range(10, 25))
    }
    changes += [
        {**row, "stamp": datetime(2024, 3, 4)} for row in first_change_by_id.values()
    ]
    rows = [
        compute_vault_columns(change, rng.choice(["PG", "PG", "PG", "POS"]))
        for change in changes
    ]
    for target in TRANSACTIONS.targets:
        table = TRANSACTIONS.table(target)
        missing_keys = set(
            rng.sample(
                sorted({row[target.key] for row in rows} - {None, md5(HOT_ID)}), 3
            )
        )
        target_rows = [row for row in rows if row[target.key] not in missing_keys]
        if target.name == "r_transaction_types":
            yield table, {row[target.key]: row for row in target_rows}.values()
        elif target in (*TRANSACTIONS.hubs, *TRANSACTIONS.references):
            modified_rows = [
                {**row, table.columns[1]: rng.choice([None, "edited"])}
                for row in rng.sample(target_rows, 4)
            ]
            yield table, rng.sample(target_rows, len(target_rows) // 2) + modified_rows
        elif target in LINK_HISTORIES:
            yield table, target_rows[5:] + [
                {**row, "src_action_type": "?"} for row in target_rows[::40]
            ]
        else:
            yield table, target_rows


def _build_ledger_rows():
    bounds = [datetime(1900, 1, 1), *STORED_WINDOW_BOUNDS]
    windows = [
        *zip(bounds, bounds[1:]),
        (bounds[1], bounds[2]),
        (bounds[1], bounds[3]),
        (bounds[3], bounds[2]),
        (bounds[2], bounds[2]),
    ]
    entries = [("hs_transactions", "PG", *window) for window in windows]
    entries += [
        ("hs_transactions", "POS", bounds[0], bounds[1]),
        ("hs_transactions", "POS", bounds[3], datetime(2024, 3, 9)),
    ]
    entries += [
        ("hs_transactions", "pg", bounds[0], WINDOW_BOUNDS[2]),
        ("hs_other", "PG", bounds[1], WINDOW_BOUNDS[3]),
    ]
    return [dict(zip(LEDGER.columns, entry, strict=True)) for entry in entries]


def _generate_categories(rng):
    return [
        {
            "operation": rng.choice(OPERATIONS),
            "stamp": (
                None if rng.random() < 0.03 else _random_timestamp(rng, WINDOW_BOUNDS)
            ),
            "id": rng.choice([1, 1, None, 99, rng.randrange(10), rng.randrange(10)]),
            "name": rng.choice(["Food", "Food", "Food", "food", "", None]),
            "description": rng.choice(["two\nlines", "two\nlines", None]),
            "mcc_code": rng.choice(["0042", "0042", "0042", "0042 ", None]),
        }
        for _ in range(200)
    ] + [{"operation": "D", "stamp": WATERMARK, "id": 11}]


def _generate_events(rng):
    timestamps = [
        None,
        datetime(1850, 1, 1),
        *(datetime(2024, 1, day) for day in range(10, 22)),
    ]
    return [
        {
            "event_id": rng.randrange(20),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([1, None, rng.randrange(20)]),
            "event_type": rng.choice(["view", "view", "View", "", None]),
        }
        for _ in range(200)
    ]
