"""Thirteen change records for two daily load windows, with expected outcomes worked out by hand."""

from datetime import datetime

from tests.support import change

FIRST_END = datetime(2024, 1, 2)
SECOND_END = datetime(2024, 1, 3)


def at(day, hour, second=0):
    return datetime(2024, 1, day, hour, 0, second)


_NULL_COMPANY_FIELDS = {
    "id": 2,
    "product_category": 2,
    "product_company": None,
    "amount": 50,
}
_BOLT_FIELDS = {
    "id": 3,
    "product_company": "Bolt",
    "transaction_type": "ab",
    "subtype": "c",
}
_COLLIDING_FIELDS = {
    "id": 4,
    "product_company": "Bolt",
    "transaction_type": "a",
    "subtype": "bc",
    "product_category": 2,
}

CHANGES = [
    change(operation="I", stamp=at(1, 9)),
    change(stamp=at(1, 10)),  # kept, because the operation is part of the row hash
    change(stamp=at(1, 11)),  # duplicate of the previous change
    change(operation="I", stamp=at(1, 9), **_NULL_COMPANY_FIELDS),
    change(operation="I", stamp=at(1, 9), client_id=11, amount=70, **_BOLT_FIELDS),
    change(
        stamp=FIRST_END, client_id=11, amount=80, **_BOLT_FIELDS
    ),  # in the first window, whose end is inclusive
    change(stamp=at(2, 9)),  # duplicate of the stored version
    change(stamp=at(2, 10), amount=150),
    change(
        stamp=at(2, 11)
    ),  # also matches the stored version, but isn't the first row for its key
    change(operation="D", stamp=at(2, 9), **_NULL_COMPANY_FIELDS),
    change(
        stamp=at(2, 9), client_id=12, amount=80, **_BOLT_FIELDS
    ),  # dropped, because client_id isn't tracked
    change(
        operation="I", stamp=at(2, 9), client_id=None, amount=None, **_COLLIDING_FIELDS
    ),
    change(
        operation="I", stamp=at(3, 0, second=1), id=5, client_id=13, amount=10
    ),  # after both windows
]
