"""Column expressions for business keys, hash keys and change-detection hashes.

Values are cast to strings before hashing: integers in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss``
plus any fractional seconds without trailing zeros. Nothing is trimmed, case-folded or normalised.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr

MD5, SHA256 = "md5", "sha256"

# SQL templates that compute the lower-case hex digest of a string.
DIGEST_SQL_TEMPLATES = {MD5: "md5({})", SHA256: "sha2({}, 256)"}


def as_text(column: str) -> Column:
    """Cast a column to string, the form used for business keys."""
    return expr(_cast_to_string_sql(column))


def hash_key(column: str, digest: str = MD5) -> Column:
    """Hash a single column, preserving nulls."""
    return expr(DIGEST_SQL_TEMPLATES[digest].format(_cast_to_string_sql(column)))


def composite_key(
    *columns: str,
    delimited: bool = False,
    prehashed: Collection[str] = (),
    digest: str = MD5,
) -> Column:
    """Hash several columns into a non-null key, first replacing each ``prehashed`` column with its MD5.

    Existing vaults concatenate values with no delimiter and skip nulls, so ('ab', 'c') and ('a', 'bc') collide.
    ``delimited`` length-prefixes each value and marks nulls, so distinct tuples never share a hash input.
    """
    parts = [
        (
            f"md5({_cast_to_string_sql(column)})"
            if column in prehashed
            else _cast_to_string_sql(column)
        )
        for column in columns
    ]
    if delimited:
        parts = [
            f"coalesce(concat(length({part}), ':', {part}), '-')" for part in parts
        ]
    return expr(
        DIGEST_SQL_TEMPLATES[digest].format(f"concat_ws('', {', '.join(parts)})")
    )


def _cast_to_string_sql(column: str) -> str:
    return f"CAST(`{column}` AS STRING)"
