"""Binary encoding that roughly halves hex digests for shuffles, whose codec can't compress hex digits.

Stored keys aren't necessarily digests, so any string can be packed. The encoding is lossless and preserves
equality and sort order. A packed value has three parts: a 16-byte prefix holding the nearest 32 hex digits,
a marker byte indicating whether the string sorts before, starts with or sorts after those digits, and a
suffix holding whatever can't be recovered from the prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BEFORE, BEGINS, AFTER = "X'00'", "X'01'", "X'02'"


def packed(column: str) -> Column:
    """Encode a string column as binary (17 bytes for an MD5 digest), preserving nulls."""
    text = f"`{column}`"
    raw_bytes = f"CAST(`{column}` AS BINARY)"
    hex_prefix = f"regexp_extract({text}, '^[0-9a-f]*', 0)"
    suffix = f"trim(LEADING '0123456789abcdef' FROM {text})"
    padding = f"CASE WHEN {suffix} < '0' THEN '{'0' * 32}' WHEN {suffix} < 'a' THEN 'a{'0' * 31}' ELSE '{'f' * 32}' END"
    digest_sql = (
        f"concat(unhex(substr({text}, 1, 32)), {BEGINS}, substr({raw_bytes}, 33))"
    )
    fallback_sql = f"concat(unhex(substr({hex_prefix} || {padding}, 1, 32)), IF({suffix} < 'a', {BEFORE}, {AFTER}), {raw_bytes})"
    return expr(f"IF({text} RLIKE '^[0-9a-f]{{32}}', {digest_sql}, {fallback_sql})")


def unpacked(column: str) -> Column:
    """Decode a column encoded by :func:`packed` back to the original string."""
    hex_prefix = f"IF(substr(`{column}`, 17, 1) = {BEGINS}, lower(hex(substr(`{column}`, 1, 16))), '')"
    return expr(f"concat({hex_prefix}, CAST(substr(`{column}`, 18) AS STRING))")


def pack_digests(df: DataFrame, digest_columns: Collection[str]) -> DataFrame:
    """Pack the given digest columns, skipping any that aren't in the DataFrame."""
    return _convert_digests(df, digest_columns, packed)


def unpack_digests(df: DataFrame, digest_columns: Collection[str]) -> DataFrame:
    """Decode the columns packed by :func:`pack_digests`."""
    return _convert_digests(df, digest_columns, unpacked)


def _convert_digests(
    df: DataFrame, digest_columns: Collection[str], convert: Callable[[str], Column]
) -> DataFrame:
    converted = {
        column: convert(column) for column in digest_columns if column in df.columns
    }
    return df.withColumns(converted) if converted else df
