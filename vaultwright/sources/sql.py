"""DuckDB SQL reference implementations of the export ingestion queries, used by the tests."""

from vaultwright.plans.transactions import TRANSACTION_FEED

_INTEGER_PATTERN = "-?[0-9]+"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TYPE_FORMATS = {
    "int": ("INTEGER", _INTEGER_PATTERN),
    "bigint": ("BIGINT", _INTEGER_PATTERN),
    "timestamp_ntz": ("TIMESTAMP", _TIMESTAMP_PATTERN),
}
_COLUMN_FORMATS = {
    name: _TYPE_FORMATS.get(data_type, ("VARCHAR", "(?s).*"))
    for name, data_type in TRANSACTION_FEED.types.items()
}
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _validate_and_cast_sql(source_query: str) -> str:
    """Build SQL that derives ``is_valid`` and typed values from each line's ``well_formed`` flag and string values."""
    type_checks = " AND ".join(
        f"""("{name}" IS NULL OR regexp_full_match("{name}", '{pattern}') AND try_cast("{name}" AS {data_type}) IS NOT NULL)"""
        for name, (data_type, pattern) in _COLUMN_FORMATS.items()
    )
    cast_exprs = ", ".join(
        f'CASE WHEN is_valid THEN try_cast("{name}" AS {data_type}) END AS "{name}"'
        for name, (data_type, _) in _COLUMN_FORMATS.items()
    )
    return f"SELECT line_id, is_valid, {cast_exprs} FROM (SELECT *, well_formed AND {type_checks} AS is_valid FROM ({source_query}))"


_CSV_VALUES = ", ".join(
    f"""nullif(replace(regexp_replace(fields[{position}], '(?s)^"(.*)"$', '\\1'), '""', '"'), '') AS "{name}" """
    for position, name in enumerate(_COLUMN_FORMATS, start=1)
)

SCAN_CSV_CHANGES = _validate_and_cast_sql(
    f"""
    SELECT line_id, regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{9}}') AS well_formed, {_CSV_VALUES}
    FROM (SELECT *, regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1) AS fields FROM change_lines
          WHERE ends_with(file_name, '.csv') AND raw_line NOT IN ('', '{",".join(_COLUMN_FORMATS)}'))"""
)

_JSON_VALUES = ", ".join(
    f"""json_extract_string(record, '$.{name}') AS "{name}" """
    for name in _COLUMN_FORMATS
)
_JSON_INTEGER_CHECKS = " AND ".join(
    f"coalesce(json_type(record, '$.{name}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')"
    for name, (_, pattern) in _COLUMN_FORMATS.items()
    if pattern == _INTEGER_PATTERN
)

SCAN_JSON_CHANGES = _validate_and_cast_sql(f"""
    SELECT line_id, json_type(record) = 'OBJECT' AND {_JSON_INTEGER_CHECKS} AS well_formed, {_JSON_VALUES}
    FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line ELSE 'null' END AS record FROM change_lines
          WHERE ends_with(file_name, '.jsonl') AND raw_line <> '')""")
