"""Column expressions for parsing JSON and CSV documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# RFC 4180 fields and records. The quantifiers are possessive, so matching never backtracks.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
CSV_RECORD_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_json_fragment(text: Column, schema: str) -> Column:
    """Parse a fragment of a valid JSON document with ``schema``. Mistyped fields become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_document(body: Column, schema: str) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one valid JSON value."""
    # Spark stops after the first value. Wrapping the body in an array makes trailing text an error.
    wrapped = parse_json_fragment(
        concat(lit("["), body, lit(",null]")), f"array<{schema}>"
    )
    # The index is out of range unless there are two values. A CASE would parse the body twice.
    return get(wrapped, 2 - size(wrapped))


def split_csv_records(body: Column) -> Column:
    """Split CSV text into non-blank records. A line break inside quotes does not end a record."""
    start = body.startswith(_BYTE_ORDER_MARK).cast("int") + 1
    return regexp_extract_all(substr(body, start), lit(CSV_RECORD_PATTERN), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def csv_value(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    inner = regexp_replace(field, rf'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
