"""Helpers for converting small Python values to column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, from_json, lit, try_element_at


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a nested value as a single literal; ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value)), schema)


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key)
