"""String cleaning and casting for feed data. Failed casts return null instead of raising."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, ltrim, nullif, when

from macroloom.functions.literals import as_column
from macroloom.functions.measures import finite_or_null

_WHITESPACE = " \t\n\r\f\v"
# Casting to double also accepts Java literals ('1d', '1f', '0x1p3'). These letters identify them.
_LITERAL_LETTERS = "dDfFxX"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(_WHITESPACE))


def unquoted(text: Column | str) -> Column:
    """Trim whitespace, then strip the quotes that spreadsheets put around numeric codes."""
    return btrim(trim_whitespace(text), lit("'\""))


def unpadded(code: Column | str) -> Column:
    """Strip leading zeros from a numeric code."""
    return ltrim(code, lit("0"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def integer(text: Column | str) -> Column:
    """Parse digits as an int, allowing an optional sign and padding."""
    return as_column(text).try_cast("int")


def finite_number(text: Column | str) -> Column:
    """Parse a decimal number as a finite double, allowing an optional exponent and padding."""
    column = as_column(text)
    is_java_literal = reduce(or_, map(column.contains, _LITERAL_LETTERS))
    return finite_or_null(when(~is_java_literal, column).try_cast("double"))
