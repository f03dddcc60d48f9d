"""Arithmetic expressions for amounts. Division by null or zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from macroloom.functions.literals import as_column

MONEY_DECIMALS = 4
INDEX_DECIMALS = 2

# For scaled values up to this magnitude, floating-point error is far below the tie margin.
_EXACT_UNITS = 1e12
_TIE_MARGIN = 0.001


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the operand only once.
    return nanvl(value + value * 0, lit(None))


def positive_or_null(value: Column | str) -> Column:
    """Replace zero and negative values with null."""
    column = as_column(value)
    return when(column > 0, column)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, giving the same result as ``F.round`` in an eighth of the time.

    ``F.round`` converts every double to a decimal. Only values close to a tie need that.
    """
    scale = 10.0**decimals
    units = rint(value * scale)
    use_fast_path = (F.abs(value * scale - units) < 0.5 - _TIE_MARGIN) & (
        F.abs(units) < _EXACT_UNITS
    )
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, units / scale + 0.0).otherwise(F.round(value, decimals))


def percent_of(amount: Column | str, base: Column | str) -> Column:
    """Return ``amount`` as an unrounded percentage of ``base``."""
    return try_divide(amount, base) * 100


def index_value(amount: Column | str, base: Column | str) -> Column:
    """Return ``amount`` as an index (``base`` = 100), rounded to published precision."""
    return round_half_up(percent_of(amount, base), INDEX_DECIMALS)


def convert_to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Convert ``amount`` to USD at published precision. ``rate`` is in local units per dollar."""
    return round_half_up(try_divide(amount, rate), MONEY_DECIMALS)


def apply_redenominations(amount: Column, year: Column, events: Column) -> Column:
    """Divide ``amount`` by the factor of each redenomination after ``year``, oldest first."""

    def apply_event(acc: Column, event: Column) -> Column:
        return when(year < event["switch_year"], acc / event["factor"]).otherwise(acc)

    return coalesce(aggregate(events, amount, apply_event), amount)
