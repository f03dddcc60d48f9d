"""Display labels for indicators and countries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit

from macroloom.functions.literals import map_lookup
from macroloom.functions.text import null_to_empty, empty_to_null
from macroloom.model import LABELS


def indicator_label(indicator: Column | str = "indicator_type") -> Column:
    """Return the indicator's label, or null if the indicator is unknown."""
    return map_lookup(indicator, LABELS)


def indicator_caption(indicator: Column | str = "indicator_type") -> Column:
    """Return the label shown in lists, falling back to the raw value for unknown indicators."""
    return coalesce(indicator_label(indicator), indicator)


def country_label(
    code: Column | str = "country_code", name: Column | str = "country_name"
) -> Column:
    """Format the country code and name for pickers and legends."""
    return concat(code, lit(" — "), null_to_empty(name))


def display_name(name: Column | str = "country_name") -> Column:
    """Aggregate to the minimum non-empty name, or '', so the result is independent of row order."""
    return null_to_empty(F.min(empty_to_null(name)))
