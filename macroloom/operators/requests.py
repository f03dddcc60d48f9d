"""Helpers for filtering, validating and expanding user requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    size,
    transform,
    upper,
)

from macroloom.model import MAX_COMPARED_COUNTRIES
from macroloom.operators.skew import salted_join
from macroloom.reporting import observe_counts

COUNTRY = "country"
COMPARE = "compare"
FETCH = "fetch"
SEARCH = "search"


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests of the given kinds."""
    return requests.where(col("kind").isin(*kinds))


def in_range(year: Column) -> Column:
    """Check whether a year is in the request's inclusive range. A null bound is unbounded."""
    return year.between(coalesce("year_from", year), coalesce("year_to", year))


def points_in_range(points: Column | str) -> Column:
    """Filter the points of a packed series to the request's year range."""
    return F.filter(points, lambda point: in_range(point["year"]))


def distinct_codes() -> Column:
    """Return the request's codes with nulls and duplicates removed."""
    return array_distinct(array_compact("codes"))


def exceeds_country_limit() -> Column:
    """Check whether a comparison requests more countries than a chart can show."""
    exceeds_limit = (col("kind") == COMPARE) & (
        size(distinct_codes()) > MAX_COMPARED_COUNTRIES
    )
    return exceeds_limit.eqNullSafe(True)


def select_country_requests(requests: DataFrame) -> DataFrame:
    """Return one row per country chart request, using its first code as ``country_code``."""
    return (
        filter_by_kind(requests, COUNTRY)
        .withColumn("country_code", get("codes", 0))
        .drop("codes")
    )


def explode_compare_requests(requests: DataFrame) -> DataFrame:
    """Explode comparisons by ``country_code``, dropping and counting those over the country limit."""
    comparisons = observe_counts(
        filter_by_kind(requests, COMPARE),
        "comparisons",
        refused=exceeds_country_limit(),
    )
    accepted = comparisons.where(~exceeds_country_limit())
    return accepted.withColumn("country_code", explode(distinct_codes())).drop("codes")


def join_packed_series(
    requests: DataFrame, packed_series: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join requests to packed series, salting frequently requested countries to avoid skew."""
    return salted_join(requests, packed_series, on, identity="request_id")


def explode_fetch_requests(requests: DataFrame) -> DataFrame:
    """Explode each fetch request into one row per distinct upper-cased ``country_code``."""
    codes = array_distinct(transform(array_compact("codes"), lambda code: upper(code)))
    return (
        filter_by_kind(requests, FETCH)
        .withColumn("country_code", explode(codes))
        .drop("codes")
    )
