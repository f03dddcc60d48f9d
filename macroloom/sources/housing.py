"""Parsing and aggregation of the quarterly house price feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_substr,
    substring,
    when,
)

from macroloom.functions.measures import INDEX_DECIMALS, round_half_up
from macroloom.functions.text import finite_number, empty_to_null, trim_whitespace
from macroloom.operators.codes import ISO2, dictionary
from macroloom.operators.screening import RowChecks
from macroloom.reporting import observe_counts

FIRST_YEAR = 1980


def plausible_year(run_year: int) -> Column:
    """Extract the year from ``time_period``, or null if not between 1980 and ``run_year + 1``."""
    year = regexp_substr("time_period", lit(r"\d{4}")).try_cast("int")
    return when(year.between(FIRST_YEAR, run_year + 1), year)


def row_checks(run_year: int) -> RowChecks:
    """Return the validation checks for raw house price rows."""
    area = empty_to_null(trim_whitespace("ref_area"))
    return RowChecks(
        lit(True), finite_number("obs_value"), plausible_year(run_year), area, ISO2
    )


def quarterly_records(prices_df: DataFrame) -> DataFrame:
    """Return ``area_code``, ``year`` and ``quarter`` where the area, period and value are valid."""
    period = trim_whitespace("time_period")
    area = trim_whitespace("ref_area")
    has_valid_key = period.rlike(r"^\d{4}-Q[1-4]\z") & (area != "")
    return prices_df.where(
        has_valid_key & finite_number("obs_value").isNotNull()
    ).select(
        area.alias("area_code"),
        substring(period, 1, 4).try_cast("int").alias("year"),
        substring(period, 7, 1).try_cast("int").alias("quarter"),
    )


def annual_means(
    prices_df: DataFrame, country_codes_df: DataFrame, run_year: int
) -> DataFrame:
    """Average the index per country and year. Malformed and unmapped rows are skipped and counted.

    The country name falls back to the ISO3 code if the lookup table has no name.
    """
    checks = row_checks(run_year)
    parsed_df = prices_df.select(
        checks.area.alias("code"),
        checks.year.alias("year"),
        checks.value.alias("value"),
    )
    is_valid = isnotnull("year") & isnotnull("value")
    area_totals_df = (
        observe_counts(parsed_df, "housing rows", malformed=~is_valid)
        .where(is_valid)
        .groupBy("code", "year")
        .agg(F.sum("value").alias("total"), count("*").alias("row_count"))
    )
    mapped_df = area_totals_df.join(dictionary(country_codes_df, ISO2), "code", "left")
    mapped_df = observe_counts(
        mapped_df, "housing areas", weight="row_count", unmapped=isnull("iso3")
    )
    return (
        mapped_df.where(isnotnull("iso3"))
        .groupBy(col("iso3").alias("country_code"), "year")
        .agg(
            F.min(coalesce("name", "iso3")).alias("country_name"),
            round_half_up(F.sum("total") / F.sum("row_count"), INDEX_DECIMALS).alias(
                "value"
            ),
        )
        .select("country_code", "country_name", "year", "value")
    )
