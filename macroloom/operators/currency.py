"""Normalize wages and exchange rates to the same currency unit and convert to USD.

Wages are reported in the currency in use that year. Rates are published in the current currency,
except that a euro country's rates stay in its legacy currency for the years before adoption.
Dividing wages by rates without restating both makes USD wages jump by orders of magnitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from macroloom.functions.measures import (
    MONEY_DECIMALS,
    apply_redenominations,
    convert_to_usd,
)
from macroloom.model import COUNTRY_YEAR, MONTHLY_WAGE


def is_wage() -> Column:
    """Return whether a row is a monthly wage, the only indicator that is restated."""
    return col("indicator_type") == MONTHLY_WAGE


def with_redenominations(df: DataFrame, currency_history: DataFrame) -> DataFrame:
    """Add the country's redenominations as ``events``, null if it has none."""
    redenominations = currency_history.where(size("events") > 0).select(
        "country_code", "events"
    )
    return df.join(redenominations, "country_code", "left")


def restate_wages(
    df: DataFrame, currency_history: DataFrame, decimals: int | None = MONEY_DECIMALS
) -> DataFrame:
    """Restate the ``value`` of monthly wages in the current currency; other indicators are unitless.

    Adds ``reported_value`` and ``events_applied``. All wages of a country with any redenomination
    are rounded to ``decimals``; pass None to skip rounding.
    """
    restated_df = with_redenominations(df, currency_history).withColumns(
        wage_restatement_columns(decimals)
    )
    return restated_df.drop("events")


def wage_restatement_columns(
    decimals: int | None = MONEY_DECIMALS,
) -> dict[str, Column]:
    """Return the column expressions for ``restate_wages``. Requires the country's ``events``."""
    value = col("value")
    year = col("year")
    events = col("events")
    needs_restatement = is_wage() & events.isNotNull()
    restated_value = apply_redenominations(value, year, events)
    if decimals is not None:
        restated_value = F.round(restated_value, decimals)
    later_event_count = size(
        F.filter(events, lambda event: event["switch_year"] > year)
    )
    return {
        "reported_value": value,
        "value": when(needs_restatement, restated_value).otherwise(value),
        "events_applied": when(needs_restatement, later_event_count).otherwise(0),
    }


def restate_rates(rates: DataFrame, currency_history: DataFrame) -> DataFrame:
    """Convert ``exchange_rate`` to EUR per USD for the years before a country adopted the euro.

    Adds ``published_rate`` and ``converted``.
    """
    euro_members = currency_history.select(
        "country_code", "adoption_year", "conversion"
    ).where(isnotnull("adoption_year") & isnotnull("conversion"))
    joined_df = rates.join(euro_members, "country_code", "left")
    return joined_df.withColumns(rate_restatement_columns()).drop(
        "adoption_year", "conversion"
    )


def rate_restatement_columns() -> dict[str, Column]:
    """Return the column expressions for ``restate_rates``. Requires the euro adoption columns."""
    rate = col("exchange_rate")
    is_before_adoption = coalesce(col("year") < col("adoption_year"), lit(False))
    needs_conversion = is_before_adoption & isnotnull("conversion")
    return {
        "published_rate": rate,
        "exchange_rate": when(needs_conversion, rate / col("conversion")).otherwise(
            rate
        ),
        "converted": needs_conversion,
    }


def with_exchange_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join ``exchange_rate`` on country and year. ``rates`` must be unique on that key."""
    return df.join(
        rates.select(*COUNTRY_YEAR, "exchange_rate"), list(COUNTRY_YEAR), "left"
    )


def with_usd_values(
    df: DataFrame, rates: DataFrame, wages_only: bool = False
) -> DataFrame:
    """Add ``exchange_rate`` and ``value_usd``, which is null if the rate is missing or zero.

    Unless ``wages_only`` is set, price indices are also converted, to show prices from the
    perspective of someone paid in USD.
    """
    amount = when(is_wage(), col("value")) if wages_only else col("value")
    return with_exchange_rates(df, rates).withColumn(
        "value_usd", convert_to_usd(amount, "exchange_rate")
    )


def rates_by_country(rates: DataFrame) -> DataFrame:
    """Aggregate to one row per country with ``rates``, a map from year to rate."""
    entries = collect_list(struct("year", "exchange_rate"))
    return rates.groupBy("country_code").agg(map_from_entries(entries).alias("rates"))


def with_series_usd_values(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``with_usd_values`` columns to annual series processed by country downstream.

    The join key is the country alone, so subsequent windows and aggregations reuse its shuffle.
    """
    joined_df = df.repartition("country_code").join(
        rates_by_country(rates), "country_code", "left"
    )
    with_rates_df = joined_df.select(
        *df.columns, col("rates")[col("year")].alias("exchange_rate")
    )
    return with_rates_df.withColumn(
        "value_usd", convert_to_usd("value", "exchange_rate")
    )


def compute_usd_wages(
    wages: DataFrame, rates: DataFrame, currency_history: DataFrame
) -> DataFrame:
    """Compute unrounded USD wages for the years with a positive wage and a positive rate.

    ``wage_usd`` uses the restated wage and rate; ``uncorrected_usd`` uses the original values.
    """
    valid_df = with_exchange_rates(wages, rates).where(
        (col("value") > 0) & (col("exchange_rate") > 0)
    )
    with_history_df = valid_df.join(currency_history, "country_code", "left")
    return with_usd_wages(with_history_df).select(
        *COUNTRY_YEAR, "wage_usd", "uncorrected_usd"
    )


def with_usd_wages(wages: DataFrame) -> DataFrame:
    """Add the ``compute_usd_wages`` columns to wages already joined to rates and currency history."""
    restated_df = wages.withColumns(
        wage_restatement_columns(None) | rate_restatement_columns()
    )
    return restated_df.withColumns(
        {
            "wage_usd": try_divide("value", "exchange_rate"),
            "uncorrected_usd": try_divide("reported_value", "published_rate"),
        }
    )


def currencies(rates: DataFrame, currency_history: DataFrame) -> DataFrame:
    """Return one row of conversion data per country: ``events`` and restated ``rates``."""
    redenominations = currency_history.where(size("events") > 0).select(
        "country_code", "events"
    )
    restated_rates = rates_by_country(restate_rates(rates, currency_history))
    return restated_rates.join(redenominations, "country_code", "full")
