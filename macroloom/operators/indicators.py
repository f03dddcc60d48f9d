"""Transform the feeds' annual figures into store rows and report run metrics.

``figures`` is the output of ``sources.feeds.annual_figures``: one row per ``feed``, country and year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    zeroifnull,
)

from macroloom.functions.literals import map_lookup
from macroloom.model import (
    COUNTRY_YEAR,
    CPI,
    FIGURE_COLUMNS,
    FOOD_CPI,
    FX_FEED,
    HOUSING,
    INDICATORS,
    MONTHLY_WAGE,
    PUBLISHERS,
    RUN_FEEDS,
    SERIES_KEY,
)
from macroloom.operators.codes import fill_country_names
from macroloom.operators.currency import (
    restate_rates,
    restate_wages,
    with_series_usd_values,
    with_usd_values,
)
from macroloom.operators.frames import union_by_name
from macroloom.operators.series import (
    rebase_to_year,
    select_sparse_wages,
    exclude_sparse_wages,
)
from macroloom.operators.validation import has_country_code

_FEED_METRICS = {
    CPI: "cpi_rows",
    FOOD_CPI: "food_rows",
    MONTHLY_WAGE: "wage_rows",
    HOUSING: "housing_rows",
    FX_FEED: "fx_rows",
}


def select_indicator_rows(figures: DataFrame) -> DataFrame:
    """Select country-level rows of the four indicators, adding ``indicator_type`` and ``source``."""
    return figures.where(_is_indicator_row()).select(
        *FIGURE_COLUMNS,
        col("feed").alias("indicator_type"),
        map_lookup("feed", PUBLISHERS).alias("source"),
    )


def select_exchange_rates(figures: DataFrame) -> DataFrame:
    """Select the published ``exchange_rate`` for each country and year."""
    rates = figures.where(col("feed") == FX_FEED)
    return rates.select(*COUNTRY_YEAR, col("value").alias("exchange_rate"))


def build_publishable_rows(
    figures: DataFrame,
    country_codes: DataFrame,
    currency_history: DataFrame,
    base_year: int,
) -> DataFrame:
    """Fill country names, restate currencies, add USD values, rebase and drop sparse wage series.

    Every step is keyed by country, so the rows are shuffled only once.
    """
    with_names_df = fill_country_names(select_indicator_rows(figures), country_codes)
    return build_corrected_rows(
        with_names_df, select_exchange_rates(figures), currency_history, base_year
    )


def build_corrected_rows(
    reported_df: DataFrame,
    rates: DataFrame,
    currency_history: DataFrame,
    base_year: int,
) -> DataFrame:
    """Build publishable rows from complete series as reported and exchange rates as published."""
    rates = restate_rates(rates, currency_history)
    with_usd_df = with_series_usd_values(
        restate_wages(reported_df, currency_history), rates
    )
    publishable_df = exclude_sparse_wages(rebase_to_year(with_usd_df, base_year))
    return publishable_df.select(
        *FIGURE_COLUMNS,
        "value_rebased",
        "value_usd",
        *reported_df.drop(*FIGURE_COLUMNS).columns,
    )


def feed_metrics(*feeds: str) -> dict[str, Column]:
    """Return the predicates for the per-feed and unified row counts, keyed by metric name."""
    predicates = {_FEED_METRICS[feed]: col("feed") == feed for feed in feeds}
    return predicates | {"unified_rows": _is_indicator_row()}


def build_run_report(figures: DataFrame, store_df: DataFrame) -> DataFrame:
    """Summarize decoded, dropped and published data as one ``amount`` per ``metric``."""
    decoded_metrics = figures.agg(
        *(
            count_if(predicate).alias(name)
            for name, predicate in feed_metrics(*RUN_FEEDS).items()
        )
    )
    dropped_metrics = with_usd_values(
        select_sparse_wages(select_indicator_rows(figures)),
        select_exchange_rates(figures),
    ).agg(
        count_distinct("country_code").alias("sparse_countries"),
        count("*").alias("sparse_rows"),
        count("value_usd").alias("usd_rows"),
    )
    series_metrics = store_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("rows"),
        count("value_usd").alias("usd_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    published_metrics = series_metrics.agg(
        F.sum("rows").alias("published_rows"),
        F.sum("usd_rows").alias("usd_rows"),
        count_distinct("country_code").alias("countries"),
        count_distinct("indicator_type").alias("indicators"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    indicator_metrics = store_df.select(
        concat(lit("rows:"), "indicator_type").alias("metric"), lit(1).alias("amount")
    )
    totals = [
        df.unpivot([], None, "metric", "amount")
        for df in (decoded_metrics, dropped_metrics, published_metrics)
    ]
    # usd_rows includes sparse series, so its dropped and published counts are summed here.
    grouped_metrics = union_by_name([*totals, indicator_metrics]).groupBy("metric")
    return grouped_metrics.agg(zeroifnull(F.sum("amount")).alias("amount"))


def _is_indicator_row() -> Column:
    return col("feed").isin(*INDICATORS) & has_country_code()
