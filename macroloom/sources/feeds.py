"""Combine selected landed feeds into a single table of annual values."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from macroloom.functions.labels import display_name
from macroloom.model import (
    ALL_FEEDS,
    COUNTRY_YEAR,
    FIGURE_COLUMNS,
    FOOD_CPI,
    HOUSING,
    MONTHLY_WAGE,
)
from macroloom.operators.frames import union_by_name
from macroloom.sources import food, housing, pages, sdmx, wages
from macroloom.sources.tables import read_table, scan_table

_CSV_TABLES = ("food_prices", "wage_files", "wage_sectors", "house_prices")


class MissingFeedError(RuntimeError):
    """Raised when a feed has no data. Publishing without it would delete its indicator."""


def require_run_feeds(spark: SparkSession, data_dir: str) -> None:
    """Raise ``MissingFeedError`` if any feed required for a run has no landed data."""
    responses_df = scan_table(spark, data_dir, "api_responses")
    feed_dfs = {
        feed: responses_df.where(col("feed") == feed) for feed in pages.FIRST_YEARS
    }
    feed_dfs |= {name: scan_table(spark, data_dir, name) for name in _CSV_TABLES}
    missing = [name for name, df in feed_dfs.items() if df.isEmpty()]
    if missing:
        raise MissingFeedError(
            f"nothing has landed in {data_dir} for: {', '.join(missing)}"
        )


def annual_figures(
    spark: SparkSession, data_dir: str, feeds: Collection[str], run_year: int
) -> DataFrame:
    """Return one unadjusted value per ``feed``, country and year, reading only required tables."""
    if not feeds or not set(feeds) <= set(ALL_FEEDS):
        raise ValueError(f"the feeds are {', '.join(ALL_FEEDS)}; got {list(feeds)}")
    feed_dfs = [
        _decode_feed(spark, data_dir, feed, run_year).withColumn("feed", lit(feed))
        for feed in feeds
        if feed not in pages.FIRST_YEARS
    ]
    # The paginated feeds have the same format, so they share a single scan.
    if first_years := {
        feed: year for feed, year in pages.FIRST_YEARS.items() if feed in feeds
    }:
        responses_df = read_table(spark, data_dir, "api_responses")
        records_df = pages.parse_page_records(responses_df, first_years, run_year)
        feed_dfs.insert(0, pages.get_latest_values(records_df, "country_name"))
    return union_by_name(df.select("feed", *FIGURE_COLUMNS) for df in feed_dfs)


def _decode_feed(
    spark: SparkSession, data_dir: str, feed: str, run_year: int
) -> DataFrame:
    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    if feed == FOOD_CPI:
        return food.annual_means(load_table("food_prices"), load_table("country_codes"))
    if feed == HOUSING:
        return housing.annual_means(
            load_table("house_prices"), load_table("country_codes"), run_year
        )
    if feed == MONTHLY_WAGE:
        merged_df = wages.merge_wage_feeds(
            load_table("wage_files"), load_table("wage_sectors")
        )
        return merged_df.withColumn("country_name", lit(""))
    return (
        sdmx.parse_annual_wages(load_table("api_responses"))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            display_name().alias("country_name"), avg("annual_wage_usd").alias("value")
        )
    )
