"""Jobs that parse a raw feed into typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size

from macroloom.model import ALL_FEEDS, COUNTRY_YEAR, CPI, FX_FEED, RUN_YEAR
from macroloom.operators.series import pack_series
from macroloom.sources import food, housing, pages, sdmx, wages
from macroloom.sources.feeds import annual_figures
from macroloom.sources.tables import read_table


def cpi_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = pages.FIRST_YEARS[CPI],
    last_year: int = RUN_YEAR,
) -> DataFrame:
    """Parse the CPI API responses and return the latest value per country and year."""
    responses_df = read_table(spark, data_dir, "api_responses")
    records_df = pages.parse_page_records(responses_df, {CPI: first_year}, last_year)
    return pages.get_latest_values(
        records_df, "country_name", "indicator_id", "indicator_name"
    ).select(
        "country_code",
        "country_name",
        "year",
        "value",
        "indicator_id",
        "indicator_name",
    )


def fx_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = pages.FIRST_YEARS[FX_FEED],
    last_year: int = RUN_YEAR,
) -> DataFrame:
    """Parse the exchange rate API responses and return the latest rate per country and year."""
    responses_df = read_table(spark, data_dir, "api_responses")
    records_df = pages.parse_page_records(
        responses_df, {FX_FEED: first_year}, last_year
    )
    return pages.get_latest_values(records_df, "country_name").select(
        "country_code", "country_name", "year", col("value").alias("exchange_rate")
    )


def food_cpi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bulk food price data into typed monthly food price index records."""
    records_df = food.records(read_table(spark, data_dir, "food_prices"))
    return records_df.select("m49_code", "area_name", "year", "value", "indicator_name")


def food_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed monthly food price index records from the ZIP archives."""
    raw_df = food.parse_archives(read_table(spark, data_dir, "food_archives"))
    return food.records(raw_df, "archive_id").select(
        "archive_id", "m49_code", "area_name", "year", "value"
    )


def food_cpi_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly food price index into one value per country and year."""
    return food.annual_means(
        read_table(spark, data_dir, "food_prices"),
        read_table(spark, data_dir, "country_codes"),
    )


def wage_primary_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the primary wage files into local-currency monthly wages for both sexes combined."""
    return wages.parse_primary_wages(read_table(spark, data_dir, "wage_files"))


def wage_sector_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract whole-economy wages from the sector feed, falling back to the male/female mean."""
    return wages.whole_economy_wages(read_table(spark, data_dir, "wage_sectors"))


def monthly_wage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the primary and sector feeds into one monthly wage per country and year."""
    merged_df = wages.merge_wage_feeds(
        read_table(spark, data_dir, "wage_files"),
        read_table(spark, data_dir, "wage_sectors"),
    )
    has_sector = isnotnull("sector_wage").alias("has_sector")
    return merged_df.select(*COUNTRY_YEAR, "value", "primary_rows", has_sector)


def housing_extract(
    spark: SparkSession, data_dir: str, *, run_year: int = RUN_YEAR
) -> DataFrame:
    """Average the quarterly house price index into one value per country and year."""
    return housing.annual_means(
        read_table(spark, data_dir, "house_prices"),
        read_table(spark, data_dir, "country_codes"),
        run_year,
    )


def annual_wage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the SDMX-JSON documents into annual wages in PPP-adjusted US dollars."""
    return sdmx.parse_annual_wages(read_table(spark, data_dir, "api_responses"))


def feed_series(
    spark: SparkSession, data_dir: str, *, run_year: int = RUN_YEAR
) -> DataFrame:
    """Parse all six feeds into one uncorrected series per feed and country, sorted by year."""
    annual_df = annual_figures(spark, data_dir, ALL_FEEDS, run_year)
    series_df = pack_series(annual_df, series=("feed", "country_code"))
    return series_df.select(
        "feed", "country_code", size("points").alias("point_count"), "points"
    )
