"""Parsing and aggregation of the monthly food price feed, from bulk rows or ZIP archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_like,
    when,
)

from macroloom.functions.labels import display_name
from macroloom.functions.text import (
    finite_number,
    integer,
    null_to_empty,
    trim_whitespace,
    unpadded,
    unquoted,
)
from macroloom.operators.codes import M49, dictionary, m49_join_key
from macroloom.operators.screening import RowChecks
from macroloom.operators.skew import lookup_join
from macroloom.reporting import observe_counts
from macroloom.sources.csv_bodies import parse_csv_bodies, extract_first_members

# Item code of the food price index, and the mapping from CSV header names to column names.
FOOD_INDEX_ITEM = "23013"
HEADER = {
    "Area Code": "area_code",
    "Area Code (M49)": "area_code_m49",
    "Area": "area",
    "Item Code": "item_code",
    "Item": "item",
    "Month": "month",
    "Year": "year",
    "Value": "value",
}


def in_scope() -> Column:
    """Return a predicate matching raw rows of the food price index."""
    item_code = col("item_code")
    is_food_index = (item_code == FOOD_INDEX_ITEM) | (
        trim_whitespace(item_code) == FOOD_INDEX_ITEM
    )
    # contains() is logically redundant, but it is the only part that can be pushed down to Parquet.
    return item_code.contains(FOOD_INDEX_ITEM) & is_food_index


def _area_key() -> Column:
    return m49_join_key(unquoted("area_code_m49"))


def row_checks() -> RowChecks:
    """Return the validation checks for raw food price rows."""
    return RowChecks(
        in_scope(), finite_number("value"), integer("year"), _area_key(), M49
    )


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse ZIP archives into raw rows with ``archive_id``. Unreadable archives are counted."""
    required_headers = ("Item Code", "Year", "Value")
    return parse_csv_bodies(
        extract_first_members(archives_df), HEADER, required_headers, "food archives"
    )


def parse_rows(prices_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return cleaned food index rows. Month, year and value are null if they cannot be parsed."""
    return prices_df.where(in_scope()).select(
        *passthrough_cols,
        trim_whitespace("area_code").alias("area_code"),
        null_to_empty(unquoted("area_code_m49")).alias("m49_code"),
        null_to_empty(trim_whitespace("area")).alias("area_name"),
        null_to_empty(trim_whitespace("item")).alias("indicator_name"),
        integer("month").alias("month"),
        integer("year").alias("year"),
        finite_number("value").alias("value"),
    )


def records(prices_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return food index rows with a year and a value. Malformed rows are skipped and counted."""
    is_valid = isnotnull("year") & isnotnull("value")
    return observe_counts(
        parse_rows(prices_df, *passthrough_cols), "food rows", malformed=~is_valid
    ).where(is_valid)


def monthly_records(prices_df: DataFrame) -> DataFrame:
    """Return records with a valid month and a non-empty area code, with ``m49_code`` unpadded."""
    return (
        records(prices_df)
        .select(unpadded("m49_code").alias("m49_code"), "year", "month", "value")
        .where(col("month").between(1, 12) & (col("m49_code") != ""))
    )


def area_records(prices_df: DataFrame, query: str) -> DataFrame:
    """Return records for the most frequent area matching ``query`` by code, or else by name."""
    search_term = unquoted(lit(query))
    matches_code = (col("m49_code") == search_term) | (col("area_code") == search_term)
    matches_name = regexp_like("area_name", concat(lit("(?iu)"), search_term))
    matched_df = (
        parse_rows(prices_df)
        .withColumn("tier", when(matches_code, 1).when(matches_name, 2))
        .where(isnotnull("tier") & (col("m49_code") != "") & (search_term != ""))
    )
    area_counts_df = matched_df.groupBy("tier", "m49_code").count()
    best_match_df = area_counts_df.orderBy("tier", desc("count"), "m49_code").limit(1)
    return (
        matched_df.dropna(subset=["year", "value"])
        .join(best_match_df, ["tier", "m49_code"], "left_semi")
        .select("m49_code", "area_name", "year", "month", "value", "indicator_name")
    )


def annual_means(prices_df: DataFrame, country_codes_df: DataFrame) -> DataFrame:
    """Compute the mean ``value`` and ``row_count`` per country and year. Unmapped rows are counted.

    Monthly rows are pre-aggregated before codes are cleaned and looked up, to reduce join input.
    """
    area_totals_df = (
        records(prices_df, "area_code_m49", "area")
        .groupBy("area_code_m49", "area", "year")
        .agg(F.sum("value").alias("total"), count("*").alias("row_count"))
        .withColumn("code", _area_key())
    )
    mapped_df = lookup_join(area_totals_df, dictionary(country_codes_df, M49), ["code"])
    mapped_df = observe_counts(
        mapped_df, "food areas", weight="row_count", unmapped=isnull("iso3")
    )
    return (
        mapped_df.where(isnotnull("iso3"))
        .groupBy(col("iso3").alias("country_code"), "year")
        .agg(
            display_name(trim_whitespace("area")).alias("country_name"),
            (F.sum("total") / F.sum("row_count")).alias("value"),
            F.sum("row_count").alias("row_count"),
        )
        .select("country_code", "country_name", "year", "value", "row_count")
    )
