"""Retrieval jobs that process all logged data requests in one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    contains,
    count,
    explode,
    inline_outer,
    isnotnull,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from macroloom.functions.text import null_to_empty, unquoted
from macroloom.model import ALL_FEEDS, RUN_YEAR
from macroloom.operators import requests
from macroloom.operators.search import match_substrings
from macroloom.operators.selections import fetch_series
from macroloom.operators.skew import lookup_join, filter_to_batch_keys, salted_join
from macroloom.operators.validation import is_valid
from macroloom.operators.vintages import figures_as_of
from macroloom.sources import food
from macroloom.sources.feeds import annual_figures
from macroloom.sources.tables import read_table
from macroloom.storage.workspace import checkpoint_frame

_SPELLING = ("m49_code", "area_code", "area")
_RECORD = ("area_name", "year", "value", "indicator_name")


def multi_country_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one series per request and country code, empty if the code has no data."""
    view_requests = read_table(spark, data_dir, "view_requests")
    return fetch_series(view_requests, read_table(spark, data_dir, "observations"))


def feed_fetch(
    spark: SparkSession, data_dir: str, *, run_year: int = RUN_YEAR
) -> DataFrame:
    """Serve each request directly from the landed feeds, without waiting for a publish.

    A request in ``feed_requests`` specifies one of the six feeds and codes of any length. Returns
    one row per request, code and year, as reported. A code with no data gets one row with nulls.
    """
    feed_requests = read_table(spark, data_dir, "feed_requests").withColumn(
        "kind", lit(requests.FETCH)
    )
    requested_codes = checkpoint_frame(
        requests.explode_fetch_requests(feed_requests).select("country_code").distinct()
    )
    annual_values = annual_figures(spark, data_dir, ALL_FEEDS, run_year)
    # Spark pushes a broadcast semi-join below the feed aggregations, down to the decoded records.
    annual_values = filter_to_batch_keys(annual_values, requested_codes, "country_code")
    series = fetch_series(
        feed_requests, annual_values.withColumnRenamed("feed", "indicator_type")
    )
    return series.select("request_id", "country_code", inline_outer("points"))


def fetch_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time values for each request, as of its request timestamp."""
    return figures_as_of(
        requests.explode_fetch_requests(read_table(spark, data_dir, "view_requests")),
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "revisions").where(is_valid()),
    )


def food_area_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search to one area of the food feed by code, falling back to a name match.

    If several areas match, the one with the most rows is selected, with ties broken by smallest
    code. Each distinct query is resolved once, against one summary row per area name variant.
    """
    searches, _, resolved = _resolve_searches(spark, data_dir)
    return salted_join(searches, resolved, ["code"], identity="request_id").select(
        "request_id",
        "matched_by",
        "m49_code",
        zeroifnull("records").alias("records"),
        "first_year",
        "last_year",
    )


def food_area_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly food price records for the area each search resolves to.

    Only the area's records that themselves match the query are returned, the same ones that
    ``food_area_search`` counts. A search with no records gets one row with nulls.
    """
    searches, areas, resolved = _resolve_searches(spark, data_dir)
    resolved = checkpoint_frame(
        resolved.select("code", "name_part", "matched_by", "m49_code", "records")
    )
    matches_code = (col("m49_code") == col("code")) | (col("area_code") == col("code"))
    matches_query = when(col("matched_by") == "code", matches_code).otherwise(
        contains("name", "name_part")
    )
    variant_key = struct(*_SPELLING).alias("spelling")
    # Match queries to name variants first, so the record join only produces rows that are returned.
    matched_variants = lookup_join(
        resolved, areas.select(*_SPELLING, "name"), ["m49_code"], "inner"
    ).where(matches_query)
    matched_variants = matched_variants.select(
        variant_key, "code", "matched_by", "m49_code"
    )
    records = food.records(read_table(spark, data_dir, "food_prices"), "area")
    matched_records = records.select(variant_key, *_RECORD).join(
        matched_variants, "spelling"
    )
    queries_without_records = resolved.where(zeroifnull("records") == 0)
    query_results = matched_records.unionByName(
        queries_without_records, allowMissingColumns=True
    )
    # Salting spreads hot query keys. The inner join lets AQE split a large area's skewed partition.
    request_results = salted_join(
        searches, query_results, ["code"], "request_id", share=1, how="inner"
    )
    return request_results.select("request_id", "matched_by", "m49_code", *_RECORD)


def _resolve_searches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Return the searches (query in ``code``), the area name variants and each query's area."""
    searches = requests.filter_by_kind(
        read_table(spark, data_dir, "view_requests"), requests.SEARCH
    )
    searches = searches.select(
        "request_id", null_to_empty(unquoted("area_query")).alias("code")
    )
    queries = searches.select("code").distinct().withColumn("name_part", lower("code"))
    areas = checkpoint_frame(
        _area_name_variants(read_table(spark, data_dir, "food_prices"))
    )

    area_codes = areas.withColumn(
        "code", explode(array_distinct(array("m49_code", "area_code")))
    )
    best_by_code = _select_best_area(
        area_codes.where(col("code") != ""), "code", "by_code"
    )
    name_matches = match_substrings(
        areas, "name", queries.select("name_part").distinct()
    )
    best_by_name = _select_best_area(name_matches, "name_part", "by_name")
    candidates = queries.join(best_by_code, "code", "left").join(
        best_by_name, "name_part", "left"
    )

    matched_by = when(isnotnull("by_code"), "code").when(isnotnull("by_name"), "name")
    area = coalesce("by_code", "by_name")
    resolved = candidates.withColumns(
        {"matched_by": matched_by.otherwise("none"), "area": area}
    )
    return searches, areas, resolved.select("code", "name_part", "matched_by", "area.*")


def _area_name_variants(food_prices: DataFrame) -> DataFrame:
    year_with_value = when(isnotnull("value"), col("year"))
    return (
        food.parse_rows(food_prices, "area")
        .where(col("m49_code") != "")
        .groupBy(*_SPELLING)
        .agg(
            count("*").alias("row_count"),
            count(year_with_value).alias("records"),
            F.min(year_with_value).alias("first_year"),
            F.max(year_with_value).alias("last_year"),
        )
        .withColumn("name", lower("area"))
    )


def _select_best_area(matches: DataFrame, query_col: str, name: str) -> DataFrame:
    """Return the area with the most matching rows per query, as the struct column ``name``."""
    area_stats = matches.groupBy(query_col, "m49_code").agg(
        (-F.sum("row_count")).alias("rarity"),
        F.sum("records").alias("records"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    best_area = F.min(
        struct("rarity", "m49_code", "records", "first_year", "last_year")
    )
    return area_stats.groupBy(query_col).agg(best_area.alias(name))
