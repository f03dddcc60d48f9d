"""Selection options, chart controls and request results built from stored observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode_outer,
    isnotnull,
    isnull,
    size,
    sort_array,
    when,
    zeroifnull,
)

from macroloom.functions.labels import country_label, display_name
from macroloom.model import SERIES_KEY
from macroloom.operators.ranking import number_rows
from macroloom.operators.requests import (
    COMPARE,
    COUNTRY,
    explode_compare_requests,
    distinct_codes,
    explode_fetch_requests,
    in_range,
    exceeds_country_limit,
    filter_by_kind,
    points_in_range,
    join_packed_series,
)
from macroloom.operators.series import pack_series
from macroloom.operators.summary import overview


def build_country_options(observations: DataFrame) -> DataFrame:
    """Return each country's display name, label, indicators and row number by code (``place``)."""
    options = _aggregate_countries(observations).select(
        "country_code",
        "country_name",
        country_label().alias("country_label"),
        array_join(sort_array("indicators"), ",").alias("indicators"),
    )
    return number_rows(options, ["country_code"])


def build_indicator_options(observations: DataFrame) -> DataFrame:
    """Return each indicator's label and country count, sorted by indicator type."""
    indicators = overview(observations).where(col("scope") == "indicator")
    return indicators.select("indicator_type", "label", "countries").orderBy(
        "indicator_type"
    )


def build_chart_controls(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each chart request's status, slider bounds, visible row count and USD availability."""
    series_years = observations.groupBy(*SERIES_KEY).agg(
        collect_list("year").alias("years"),
        collect_list(when(isnotnull("value_usd"), col("year"))).alias("priced_years"),
    )
    is_country = col("kind") == COUNTRY
    codes = when(is_country, F.slice("codes", 1, 1)).otherwise(distinct_codes())
    chart_requests = (
        filter_by_kind(requests, COUNTRY, COMPARE)
        .withColumnRenamed("indicator_type", "compared")
        .withColumn("too_many", exceeds_country_limit())
        .withColumn("country_code", explode_outer(when(~col("too_many"), codes)))
    )
    is_selected = is_country | (col("indicator_type") == col("compared"))
    years = when(is_selected, col("years"))
    controls = (
        join_packed_series(chart_requests, series_years, ["country_code"])
        .groupBy("request_id", "too_many")
        .agg(
            F.min(array_min(years)).alias("min_year"),
            F.max(array_max(years)).alias("max_year"),
            F.sum(array_size(F.filter(years, in_range))).alias("visible_rows"),
            count_if(is_selected & exists("priced_years", in_range)).alias("priced"),
        )
    )
    status = when(col("too_many"), "too_many").when(isnull("min_year"), "no_data")
    return controls.select(
        "request_id",
        status.otherwise("ok").alias("status"),
        "min_year",
        "max_year",
        zeroifnull("visible_rows").alias("visible_rows"),
        (col("priced") > 0).alias("has_usd"),
    )


def find_missing_countries(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the countries in each comparison that have no data for its indicator in any year."""
    has_data = array_contains("indicators", col("indicator_type")).eqNullSafe(True)
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("country_code")
    )
    return (
        join_packed_series(
            explode_compare_requests(requests),
            _aggregate_countries(observations),
            ["country_code"],
        )
        .where(~has_data)
        .withColumns({"country_label": country_label(), "place": row_number})
        .select("request_id", "country_code", "country_label", "place")
    )


def fetch_series(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the ``points`` for each fetch request and country, or an empty array if none match."""
    return (
        join_packed_series(
            explode_fetch_requests(requests), pack_series(observations), SERIES_KEY
        )
        .withColumn("points", coalesce(points_in_range("points"), array()))
        .select(
            "request_id", "country_code", size("points").alias("point_count"), "points"
        )
    )


def _aggregate_countries(observations: DataFrame) -> DataFrame:
    return observations.groupBy("country_code").agg(
        display_name().alias("country_name"),
        collect_set("indicator_type").alias("indicators"),
    )
