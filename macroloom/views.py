"""Single-request, dashboard-style queries against a published store or the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macroloom.model import FIGURE_COLUMNS, MAX_COMPARED_COUNTRIES, RUN_YEAR
from macroloom.operators import charts, selections
from macroloom.operators.requests import COMPARE, COUNTRY, FETCH, in_range
from macroloom.operators.summary import overview
from macroloom.sources import food
from macroloom.sources.feeds import annual_figures
from macroloom.sources.tables import read_table
from macroloom.storage.store import open_store

type Years = tuple[int | None, int | None]

ALL_YEARS: Years = (None, None)


class StoreViews:
    """Lazy queries over the latest version of the store published by ``indicator_etl``.

    Each query runs the batch operators on a single request and reads only the shards of the
    requested countries. ``years`` ranges are inclusive, and None leaves that end unbounded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._store = open_store(spark, path)

    def overview(self) -> DataFrame:
        """Return the record count, country count and year range, overall and per indicator."""
        return overview(self._store.read()).orderBy("indicator_type")

    def countries(self) -> DataFrame:
        """Return the options for the country picker."""
        return selections.build_country_options(self._store.read()).orderBy("place")

    def indicators(self) -> DataFrame:
        """Return the options for the indicator picker."""
        return selections.build_indicator_options(self._store.read())

    def country(
        self, code: str, years: Years = ALL_YEARS, usd: bool = False
    ) -> DataFrame:
        """Return chart data for all indicators of one country."""
        request_df = _build_request(self._spark, COUNTRY, [code], None, years, usd)
        chart_df = charts.build_country_charts(request_df, self._store.find(code))
        return chart_df.drop("request_id").orderBy("year", "indicator_type")

    def compare(
        self,
        indicator: str,
        codes: Sequence[str],
        years: Years = ALL_YEARS,
        usd: bool = False,
    ) -> DataFrame:
        """Return chart data comparing one indicator across countries."""
        request_df = _build_request(self._spark, COMPARE, codes, indicator, years, usd)
        chart_df = charts.build_comparison_charts(request_df, self._store.find(*codes))
        return chart_df.drop("request_id").orderBy("year", "country_code")

    def missing(self, indicator: str, codes: Sequence[str]) -> DataFrame:
        """Return the countries omitted from a comparison because they have no data."""
        request_df = _build_request(self._spark, COMPARE, codes, indicator, ALL_YEARS)
        missing_df = selections.find_missing_countries(
            request_df, self._store.find(*codes)
        )
        return missing_df.drop("request_id").orderBy("place")

    def fetch(
        self, indicator: str, codes: Sequence[str], years: Years = ALL_YEARS
    ) -> DataFrame:
        """Return one series per country code (case-insensitive), empty if it has no data."""
        request_df = _build_request(self._spark, FETCH, codes, indicator, years)
        df = self._store.find(*(code.upper() for code in codes))
        return (
            selections.fetch_series(request_df, df)
            .drop("request_id")
            .orderBy("country_code")
        )


class FeedViews:
    """Lazy queries over the raw feeds in ``data_dir``, returning figures as reported."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_year: int = RUN_YEAR
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._run_year = run_year

    def country(self, feed: str, code: str, years: Years = ALL_YEARS) -> DataFrame:
        """Return a country's annual figures from one of the six feeds, ordered by year."""
        figures_df = self._figures(feed).where(col("country_code") == code.upper())
        filtered_df = figures_df.withColumns(_year_bounds(years)).where(
            in_range(col("year"))
        )
        return filtered_df.select(*FIGURE_COLUMNS).orderBy("year")

    def fetch(
        self, feed: str, codes: Sequence[str], years: Years = ALL_YEARS
    ) -> DataFrame:
        """Return one series per country code (case-insensitive), empty if it has no data."""
        request_df = _build_request(self._spark, FETCH, codes, feed, years)
        is_requested = col("country_code").isin([code.upper() for code in codes])
        series_df = selections.fetch_series(
            request_df, self._figures(feed).where(is_requested)
        )
        return series_df.drop("request_id").orderBy("country_code")

    def food_area(self, query: str) -> DataFrame:
        """Return monthly food prices for the area that best matches a code or name.

        If no code matches, ``query`` is matched against names as a case-insensitive regular
        expression. If several areas match, the one with the most rows is selected.
        """
        prices_df = read_table(self._spark, self._data_dir, "food_prices")
        return food.area_records(prices_df, query).orderBy("year", "month")

    def _figures(self, feed: str) -> DataFrame:
        figures_df = annual_figures(self._spark, self._data_dir, [feed], self._run_year)
        return figures_df.withColumnRenamed("feed", "indicator_type")


def _build_request(
    spark: SparkSession,
    kind: str,
    codes: Sequence[str],
    indicator: str | None,
    years: Years,
    usd: bool = False,
) -> DataFrame:
    if kind == COMPARE and len(set(codes)) > MAX_COMPARED_COUNTRIES:
        raise ValueError(
            f"a comparison takes at most {MAX_COMPARED_COUNTRIES} countries"
        )
    request_df = spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(kind).alias("kind"),
        lit(list(codes)).cast("array<string>").alias("codes"),
        lit(indicator).cast("string").alias("indicator_type"),
        lit(usd).alias("usd"),
    )
    return request_df.withColumns(_year_bounds(years))


def _year_bounds(years: Years) -> dict[str, Column]:
    year_from, year_to = (lit(year).cast("int") for year in years)
    return {"year_from": year_from, "year_to": year_to}
