"""Jobs that compute dashboard data for all logged requests in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import charts, selections
from macroloom.operators.currency import with_series_usd_values
from macroloom.operators.summary import overview
from macroloom.sources.tables import read_table, table_bytes
from macroloom.storage.table import Table
from macroloom.storage.versions import Layout
from macroloom.storage.workspace import unique_path

_CHART_POINT = ("country_code", "measure", "indicator_type", "year")
SERVING = Layout(key=_CHART_POINT, shard_by="country_code", sort_by=_CHART_POINT)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, country count and year range, overall and per indicator."""
    return overview(read_table(spark, data_dir, "observations"))


def country_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested country chart, with all indicators indexed to a common base year."""
    requests = read_table(spark, data_dir, "view_requests")
    return charts.build_country_charts(requests, _read_usd_series(spark, data_dir))


def country_view_own_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested country chart with each indicator starting at 100 in the visible range.

    This keeps indicators that would be blank if they had no data for a common base year.
    """
    requests = read_table(spark, data_dir, "view_requests")
    return charts.build_per_series_base_charts(
        requests, _read_usd_series(spark, data_dir)
    )


def compare_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested comparison: one indicator, up to eight countries, on a common index."""
    requests = read_table(spark, data_dir, "view_requests")
    return charts.build_comparison_charts(requests, _read_usd_series(spark, data_dir))


def country_views_precomputed(
    spark: SparkSession, data_dir: str, *, serving: str | None = None
) -> DataFrame:
    """Publish each country's default chart in both measures, sharded by country for serving."""
    input_bytes = table_bytes(spark, data_dir, "observations")
    table = Table(
        spark, serving or unique_path(spark, "country-views"), SERVING, input_bytes
    )
    table.overwrite(charts.build_default_charts(_read_usd_series(spark, data_dir)))
    return table.read()


def view_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, year slider bounds and USD toggle for each chart request."""
    requests = read_table(spark, data_dir, "view_requests")
    return selections.build_chart_controls(requests, _read_usd_series(spark, data_dir))


def missing_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries in each comparison that have no data for the selected indicator."""
    requests = read_table(spark, data_dir, "view_requests")
    return selections.find_missing_countries(
        requests, read_table(spark, data_dir, "observations")
    )


def country_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted country picker, with one name per code and the available indicators."""
    return selections.build_country_options(read_table(spark, data_dir, "observations"))


def indicator_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted indicator picker, with labels and the number of countries to compare."""
    return selections.build_indicator_options(
        read_table(spark, data_dir, "observations")
    )


def _read_usd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_series_usd_values(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "fx_rates"),
    )
