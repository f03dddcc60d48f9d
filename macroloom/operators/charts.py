"""Build dashboard chart data for a batch of requests.

The store is aggregated to one row per series or country before it is joined to the requests, and
each chart is computed within a single row. The joins therefore emit one row per request and code,
a hot country key is spread across many tasks, and the plotted points, which far outnumber both
inputs, are exploded last and never shuffled individually. Packed rows stay small: the store's key
allows one point per country, indicator and year, and a comparison has at most eight countries.

``store_df`` is any table with the store's key, ``country_name``, ``value`` and ``value_usd``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from macroloom.functions.labels import country_label
from macroloom.functions.measures import index_value
from macroloom.model import SERIES_KEY
from macroloom.operators.requests import (
    COMPARE,
    select_country_requests,
    explode_compare_requests,
    points_in_range,
    join_packed_series,
)
from macroloom.operators.series import pack_series

_AMOUNT_COLUMNS = ("value", "value_usd")
_AMOUNT_AND_NAME_COLUMNS = (*_AMOUNT_COLUMNS, "country_name")
_PLOT_COLUMNS = ("year", "measure", "base_year", "index_value")


def build_country_charts(requests: DataFrame, store_df: DataFrame) -> DataFrame:
    """Chart all indicators of a country, indexed to the latest of their first visible years."""
    charts = _build_requested_lines(requests, store_df).withColumn(
        "base_year", _latest_start_year()
    )
    return _explode_indexed_points(charts, "indicator_type").select(
        "request_id", *SERIES_KEY, *_PLOT_COLUMNS
    )


def build_per_series_base_charts(requests: DataFrame, store_df: DataFrame) -> DataFrame:
    """Chart all indicators of a country, each indexed to its own first visible year."""
    points_df = _explode_indexed_points(
        _build_requested_lines(requests, store_df),
        "indicator_type",
        _start(col("line")),
    )
    return points_df.select("request_id", *SERIES_KEY, *_PLOT_COLUMNS)


def build_default_charts(store_df: DataFrame) -> DataFrame:
    """Chart each country's full history in local currency and, where available, in USD."""
    charts = _build_country_lines(store_df).withColumn(
        "usd", explode(lit([False, True]))
    )
    available_charts = _select_measure(charts).where(
        col("usd") == (col("measure") == "usd")
    )
    points_df = _explode_indexed_points(
        available_charts.withColumn("base_year", _latest_start_year()), "indicator_type"
    )
    return points_df.select(
        "country_code", "measure", "indicator_type", "year", "base_year", "index_value"
    )


def build_comparison_charts(requests: DataFrame, store_df: DataFrame) -> DataFrame:
    """Chart one indicator across countries, indexed to their first common visible year.

    The base year is chosen before rows without a USD value are dropped, so that switching the
    measure does not change it. The index is null if there is no common year.
    """
    label = country_label().alias("country_label")
    return _build_comparison_points(requests, store_df).select(
        "request_id", "country_code", label, *_PLOT_COLUMNS
    )


def build_all_charts(requests: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return country and comparison chart points with the stored name and plotted ``amount``."""
    country_charts = _build_requested_lines(
        requests, store_df, _AMOUNT_AND_NAME_COLUMNS
    ).withColumn("base_year", _latest_start_year())
    point_columns = (
        "request_id",
        "kind",
        "country_code",
        "country_name",
        "indicator_type",
        "year",
    )
    columns = (*point_columns, "measure", "amount", "base_year", "index_value")
    comparison_points = _build_comparison_points(requests, store_df).withColumn(
        "kind", lit(COMPARE)
    )
    return (
        _explode_indexed_points(country_charts, "indicator_type")
        .select(*columns)
        .union(comparison_points.select(*columns))
    )


def _build_comparison_points(requests: DataFrame, store_df: DataFrame) -> DataFrame:
    line = _line(col("country_code"), points_in_range("points"))
    charts = (
        join_packed_series(
            explode_compare_requests(requests),
            pack_series(store_df, _AMOUNT_AND_NAME_COLUMNS),
            SERIES_KEY,
        )
        .select("request_id", "usd", "indicator_type", line)
        .groupBy("request_id", "usd", "indicator_type")
        .agg(_drop_empty_lines(collect_list("line")).alias("lines"))
    )
    return _explode_indexed_points(
        _select_measure(charts.withColumn("base_year", _first_common_year())),
        "country_code",
    )


def _line(name: Column, points: Column) -> Column:
    return struct(name.alias("name"), points.alias("points")).alias("line")


def _drop_empty_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: size(line["points"]) > 0)


def _filter_line_points(filter_points: Callable[[Column], Column]) -> Column:
    """Apply ``filter_points`` to each line's points and drop lines that become empty."""
    return _drop_empty_lines(
        transform(
            "lines", lambda line: _line(line["name"], filter_points(line["points"]))
        )
    )


def _build_country_lines(
    store_df: DataFrame, fields: Sequence[str] = _AMOUNT_COLUMNS
) -> DataFrame:
    series = pack_series(store_df.repartition("country_code"), fields)
    lines = collect_list(_line(col("indicator_type"), col("points")))
    return series.groupBy("country_code").agg(lines.alias("lines"))


def _build_requested_lines(
    requests: DataFrame, store_df: DataFrame, fields: Sequence[str] = _AMOUNT_COLUMNS
) -> DataFrame:
    lines_df = _build_country_lines(store_df, fields)
    charts = join_packed_series(
        select_country_requests(requests), lines_df, ["country_code"]
    )
    return _select_measure(
        charts.withColumn("lines", _filter_line_points(points_in_range))
    )


def _select_measure(charts: DataFrame) -> DataFrame:
    """Use USD if ``usd`` is set and any point has a USD value, dropping points without one."""
    usd_lines = _filter_line_points(
        lambda points: F.filter(points, lambda point: point["value_usd"].isNotNull())
    )
    use_usd = size("priced") > 0
    return charts.withColumn("priced", when(col("usd"), usd_lines)).withColumns(
        {
            "measure": when(use_usd, "usd").otherwise("local"),
            "lines": when(use_usd, col("priced")).otherwise(col("lines")),
        }
    )


def _start(line: Column) -> Column:
    return get(line["points"], 0)["year"]


def _latest_start_year() -> Column:
    return array_max(transform("lines", _start))


def _first_common_year() -> Column:
    def intersect_years(years: Column, line: Column) -> Column:
        return array_intersect(years, line["points"]["year"])

    return array_min(
        aggregate("lines", get("lines", 0)["points"]["year"], intersect_years)
    )


def _explode_indexed_points(
    charts: DataFrame, line_column: str, line_base_year: Column | None = None
) -> DataFrame:
    """Explode to one row per point, indexed to its line's value in the chart or line base year."""

    def get_amount(point: Column) -> Column:
        return when(col("measure") == "usd", point["value_usd"]).otherwise(
            point["value"]
        )

    # explode_outer prevents Spark from recomputing the lines just to check for an empty array.
    lines_df = charts.withColumn("line", explode_outer("lines"))
    if line_base_year is not None:
        lines_df = lines_df.withColumn("base_year", line_base_year)
    base_point = get(
        "line.points", array_position("line.points.year", col("base_year")) - 1
    )
    with_base_df = lines_df.withColumns(
        {line_column: col("line.name"), "base_point": base_point}
    )
    exploded_df = with_base_df.withColumn("point", explode("line.points"))
    points_df = exploded_df.select(
        "*", "point.*", get_amount(col("point")).alias("amount")
    )
    return points_df.withColumn(
        "index_value", index_value("amount", get_amount(col("base_point")))
    )
