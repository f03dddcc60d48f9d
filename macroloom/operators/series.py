"""Transformations for annual time series.

A series has at most one row per year, so every window and array here is bounded by the number of
years, regardless of table size. The windows share a partitioning, so chaining them costs one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from macroloom.functions.measures import apply_redenominations, index_value
from macroloom.model import (
    BASE_YEAR,
    COUNTRY_YEAR,
    MIN_WAGE_POINTS,
    MONTHLY_WAGE,
    SERIES_KEY,
)
from macroloom.operators.currency import is_wage, with_redenominations
from macroloom.reporting import observe_counts


def country_year_window() -> WindowSpec:
    """Return a per-country window ordered by year. Assumes one row per country and year."""
    return Window.partitionBy("country_code").orderBy("year")


def value_in_year(
    value: Column, year: int, series: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the given year's ``value`` on every row of the series."""
    return F.max(when(col("year") == year, value)).over(Window.partitionBy(*series))


def lag_by_years(
    value: Column, years: int = 1, series: Sequence[str] = SERIES_KEY
) -> Column:
    """Lag ``value`` within each series by exactly ``years`` calendar years rather than by rows."""
    window = Window.partitionBy(*series).orderBy(col("year").cast("long"))
    return F.max(value).over(window.rangeBetween(-years, -years))


def rebase_to_year(
    df: DataFrame, base_year: int = BASE_YEAR, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``value_rebased`` (base year = 100), which is null if the base value is missing or zero."""
    with_base = df.withColumn("_base", value_in_year(col("value"), base_year, series))
    return with_base.withColumn("value_rebased", index_value("value", "_base")).drop(
        "_base"
    )


def rebase_to_first(
    df: DataFrame, series: Sequence[str] = SERIES_KEY, value_col: str = "value"
) -> DataFrame:
    """Add the series' first year as ``base_year``, and ``index_value`` with that year as 100."""
    series_window = Window.partitionBy(*series)
    with_base = df.withColumns(
        {
            "base_year": F.min("year").over(series_window),
            "_base": min_by(value_col, "year").over(series_window),
        }
    )
    return with_base.withColumn("index_value", index_value(value_col, "_base")).drop(
        "_base"
    )


def is_sparse(point_count: Column, min_points: int = MIN_WAGE_POINTS) -> Column:
    """Check whether the row belongs to a wage series with too few points to chart."""
    return is_wage() & (point_count < min_points)


def select_sparse_wages(df: DataFrame, min_points: int = MIN_WAGE_POINTS) -> DataFrame:
    """Return the rows of wage series with too few points to chart."""
    point_count = count("*").over(Window.partitionBy(*SERIES_KEY))
    with_counts = df.where(is_wage()).withColumn("_points", point_count)
    return with_counts.where(is_sparse(col("_points"), min_points)).drop("_points")


def exclude_sparse_wages(df: DataFrame, min_points: int = MIN_WAGE_POINTS) -> DataFrame:
    """Drop wage series with too few points to chart, and count the removed rows and countries."""
    series_window = Window.partitionBy(*SERIES_KEY)
    flagged = df.withColumns(
        {
            "_sparse": is_sparse(count("*").over(series_window), min_points),
            "_opens": col("year") == F.min("year").over(series_window),
        }
    )
    sparse_flag = col("_sparse")
    flagged = observe_counts(
        flagged,
        "sparse wages",
        removed_rows=sparse_flag,
        removed_countries=sparse_flag & col("_opens"),
    )
    return flagged.where(~sparse_flag).select(df.columns)


def pack_series(
    df: DataFrame,
    fields: Sequence[str] = ("value",),
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Collect each series into a ``points`` array of (year, ``fields``) structs, sorted by year."""
    points = sort_array(collect_list(struct("year", *fields)))
    return df.groupBy(*series).agg(points.alias("points"))


def pivot_indicators(df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot the indicators into columns, with one row per country and year that has any of them."""
    indicator = col("indicator_type")
    columns = [
        F.max(when(indicator == name, col("value"))).alias(name) for name in indicators
    ]
    return df.where(indicator.isin(*indicators)).groupBy(*COUNTRY_YEAR).agg(*columns)


def build_wage_price_panel(
    df: DataFrame, currency_history: DataFrame, price_indicators: Sequence[str]
) -> DataFrame:
    """Build a country-year panel of price indicators and unrounded ``wage`` in the current currency.

    The result is partitioned by country, so per-country windows need no further shuffle.
    """
    panel = pivot_indicators(
        df.repartition("country_code"), [MONTHLY_WAGE, *price_indicators]
    )
    wage = apply_redenominations(col(MONTHLY_WAGE), col("year"), col("events"))
    return with_redenominations(panel, currency_history).select(
        *COUNTRY_YEAR, wage.alias("wage"), *price_indicators
    )


def interpolate_gaps(df: DataFrame, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Linearly interpolate missing years within each series and flag them as ``interpolated``."""
    year_window = Window.partitionBy(*series).orderBy("year")
    segments = df.select(
        *series,
        "year",
        "value",
        coalesce(lead("year").over(year_window) - col("year"), lit(1)).alias("length"),
        (lead("value").over(year_window) - col("value")).alias("rise"),
    )
    step = col("step")
    interpolated_value = col("value") + col("rise") * step / col("length")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    ).select(
        *series,
        (col("year") + step).alias("year"),
        when(step > 0, interpolated_value).otherwise(col("value")).alias("value"),
        (step > 0).alias("interpolated"),
    )
