"""Build model feature tables with one row per country and year.

Prices and wages grow multiplicatively, so all features are natural log differences. Each feature
set is computed with windows partitioned by country and ordered by year, which share one shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    ln,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from macroloom.functions.measures import clip, positive_or_null
from macroloom.model import COUNTRY_YEAR, CPI, MONTHLY_WAGE
from macroloom.operators.currency import with_redenominations
from macroloom.operators.series import (
    country_year_window,
    pivot_indicators,
    build_wage_price_panel,
    lag_by_years,
)

TRAIN = "train"
TEST = "test"
MISSING = "missing"

INFLATION_FEATURES = ("usual", "deviation", "surge", "earlier_surge")
WAGE_FEATURES = ("years_outside", "own_drift", "curvature")
STEP_FEATURES = ("fall", "further_fall", "lasting_fall")

# Maximum annual log deviation treated as normal variation.
_ORDINARY = 0.1
_LOG_10 = math.log(10)


def build_inflation_features(observations: DataFrame) -> DataFrame:
    """Build features for each year following a known inflation rate, using only earlier years.

    ``naive`` is the previous year's rate, ``usual`` the country's expanding median rate, and
    ``actual`` the forecast target, if known. Small deviations from the median decay, while a surge
    first builds up and then collapses, so they are separate features.
    """
    prices = observations.where((col("indicator_type") == CPI) & (col("value") > 0))
    log_change = ln(col("value") / lag_by_years(col("value"), 1, ["country_code"]))
    rates = prices.select(*COUNTRY_YEAR, log_change.alias("rate")).where(
        isnotnull("rate")
    )

    window = country_year_window()
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    next_year = col("year") + 1
    has_next_year = lead("year").over(window) == next_year
    features_df = rates.select(
        "country_code",
        next_year.alias("year"),
        when(has_next_year, lead("rate").over(window)).alias("actual"),
        col("rate").alias("naive"),
        coalesce(lag("rate").over(window), "rate").alias("before"),
        percentile("rate", 0.5).over(expanding_window).alias("usual"),
    )
    excess, lagged_excess = (col(name) - col("usual") for name in ("naive", "before"))
    return features_df.withColumns(
        {
            "deviation": clip(excess, -_ORDINARY, _ORDINARY),
            "surge": greatest(excess - _ORDINARY, lit(0.0)),
            "earlier_surge": greatest(lagged_excess - _ORDINARY, lit(0.0)),
        }
    )


def build_wage_features(
    observations: DataFrame,
    currency_history: DataFrame,
    test_every: int,
    min_train_rows: int,
) -> DataFrame:
    """Assign each year with CPI data a ``role`` and build features from other training years only.

    ``price`` is the log price level and ``real`` the log of the ``actual`` wage deflated by prices.
    ``line`` is ``real`` interpolated from the nearest training years, and ``copied`` is the log
    wage in the nearest training year.
    """
    role = when(isnull("actual"), MISSING).when(col("year") % test_every == 0, TEST)
    panel_df = (
        build_wage_price_panel(observations, currency_history, [CPI])
        .where(col(CPI) > 0)
        .select(
            *COUNTRY_YEAR,
            positive_or_null("wage").alias("actual"),
            ln(CPI).alias("price"),
        )
        .withColumns(
            {"role": role.otherwise(TRAIN), "real": ln("actual") - col("price")}
        )
        .withColumn(
            "known", when(col("role") == TRAIN, struct("year", "real", "price"))
        )
        .withColumn(
            "train_rows", count("known").over(Window.partitionBy("country_code"))
        )
        .where(col("train_rows") >= min_train_rows)
    )
    return _build_interpolation_features(_with_nearest_known_years(panel_df))


def _with_nearest_known_years(panel_df: DataFrame) -> DataFrame:
    """Add the nearest ``known`` years on each side as ``low`` and ``high``, plus the second nearest.

    If a side has too few known years, fall back to the nearest available one.
    """
    neighbours = {
        name: expr(f"lead(known, {offset}) IGNORE NULLS").over(country_year_window())
        for name, offset in {
            "far_before": -2,
            "before": -1,
            "after": 1,
            "far_after": 2,
        }.items()
    }
    low = coalesce("before", "after")
    high = coalesce("after", "before")
    return panel_df.withColumns(neighbours).withColumns(
        {
            "low": low,
            "high": high,
            "far_low": coalesce("far_before", low),
            "far_high": coalesce("far_after", high),
        }
    )


def _build_interpolation_features(panel_df: DataFrame) -> DataFrame:
    year = col("year")

    def slope(start: str, end: str) -> Column:
        rise, run = (col(end)[name] - col(start)[name] for name in ("real", "year"))
        return zeroifnull(try_divide(rise, run))

    def interpolate(start: str, end: str) -> Column:
        return col(start)["real"] + slope(start, end) * (year - col(start)["year"])

    is_interpolated = col("low.year") < col("high.year")
    extrapolated_years = when(is_interpolated, 0.0).otherwise(year - col("low.year"))
    drift = extrapolated_years * clip(
        slope("far_low", "far_high"), -_ORDINARY, _ORDINARY
    )
    curvature = when(
        is_interpolated, interpolate("far_low", "far_high") - interpolate("low", "high")
    ).otherwise(0.0)
    low_is_nearer = year - col("low.year") <= col("high.year") - year
    nearest = when(low_is_nearer, col("low")).otherwise(col("high"))
    return panel_df.select(
        *COUNTRY_YEAR,
        *("role", "actual", "price", "real"),
        interpolate("low", "high").alias("line"),
        extrapolated_years.alias("years_outside"),
        drift.alias("own_drift"),
        clip(curvature, -_ORDINARY, _ORDINARY).alias("curvature"),
        (nearest["real"] + nearest["price"]).alias("copied"),
    )


def build_wage_step_features(
    observations: DataFrame, currency_history: DataFrame
) -> DataFrame:
    """Build features for consecutive reported wages; ``listed`` flags a redenomination between them.

    The features measure a wage drop not explained by prices, and the part of it that no adjacent
    step reverses, as would happen with a typo. They are derived from the observations only.
    """
    window = country_year_window()

    def log_diff(column: str) -> Column:
        return ln(column) - ln(lag(column).over(window))

    def is_within_step(event: Column) -> Column:
        return event["switch_year"].between(col("previous_year") + 1, col("year"))

    real_drop = -col("real_step")
    adjacent_steps = (offset_fn("real_step").over(window) for offset_fn in (lag, lead))
    features = {
        "fall": clip(real_drop, 0.0, _LOG_10),
        "further_fall": clip(real_drop - _LOG_10, 0.0, _LOG_10),
        "lasting_fall": clip(
            real_drop - greatest(*adjacent_steps, lit(0.0)), 0.0, _LOG_10
        ),
    }
    panel_df = pivot_indicators(
        observations.repartition("country_code"), [MONTHLY_WAGE, CPI]
    )
    return (
        with_redenominations(panel_df.where(col(MONTHLY_WAGE) > 0), currency_history)
        .withColumn("previous_year", lag("year").over(window))
        .withColumn("real_step", log_diff(MONTHLY_WAGE) - zeroifnull(log_diff(CPI)))
        .withColumns(
            features | {"listed": exists("events", is_within_step).eqNullSafe(True)}
        )
        .where(isnotnull("previous_year"))
        .withColumn("role", when(col("year") % 2 == 0, TRAIN).otherwise(TEST))
        .select(*COUNTRY_YEAR, "previous_year", "role", "listed", *STEP_FEATURES)
    )
