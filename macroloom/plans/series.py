"""Jobs that reshape, rebase and profile the stored series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    min_by,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from macroloom.functions.measures import percent_of, positive_or_null
from macroloom.model import (
    BASE_YEAR,
    COUNTRY_YEAR,
    INDICATORS,
    KEY,
    MIN_WAGE_POINTS,
    SERIES_KEY,
)
from macroloom.operators import series
from macroloom.operators.currency import (
    is_wage,
    restate_wages,
    with_series_usd_values,
    with_exchange_rates,
)
from macroloom.sources import food
from macroloom.sources.tables import read_table


def drop_sparse_wages(
    spark: SparkSession, data_dir: str, *, min_points: int = MIN_WAGE_POINTS
) -> DataFrame:
    """Drop wage series that are too short to chart, leaving all other series unchanged."""
    observations = read_table(spark, data_dir, "observations").select(*KEY, "value")
    # Only wages can be sparse, so the other indicators skip the shuffle.
    wages = series.exclude_sparse_wages(observations.where(is_wage()), min_points)
    return observations.where(~is_wage()).unionByName(wages)


def sparse_wage_series(
    spark: SparkSession, data_dir: str, *, min_points: int = MIN_WAGE_POINTS
) -> DataFrame:
    """List the countries whose wage series is excluded from a run as too short to chart."""
    return (
        read_table(spark, data_dir, "observations")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("points"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .where(series.is_sparse(col("points"), min_points))
        .drop("indicator_type")
    )


def rebase_fixed_year(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Rebase every series to a common index where the base year equals 100."""
    rebased = series.rebase_to_year(
        read_table(spark, data_dir, "observations"), base_year
    )
    return rebased.select(*SERIES_KEY, "year", "value", "value_rebased")


def rebase_earliest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every series to its own first year."""
    rebased = series.rebase_to_first(read_table(spark, data_dir, "observations"))
    return rebased.select(*SERIES_KEY, "year", "base_year", "index_value")


def series_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the long-format table into one year-ordered array per country and indicator."""
    packed = series.pack_series(read_table(spark, data_dir, "observations"))
    return packed.select(*SERIES_KEY, size("points").alias("point_count"), "points")


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four indicators to one row per country and year, and join the exchange rate."""
    panel = series.pivot_indicators(
        read_table(spark, data_dir, "observations"), INDICATORS
    )
    indicator_count = sum(isnotnull(name).cast("int") for name in INDICATORS)
    return with_exchange_rates(panel, read_table(spark, data_dir, "fx_rates")).select(
        *COUNTRY_YEAR,
        *INDICATORS,
        indicator_count.alias("indicator_count"),
        "exchange_rate",
    )


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and five-year CAGR per series, in the current currency."""
    amount = positive_or_null("value")
    ratio_1y = amount / series.lag_by_years(amount, 1)
    ratio_5y = amount / series.lag_by_years(amount, 5)
    return _read_restated_observations(spark, data_dir).select(
        *SERIES_KEY,
        "year",
        (100 * (ratio_1y - 1)).alias("growth_pct"),
        (100 * (F.pow(ratio_5y, 1 / 5) - 1)).alias("growth_5y_pct"),
    )


def gap_interpolation(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Interpolate gaps within each series, so it can be rebased despite a gap in the base year."""
    filled = series.interpolate_gaps(_read_restated_observations(spark, data_dir))
    amount = col("value")
    return filled.select(
        *SERIES_KEY,
        "year",
        amount.alias("amount"),
        "interpolated",
        percent_of(amount, series.value_in_year(amount, base_year)).alias(
            "index_value"
        ),
    )


def series_quality(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Profile each series: length, gaps, longest consecutive run and whether it can be rebased."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    year = col("year")
    gap = col("gap")
    run_start = col("start")
    run_length = year - run_start + 1
    return (
        read_table(spark, data_dir, "observations")
        .withColumn("gap", year - lag(year).over(series_window) - 1)
        .withColumn("start", F.max(when(~gap.eqNullSafe(0), year)).over(series_window))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").cast("int").alias("points"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            zeroifnull(F.sum(gap)).cast("int").alias("missing_years"),
            zeroifnull(F.max(gap)).alias("longest_gap"),
            F.max(run_length).alias("longest_run"),
            min_by(run_start, struct(-run_length, run_start)).alias("run_start"),
            bool_or((year == base_year) & (col("value") != 0)).alias("has_base"),
        )
    )


def coverage_by_year(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Count countries with data, an exchange rate and a base value, per indicator and year.

    Also flags the year with the highest coverage for each indicator.
    """
    with_rates = with_series_usd_values(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "fx_rates"),
    )
    enriched = with_rates.withColumns(
        {
            "base": series.value_in_year(col("value"), base_year),
            "first_year": F.min("year").over(Window.partitionBy(*SERIES_KEY)),
        }
    )
    yearly_counts = enriched.groupBy("indicator_type", "year").agg(
        count("*").alias("countries"),
        count_if(col("exchange_rate") != 0).alias("with_usd"),
        count_if(col("base") != 0).alias("with_base"),
        # Each country has one first year, so these sum to the indicator's distinct country count.
        count_if(col("year") == col("first_year")).alias("starting"),
    )
    indicator_window = Window.partitionBy("indicator_type")
    rank_window = indicator_window.orderBy(desc("countries"), "year")
    return yearly_counts.withColumns(
        {
            "coverage": col("countries") / F.sum("starting").over(indicator_window),
            "best_year": row_number().over(rank_window) == 1,
        }
    ).drop("starting")


def food_monthly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year ratio and trailing 12-month average of monthly food prices."""
    monthly_prices = (
        food.monthly_records(read_table(spark, data_dir, "food_prices"))
        .where(col("value") > 0)
        .groupBy("m49_code", "year", "month")
        .agg(avg("value").alias("price_index"))
    )
    month_no = col("year").cast("long") * 12 + col("month")
    month_window = Window.partitionBy("m49_code").orderBy("month_no")
    year_ago_window = month_window.rangeBetween(-12, -12)
    trailing_window = month_window.rangeBetween(-11, 0)
    price = col("price_index")
    has_full_window = count(price).over(trailing_window) == 12
    return monthly_prices.withColumn("month_no", month_no).select(
        *monthly_prices.columns,
        (price / F.max(price).over(year_ago_window)).alias("year_ratio"),
        when(has_full_window, avg(price).over(trailing_window)).alias("trailing_mean"),
    )


def _read_restated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "currency_history")
    return restate_wages(
        read_table(spark, data_dir, "observations"), history, decimals=None
    )
