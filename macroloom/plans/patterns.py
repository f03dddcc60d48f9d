"""Cross-country and cross-survey analytics jobs: peers, currency blocs, clusters and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    zeroifnull,
)

from macroloom.functions.measures import positive_or_null, round_half_up
from macroloom.model import BASE_YEAR, CPI, MAX_COMPARED_COUNTRIES
from macroloom.operators.clustering import k_means
from macroloom.operators.components import find_connected_components
from macroloom.operators.currency import compute_usd_wages, is_wage
from macroloom.operators.effects import fit_year_effects
from macroloom.operators.neighbours import find_nearest_neighbours
from macroloom.operators.series import (
    country_year_window,
    value_in_year,
    build_wage_price_panel,
    lag_by_years,
)
from macroloom.operators.skew import lookup_join
from macroloom.sources import wages
from macroloom.sources.tables import read_table
from macroloom.storage.workspace import checkpoint_frame

LAST_PATH_YEAR = 2024
PATH_YEARS = 10
PEER_CELLS = 12
_MOVE_DECIMALS = 6
# Floating-point error between the logs of equal growth factors is far below this tolerance.
_LEAST_SPREAD = 1e-12


def similar_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    peers: int = MAX_COMPARED_COUNTRIES - 1,
    last_year: int = LAST_PATH_YEAR,
    reach: float = 1.0,
    cells: int = PEER_CELLS,
) -> DataFrame:
    """Find each country's nearest neighbours by recent inflation, as peers for comparison.

    The search probes the nearest ``cells`` cells (about a thousand countries each), then any other
    cell that could contain a closer peer. The result is exact unless ``reach`` is below 1.
    """
    vectors = _inflation_paths(spark, data_dir, last_year).toDF("id", "vector")
    neighbours = find_nearest_neighbours(vectors, peers, reach, visits=cells)
    return neighbours.toDF("country_code", "place", "peer_code", "distance")


def inflation_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    last_year: int = LAST_PATH_YEAR,
) -> DataFrame:
    """Cluster countries into inflation regimes using k-means on their recent CPI changes."""
    vectors = _inflation_paths(spark, data_dir, last_year)
    return k_means(vectors, "country_code", "path", PATH_YEARS, clusters).drop("path")


def currency_blocs(
    spark: SparkSession, data_dir: str, *, years_in_step: int = 5
) -> DataFrame:
    """Detect currency unions and pegs as connected components of co-moving exchange rates.

    Two countries share an edge if their rates changed by the same factors over the same
    ``years_in_step`` consecutive years. Each bloc is identified by its smallest country code.
    """
    rates = read_table(spark, data_dir, "fx_rates")
    components = find_connected_components(
        checkpoint_frame(_rate_change_windows(rates, years_in_step)),
        "country_code",
        ["year", "moves"],
    )
    bloc_sizes = components.groupBy(col("root").alias("bloc")).agg(
        count("*").alias("followers")
    )
    blocs = (
        rates.select("country_code")
        .distinct()
        .join(components, "country_code", "left")
        .withColumn("bloc", coalesce("root", "country_code"))
    )
    return lookup_join(blocs, bloc_sizes, ["bloc"]).select(
        "country_code", "bloc", (zeroifnull("followers") + 1).alias("bloc_size")
    )


def survey_splicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each country's wage surveys into one series with no level shifts at survey boundaries.

    Log wages are fitted as a level per year plus an offset per survey.
    """
    raw = read_table(spark, data_dir, "wage_sectors")
    totals = raw.where(wages.is_whole_economy() & wages.is_labelled())
    log_wages = wages.survey_wages(
        totals, wages.LOCAL_CURRENCY, wages.BOTH_SEXES
    ).select(
        col("country_code").alias("panel"),
        col("survey").alias("unit"),
        "year",
        ln("wage").alias("value"),
    )
    return fit_year_effects(log_wages).select(
        col("panel").alias("country_code"),
        "year",
        exp("level").alias("wage"),
        col("units").alias("surveys"),
    )


def world_wage_trend(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Estimate a global USD wage index, controlling for countries entering or leaving the panel.

    Log wages are fitted with year and country fixed effects. The index is null for years that are
    not connected to the base year through overlapping country series.
    """
    usd_wages = compute_usd_wages(
        read_table(spark, data_dir, "observations").where(is_wage()),
        read_table(spark, data_dir, "fx_rates"),
        read_table(spark, data_dir, "currency_history"),
    )
    log_wages = usd_wages.select(
        lit("world").alias("panel"),
        col("country_code").alias("unit"),
        "year",
        ln("wage_usd").alias("value"),
    )
    base_level = value_in_year(col("level"), base_year, ["linked_to"])
    return fit_year_effects(log_wages).select(
        "year",
        col("units").alias("countries"),
        (100 * exp(col("level") - base_level)).alias("index_value"),
    )


def wage_price_elasticity(
    spark: SparkSession, data_dir: str, *, min_points: int = 3
) -> DataFrame:
    """Regress log wage growth on log CPI growth for each country."""
    panel = build_wage_price_panel(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "currency_history"),
        [CPI],
    )
    log_growth = {
        name: ln(
            positive_or_null(level)
            / lag_by_years(positive_or_null(level), 1, ["country_code"])
        )
        for name, level in {"x": CPI, "y": "wage"}.items()
    }
    x_varies, y_varies = (
        F.max(name) - F.min(name) > _LEAST_SPREAD for name in log_growth
    )
    return (
        panel.withColumns(log_growth)
        .where(isnotnull("x") & isnotnull("y"))
        .groupBy("country_code")
        .agg(
            count("*").cast("int").alias("points"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
        .where(col("points") >= min_points)
    )


def _rate_change_windows(rates: DataFrame, years: int) -> DataFrame:
    """Return the annual rate ratios (``moves``) in each gap-free window ending at ``year``."""
    rate = col("exchange_rate")
    lagged_rates = array(
        *(F.lag(rate, lag).over(country_year_window()) for lag in range(years + 1))
    )
    is_consecutive = (
        F.lag("year", years).over(country_year_window()) == col("year") - years
    )
    ratios = (col("levels")[lag] / col("levels")[lag + 1] for lag in range(years))
    rounded_ratios = array(*(round_half_up(ratio, _MOVE_DECIMALS) for ratio in ratios))
    return (
        rates.where(rate > 0)
        .withColumns({"levels": lagged_rates, "is_unbroken": is_consecutive})
        .where("is_unbroken")
        .select("country_code", "year", rounded_ratios.alias("moves"))
    )


def _inflation_paths(spark: SparkSession, data_dir: str, last_year: int) -> DataFrame:
    """Return a vector of log CPI changes (``path``) for each country with all required years."""
    years = range(last_year - PATH_YEARS, last_year + 1)
    prices = read_table(spark, data_dir, "observations").where(
        (col("indicator_type") == CPI)
        & col("year").between(years[0], last_year)
        & (col("value") > 0)
    )
    cpi_by_year = (
        prices.groupBy("country_code").pivot("year", list(years)).max("value").dropna()
    )
    log_changes = array(
        *(ln(col(str(year)) / col(str(year - 1))) for year in years[1:])
    )
    return cpi_by_year.select("country_code", log_changes.alias("path"))
