"""Jobs that compare wages against prices and across countries, sexes and sectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    isnotnull,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from macroloom.functions.measures import percent_of, positive_or_null
from macroloom.model import BASE_YEAR, COUNTRY_YEAR, CPI, FOOD_CPI, HOUSING
from macroloom.operators import series
from macroloom.operators.currency import compute_usd_wages, is_wage
from macroloom.operators.ranking import number_rows, number_within, rank_descending
from macroloom.operators.skew import lookup_join, size_aware_join
from macroloom.sources import sdmx, wages
from macroloom.sources.tables import read_table
from macroloom.storage.workspace import checkpoint_frame

_PRICE_COLUMNS = {CPI: "vs_cpi", FOOD_CPI: "vs_food", HOUSING: "vs_housing"}


def real_wage_index(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute wage indices deflated by consumer, food and house prices (base year = 100)."""
    indices = []
    for indicator, output_col in _PRICE_COLUMNS.items():
        real_wage = positive_or_null("wage") / positive_or_null(indicator)
        base_wage = series.value_in_year(real_wage, base_year, ["country_code"])
        indices.append(percent_of(real_wage, base_wage).alias(output_col))
    panel_df = _read_wage_price_panel(spark, data_dir, *_PRICE_COLUMNS)
    return panel_df.select(*COUNTRY_YEAR, "wage", *indices).where(isnotnull("wage"))


def housing_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by annualized growth in house prices relative to wages, where both exist."""
    price_to_wage = positive_or_null(HOUSING) / positive_or_null("wage")
    year = when(price_to_wage.isNotNull(), col("year"))
    year_span = col("last_year") - col("first_year")
    growth_df = (
        _read_wage_price_panel(spark, data_dir, HOUSING)
        .groupBy("country_code")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            try_divide(max_by(price_to_wage, year), min_by(price_to_wage, year)).alias(
                "total_ratio"
            ),
        )
        .where(year_span > 0)
        .withColumn("yearly_ratio", F.pow("total_ratio", 1 / year_span))
    )
    return number_rows(growth_df, [desc("yearly_ratio"), "country_code"])


def usd_wage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by USD wage per year and compute each wage's ratio to the exact median."""
    observations_df = read_table(spark, data_dir, "observations")
    usd_wages_df = compute_usd_wages(
        series.exclude_sparse_wages(observations_df.where(is_wage())),
        read_table(spark, data_dir, "fx_rates"),
        read_table(spark, data_dir, "currency_history"),
    ).select("year", "country_code", "wage_usd")
    ranked_df = number_within(
        usd_wages_df, ["year"], [desc("wage_usd"), "country_code"]
    )
    is_median_row = F.abs(2 * col("place") - col("group_size") - 1) <= 1
    medians_df = (
        ranked_df.where(is_median_row)
        .groupBy("year")
        .agg(avg("wage_usd").alias("median"))
    )
    return size_aware_join(ranked_df, medians_df, ["year"]).select(
        *usd_wages_df.columns,
        "place",
        col("group_size").alias("countries"),
        try_divide("wage_usd", "median").alias("ratio_to_median"),
    )


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female-to-male wage ratio per sector, using only surveys that report both."""
    wages_df = _read_labelled_surveys(spark, data_dir, wages.MEN, wages.WOMEN)
    survey_means_df = wages_df.groupBy(*COUNTRY_YEAR, "sector", "survey").agg(
        avg(when(col("sex") == wages.MEN, col("wage"))).alias("men"),
        avg(when(col("sex") == wages.WOMEN, col("wage"))).alias("women"),
    )
    return (
        survey_means_df.where(isnotnull("men") & isnotnull("women"))
        .groupBy(*COUNTRY_YEAR, "sector")
        .agg(
            count("*").alias("surveys"),
            avg("men").alias("male_wage"),
            avg("women").alias("female_wage"),
        )
        .withColumn("female_to_male", col("female_wage") / col("male_wage"))
    )


def sector_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's sector-to-national wage ratios and rank wages per country-year."""
    is_national = col("sector") == wages.WHOLE_ECONOMY
    # The national mean pools all surveys, so one aggregation yields national and sector means.
    means_df = checkpoint_frame(
        _read_labelled_surveys(spark, data_dir, wages.BOTH_SEXES)
        .groupBy(
            *COUNTRY_YEAR, when(~is_national, col("survey")).alias("survey"), "sector"
        )
        .agg(avg("wage").alias("wage"))
    )
    national_df = means_df.where(is_national).select(
        *COUNTRY_YEAR, col("wage").alias("national")
    )
    sectors_df = means_df.where(~is_national)
    ranked_df = rank_descending(
        sectors_df, sectors_df.select(*COUNTRY_YEAR), "wage", ["survey", "sector"]
    )
    premium = (col("wage") / col("national")).alias("premium")
    return lookup_join(ranked_df, national_df, COUNTRY_YEAR).select(
        *sectors_df.columns, premium, "place"
    )


def wage_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual wages in PPP dollars, falling back from the annual to the monthly feed.

    Each country uses a single source for all years, so no series mixes the two methodologies.
    """
    annual_df = sdmx.parse_annual_wages(read_table(spark, data_dir, "api_responses"))
    monthly_df = wages.survey_wages(
        read_table(spark, data_dir, "wage_sectors").where(wages.is_whole_economy()),
        wages.PPP_DOLLARS,
        wages.BOTH_SEXES,
    )
    combined_df = (
        annual_df.unionByName(monthly_df, allowMissingColumns=True)
        .groupBy(*COUNTRY_YEAR)
        .agg(
            avg("annual_wage_usd").alias("annual"),
            (12 * avg("wage")).alias("from_monthly"),
        )
    )
    has_annual = count("annual").over(Window.partitionBy("country_code")) > 0
    wage = when(has_annual, col("annual")).otherwise(col("from_monthly"))
    origin = when(has_annual, "annual_feed").otherwise("monthly_feed")
    selected_df = combined_df.select(
        *COUNTRY_YEAR, wage.alias("annual_wage_usd"), origin.alias("origin")
    )
    return selected_df.where(isnotnull("annual_wage_usd"))


def annual_wage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many annual wage records each country has, and which years they span."""
    return (
        sdmx.parse_annual_wages(read_table(spark, data_dir, "api_responses"))
        .groupBy("country_code")
        .agg(
            count("*").alias("records"),
            size(collect_set("year")).cast("long").alias("distinct_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def annual_wage_first_years(
    spark: SparkSession, data_dir: str, *, listed: int = 10
) -> DataFrame:
    """Count countries by first year of annual wage data, with up to ``listed`` codes per year."""
    first_years_df = annual_wage_coverage(spark, data_dir).select(
        "first_year", "country_code"
    )
    counts_df = first_years_df.groupBy("first_year").agg(count("*").alias("countries"))
    # Spark also applies the row_number limit before the shuffle, so no task receives a whole year.
    row_num = row_number().over(
        Window.partitionBy("first_year").orderBy("country_code")
    )
    first_codes_df = (
        first_years_df.withColumn("place", row_num)
        .where(col("place") <= listed)
        .groupBy("first_year")
        .agg(
            array_join(sort_array(collect_list("country_code")), ", ").alias(
                "first_codes"
            )
        )
    )
    return counts_df.join(first_codes_df, "first_year").withColumn(
        "has_more", col("countries") > listed
    )


def _read_wage_price_panel(
    spark: SparkSession, data_dir: str, *prices: str
) -> DataFrame:
    history_df = read_table(spark, data_dir, "currency_history")
    return series.build_wage_price_panel(
        read_table(spark, data_dir, "observations"), history_df, prices
    )


def _read_labelled_surveys(
    spark: SparkSession, data_dir: str, *sexes: str
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "wage_sectors").where(wages.is_labelled())
    return wages.survey_wages(raw_df, wages.LOCAL_CURRENCY, *sexes)
