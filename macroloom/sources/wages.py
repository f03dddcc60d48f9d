"""Parse and merge the two monthly wage feeds: primary CSV files and survey rows by sector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    ln,
    when,
)

from macroloom.functions.text import (
    finite_number,
    integer,
    null_to_empty,
    empty_to_null,
    trim_whitespace,
)
from macroloom.model import COUNTRY_YEAR
from macroloom.operators.screening import RowChecks
from macroloom.reporting import observe_counts
from macroloom.sources.csv_bodies import parse_csv_bodies

# The feeds' codes for sex, sector and currency.
BOTH_SEXES = "SEX_T"
MEN = "SEX_M"
WOMEN = "SEX_F"
WHOLE_ECONOMY = "ECO_SECTOR_TOTAL"
LOCAL_CURRENCY = "CUR_TYPE_LCU"
DOLLARS = "CUR_TYPE_USD"
PPP_DOLLARS = "CUR_TYPE_PPP"

_PRIMARY_COLUMNS = ("ref_area", "sex", "classif1", "time", "obs_value")


def parse_rows(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse ``country_code`` ('' if blank), ``year`` and ``wage`` (null if unparseable)."""
    return raw_df.select(
        *extra_cols,
        null_to_empty(trim_whitespace("ref_area")).alias("country_code"),
        integer("time").alias("year"),
        finite_number("obs_value").alias("wage"),
    )


def _records(raw_df: DataFrame, stage: str, *extra_cols: Column | str) -> DataFrame:
    is_valid = (col("country_code") != "") & isnotnull("year") & isnotnull("wage")
    return observe_counts(
        parse_rows(raw_df, *extra_cols), stage, malformed=~is_valid
    ).where(is_valid)


def parse_primary_wages(wage_files: DataFrame) -> DataFrame:
    """Parse the primary feed, keeping local-currency rows for both sexes combined."""
    columns = {name: name for name in _PRIMARY_COLUMNS}
    raw_df = parse_csv_bodies(
        wage_files.select("file_id", "body"), columns, _PRIMARY_COLUMNS, "wage files"
    )
    filtered_df = raw_df.where(
        (col("sex") == BOTH_SEXES) & (col("classif1") == LOCAL_CURRENCY)
    )
    return _records(filtered_df, "primary wage rows", "file_id").withColumnRenamed(
        "wage", "gross_wage"
    )


def is_whole_economy() -> Column:
    """Check whether a raw by-sector row covers all sectors."""
    return col("classif1") == WHOLE_ECONOMY


def is_labelled() -> Column:
    """Check whether a raw by-sector row has a non-empty survey and sector."""
    return (col("source") != "") & (col("classif1") != "")


def in_scope() -> Column:
    """Check whether a raw by-sector row can contribute to a local-currency whole-economy wage."""
    return (
        is_whole_economy()
        & (col("classif2") == LOCAL_CURRENCY)
        & col("sex").isin(BOTH_SEXES, MEN, WOMEN)
    )


def row_checks() -> RowChecks:
    """Return the validation checks for raw by-sector rows."""
    area = empty_to_null(trim_whitespace("ref_area"))
    return RowChecks(in_scope(), finite_number("obs_value"), integer("time"), area)


def whole_economy_wages(wage_sectors: DataFrame) -> DataFrame:
    """Aggregate the by-sector feed (batch or streaming) to a ``gross_wage`` per country and year.

    Uses the mean of the both-sexes totals. If there are none, falls back to the midpoint of the
    men's and women's means and sets ``from_fallback``. Groups with only one sex are dropped.
    """
    sex_codes = {"total": BOTH_SEXES, "men": MEN, "women": WOMEN}
    means = [
        avg(when(col("sex") == sex, col("wage"))).alias(name)
        for name, sex in sex_codes.items()
    ]
    valid_df = _records(wage_sectors.where(in_scope()), "sector wage rows", "sex")
    wages = (
        valid_df.groupBy(*COUNTRY_YEAR)
        .agg(*means)
        .select(
            *COUNTRY_YEAR,
            coalesce("total", (col("men") + col("women")) / 2).alias("gross_wage"),
            isnull("total").alias("from_fallback"),
        )
        .where(isnotnull("gross_wage"))
    )
    return observe_counts(wages, "sector wages", from_fallback=col("from_fallback"))


def survey_wages(wage_sectors: DataFrame, currency: str, *sex_codes: str) -> DataFrame:
    """Return positive by-sector wages in ``currency``, with ``survey``, ``sector`` and ``sex``."""
    raw_df = wage_sectors.where(
        (col("classif2") == currency) & col("sex").isin(*sex_codes)
    )
    label_cols = col("source").alias("survey"), col("classif1").alias("sector"), "sex"
    return _records(raw_df, "survey rows", *label_cols).where(col("wage") > 0)


def implied_rates(wage_sectors: DataFrame) -> DataFrame:
    """Compute the ``implied_rate`` (local currency units per dollar) for each country and year.

    The rate is the geometric mean of the whole-economy wage ratios across the ``surveys`` that
    report both currencies, so it is independent of each survey's wage level.
    """
    currency, wage = col("classif2"), col("wage")
    is_total = is_whole_economy() & is_labelled() & (col("sex") == BOTH_SEXES)
    raw_df = wage_sectors.where(is_total & currency.isin(LOCAL_CURRENCY, DOLLARS))
    avg_local, avg_usd = (
        avg(when(currency == code, wage)) for code in (LOCAL_CURRENCY, DOLLARS)
    )
    return (
        _records(raw_df, "survey rows", "source", "classif2")
        .where(wage > 0)
        .groupBy(*COUNTRY_YEAR, "source")
        .agg(ln(avg_local / avg_usd).alias("log_rate"))
        .where(isnotnull("log_rate"))
        .groupBy(*COUNTRY_YEAR)
        .agg(count("*").alias("surveys"), exp(avg("log_rate")).alias("implied_rate"))
    )


def merge_wage_feeds(wage_files: DataFrame, wage_sectors: DataFrame) -> DataFrame:
    """Return each feed's wage and their pooled mean, ``value``, per country and year.

    Each primary row has a weight of one, as does the aggregated by-sector wage.
    """
    primary = parse_primary_wages(wage_files).withColumn("is_primary", lit(True))
    by_sector = whole_economy_wages(wage_sectors).withColumn("is_primary", lit(False))
    wage = col("gross_wage")
    is_primary = col("is_primary")
    combined_df = primary.unionByName(by_sector, allowMissingColumns=True)
    combined_df = observe_counts(
        combined_df, "wage feeds", primary=is_primary, by_sector=~is_primary
    )
    return combined_df.groupBy(*COUNTRY_YEAR).agg(
        avg(wage).alias("value"),
        count_if(is_primary).alias("primary_rows"),
        avg(when(is_primary, wage)).alias("primary_wage"),
        F.max(when(~is_primary, wage)).alias("sector_wage"),
    )
