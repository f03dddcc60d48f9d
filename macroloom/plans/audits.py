"""Data quality jobs that audit feeds and staged rows before downstream use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from macroloom.functions.text import trim_whitespace, unpadded, unquoted
from macroloom.model import COUNTRY_YEAR, INDICATORS, KEY, RUN_YEAR, SERIES_KEY
from macroloom.operators.codes import ISO2, M49, dictionary, get_country_names
from macroloom.operators.frames import union_by_name
from macroloom.operators.indicators import select_indicator_rows
from macroloom.operators.screening import classify_rows
from macroloom.operators.skew import lookup_join
from macroloom.operators.validation import ValidationResult
from macroloom.reporting import report_metrics
from macroloom.sources import food, housing, pages, wages
from macroloom.sources.feeds import annual_figures
from macroloom.sources.tables import read_table
from macroloom.storage.table import Table
from macroloom.storage.workspace import unique_path, checkpoint_frame


def key_violations(
    spark: SparkSession, data_dir: str, *, enforce: bool = False
) -> DataFrame:
    """Return the duplicate keys in the staged rows and report whether the check passed.

    With ``enforce``, a violation raises ``PublishValidationError``, so this job can gate a publish.
    """
    revisions = read_table(spark, data_dir, "revisions")
    # Redelivered rows are exact duplicates, so this leaves one row per revision.
    delivery_counts = revisions.groupBy(
        *KEY, "revision_id", "value", "ingested_at"
    ).count()
    key_stats = delivery_counts.groupBy(*KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("revision_count"),
        count_distinct("value").alias("value_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    violations = checkpoint_frame(key_stats.where(col("row_count") > 1))
    result = ValidationResult(repeated_keys=violations.count())
    report_metrics(
        "unique key", {"passed": result.passed, "repeated_keys": result.repeated_keys}
    )
    if enforce:
        result.enforce()
    return violations


def feed_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    quarantine: str | None = None,
    run_year: int = RUN_YEAR
) -> DataFrame:
    """Count raw CSV rows by feed and validation outcome, and quarantine the rejected rows.

    Quarantined rows have ``feed``, ``outcome``, the raw ``fields`` as JSON and a ``copies`` count.
    """
    checks_by_feed = {
        "food_prices": food.row_checks(),
        "wage_sectors": wages.row_checks(),
        "house_prices": housing.row_checks(run_year),
    }
    codes = read_table(spark, data_dir, "country_codes")
    outcomes = union_by_name(
        classify_rows(read_table(spark, data_dir, feed), checks, codes).withColumn(
            "feed", lit(feed)
        )
        for feed, checks in checks_by_feed.items()
    )
    # Compute both outputs in one pass: rejected rows keep their fields, the rest are only counted.
    counts = checkpoint_frame(
        outcomes.groupBy("feed", "outcome", "fields").agg(count("*").alias("copies"))
    )
    rejected = counts.where(isnotnull("fields"))
    Table(spark, quarantine or unique_path(spark, "quarantine")).overwrite(rejected)
    return counts.groupBy("feed", "outcome").agg(F.sum("copies").alias("row_count"))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each paginated pull received the page and record counts its headers declare."""
    headers = pages.parse_page_headers(read_table(spark, data_dir, "api_responses"))
    # Unusable response bodies have a null page number, so they group into one row per pull.
    page_stats = headers.groupBy("feed", "pull_id", "page").agg(
        count("*").alias("responses"),
        F.max("pages").alias("pages"),
        F.max("total").alias("total"),
        max_by("records", struct("fetched_at", "response_id")).alias("records"),
    )
    pull_stats = page_stats.groupBy("feed", "pull_id").agg(
        F.sum("responses").alias("responses"),
        zeroifnull(F.sum(when(isnull("page"), col("responses")))).alias("unusable"),
        F.max("pages").alias("pages_announced"),
        F.max("total").alias("records_announced"),
        count("page").alias("pages_received"),
        zeroifnull(F.sum("records")).alias("records_received"),
    )
    has_all_pages = equal_null("pages_received", "pages_announced")
    has_all_records = equal_null("records_received", "records_announced")
    return pull_stats.withColumn("complete", has_all_pages & has_all_records)


def code_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the food and housing feeds' area codes to ISO3; ``iso3`` is null for unmapped codes."""
    country_codes = read_table(spark, data_dir, "country_codes")

    def map_codes(scheme: str, feed: str, code: Column, fallback_col: str) -> DataFrame:
        return (
            read_table(spark, data_dir, feed)
            .groupBy(code.alias("code"))
            .agg(count("*").alias("row_count"))
            .where(col("code") != "")
            .join(dictionary(country_codes, scheme), "code", "left")
            .withColumns(
                {"scheme": lit(scheme), "name": coalesce("name", fallback_col)}
            )
            .select("scheme", "code", "iso3", "name", "row_count")
        )

    m49_codes = map_codes(
        M49, "food_prices", unpadded(unquoted("area_code_m49")), fallback_col="code"
    )
    iso2_codes = map_codes(
        ISO2, "house_prices", upper(trim_whitespace("ref_area")), fallback_col="iso3"
    )
    return m49_codes.unionByName(iso2_codes)


def incomplete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-years whose annual average is affected by missing or duplicate periods."""

    def find_incomplete(
        feed: str, df: DataFrame, area_col: str, period_col: str, expected: int
    ) -> DataFrame:
        # Count distinct periods with a bitmask to avoid a second shuffle.
        period_count = bit_count(bit_or(F.pow(2, col(period_col)).cast("int")))
        grouped = df.groupBy(
            lit(feed).alias("feed"), col(area_col).alias("area_code"), "year"
        )
        return grouped.agg(
            period_count.alias("periods"),
            lit(expected).alias("expected"),
            count("*").alias("row_count"),
        ).where((col("periods") < expected) | (col("row_count") > col("periods")))

    monthly_prices = food.monthly_records(read_table(spark, data_dir, "food_prices"))
    quarterly_prices = housing.quarterly_records(
        read_table(spark, data_dir, "house_prices")
    )
    return find_incomplete("food", monthly_prices, "m49_code", "month", 12).unionByName(
        find_incomplete("housing", quarterly_prices, "area_code", "quarter", 4)
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country codes with multiple names, which split a country in legends and groupings."""
    name_cols = ("country_code", "country_name")
    stored = read_table(spark, data_dir, "observations").select(*name_cols)
    revised = (
        read_table(spark, data_dir, "revisions")
        .select("revision_id", *name_cols)
        .distinct()
    )
    name_counts = (
        stored.unionByName(revised.select(*name_cols))
        .where((col("country_code") != "") & (col("country_name") != ""))
        .groupBy(*name_cols)
        .agg(count("*").alias("row_count"))
    )
    most_frequent_name = min_by(
        "country_name", struct(-col("row_count"), "country_name")
    )
    conflicts = (
        name_counts.groupBy("country_code")
        .agg(count("*").alias("names"), most_frequent_name.alias("favourite"))
        .where(col("names") > 1)
        .join(
            get_country_names(read_table(spark, data_dir, "country_codes")),
            "country_code",
            "left",
        )
    )
    return lookup_join(name_counts, conflicts, ["country_code"], "inner").select(
        *name_cols,
        "row_count",
        equal_null("country_name", "favourite").alias("most_frequent"),
        equal_null("country_name", "listed_name").alias("is_listed"),
    )


def wage_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two wage feeds to expose discrepancies that averaging them would hide."""
    merged_feeds = wages.merge_wage_feeds(
        read_table(spark, data_dir, "wage_files"),
        read_table(spark, data_dir, "wage_sectors"),
    )
    found_in = (
        when(isnull("sector_wage"), "primary")
        .when(isnull("primary_wage"), "sector")
        .otherwise("both")
    )
    return merged_feeds.select(
        *COUNTRY_YEAR,
        "primary_wage",
        "sector_wage",
        found_in.alias("found_in"),
        try_divide("sector_wage", "primary_wage").alias("ratio"),
    )


def feed_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.001,
    run_year: int = RUN_YEAR
) -> DataFrame:
    """Count the years per series that a run would add, remove, revise or leave unchanged.

    A run fully overwrites the store, so use this to catch a feed that dropped countries or was
    rebased. An observation counts as revised if its relative change exceeds ``tolerance``.
    ``largest_change`` is the maximum relative change, excluding stored values of zero.
    """
    incoming = select_indicator_rows(
        annual_figures(spark, data_dir, INDICATORS, run_year)
    )
    stored = read_table(spark, data_dir, "observations")
    new = incoming.select(*KEY, col("value").alias("new"))
    old = stored.select(*KEY, col("value").alias("old"))
    abs_change = F.abs(col("new") - col("old"))
    is_revised = abs_change > tolerance * F.abs("old")
    return (
        old.join(new, list(KEY), "full")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(isnull("old")).alias("added"),
            count_if(isnull("new")).alias("removed"),
            count_if(is_revised).alias("revised"),
            count_if(~is_revised).alias("unchanged"),
            F.max(try_divide(abs_change, F.abs("old"))).alias("largest_change"),
        )
    )
