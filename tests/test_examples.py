"""Test jobs on small synthetic inputs with hand-computed results, focusing on ties, nulls and zeros."""

import json

import pytest

from macroloom.plans import audits, currency, dashboard, retrieval, wages
from macroloom.plans import series as series_jobs
from tests.support import (
    assert_rows,
    code_mapping_row,
    day,
    get_executed_plan,
    food_row,
    history,
    house_price_row,
    observation,
    page,
    rates,
    record,
    request_row,
    responses,
    revision,
    sector_row,
    series,
    wage_files,
)

WAGE = "monthly_wage"
HOUSING = "housing_price_index"


def annual_wage_documents(*observations: tuple[str, int, float]) -> list[dict]:
    """Build one raw SDMX API response per (country code, year, wage) tuple."""

    def build_document(code: str, year: int, wage: float) -> str:
        dimensions = {
            "series": [{"id": "REF_AREA", "values": [{"id": code}]}],
            "observation": [{"values": [{"name": str(year)}]}],
        }
        data_set = {"series": {"0": {"observations": {"0": [wage]}}}}
        data = {"dataSets": [data_set], "structures": [{"dimensions": dimensions}]}
        return json.dumps({"data": data})

    return responses(
        "annual_wage", *(build_document(*obs) for obs in observations), first_id=100
    )


def test_feed_fetch_supports_all_six_feeds_and_any_code_length(spark, tables):
    feeds = ["annual_wage", "fx", "cpi", "food_cpi", WAGE, HOUSING, "CPI"]
    requests = [
        request_row(n, "fetch", ["aaa", "AAA", None], feed)
        for n, feed in enumerate(feeds)
    ]
    cpi_page = page(
        record("EU", 2000, 3), record("EU", 2001, 9), record("AAA", 2000, 0)
    )
    data_dir = tables(
        feed_requests=[
            *requests,
            request_row(7, "fetch", ["eu", "ZZZ"], "cpi", year_to=2000),
        ],
        api_responses=[
            *annual_wage_documents(
                ("AAA", 2000, 10), ("AAA", 2000, 20), ("BBB", 2000, 1)
            ),
            *responses("fx", page(record("AAA", 1970, 2))),
            *responses("cpi", cpi_page, first_id=2),
        ],
        food_prices=[food_row("1", "2000", "4")],
        wage_sectors=[sector_row("AAA", "2000", "5")],
        house_prices=[house_price_row("AA", "2000-Q1", "6")],
        country_codes=[
            code_mapping_row("m49", "001", "AAA"),
            code_mapping_row("iso2", "AA", "AAA"),
        ],
    )
    assert_rows(
        retrieval.feed_fetch(spark, data_dir),
        [
            *(
                (0, "AAA", 2000, 15),
                (1, "AAA", 1970, 2),
                (2, "AAA", 2000, 0),
                (3, "AAA", 2000, 4),
            ),
            *((4, "AAA", 2000, 5), (5, "AAA", 2000, 6), (6, "AAA", None, None)),
            *((7, "EU", 2000, 3), (7, "ZZZ", None, None)),
        ],
    )


def test_fetch_as_of_returns_version_valid_at_request_time(spark, tables):
    request_times = enumerate(map(day, [-1, 0, 5, 4.9]), start=1)
    data_dir = tables(
        observations=[observation("AAA", 2000, 1)],
        revisions=[
            *(
                revision(1, "AAA", 2000, 2, on_day=0),
                revision(4, "AAA", 2000, None, on_day=2),
            ),
            *(
                revision(3, "AAA", 2000, 3, on_day=5),
                revision(2, "AAA", 2000, 4, on_day=5),
            ),
        ],
        view_requests=[
            request_row(n, "fetch", ["aaa"], "cpi", requested_at=ts)
            for n, ts in request_times
        ],
    )
    expected = [(2, 2, day(0)), (3, 3, day(5)), (4, 2, day(0))]
    result = retrieval.fetch_as_of(spark, data_dir)
    assert_rows(result, expected, "request_id", "value", "ingested_at")


@pytest.fixture
def searches(tables):
    """Search cases: code precedence, tie, renamed area, no match, null query and no valid records."""
    queries = [" '7' ", "LAND", "old", "nowhere", None, "void"]
    return tables(
        view_requests=[
            request_row(n, "search", area_query=query)
            for n, query in enumerate(queries)
        ],
        food_prices=[
            food_row("'7", "2000", "0", area="Seven"),
            *[food_row("30", "2001", "1", area="Land 7")] * 2,
            *[food_row("20", "2002", "2", area=" Oldland ")] * 2,
            food_row("20", "2003", "3", area="Renamed"),
            food_row("40", "2004", "..", area="Void"),
        ],
    )


def test_search_prefers_code_match_and_breaks_ties_by_lowest_code(spark, searches):
    assert_rows(
        retrieval.food_area_search(spark, searches),
        [
            *((0, "code", "7", 1, 2000, 2000), (1, "name", "20", 2, 2002, 2002)),
            *((2, "name", "20", 2, 2002, 2002), (3, "none", None, 0, None, None)),
            *((4, "none", None, 0, None, None), (5, "name", "40", 0, None, None)),
        ],
    )


def test_search_returns_only_directly_matching_records(spark, searches):
    oldland_row = ("name", "20", "Oldland", 2002, 2, "Food")
    null_fields = (None,) * 4
    assert_rows(
        retrieval.food_area_records(spark, searches),
        [
            (0, "code", "7", "Seven", 2000, 0, "Food"),
            *(
                (1, *oldland_row),
                (1, *oldland_row),
                (2, *oldland_row),
                (2, *oldland_row),
            ),
            *((3, "none", None, *null_fields), (4, "none", None, *null_fields)),
            (5, "name", "40", *null_fields),
        ],
    )


def test_code_translation_normalizes_codes_and_defaults_names_by_scheme(spark, tables):
    data_dir = tables(
        food_prices=[
            food_row(code, "x", "x") for code in ("'04", " 4", "5", "6", "00", None)
        ],
        house_prices=[
            house_price_row(code, "x", "x") for code in (" na", "NA", "ZZ", "")
        ],
        country_codes=[
            *(
                code_mapping_row("m49", "4", "BBB", "Bee"),
                code_mapping_row("m49", "004", "AAA", "Ay"),
            ),
            *(
                code_mapping_row("m49", "5", "CCC"),
                code_mapping_row("iso2", "NA", "NAM"),
            ),
        ],
    )
    assert_rows(
        audits.code_translation(spark, data_dir),
        [
            *(("iso2", "NA", "NAM", "NAM", 2), ("iso2", "ZZ", None, None, 1)),
            *(("m49", "4", "AAA", "Ay", 2), ("m49", "5", "CCC", "5", 1)),
            ("m49", "6", None, "6", 1),
        ],
    )


def test_incomplete_years_reports_missing_or_duplicate_periods(spark, tables):
    months = {"2000": range(1, 13), "2001": [*range(1, 13), 1], "2002": [1, 13]}
    quarters = [*(f"2000-Q{n}" for n in range(1, 5)), "2001-Q1", "2001-Q5", "2001"]
    data_dir = tables(
        food_prices=[
            food_row("'01", y, "0", month=str(m)) for y in months for m in months[y]
        ],
        house_prices=[house_price_row("AA", period, "1") for period in quarters],
    )
    assert_rows(
        audits.incomplete_years(spark, data_dir).drop("area_code"),
        [
            ("food", 2001, 12, 12, 13),
            ("food", 2002, 1, 12, 1),
            ("housing", 2001, 1, 4, 1),
        ],
    )


def test_name_conflicts_deduplicates_revisions_before_ranking_names(spark, tables):
    data_dir = tables(
        observations=[
            observation("AAA", 2000, 1, country_name="Ay"),
            observation("BBB", 2000, 1),
        ],
        revisions=[
            *[revision(1, "AAA", 2000, 1, country_name="ay")] * 2,
            revision(2, "BBB", 2000, 1, country_name=""),
        ],
        country_codes=[code_mapping_row("iso3", "AAA", "AAA", "ay")],
    )
    expected = [("AAA", "Ay", 1, True, False), ("AAA", "ay", 1, False, True)]
    assert_rows(audits.name_conflicts(spark, data_dir), expected)


def test_wage_reconciliation_ratio_is_null_for_missing_feed_or_zero_wage(spark, tables):
    year_values = ("2000,10", "2000,30", "2001,0", "2002,7")
    lines = ["ref_area,sex,classif1,time,obs_value"]
    lines += [f"A,SEX_T,CUR_TYPE_LCU,{year_value}" for year_value in year_values]
    sectors = [sector_row("A", year, "5") for year in ("2000", "2001", "2003")]
    data_dir = tables(wage_files=wage_files("\n".join(lines)), wage_sectors=sectors)
    assert_rows(
        audits.wage_feed_reconciliation(spark, data_dir),
        [
            *(("A", 2000, 20, 5, "both", 0.25), ("A", 2001, 0, 5, "both", None)),
            *(
                ("A", 2002, 7, None, "primary", None),
                ("A", 2003, None, 5, "sector", None),
            ),
        ],
    )


@pytest.fixture
def one_country(tables):
    return tables(
        observations=series("AAA", "cpi", {2000: 50, 2001: 80, 2002: 100})
        + series("AAA", WAGE, {2001: 0, 2002: 8}),
        fx_rates=rates("AAA", {2000: 1, 2001: 0, 2002: 4}),
        view_requests=[
            request_row(1, "country", ["AAA"], year_from=2001),
            request_row(2, "country", ["AAA"], usd=True),
        ],
    )


def test_own_base_view_rebases_each_series_to_first_visible_year(spark, one_country):
    assert_rows(
        dashboard.country_view_own_base(spark, one_country).drop("country_code"),
        [
            *(
                (1, "cpi", 2001, "local", 2001, 100),
                (1, "cpi", 2002, "local", 2001, 125),
            ),
            *(
                (1, WAGE, 2001, "local", 2001, None),
                (1, WAGE, 2002, "local", 2001, None),
            ),
            *((2, "cpi", 2000, "usd", 2000, 100), (2, "cpi", 2002, "usd", 2000, 50)),
            (2, WAGE, 2002, "usd", 2002, 100),
        ],
    )


def test_precomputed_views_use_separate_base_year_per_measure(spark, one_country):
    assert_rows(
        dashboard.country_views_precomputed(spark, one_country).drop("country_code"),
        [
            *(("local", "cpi", 2000, 2001, 62.5), ("local", "cpi", 2001, 2001, 100)),
            *(("local", "cpi", 2002, 2001, 125), ("local", WAGE, 2001, 2001, None)),
            *(("local", WAGE, 2002, 2001, None), ("usd", "cpi", 2000, 2002, 200)),
            *(("usd", "cpi", 2002, 2002, 100), ("usd", WAGE, 2002, 2002, 100)),
        ],
    )


def test_fx_rates_are_marked_restated_unless_drop_is_near_redenomination_factor(
    spark, tables
):
    data_dir = tables(
        currency_history=[
            history("AAA", {1983: 1e4, 1992: 1e4, 2005: 1e4}),
            history("BBB", {}),
        ],
        fx_rates=rates(
            "AAA", {1982: 1, 1983: 4, 1991: 9000, 1992: 1, 2003: 1, 2004: 0, 2005: 1}
        ),
    )
    assert_rows(
        currency.redenomination_fx_check(spark, data_dir).drop(
            "country_code", "factor"
        ),
        [
            (1, 1983, 0.25, "restated"),
            (2, 1992, 9000, "not_restated"),
            (3, 2005, None, "unknown"),
        ],
    )


def test_currency_adjustments_remove_usd_wage_discontinuity(spark, tables):
    data_dir = tables(
        currency_history=[
            *(
                history("ROU", {2005: 10_000}),
                history("BBB", adoption_year=1999, conversion=2),
            ),
            *(history("CCC", {2000: 10}), history("DDD", {})),
        ],
        observations=series("ROU", WAGE, {2003: 6_637_868, 2004: 8_183_317, 2005: 968})
        + series("BBB", WAGE, {1997: 100, 1998: 0, 1999: 5, 2000: 110}),
        fx_rates=rates("ROU", {2003: 3.32, 2004: 3.2636, 2005: 2.9137})
        + rates("BBB", {1997: 2, 1998: 2, 1999: 0, 2000: 1}),
    )
    result = currency.usd_continuity_check(spark, data_dir)
    adjusted_ratio = 968 / 2.9137 / (818.3317 / 3.2636)
    assert_rows(
        result,
        [
            ("BBB", "euro", 1999, 1997, 2000, 2.2, 1.1),
            ("CCC", "redenomination", 2000, None, None, None, None),
            (
                "ROU",
                "redenomination",
                2005,
                2004,
                2005,
                adjusted_ratio / 10_000,
                adjusted_ratio,
            ),
        ],
    )
    assert get_executed_plan(result).count("FileScan") == 3


def test_wage_break_detection_flags_fivefold_changes_without_currency_event(
    spark, tables
):
    data_dir = tables(
        observations=series(
            "AAA", WAGE, {2000: 1000, 2001: 1, 2002: 0, 2003: 5, 2004: 1, 2005: 4}
        )
        + series("AAA", "cpi", dict.fromkeys(range(2000, 2006), 1)),
        currency_history=[history("AAA", {2001: 1000})],
    )
    expected = [("AAA", 2003, 2001, 5, "jump"), ("AAA", 2004, 2003, 0.2, "drop")]
    assert_rows(currency.wage_break_detection(spark, data_dir), expected)


@pytest.fixture
def short_series(tables):
    return tables(
        observations=[
            *series("AAA", WAGE, {2017: 1, 2015: -3, 2016: 2}),
            *series("BBB", WAGE, {2016: 0, 2017: 5}),
            *series("BBB", "cpi", {2016: 7}),
            *series("CCC", "hourly_wage", {2000: 9}),
        ],
        fx_rates=rates("AAA", {2014: 1, 2015: 0, 2016: 2}),
    )


def test_sparse_wage_series_reports_only_monthly_wages(spark, short_series):
    assert_rows(
        series_jobs.sparse_wage_series(spark, short_series), [("BBB", 2, 2016, 2017)]
    )


def test_rebase_allows_negative_base_and_returns_null_for_zero_base(
    spark, short_series
):
    assert_rows(
        series_jobs.rebase_earliest_year(spark, short_series).drop("indicator_type"),
        [
            *(
                ("AAA", 2015, 2015, 100),
                ("AAA", 2016, 2015, -66.67),
                ("AAA", 2017, 2015, -33.33),
            ),
            *(
                ("BBB", 2016, 2016, None),
                ("BBB", 2016, 2016, 100),
                ("BBB", 2017, 2016, None),
            ),
            ("CCC", 2000, 2000, 100),
        ],
    )


def test_series_points_are_sorted_by_year(spark, short_series):
    wage_series_df = series_jobs.series_by_country(spark, short_series).where(
        f"indicator_type = '{WAGE}'"
    )
    assert_rows(
        wage_series_df.select(
            "country_code", "point_count", "points.year", "points.value"
        ),
        [("AAA", 3, [2015, 2016, 2017], [-3, 2, 1]), ("BBB", 2, [2016, 2017], [0, 5])],
    )


def test_indicator_panel_excludes_fx_only_years_and_retired_indicators(
    spark, short_series
):
    assert_rows(
        series_jobs.indicator_panel(spark, short_series).drop("food_cpi", HOUSING),
        [
            *(("AAA", 2015, None, -3, 1, 0), ("AAA", 2016, None, 2, 1, 2)),
            *(("AAA", 2017, None, 1, 1, None), ("BBB", 2016, 7, 0, 2, None)),
            ("BBB", 2017, None, 5, 1, None),
        ],
    )


def test_peak_coverage_breaks_ties_by_earliest_year(spark, short_series):
    assert_rows(
        series_jobs.coverage_by_year(spark, short_series),
        [
            *(("cpi", 2016, 1, 0, 1, 1, True), ("hourly_wage", 2000, 1, 0, 0, 1, True)),
            *((WAGE, 2015, 1, 0, 1, 0.5, False), (WAGE, 2016, 2, 1, 1, 1, True)),
            (WAGE, 2017, 2, 0, 1, 1, False),
        ],
    )


def test_trailing_mean_requires_full_twelve_month_window(spark, tables):
    prices = [*(("2000", month, "10") for month in range(1, 13)), ("2001", 2, "0")]
    prices += [("2001", 1, "20"), ("2001", 1, "24"), ("2001", 3, "5")]
    data_dir = tables(
        food_prices=[food_row("01", y, v, month=str(m)) for y, m, v in prices]
    )
    assert_rows(
        series_jobs.food_monthly_inflation(spark, data_dir).where(
            "year > 2000 or month > 10"
        ),
        [
            *(("1", 2000, 11, 10, None, None), ("1", 2000, 12, 10, None, 10)),
            *(("1", 2001, 1, 22, 2.2, 11), ("1", 2001, 3, 5, 0.5, None)),
        ],
    )


@pytest.fixture
def wages_and_prices(tables):
    return tables(
        observations=[
            *series("AAA", WAGE, {2014: 1000, 2016: 20, 2017: 0}),
            *series("AAA", "cpi", {2014: 1, 2016: 4, 2017: 4}),
            *series("AAA", "food_cpi", {2014: 1, 2016: 0}),
            *series("AAA", HOUSING, {2014: 1, 2016: 8, 2017: 9}),
            *series("BBB", WAGE, {2000: 1, 2001: 1}),
            *series("BBB", HOUSING, {2000: 1, 2001: 2}),
        ],
        currency_history=[history("AAA", {2016: 100})],
    )


def test_real_wage_index_requires_positive_values_in_base_and_current_year(
    spark, wages_and_prices
):
    assert_rows(
        wages.real_wage_index(spark, wages_and_prices).drop("country_code"),
        [
            *(
                (2000, 1, None, None, None),
                (2001, 1, None, None, None),
                (2014, 10, 200, None, 400),
            ),
            *((2016, 20, 100, None, 100), (2017, 0, None, None, None)),
        ],
    )


def test_housing_affordability_breaks_rank_ties_by_country_code(
    spark, wages_and_prices
):
    expected = [("AAA", 2014, 2016, 4, 2, 1), ("BBB", 2000, 2001, 2, 2, 2)]
    assert_rows(wages.housing_affordability(spark, wages_and_prices), expected)


def test_gender_pay_gap_equally_weights_surveys_with_both_sexes(spark, tables):
    survey_wages = [
        ("S1", "M", "10"),
        ("S1", "M", "30"),
        ("S1", "F", "10"),
        ("S2", "M", "60"),
    ]
    survey_wages += [("S2", "F", "50"), ("S3", "M", "999"), ("S3", "F", "0")]
    rows = [
        sector_row("A", "2000", wage, f"SEX_{sex}", source=survey)
        for survey, sex, wage in survey_wages
    ]
    expected = [("A", 2000, "ECO_SECTOR_TOTAL", 2, 40, 30, 0.75)]
    assert_rows(wages.gender_pay_gap(spark, tables(wage_sectors=rows)), expected)


def test_sectors_with_equal_wages_have_same_rank(spark, tables):
    sectors = [("2000", "FARM", "5"), ("2000", "MINE", "40"), ("2000", "BANK", "40")]
    sectors += [("2001", "FARM", "6")]
    rows = [
        sector_row("A", year, wage, classif1=sector) for year, sector, wage in sectors
    ]
    rows += [sector_row("A", "2000", "10"), sector_row("A", "2000", "30", source="S2")]
    assert_rows(
        wages.sector_wage_premium(spark, tables(wage_sectors=rows)).drop(
            "country_code", "survey"
        ),
        [
            *((2000, "BANK", 40, 2, 1), (2000, "FARM", 5, 0.25, 3)),
            *((2000, "MINE", 40, 2, 1), (2001, "FARM", 6, None, 1)),
        ],
    )


def test_monthly_feed_fallback_applies_only_to_countries_without_annual_data(
    spark, tables
):
    monthly_wages = [("AAA", "2001", "1"), ("BBB", "2001", "2"), ("BBB", "2001", "4")]
    monthly_wages += [("BBB", "2002", "0")]
    data_dir = tables(
        api_responses=annual_wage_documents(("AAA", 2000, 10), ("AAA", 2000, 20)),
        wage_sectors=[
            sector_row(*row, classif2="CUR_TYPE_PPP") for row in monthly_wages
        ],
    )
    expected = [("AAA", 2000, 15, "annual_feed"), ("BBB", 2001, 36, "monthly_feed")]
    assert_rows(wages.wage_source_fallback(spark, data_dir), expected)


def test_wage_coverage_counts_duplicates_and_lists_up_to_ten_countries_per_first_year(
    spark, tables
):
    wages_from_2000 = [(code, 2000, 1) for code in "KJIHGFEDCBA"]
    observations = [
        *wages_from_2000,
        ("Z", 1995, 1),
        ("Z", 2000, 1),
        ("Z", 2000, 2),
        ("Y", 1990, None),
    ]
    data_dir = tables(api_responses=annual_wage_documents(*observations))
    assert_rows(
        wages.annual_wage_coverage(spark, data_dir).where("country_code >= 'K'"),
        [("K", 1, 1, 2000, 2000), ("Z", 3, 2, 1995, 2000)],
    )
    assert_rows(
        wages.annual_wage_first_years(spark, data_dir),
        [(1995, 1, "Z", False), (2000, 11, "A, B, C, D, E, F, G, H, I, J", True)],
    )
