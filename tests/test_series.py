"""Example-based tests for the currency and time series jobs."""

from macroloom.plans import currency
from macroloom.plans import series as jobs
from macroloom.plans.wages import usd_wage_ranking
from macroloom.reporting import Tally
from tests.support import assert_rows, history, observation, rates, sector_row, series

WAGE = "monthly_wage"


def test_wages_are_divided_by_all_later_redenomination_factors(spark, tables):
    data_dir = tables(
        observations=[
            *series("AAA", WAGE, {1984: 1e9, 1985: 1e9, 1992: 1.23456}),
            observation("AAA", 1983, 50),
            observation("BBB", 1984, 1.23456, WAGE),
        ],
        currency_history=[
            history("AAA", {1983: 1e4, 1985: 1e3, 1992: 1e4}),
            history("BBB", {}),
        ],
    )
    assert_rows(
        currency.redenominate_wages(spark, data_dir).drop(
            "indicator_type", "reported_value"
        ),
        [
            ("AAA", 1983, 50, 0),
            ("AAA", 1984, 100, 2),
            ("AAA", 1985, 1e5, 1),
            ("AAA", 1992, 1.2346, 0),
            ("BBB", 1984, 1.23456, 0),
        ],
    )


def test_rates_are_converted_only_before_euro_adoption_year(spark, tables):
    data_dir = tables(
        fx_rates=rates("AAA", {1998: 1.7597, 1999: 0.94}) + rates("BBB", {1998: 3}),
        currency_history=[
            history("AAA", adoption_year=1999, conversion=1.95583),
            history("BBB", adoption_year=1999),
        ],
    )
    assert_rows(
        currency.euro_rate_conversion(spark, data_dir).drop("published_rate"),
        [
            ("AAA", 1998, 1.7597 / 1.95583, True),
            ("AAA", 1999, 0.94, False),
            ("BBB", 1998, 3, False),
        ],
    )


def test_usd_value_is_null_for_missing_or_zero_rate(spark, tables):
    observations = series("AAA", "cpi", {2000: -1, 2001: 1, 2002: 1})
    data_dir = tables(
        observations=observations, fx_rates=rates("AAA", {2000: 3, 2001: 0})
    )
    with Tally() as tally:
        result = currency.usd_conversion(spark, data_dir)
    assert_rows(
        result, [(2000, -0.3333), (2001, None), (2002, None)], "year", "value_usd"
    )
    assert tally.read()["dollar values"] == {"rows": 3, "with_usd": 1}
    wages_only_df = currency.usd_conversion(spark, data_dir, wages_only=True)
    assert_rows(wages_only_df, [(None,)] * 3, "value_usd")


def test_drops_only_sparse_wage_series(spark, tables):
    two_years = {2000: 1, 2009: 0}
    three_years = {2000: 1, 2005: 1, 2009: 0}
    observations = (
        series("AAA", WAGE, two_years)
        + series("AAA", "cpi", two_years)
        + series("BBB", WAGE, three_years)
    )
    with Tally() as tally:
        result = jobs.drop_sparse_wages(spark, tables(observations=observations))
    expected = [("AAA", "cpi")] * 2 + [("BBB", WAGE)] * 3
    assert_rows(result, expected, "country_code", "indicator_type")
    assert tally.read()["sparse wages"] == {
        "rows": 5,
        "removed_rows": 2,
        "removed_countries": 1,
    }


def test_rebased_value_is_null_for_missing_or_zero_base(spark, tables):
    bases = {"AAA": {2010: -80}, "BBB": {2010: 0}, "CCC": {}}
    observations = [
        row
        for code, base in bases.items()
        for row in series(code, "cpi", base | {2011: 92})
    ]
    result = jobs.rebase_fixed_year(
        spark, tables(observations=observations), base_year=2010
    )
    expected = [("AAA", -115), ("BBB", None), ("CCC", None)]
    assert_rows(result.where("year = 2011"), expected, "country_code", "value_rebased")


def test_growth_compares_calendar_years_not_rows(spark, tables):
    observations = series("AAA", "cpi", {2000: 1, 2001: 0, 2002: 5, 2005: 32, 2006: 48})
    assert_rows(
        jobs.annual_growth(spark, tables(observations=observations)).where(
            "year > 2001"
        ),
        [(2002, None, None), (2005, None, 100), (2006, 50, None)],
        *("year", "growth_pct", "growth_5y_pct"),
    )


def test_missing_base_year_is_interpolated_in_current_currency(spark, tables):
    data_dir = tables(
        observations=series("AAA", WAGE, {2015: 1000, 2018: 4}),
        currency_history=[history("AAA", {2017: 1000})],
    )
    assert_rows(
        jobs.gap_interpolation(spark, data_dir).drop("country_code", "indicator_type"),
        [
            (2015, 1, False, 50),
            (2016, 2, True, 100),
            (2017, 3, True, 150),
            (2018, 4, False, 200),
        ],
    )


def test_longest_run_ties_are_broken_by_earliest_start(spark, tables):
    observations = series(
        "AAA", "cpi", dict.fromkeys([2008, 2010, 2011, 2015, 2016], 0)
    )
    assert_rows(
        jobs.series_quality(spark, tables(observations=observations)),
        [("AAA", "cpi", 5, 2008, 2016, 4, 3, 2, 2010, False)],
    )


def test_wage_ranking_interpolates_median_for_even_country_count(spark, tables):
    wages = {"AAA": 1, "BBB": 3, "CCC": 7, "DDD": 7}
    data_dir = tables(
        observations=[
            r for c, w in wages.items() for r in series(c, WAGE, {1: 0, 2: 1, 3: w})
        ],
        fx_rates=[row for code in wages for row in rates(code, {1: 1, 3: 1})],
    )
    assert_rows(
        usd_wage_ranking(spark, data_dir).drop("year", "wage_usd"),
        [
            ("AAA", 4, 4, 0.2),
            ("BBB", 3, 4, 0.6),
            ("CCC", 1, 4, 1.4),
            ("DDD", 2, 4, 1.4),
        ],
    )


def test_only_persistent_unlisted_drops_are_proposed_as_redenominations(spark, tables):
    wages = {
        "AAA": {2000: 50_000, 2003: 60, 2004: 61},
        "BBB": {2000: 50, 2001: 5_000, 2002: 50, 2003: 0.5, 2004: 50},
        "CCC": {2000: 50_000, 2001: 50},
    }
    prices = dict.fromkeys(range(2000, 2005), 100)
    observations = [
        row for code, values in wages.items() for row in series(code, WAGE, values)
    ]
    observations += [row for code in wages for row in series(code, "cpi", prices)]
    data_dir = tables(
        observations=observations, currency_history=[history("CCC", {2001: 1000})]
    )
    proposals_df = currency.redenomination_proposals(spark, data_dir)
    assert_rows(proposals_df, [("AAA", 2001, 2003, 1000, 1.2)])


def test_implied_rate_check_detects_unlisted_redenomination(spark, tables):
    def make_lcu_usd_rows(code, survey, wage_lcu, wage_usd):
        row = sector_row(code, "2004", wage_lcu, source=survey)
        return [row, row | {"classif2": "CUR_TYPE_USD", "obs_value": wage_usd}]

    surveys = [
        row
        for code in ("AAA", "BBB", "CCC")
        for row in make_lcu_usd_rows(code, "S1", "2e5", "100")
    ]
    surveys += make_lcu_usd_rows("AAA", "S2", "8e3", "1") + make_lcu_usd_rows(
        "AAA", "S3", "5", "n/a"
    )
    data_dir = tables(
        wage_sectors=surveys,
        fx_rates=rates("AAA", {2004: 4})
        + rates("BBB", {2004: 2})
        + rates("CCC", {2004: 0}),
        currency_history=[history("AAA", {2005: 1000})],
    )
    assert_rows(
        currency.implied_rate_check(spark, data_dir).drop("year"),
        [
            ("AAA", 2, 4000, 4000, 1, True),
            ("BBB", 1, 2000, 2, 0.001, False),
            ("CCC", 1, 2000, None, None, None),
        ],
    )
