"""Tests for ad hoc queries against a published store and the raw feeds."""

import pytest

from macroloom.model import ALL_FEEDS
from macroloom.operators.currency import with_usd_values
from macroloom.plans import dashboard
from macroloom.plans.extracts_sql import ANNUAL_VALUES
from macroloom.reporting import Tally
from macroloom.sources.tables import read_table
from macroloom.storage.store import open_store
from macroloom.storage.table import SHARD_BYTES
from macroloom.views import FeedViews, StoreViews
from tests.support import (
    assert_rows,
    food_row,
    rates,
    request_row,
    collect_sorted_rows,
    run_sql,
    series,
    write_tables,
)

OBSERVATIONS = [
    *series("AAA", "cpi", {2000: 10, 2001: 20, 2002: 40, 2003: 50}),
    *series("AAA", "monthly_wage", {2001: 5, 2003: 30}),
    *series("BBB", "cpi", {2001: 1, 2002: 3}),
    *series("CCC", "cpi", {1990: 1}),
]
RATES = rates("AAA", {2001: 0, 2002: 2, 2003: 5}) + rates("BBB", {2001: 1, 2002: 2})


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("t"), {"observations": OBSERVATIONS, "fx_rates": RATES}
    )
    store = open_store(spark, f"{data_dir}/store", expected_bytes=3 * SHARD_BYTES)
    observations_df, fx_df = (
        read_table(spark, data_dir, name) for name in ("observations", "fx_rates")
    )
    store.overwrite(with_usd_values(observations_df, fx_df))
    return StoreViews(spark, store.path)


def test_overview_and_filter_options(views):
    assert views.overview().first() == ("total", "", "", 9, 3, 1990, 2003)
    assert views.indicators().collect() == [
        ("cpi", "CPI", 3),
        ("monthly_wage", "Monthly Wage", 1),
    ]
    assert views.countries().first() == (
        "AAA",
        "Land AAA",
        "AAA — Land AAA",
        "cpi,monthly_wage",
        1,
    )


def test_country_view_rebases_to_latest_series_start_year(views):
    assert views.country("AAA", years=(None, 2002)).drop("country_code").collect() == [
        ("cpi", 2000, "local", 2001, 50),
        ("cpi", 2001, "local", 2001, 100),
        ("monthly_wage", 2001, "local", 2001, 100),
        ("cpi", 2002, "local", 2001, 200),
    ]


def test_country_view_selects_base_year_after_usd_conversion(views):
    assert views.country("AAA", usd=True).drop("country_code").collect() == [
        ("cpi", 2002, "usd", 2003, 200),
        ("cpi", 2003, "usd", 2003, 100),
        ("monthly_wage", 2003, "usd", 2003, 100),
    ]


def test_country_view_falls_back_to_local_currency_without_fx_rates(views):
    assert views.country("CCC", usd=True).collect() == [
        ("CCC", "cpi", 1990, "local", 1990, 100)
    ]
    assert views.country("CCC", years=(1991, 1989)).isEmpty()
    assert views.country("ccc").isEmpty()


def test_compare_selects_base_year_before_usd_conversion(views):
    chart_df = views.compare("cpi", ["AAA", "BBB", "ZZZ"], usd=True)
    assert chart_df.drop("country_label").collect() == [
        ("BBB", 2001, "usd", 2001, 100),
        ("AAA", 2002, "usd", 2001, None),
        ("BBB", 2002, "usd", 2001, 150),
        ("AAA", 2003, "usd", 2001, None),
    ]


def test_compare_returns_null_index_without_common_year(views):
    chart_df = views.compare("cpi", ["BBB", "CCC"])
    assert_rows(chart_df, [(None, None)] * 3, "base_year", "index_value")
    assert views.compare("cpi", []).isEmpty()


def test_missing_lists_countries_without_data(views):
    missing_countries = views.missing("monthly_wage", ["ZZZ", "BBB", "AAA"]).collect()
    assert missing_countries == [("BBB", "BBB — Land BBB", 1), ("ZZZ", "ZZZ — ", 2)]


def test_fetch_returns_one_row_per_normalized_country_code(views):
    rows = views.fetch("cpi", ["bbb", "BBB", "zzz"], years=(2002, None)).collect()
    assert rows == [("BBB", 1, [(2002, 3)]), ("ZZZ", 0, [])]


def test_compare_rejects_more_than_eight_countries(spark, views, tables):
    eight_codes = ["CCC", *(f"X{i}" for i in range(7))]
    with pytest.raises(ValueError, match="at most 8"):
        views.compare("cpi", [*eight_codes, "AAA"])

    code_lists = [[*eight_codes, None, "CCC"], [*eight_codes, "AAA"], None]
    requests = [
        request_row(i, "compare", codes, "cpi") for i, codes in enumerate(code_lists)
    ]
    data_dir = tables(observations=OBSERVATIONS, view_requests=requests)
    with Tally() as metrics:
        assert_rows(dashboard.compare_view(spark, data_dir), [(0,)], "request_id")
    assert metrics.read()["comparisons"] == {"rows": 3, "refused": 1}
    expected_statuses = [(0, "ok"), (1, "too_many"), (2, "no_data")]
    assert_rows(
        dashboard.view_controls(spark, data_dir),
        expected_statuses,
        "request_id",
        "status",
    )


@pytest.mark.parametrize("feed", ALL_FEEDS)
def test_each_feed_supports_single_and_multi_country_queries(spark, sample, feed):
    reference_sql = (
        f"FROM ({ANNUAL_VALUES}) WHERE feed = '{feed}' AND year BETWEEN 2014 AND 2020"
    )
    reference_rows = collect_sorted_rows(run_sql(reference_sql, sample("sf0.001")))
    code = reference_rows[0][1]
    expected = [
        (year, value) for _, row_code, year, value in reference_rows if row_code == code
    ]
    feed_views = FeedViews(spark, sample("sf0.001"))

    assert_rows(
        feed_views.country(feed, code.lower(), (2014, 2020)), expected, "year", "value"
    )
    unmatched_row, matched_row = feed_views.fetch(
        feed, [code.lower(), "..."], (2014, 2020)
    ).collect()
    assert unmatched_row == ("...", 0, [])
    assert matched_row.points == [pytest.approx(point) for point in expected]


def test_unknown_feed_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="the feeds are cpi, "):
        FeedViews(spark, str(tmp_path)).country("hourly_wage", "AAA")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (" '004' ", [("004", 1)]),
        ("7", [("008", 2)]),
        ("ÎLE", [("012", 3)]),
        ("^(north|south)", [("004", 1)]),
        ("4", [("012", 3)]),
        ("atlantis", []),
        ("''", []),
    ],
)
def test_food_area_matches_by_code_then_by_name(spark, tables, query, expected):
    prices = [
        food_row("'004", "2020", "1", area="North Île 7"),
        food_row("008", "2020", "2", area="South Île", area_code="7"),
        food_row("012", "2020", "3", area="Grande Île 4"),
        food_row("012", "2020", "..", area="Grande Île 4"),
        *[food_row("016", "2020", "4", area="Other Île", item_code="23014")] * 3,
    ]
    matched_df = FeedViews(spark, tables(food_prices=prices)).food_area(query)
    assert_rows(matched_df, expected, "m49_code", "value")
