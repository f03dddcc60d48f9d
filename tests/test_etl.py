"""End-to-end ETL tests on a few synthetic countries, including failure and recovery."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from macroloom.plans import etl
from macroloom.plans.incremental import etl_incremental
from macroloom.plans.recovery import InjectedFailure, FailingStore, etl_restart
from macroloom.reporting import Tally
from macroloom.sources.feeds import MissingFeedError
from macroloom.storage.store import STORE_LAYOUT, open_store
from macroloom.storage.table import Table
from tests.support import (
    assert_rows,
    code_mapping_row,
    day,
    food_row,
    history,
    house_price_row,
    observation,
    page,
    record,
    request_row,
    responses,
    revision,
    collect_sorted_rows,
    sector_row,
    wage_files,
)

CPI_PAGE = page(
    record("AAA", 2004, 80), record("AAA", 2005, 100), record("EU", 2005, 1)
)
FX_PAGE = page(
    record("AAA", 2004, 3.2636), record("AAA", 2005, 0), record("BBB", 1998, 1.7597)
)
FEEDS = {
    "api_responses": responses("cpi", CPI_PAGE) + responses("fx", FX_PAGE, first_id=2),
    "wage_files": wage_files(
        "ref_area,sex,classif1,time,obs_value\n"
        "AAA,SEX_T,CUR_TYPE_LCU,2004,8183317\n"
        "AAA,SEX_T,CUR_TYPE_LCU,2005,968\n"
        "BBB,SEX_T,CUR_TYPE_LCU,1998,5\n"
    ),
    "wage_sectors": [sector_row("AAA", "2006", "1146"), sector_row("BBB", "1999", "6")],
    "food_prices": [
        food_row("'002", "1998", "50", area="Bee"),
        food_row("2", "1998", ".."),
    ],
    "house_prices": [house_price_row("BB", "2005-Q1", "0")],
    "country_codes": [
        code_mapping_row("iso3", "AAA", "AAA", "Ay"),
        code_mapping_row("iso3", "BBB", "BBB", "Listed Bee"),
        code_mapping_row("m49", "2", "BBB"),
        code_mapping_row("iso2", "BB", "BBB"),
    ],
    "currency_history": [
        history("AAA", {2005: 10_000}),
        history("BBB", adoption_year=1999, conversion=1.95583),
    ],
}


def test_etl_corrects_converts_filters_and_rebases(spark, tables):
    with Tally() as collector:
        published_df = etl.indicator_etl(
            spark, tables(**FEEDS), run_time=day(3), base_year=2005
        )

    assert_rows(
        published_df.drop("ingested_at"),
        [
            ("AAA", "Ay", 2004, 80, 80, 24.5128, "cpi", "worldbank"),
            ("AAA", "Ay", 2004, 818.3317, 84.54, 250.7451, "monthly_wage", "ilostat"),
            ("AAA", "Ay", 2005, 100, 100, None, "cpi", "worldbank"),
            ("AAA", "Ay", 2005, 968, 100, None, "monthly_wage", "ilostat"),
            ("AAA", "Ay", 2006, 1146, 118.39, None, "monthly_wage", "ilostat"),
            ("BBB", "BBB", 2005, 0, None, None, "housing_price_index", "bis"),
            ("BBB", "Bee", 1998, 50, None, 55.5728, "food_cpi", "faostat"),
        ],
    )
    assert set(collect_sorted_rows(published_df, "ingested_at")) == {(day(3),)}
    metrics = collector.read()
    assert metrics["food rows"] == {"rows": 2, "malformed": 1}
    expected = {
        "cpi_rows": 3,
        "unified_rows": 9,
        "usd_rows": 4,
        "sparse_rows": 2,
        "rows:cpi": 2,
    }
    assert expected.items() <= metrics["run"].items()


def test_keeps_regional_aggregates_unless_listed_only_is_set(spark, tables):
    cpi_responses = responses(
        "cpi", page(record("AAA", 2004, 1), record("WLD", 2004, 1))
    )
    data_dir = tables(api_responses=cpi_responses, country_codes=FEEDS["country_codes"])
    columns = ("country_code", "country_name")
    assert_rows(
        etl.unified_feeds(spark, data_dir), [("AAA", "Ay"), ("WLD", "")], *columns
    )
    assert_rows(
        etl.unified_feeds(spark, data_dir, listed_only=True), [("AAA", "Ay")], *columns
    )


@pytest.mark.parametrize(
    ("change", "feed"),
    [
        ({"house_prices": []}, "house_prices"),
        ({"api_responses": responses("cpi", CPI_PAGE)}, "fx"),
    ],
)
def test_empty_feed_fails_run(spark, tables, tmp_path, change, feed):
    with pytest.raises(MissingFeedError, match=f"for: {feed}$"):
        etl.indicator_etl(spark, tables(**FEEDS | change), store=str(tmp_path))
    assert not open_store(spark, str(tmp_path)).exists()


def test_missing_table_fails_run(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        etl.indicator_etl(spark, str(tmp_path))


def test_reports_zero_counts_when_feeds_have_no_valid_rows(spark, tables):
    data_dir = tables(
        api_responses=responses("cpi", None) + responses("fx", "", first_id=2),
        wage_files=wage_files(None),
        **dict.fromkeys(["wage_sectors", "food_prices", "house_prices"], [{}]),
    )
    assert (
        collect_sorted_rows(etl.etl_run_report(spark, data_dir), "amount")
        == [(0,)] * 14
    )


def test_failed_run_leaves_store_unchanged_and_can_be_restarted(
    spark, tables, tmp_path
):
    data_dir = tables(**FEEDS)
    store = open_store(spark, str(tmp_path))
    before = collect_sorted_rows(
        etl.indicator_etl(spark, data_dir, store=store.path, base_year=2005)
    )

    with pytest.raises(InjectedFailure, match="stopped on purpose"):
        etl.run(data_dir, FailingStore(spark, store.path))
    (failed_load_dir,) = tmp_path.glob("data/load=v0000000002-*")
    assert not (failed_load_dir / "_SUCCESS").exists()
    assert collect_sorted_rows(store.read()) == before

    restarted = collect_sorted_rows(
        etl.indicator_etl(spark, data_dir, store=store.path)
    )
    assert (
        restarted == collect_sorted_rows(etl.indicator_etl(spark, data_dir)) != before
    )


def test_injected_failure_occurs_after_most_rows_are_written(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        *(
            "string(id) country_code",
            "2000 year",
            "sin(id) value",
            "string(id % 4) indicator_type",
        ),
        *("'test' source", "timestamp '2026-01-01' ingested_at"),
    )
    open_store(spark, str(tmp_path)).overwrite(df)
    total_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    counters = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = counters.getLong("bytesWritten")
    with pytest.raises(InjectedFailure):
        FailingStore(spark, str(tmp_path), STORE_LAYOUT).overwrite(df)
    assert counters.getLong("bytesWritten") - bytes_before > total_bytes / 2
    failing_df = df.where("isnull(raise_error('another fault'))")
    with pytest.raises(SparkRuntimeException, match="another fault"):
        FailingStore(spark, str(tmp_path)).overwrite(failing_df)


def test_restart_reports_all_three_phases_without_valid_cpi_data(spark, tables):
    api_rows = responses("cpi", "<html>") + responses("fx", FX_PAGE, first_id=2)
    stored = [observation("OLD", 1990, 1), observation("OLD", 1991, 1, "hourly_wage")]
    published = [
        *(("food_cpi", 1, 1, 1998, 1998), ("housing_price_index", 1, 1, 2005, 2005)),
        ("monthly_wage", 3, 1, 2004, 2006),
    ]
    assert_rows(
        etl_restart(
            spark, tables(**FEEDS | {"api_responses": api_rows}, observations=stored)
        ),
        [
            *(
                (phase, *row)
                for phase in ("repeated", "restarted")
                for row in published
            ),
            *(
                ("stopped", "cpi", 1, 1, 1990, 1990),
                ("stopped", "hourly_wage", 1, 1, 1991, 1991),
            ),
        ],
    )


def test_dashboard_charts_use_corrected_store(spark, tables):
    view_requests = [
        request_row(1, "country", ["AAA"], usd=True),
        request_row(2, "compare", ["AAA", "BBB"], "monthly_wage", year_to=2005),
        request_row(3, "compare", ["AAA", *"BCDEFGHI"], "cpi"),
        request_row(4, "fetch", ["AAA"], "cpi"),
    ]
    assert_rows(
        etl.etl_to_dashboard(spark, tables(**FEEDS, view_requests=view_requests)),
        [
            (1, "country", "AAA", "Ay", "cpi", 2004, "usd", 24.5128, 2004, 100),
            (
                1,
                "country",
                "AAA",
                "Ay",
                "monthly_wage",
                2004,
                "usd",
                250.7451,
                2004,
                100,
            ),
            (
                2,
                "compare",
                "AAA",
                "Ay",
                "monthly_wage",
                2004,
                "local",
                818.3317,
                2004,
                100,
            ),
            (
                2,
                "compare",
                "AAA",
                "Ay",
                "monthly_wage",
                2005,
                "local",
                968,
                2004,
                118.29,
            ),
        ],
    )


def test_incremental_loads_rebuild_only_affected_series_and_recover_from_failure(
    spark, tables, tmp_path, monkeypatch
):
    options = {"work_dir": str(tmp_path), "base_year": 2005}
    original_upsert = Table.upsert
    first_batch = [
        revision(1, "AAA", 2005, 160, on_day=-900, country_name=""),
        revision(2, "A", 2005, 1),
    ]
    etl_incremental(spark, tables(**FEEDS, revisions=first_batch), **options)
    no_feeds_dir = tables(
        **{name: FEEDS[name] for name in ("country_codes", "currency_history")},
        revisions=[
            revision(3, "BBB", 2005, 10, indicator="monthly_wage"),
            revision(4, "", 1, 1),
        ],
    )

    def fail_store_upsert(table, df):
        if table.path.endswith("store"):
            raise InjectedFailure
        original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "upsert", fail_store_upsert)
        etl_incremental(spark, no_feeds_dir, **options)
    store_df = etl_incremental(spark, no_feeds_dir, **options)
    assert_rows(
        store_df.where(
            "indicator_type = 'cpi' or country_code = 'BBB' and value between 1 and 10"
        ),
        [
            *(("Ay", 2004, 50, "worldbank"), ("Ay", 2005, 100, "test")),
            *(("Land BBB", 2005, 100, "test"), ("Listed Bee", 1998, 50, "ilostat")),
            ("Listed Bee", 1999, 60, "ilostat"),
        ],
        *("country_name", "year", "value_rebased", "source"),
    )
    last_patch = Table(spark, f"{tmp_path}/store").version().patches[-1]
    assert spark.read.parquet(f"{tmp_path}/store/data/load={last_patch}").count() == 3
    assert_rows(
        Table(spark, f"{tmp_path}/quarantine").read(), [(2,), (4,)], "revision_id"
    )
