"""Test empty-input handling, predicate pushdown, column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql.functions import col, when

from macroloom.catalog import JOBS
from macroloom.operators.indicators import build_publishable_rows
from macroloom.reporting import Tally
from macroloom.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows, settings, write_tables

JOBS_REQUIRING_ALL_FEEDS = (
    *("indicator_etl", "etl_run_report", "etl_restart"),
    *("etl_to_dashboard", "etl_incremental"),
)
EMPTY_INPUT_TOTALS = {
    "dashboard_overview": [("total", "", "", 0, 0, 0, 0)],
    "approx_overview": [("total", "", -1, 0, 0)],
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_ALL_FEEDS]
)
def test_jobs_handle_empty_tables(spark, empty_tables, name):
    with Tally() as tally:
        assert collect_sorted_rows(
            JOBS[name](spark, empty_tables)
        ) == EMPTY_INPUT_TOTALS.get(name, [])
    assert not any(metrics.get("rows") for metrics in tally.read().values())


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("cpi_extract", "EqualTo(feed,cpi)", "pull_id"),
        ("food_cpi_extract", "StringContains(item_code,23013)", "note"),
        ("wage_sector_extract", "EqualTo(classif1,ECO_SECTOR_TOTAL)", "note"),
        ("approx_wage_quantiles", "EqualTo(classif2,CUR_TYPE_USD)", "ref_area"),
        ("sparse_wage_series", "EqualTo(indicator_type,monthly_wage)", "country_name"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, name, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(JOBS[name](spark, sample("sf0.01")))
    (scan,) = re.findall("PushedFilters: .* ReadSchema: .*", plan)
    assert pushed in scan and unread not in scan


@pytest.mark.parametrize(
    "name",
    [
        "rebase_fixed_year",
        "annual_growth",
        "gap_interpolation",
        "series_quality",
        "real_wage_index",
        "wage_break_detection",
        "wage_price_elasticity",
    ],
)
def test_series_jobs_shuffle_each_table_once_even_without_broadcasts(
    spark, sample, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS[name](spark, sample("sf0.01")))
    assert "Broadcast" not in plan
    assert plan.count("Exchange ") == plan.count("FileScan ")


def test_etl_steps_share_one_shuffle_of_observations(spark, sample):
    observations_df = read_table(spark, sample("sf0.01"), "observations")
    feed = when(col("indicator_type") == "cpi", "fx").otherwise(col("indicator_type"))
    lookup_dfs = (
        read_table(spark, sample("sf0.01"), n)
        for n in ("country_codes", "currency_history")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            build_publishable_rows(
                observations_df.withColumn("feed", feed), *lookup_dfs, 2016
            )
        )
    assert plan.count("Exchange ") == plan.count("FileScan ")
    assert plan.count("Window ") == 1
