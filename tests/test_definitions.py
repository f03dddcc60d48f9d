"""Test that each job has a scalable plan and matches the rows and schema of its SQL definition."""

from importlib import import_module

import pytest

from macroloom.catalog import JOBS
from tests.crowded import EdgeCaseTables
from tests.support import assert_matches_sql, assert_scalable_plan, write_tables

# These jobs are tested with brute-force references, round trips or held-out rows instead.
JOBS_WITHOUT_SQL_DEFINITION = {
    "feed_series",
    "food_archive_extract",
    "approx_overview",
    "approx_wage_quantiles",
    "similar_countries",
    "inflation_clusters",
    "survey_splicing",
    "world_wage_trend",
    "inflation_forecast",
    "wage_imputation",
    "redenomination_classifier",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "crowded"])
def data_dir(request, spark, sample, tmp_path_factory) -> str:
    if request.param == "crowded":
        return write_tables(
            tmp_path_factory.mktemp("crowded"), EdgeCaseTables(seed=1).all()
        )
    return sample(request.param)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL_DEFINITION]
)
def test_job_matches_sql_definition(spark, data_dir, name):
    job = JOBS[name]
    reference_sql = getattr(import_module(f"{job.__module__}_sql"), name.upper())
    result = job(spark, data_dir)
    assert_matches_sql(result, reference_sql, data_dir)
    assert_scalable_plan(result)


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL_DEFINITION))
def test_job_without_sql_definition_has_scalable_plan(spark, sample, name):
    result = JOBS[name](spark, sample("sf0.001"))
    assert result.collect()
    assert_scalable_plan(result)
