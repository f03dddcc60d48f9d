"""Test the table contents written by jobs that update the store."""

import json

import pytest

from macroloom.operators.series import rebase_to_year
from macroloom.operators.validation import PublishValidationError
from macroloom.plans import audits, loading
from macroloom.plans.loading_sql import REVISION_UPSERT
from macroloom.reporting import Tally
from macroloom.storage.store import open_store
from macroloom.storage.table import Table
from tests.support import (
    assert_rows,
    code_mapping_row,
    day,
    house_price_row,
    observation,
    page,
    record,
    responses,
    revision,
    collect_sorted_rows,
    run_sql,
    series,
)

OBSERVATION_COLUMNS = ("country_code", "year", "value")


def test_publish_is_idempotent(spark, tables, tmp_path):
    observations = [
        observation("AAA", 2000, 1, country_name=None),
        observation("AAA", 2000, 2, "hourly_wage", country_name=""),
    ]
    previous_data_dir = tables(observations=[observation("OLD", 1, 1)])
    loading.store_publish(spark, previous_data_dir, store=str(tmp_path))
    for _ in range(2):
        assert_rows(
            loading.store_publish(
                spark, tables(observations=observations), store=str(tmp_path)
            ),
            [
                ("AAA", None, 2000, 1, "cpi", "CPI"),
                ("AAA", "", 2000, 2, "hourly_wage", None),
            ],
        )
    assert set(open_store(spark, str(tmp_path)).read().columns) == set(observations[0])


@pytest.mark.parametrize("second", [{"value": 2}, {"year": 2001, "source": None}])
def test_publish_rejects_duplicate_keys_and_null_required_fields(spark, tables, second):
    first = observation("AAA", 2000, 1)
    with pytest.raises(PublishValidationError):
        loading.store_publish(spark, tables(observations=[first, first | second]))


def test_each_revision_is_accepted_or_quarantined_once(spark, tables, tmp_path):
    staged = [
        revision(1, "ÅÉÎ", 2000, 0),
        revision(2, "AAAA", None, 1, source=None),
    ] * 2
    paths = {name: str(tmp_path / name) for name in ("accepted", "quarantine")}
    result = loading.staged_row_validation(spark, tables(revisions=staged), **paths)

    assert_rows(result, [(1, True, ""), (2, False, "country_code,year,source")])
    assert_rows(
        Table(spark, paths["accepted"]).read(), [("ÅÉÎ", 2000, 0)], *OBSERVATION_COLUMNS
    )
    assert_rows(
        Table(spark, paths["quarantine"]).read(),
        [("AAAA", None, 1)],
        *OBSERVATION_COLUMNS,
    )


def test_revision_upsert_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        observations=series("AAA", "cpi", {2000: 1, 2001: 1}),
        revisions=[
            revision(1, "AAA", 2000, 2, on_day=0),
            revision(2, "AAA", 2001, 2, on_day=-1),
            revision(4, "AAA", 2002, 3),
            revision(3, "AAA", 2002, 9),
            revision(5, "AAA", 2002, None, on_day=9),
        ],
    )
    paths = {name: str(tmp_path / name) for name in ("store", "quarantine")}
    first_run_df = loading.revision_upsert(spark, data_dir, **paths)
    rerun_df = loading.revision_upsert(spark, data_dir, **paths)

    expected = [(2000, 2, "updated"), (2001, 1, "kept"), (2002, 3, "inserted")]
    assert_rows(first_run_df, expected, "year", "value", "action")
    assert collect_sorted_rows(rerun_df.drop("action")) == collect_sorted_rows(
        first_run_df.drop("action")
    )
    assert_rows(
        Table(spark, paths["quarantine"]).read(),
        [(5, "value")],
        "revision_id",
        "failed",
    )


def test_incremental_rebase_matches_full_rebuild(spark, sample, tmp_path):
    data_dir = sample("odd")
    loading.incremental_rebase(spark, data_dir, store=str(tmp_path))
    merged_df = spark.createDataFrame(run_sql(REVISION_UPSERT, data_dir)).drop("action")

    assert collect_sorted_rows(
        open_store(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(rebase_to_year(merged_df))
    assert_rows(loading.incremental_rebase(spark, data_dir, store=str(tmp_path)), [])


def test_incremental_rebase_writes_only_changed_rows(spark, tables, tmp_path):
    observations = [
        row
        for c in ("AAA", "BBB", "CCC")
        for row in series(c, "cpi", {2015: 1, 2016: 2})
    ]
    staged = [revision(1, "AAA", 2016, 4), revision(2, "BBB", 2015, 3)]
    data_dir = tables(observations=observations, revisions=staged)

    assert_rows(
        loading.incremental_rebase(spark, data_dir, store=str(tmp_path)).drop(
            "indicator_type"
        ),
        [
            ("AAA", 2015, 1, 1, 50, 25),
            ("AAA", 2016, 2, 4, 100, 100),
            ("BBB", 2015, 1, 3, 50, 150),
        ],
    )
    (patch,) = open_store(spark, str(tmp_path)).version().patches
    assert spark.read.parquet(f"{tmp_path}/data/load={patch}").count() == 3


def test_cpi_refresh_replaces_only_cpi_rows(spark, tables, tmp_path):
    wage = observation("AAA", 2000, 7, "monthly_wage")
    feed_records = [
        record("AAA", 2001, 2),
        record("AAA", 2002, 9),
        record("AAA", 2003, 4),
    ]
    data_dir = tables(
        observations=[wage, *series("AAA", "cpi", {2000: 1, 2001: 2, 2002: 3})],
        api_responses=responses("cpi", page(*feed_records, record("EU", 2001, 1))),
    )
    first_run_df = loading.cpi_refresh(spark, data_dir, store=str(tmp_path))
    rerun_df = loading.cpi_refresh(spark, data_dir, store=str(tmp_path))

    outcomes = ["removed", "same", "revised", "added"]
    assert_rows(first_run_df, list(enumerate(outcomes, 2000)), "year", "outcome")
    assert_rows(rerun_df, [("same",)] * 3, "outcome")
    assert_rows(
        open_store(spark, str(tmp_path)).read(),
        [
            (2000, 7, "test"),
            (2001, 2, "worldbank"),
            (2002, 9, "worldbank"),
            (2003, 4, "worldbank"),
        ],
        *("year", "value", "source"),
    )


def test_feed_drift_reports_differences_between_feed_and_store(spark, tables):
    feed_values = {2001: 100.01, 2002: 150, 2003: 1, 2004: 1}
    data_dir = tables(
        observations=[
            *series("AAA", "cpi", {2000: 1, 2001: 100, 2002: 100, 2003: 0}),
            observation("AAA", 2000, 7, "hourly_wage"),
        ],
        api_responses=responses(
            "cpi", page(*(record("AAA", *item) for item in feed_values.items()))
        ),
    )
    assert_rows(
        audits.feed_drift(spark, data_dir),
        [("AAA", "cpi", 1, 1, 2, 1, 0.5), ("AAA", "hourly_wage", 0, 1, 0, 0, None)],
    )


def test_revision_history_resolves_timestamp_ties_and_skips_unchanged_values(
    spark, tables
):
    staged = [
        revision(1, "AAA", 2000, 2, on_day=0),
        revision(2, "AAA", 2000, 2, on_day=1),
        revision(4, "AAA", 2000, 1, on_day=2),
        revision(3, "AAA", 2000, 9, on_day=2),
        revision(5, "AAA", 2000, 5, on_day=-1),
    ]
    data_dir = tables(observations=[observation("AAA", 2000, 1)], revisions=staged * 2)
    assert_rows(
        loading.revision_history(spark, data_dir),
        [(1, 5, day(-1), day(0)), (2, 2, day(0), day(2)), (3, 1, day(2), None)],
        *("version_no", "value", "valid_from", "valid_to"),
    )


def test_key_check_passes_unique_keys_and_raises_on_duplicates(spark, tables):
    unique_rows = [revision(1, None, 2000, 1), revision(2, "", 2000, 1)]
    with Tally() as metrics:
        assert_rows(
            audits.key_violations(spark, tables(revisions=unique_rows), enforce=True),
            [],
        )
    assert metrics.read()["unique key"] == {"passed": True, "repeated_keys": 0}
    with pytest.raises(PublishValidationError, match="1 repeated keys"):
        audits.key_violations(
            spark, tables(revisions=unique_rows + unique_rows[:1]), enforce=True
        )


def test_rejected_rows_are_quarantined_with_raw_fields(spark, tables, tmp_path):
    invalid_row = house_price_row(" ZZ", "2020-Q1", None)
    unmapped_row = house_price_row(" ZZ", "2020-Q1", "1")
    data_dir = tables(
        house_prices=[
            invalid_row,
            invalid_row,
            unmapped_row,
            house_price_row("AA", "2020-Q1", "1"),
        ],
        food_prices=[{}],
        country_codes=[code_mapping_row("iso2", "AA", "AAA")],
    )
    assert_rows(
        audits.feed_rejects(spark, data_dir, quarantine=str(tmp_path)),
        [
            ("food_prices", "out_of_scope", 1),
            ("house_prices", "bad_area", 1),
            ("house_prices", "bad_value", 2),
            ("house_prices", "kept", 1),
        ],
    )
    quarantined = collect_sorted_rows(
        Table(spark, str(tmp_path)).read(), "outcome", "fields", "copies"
    )
    assert [
        (outcome, json.loads(fields), row_count)
        for outcome, fields, row_count in quarantined
    ] == [
        ("bad_area", unmapped_row, 1),
        ("bad_value", invalid_row, 2),
    ]


def test_response_audit_marks_pull_complete_after_successful_page_retry(spark, tables):
    api_record = record("AAA", 2000, None)
    page1 = page(api_record, api_record, pages=2, total=3)
    page2 = page(api_record, page=2, pages=2, total=3)
    raw_responses = [
        *responses("cpi", page(api_record, pages=2, total=3), page1, page2[:-9], page2),
        *responses(
            "cpi",
            page1,
            page(page=2),
            page(api_record, page="2"),
            first_id=10,
            pull_id=2,
        ),
        *responses("fx", None, first_id=20),
    ]
    assert_rows(
        audits.response_audit(spark, tables(api_responses=raw_responses)),
        [
            ("cpi", 1, 4, 1, 2, 3, 2, 3, True),
            ("cpi", 2, 3, 2, 2, 3, 1, 2, False),
            ("fx", 1, 1, 1, None, None, 0, 0, False),
        ],
    )


def test_later_loads_preserve_previously_accepted_and_quarantined_rows(
    spark, tables, tmp_path
):
    paths = {name: str(tmp_path / name) for name in ("accepted", "quarantine")}
    for first_id in (1, 3, 3):
        staged = [
            revision(first_id, "AAA", 2000, 1),
            revision(first_id + 1, "AAA", 2000, None),
        ]
        result = loading.staged_row_validation(spark, tables(revisions=staged), **paths)
    assert_rows(
        result, [(1, True), (2, False), (3, True), (4, False)], "revision_id", "valid"
    )


def test_upsert_rejects_store_schema_mismatch_before_writing(spark, tables, tmp_path):
    data_dir = tables(observations=series("AAA", "cpi", {2016: 1}))
    store_path = tmp_path / "store"
    quarantine_path = tmp_path / "quarantine"
    loading.incremental_rebase(spark, data_dir, store=str(store_path))
    with pytest.raises(ValueError, match="differ in value_rebased"):
        loading.revision_upsert(
            spark, data_dir, store=str(store_path), quarantine=str(quarantine_path)
        )
    assert not quarantine_path.exists()
