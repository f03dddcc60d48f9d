"""Test that streaming jobs recover from failures and update their tables as new files arrive."""

import os
import random
from itertools import product
from pathlib import Path
from string import ascii_uppercase

import pytest
from pyspark.errors import StreamingQueryException

from macroloom.catalog import JOBS
from macroloom.reporting import Tally
from macroloom.sources.tables import publish_table, read_table
from macroloom.storage.table import Table
from macroloom.streaming import feeds, feeds_sql, revisions, revisions_sql
from macroloom.streaming.runner import StreamJob
from macroloom.streaming.source import InputChangedError
from tests.support import (
    assert_matches_sql,
    assert_rows,
    code_mapping_row,
    day,
    food_row,
    history,
    observation,
    page,
    rates,
    record,
    responses,
    revision,
    sector_row,
    settings,
    get_shuffle_write_bytes,
    write_table,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
SQL_DEFINITIONS = vars(feeds_sql) | vars(revisions_sql)


def make_failing_run(failing_batch_id: int, after_writing: bool):
    """Wrap ``StreamJob.run`` to fail in the given micro-batch before Spark commits it."""
    original_run = StreamJob.run

    def failing_run(job, stream, table, write=None):
        def failing_write(batch_df, batch_id):
            if batch_id != failing_batch_id or after_writing:
                (write or table.upsert)(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise RuntimeError("stopped by the test")

        return original_run(job, stream, table, failing_write)

    return failing_run


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_recovery_from_failures_before_and_after_write(
    spark, sample, tmp_path, monkeypatch, name
):
    data_dir = sample("odd")
    for failing_run in (
        make_failing_run(1, after_writing=True),
        make_failing_run(2, after_writing=False),
    ):
        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "run", failing_run)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                JOBS[name](spark, data_dir, work_dir=str(tmp_path))

    result = JOBS[name](spark, data_dir, work_dir=str(tmp_path))
    assert_matches_sql(result, SQL_DEFINITIONS[name.upper()], data_dir)


@pytest.mark.parametrize(
    "name", ["stream_api_ingest", "stream_usd_conversion", "stream_rebase"]
)
def test_compaction_between_batches_preserves_results(spark, sample, monkeypatch, name):
    monkeypatch.setattr("macroloom.storage.table.MAX_LOADS", 2)
    result = JOBS[name](spark, sample("sf0.01"), batches=5)
    assert_matches_sql(result, SQL_DEFINITIONS[name.upper()], sample("sf0.01"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a file to a source table and runs the job to process it."""

    def append_and_run(job, table: str, *rows: dict):
        table_dir = Path(tmp_path, f"{table}.parquet")
        table_dir.mkdir(exist_ok=True)
        write_table(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, list(rows)
        )
        return job(spark, str(tmp_path), work_dir=str(tmp_path / "work"))

    return append_and_run


def test_single_file_is_split_into_micro_batches(spark, tables):
    api_responses = responses(
        "cpi", None, "<html>", *[page(record("AAA", 2000, 1))] * 2
    )
    with Tally() as tally:
        feeds.stream_api_ingest(spark, tables(api_responses=api_responses), batches=4)
    assert tally.read()["stream"] == {"batches": 4}
    assert tally.read()["cpi and fx pages"] == {"rows": 4, "unusable": 2}


def test_late_arriving_stale_page_is_ignored(deliver):
    def ingest(response_id, value, fetched_on):
        body = page(record("AAA", 2000, value))
        rows = responses("cpi", body, first_id=response_id, fetched_at=day(fetched_on))
        return deliver(feeds.stream_api_ingest, "api_responses", *rows)

    assert_rows(ingest(1, 5, fetched_on=2), [(5,)], "value")
    assert_rows(ingest(2, 6, fetched_on=1), [(5,)], "value")
    assert_rows(ingest(3, 4, fetched_on=2), [(4,)], "value")


def test_reported_total_replaces_fallback_wage(deliver):
    def ingest(sex, wage):
        row = sector_row("A", "2000", wage, sex)
        return deliver(feeds.stream_sector_wages, "wage_sectors", row)

    assert_rows(ingest("SEX_M", "30"), [])
    assert_rows(ingest("SEX_F", "10"), [("A", 2000, 20, True)])
    assert_rows(ingest("SEX_T", "25"), [("A", 2000, 25, False)])


def test_late_or_revised_base_value_recomputes_series(deliver):
    def ingest(*rows):
        return deliver(revisions.stream_rebase, "revisions", *rows).select(
            "year", "value_rebased"
        )

    base_revision = revision(2, "AAA", 2016, 10)
    assert_rows(ingest(revision(1, "AAA", 2017, 20)), [(2017, None)])
    assert_rows(ingest(base_revision), [(2016, 100), (2017, 200)])
    assert_rows(ingest(revision(3, "AAA", 2016, 40)), [(2016, 100), (2017, 50)])
    assert_rows(ingest(base_revision), [(2016, 100), (2017, 50)])


def test_stream_rebase_writes_only_changed_rows(spark, deliver, tmp_path):
    rows = [revision(year, "AAA", year, 10) for year in range(2010, 2020)]
    deliver(revisions.stream_rebase, "revisions", *rows)
    deliver(
        revisions.stream_rebase,
        "revisions",
        *rows,
        revision(1, "AAA", 2011, 5, on_day=2),
    )

    latest_patch = Table(spark, f"{tmp_path}/work/index").version().patches[-1]
    patch_df = spark.read.parquet(f"{tmp_path}/work/index/data/load={latest_patch}")
    assert_rows(patch_df, [(2011, 50)], "year", "value_rebased")


def test_new_file_with_old_modification_time_is_processed(spark, deliver, tmp_path):
    deliver(feeds.stream_sector_wages, "wage_sectors", sector_row("A", "2000", "10"))
    backdated_file = tmp_path / "wage_sectors.parquet" / "old.parquet"
    write_table(backdated_file, "wage_sectors", [sector_row("A", "2000", "30")])
    os.utime(backdated_file, (day(-400).timestamp(),) * 2)

    result = feeds.stream_sector_wages(
        spark, str(tmp_path), work_dir=str(tmp_path / "work")
    )
    assert_rows(result, [("A", 2000, 20, False)])


def test_invalid_revisions_are_quarantined_once(spark, deliver, tmp_path):
    write_table(
        tmp_path / "observations.parquet", "observations", [observation("AAA", 2000, 1)]
    )
    rows = revision(1, "AAA", 2000, None), revision(2, "AAA", 2000, 2, on_day=-1)
    for _ in range(2):
        result = deliver(revisions.stream_revision_upsert, "revisions", *rows)
        assert_rows(result, [(1, None)], "value", "revision_id")
    quarantine = Table(spark, f"{tmp_path}/work/quarantine", revisions.REVISIONS_LAYOUT)
    assert_rows(quarantine.read(), [(1, "value")], "revision_id", "failed")


def test_load_monitor_groups_by_utc_day_regardless_of_session_time_zone(spark, deliver):
    first = revision(1, "AAA", 2000, 1, on_day=0.99)
    next_batch = [
        first,
        revision(2, "AAA", 1990, 1, on_day=0),
        revision(3, "B", 1980, 1, on_day=0.5),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(revisions.stream_load_monitor, "revisions", first)
        result = deliver(revisions.stream_load_monitor, "revisions", *next_batch)
    assert_rows(result, [(day(0), "test", 3, 1, 1, 1990, 2000)])


def test_resume_fails_when_source_file_has_changed(spark, tmp_path):
    def overwrite_and_run(*wages: str):
        rows = [sector_row("A", "2000", wage) for wage in wages]
        write_table(tmp_path / "wage_sectors.parquet", "wage_sectors", rows)
        return feeds.stream_sector_wages(
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )

    assert_rows(overwrite_and_run("10"), [("A", 2000, 10, False)])
    with pytest.raises(InputChangedError):
        overwrite_and_run("10", "30")


def test_stream_reads_latest_version_of_published_table(spark, tables, tmp_path):
    for wage in ("10", "30"):
        source_dir = tables(wage_sectors=[sector_row("A", "2000", wage)])
        publish_table(
            read_table(spark, source_dir, "wage_sectors"), str(tmp_path), "wage_sectors"
        )
    assert_rows(
        feeds.stream_sector_wages(spark, str(tmp_path)), [("A", 2000, 30, False)]
    )


def test_annual_mean_includes_late_months_with_alternate_country_code(
    deliver, tmp_path
):
    codes = {"001": "AAA", "2": "AAA", "02": "ZZZ", "3": "BBB"}
    code_mappings = [code_mapping_row("m49", *entry) for entry in codes.items()]
    write_table(tmp_path / "country_codes.parquet", "country_codes", code_mappings)

    def ingest(*rows):
        monthly_rows = (food_row(code, "2000", value) for code, value in rows)
        return deliver(feeds.stream_food_annual, "food_prices", *monthly_rows)

    initial_df = ingest(
        ("'01", "10"), ("1", "10"), ("3", "0"), ("3", ".."), ("9", "5"), ("", "5")
    )
    assert_rows(initial_df, [("AAA", 2000, 10, 2), ("BBB", 2000, 0, 1)])
    assert_rows(
        ingest(("2", "40"), ("3", "3")), [("AAA", 2000, 20, 3), ("BBB", 2000, 1.5, 2)]
    )


def test_usd_conversion_deduplicates_and_retains_superseded_revisions(
    deliver, tmp_path
):
    currency_history = [history("AAA", {2001: 1000}, adoption_year=2001, conversion=4)]
    currency_history += [history("BBB", {9: 2})]
    fx_rates = rates("AAA", {2000: 8, 2001: 3, 2002: 0})
    write_table(
        tmp_path / "currency_history.parquet", "currency_history", currency_history
    )
    write_table(tmp_path / "fx_rates.parquet", "fx_rates", fx_rates)
    wage = revision(1, "AAA", 2000, 5000, indicator="monthly_wage")
    deliver(
        revisions.stream_usd_conversion,
        "revisions",
        wage,
        wage,
        revision(2, "AAA", 2001, 1),
    )
    next_batch = [revision(3, "AAA", 2001, 2), revision(4, "AAA", 2002, 1)]
    next_batch += [revision(5, "AAA", 2001, None)]
    wage_without_rate = revision(6, "BBB", 8, 1, indicator="monthly_wage")
    assert_rows(
        deliver(
            revisions.stream_usd_conversion,
            "revisions",
            wage,
            *next_batch,
            wage_without_rate,
        ),
        [(1, 5, 2.5), (2, 1, 0.3333), (3, 2, 0.6667), (4, 1, None), (6, 0.5, None)],
        *("revision_id", "value", "value_usd"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_rebase",
        "stream_usd_conversion",
        "stream_food_annual",
        "stream_revision_upsert",
    ],
)
def test_small_batch_avoids_shuffling_large_tables(
    spark, deliver, tmp_path, monkeypatch, name
):
    codes = list(map("".join, product(ascii_uppercase, repeat=3)))
    random_value = random.Random(1).random
    points = [
        (code, year, random_value())
        for code in codes[:500]
        for year in range(1980, 2020)
    ]
    static_tables = {
        "observations": [observation(*point) for point in points],
        "fx_rates": [rates(code, {year: rate})[0] for code, year, rate in points],
        "currency_history": [
            history(code, {2000: 1 + random_value()}) for code in codes
        ],
        "country_codes": [
            code_mapping_row("m49", str(n), code) for n, code in enumerate(codes, 1)
        ],
    }
    for table, rows in static_tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)
    table = "revisions"
    rows = [revision(n, *point) for n, point in enumerate(points)]
    if name == "stream_food_annual":
        table = "food_prices"
        rows = [food_row(str(n), "2000", str(random_value())) for n in range(1, 9999)]
    original_run, shuffle_bytes = StreamJob.run, []

    def instrumented_run(*args):
        bytes_before = get_shuffle_write_bytes(spark)
        result = original_run(*args)
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
        return result

    monkeypatch.setattr(StreamJob, "run", instrumented_run)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deliver(JOBS[name], table, *rows[1:])
        assert deliver(JOBS[name], table, rows[0]).count() == len(rows)
    assert shuffle_bytes[0] > 100_000 and shuffle_bytes[1] < 10_000
