"""End-to-end CLI tests, from synthetic downloads to a published store."""

import json
import os
from pathlib import Path

import pytest

from macroloom import cli
from macroloom.catalog import JOBS
from macroloom.operators.validation import PublishValidationError
from macroloom.plans.loading import revision_upsert
from macroloom.plans.wages import usd_wage_ranking
from macroloom.sources import landing
from macroloom.sources.tables import read_table
from macroloom.storage.store import open_store
from macroloom.streaming.feeds import stream_api_ingest
from tests.support import (
    assert_rows,
    day,
    page,
    record,
    revision,
    collect_sorted_rows,
    write_table,
    build_zip_archive,
)

FOOD_CSV = (
    "Area Code,Area Code (M49),Area,Item Code,Item,Element,Year,Value\n"
    '7,\'001,"Ay, ""the"" first",23013,Food,Value,2016,30\n'
)
DOWNLOADS = {
    "api_responses/cpi/pull-1/1.json": page(record("AAA", 2016, 10)),
    "api_responses/cpi/pull-1/2.json": b"\xff\xfe",
    "api_responses/fx/pull-1/1.json": page(record("AAA", 2016, 10)),
    "wage_files/a.csv": "ref_area,sex,classif1,time,obs_value\nAAA,SEX_T,CUR_TYPE_LCU,2016,2000\n",
    "wage_sectors/a.csv": (
        "\N{BYTE ORDER MARK}ref_area,indicator,sex,classif1,classif2,time,obs_value\n"
        "AAA,x,SEX_T,ECO_SECTOR_TOTAL,CUR_TYPE_LCU,2017,21\n"
        "AAA,x,SEX_T,ECO_SECTOR_TOTAL,CUR_TYPE_LCU,2018,22\n"
    ),
    "food_archives/a.zip": build_zip_archive(FOOD_CSV.encode()),
    "house_prices/a.csv": "FREQ,REF_AREA,TIME_PERIOD,OBS_VALUE\nQ,NA,2016-Q1,40\n",
    "country_codes/list.csv": "iso3,iso2,m49,name\nAAA,NA,1,Ay\nBBB,,,Bee\n",
    "currency_history/list.csv": (
        "country_code,kind,year,factor\nAAA,redenomination,2017,100\nAAA,euro,2020,2\n"
    ),
}


def write_downloads(download_dir: Path, files: dict) -> str:
    for name, content in files.items():
        (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(download_dir)


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command and parses its last output line as JSON."""

    def run(*args) -> dict:
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run


def test_downloads_are_landed_and_published(spark, command, tmp_path):
    data_dir = tmp_path / "data"
    store = tmp_path / "store"
    assert command("land", write_downloads(tmp_path / "in", DOWNLOADS), data_dir) == {
        "landed": sorted(landing.FEED_READERS | landing.REFERENCE_READERS)
    }
    metrics = command(
        "indicator_etl", data_dir, "--store", store, "--run-time", "2025-09-02"
    )

    assert metrics["cpi and fx pages"] == {"rows": 3, "unusable": 1}
    assert metrics["run"]["published_rows"] == 6
    assert_rows(
        open_store(spark, str(store)).read().where("year = 2016"),
        [
            ("cpi", "Ay", 2, day(1)),
            ("food_cpi", 'Ay, "the" first', 6, day(1)),
            ("housing_price_index", "Ay", 8, day(1)),
            ("monthly_wage", "Ay", 4, day(1)),
        ],
        *("indicator_type", "country_name", "value_usd", "ingested_at"),
    )


def test_analytics_jobs_read_feed_snapshot(spark, command, tmp_path):
    data_dir = str(tmp_path / "data")
    command("land", write_downloads(tmp_path / "in", DOWNLOADS), data_dir)
    output = command("snapshot", data_dir, "--run-time", "2025-09-02")

    assert output == {"written": ["fx_rates", "observations"]}
    wage_df = read_table(spark, data_dir, "observations").where(
        "source = 'ilostat' AND year = 2016"
    )
    assert_rows(wage_df, [("AAA", "Ay", 2016, 2000, "monthly_wage", "ilostat", day(1))])
    assert_rows(usd_wage_ranking(spark, data_dir), [(2016, "AAA", 4, 1, 1, 1)])

    wage_revision = revision(1, "AAA", 2016, 3000, on_day=2, indicator="monthly_wage")
    write_table(Path(data_dir, "revisions.parquet"), "revisions", [wage_revision])
    revision_upsert(spark, data_dir, store=f"{data_dir}/observations.parquet")
    assert_rows(usd_wage_ranking(spark, data_dir), [(6,)], "wage_usd")
    command("snapshot", data_dir)
    assert_rows(usd_wage_ranking(spark, data_dir), [(4,)], "wage_usd")


def test_downloaded_reference_data_overwrites_previous_version(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    download_dir = tmp_path / "in"
    (download_dir / "house_prices").mkdir(parents=True)
    landing.land(spark, str(download_dir), data_dir)
    write_downloads(
        download_dir,
        {"currency_history/list.csv": DOWNLOADS["currency_history/list.csv"]},
    )

    assert landing.land(spark, str(download_dir), data_dir) == ["currency_history"]
    assert_rows(
        read_table(spark, data_dir, "currency_history"), [("AAA",)], "country_code"
    )


def test_landing_falls_back_to_default_reference_data(spark, tmp_path):
    download_dir = str(tmp_path / "in")
    data_dir = str(tmp_path / "data")
    assert landing.land(spark, download_dir, data_dir) == [
        "country_codes",
        "currency_history",
    ]
    assert landing.land(spark, download_dir, data_dir) == []

    assert_rows(
        read_table(spark, data_dir, "country_codes").where("name = 'Namibia'"),
        [("iso2", "NA", "NAM"), ("iso3", "NAM", "NAM"), ("m49", "516", "NAM")],
        *("scheme", "code", "iso3"),
    )
    changes = {
        row[0]: row for row in read_table(spark, data_dir, "currency_history").collect()
    }
    assert changes["ROU"] == ("ROU", [(2005, 10_000)], None, None)
    assert changes["DEU"] == ("DEU", [], 1999, 1.95583)
    assert sum(len(row.events) for row in changes.values()) == 49
    assert sum(row.conversion is not None for row in changes.values()) == 20


def test_incremental_landing_adds_only_new_files_regardless_of_mtime(spark, tmp_path):
    def land_page(pull_name: str, year: int, fetched_on: int) -> list[str]:
        file = f"api_responses/cpi/{pull_name}/1.json"
        write_downloads(tmp_path / "in", {file: page(record("AAA", year, 1))})
        os.utime(tmp_path / "in" / file, (day(fetched_on).timestamp(),) * 2)
        return landing.land(spark, str(tmp_path / "in"), data_dir)

    def ingest_and_collect_years() -> list[tuple]:
        return collect_sorted_rows(
            stream_api_ingest(spark, data_dir, work_dir=str(tmp_path / "work")), "year"
        )

    data_dir = str(tmp_path / "data")
    assert "api_responses" in land_page("first", 2000, fetched_on=90)
    assert ingest_and_collect_years() == [(2000,)]
    assert land_page("second", 2001, fetched_on=0) == ["api_responses"]
    assert landing.land(spark, str(tmp_path / "in"), data_dir) == []
    assert_rows(
        read_table(spark, data_dir, "api_responses"),
        [(day(0),), (day(90),)],
        "fetched_at",
    )
    assert ingest_and_collect_years() == [(2000,), (2001,)]


def test_landing_does_not_overwrite_externally_created_tables(spark, tables, tmp_path):
    with pytest.raises(FileExistsError, match="not made by landing"):
        landing.land(
            spark,
            write_downloads(tmp_path / "a", {"food_prices/a.csv": FOOD_CSV}),
            tables(),
        )
    codes = {"country_codes/list.csv": DOWNLOADS["country_codes/list.csv"]}
    with pytest.raises(FileExistsError, match="not published by a job"):
        landing.land(spark, write_downloads(tmp_path / "b", codes), tables())


def test_every_job_is_described_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {summary} |" in readme


def test_job_writes_output_and_prints_metrics(spark, command, sample, tmp_path):
    data_dir = sample("sf0.001")
    output = tmp_path / "result"
    metrics = command(
        "drop_sparse_wages", data_dir, "--min-points", 99, "--output", output
    )
    assert (
        metrics["sparse wages"]["removed_rows"] == metrics["sparse wages"]["rows"] > 0
    )
    assert ("monthly_wage",) not in collect_sorted_rows(
        spark.read.parquet(str(output)), "indicator_type"
    )


def test_output_format_is_configurable(command, sample, tmp_path):
    csv_args = ("--output-format", "csv", "--output-option", "header", "true")
    command(
        "indicator_options",
        sample("sf0.001"),
        "--output",
        tmp_path / "result",
        *csv_args,
    )
    (output_file,) = tmp_path.glob("result/*.csv")
    assert output_file.read_text().startswith(
        "indicator_type,label,countries\ncpi,CPI,"
    )


def test_bulk_csv_is_read_by_header_names(spark, tmp_path):
    landing.land(
        spark,
        write_downloads(tmp_path / "in", {"food_prices/a.csv": FOOD_CSV}),
        str(tmp_path),
    )
    df = read_table(spark, str(tmp_path), "food_prices")
    assert_rows(
        df, [("'001", 'Ay, "the" first', None)], "area_code_m49", "area", "month"
    )


@pytest.mark.parametrize(
    ("reader", "text"),
    [
        (landing.country_codes, "iso3,iso2,m49,name\nAAA,XX,1,Ay\nBBB,XX,2,Bee\n"),
        (landing.currency_history, "country_code,kind,year,factor\nAAA,euro,1999,0\n"),
        (
            landing.currency_history,
            "country_code,kind,year,factor\nA,euro,1999,2\nA,euro,2001,2\n",
        ),
    ],
)
def test_rejects_invalid_reference_data(spark, tmp_path, reader, text):
    with pytest.raises(PublishValidationError):
        reader(spark, write_downloads(tmp_path, {"list.csv": text}))
