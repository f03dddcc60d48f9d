"""Test the feed parsers on small payloads. All payloads, including corrupt ones, are synthetic."""

import csv
import io
import json
import math
import zipfile

import pytest

from macroloom.plans import extracts
from macroloom.plans.extracts_sql import ANNUAL_VALUES
from macroloom.reporting import Tally
from macroloom.sources.csv_bodies import parse_csv_bodies, extract_first_members
from tests.support import (
    assert_matches_sql,
    assert_rows,
    code_mapping_row,
    day,
    food_row,
    house_price_row,
    page,
    record,
    responses,
    collect_sorted_rows,
    sector_row,
    read_table_rows,
    wage_files,
    build_zip_archive,
)

OBSERVATION_COLUMNS = ("country_code", "year", "value")


def test_invalid_bodies_and_records_are_skipped_and_counted(spark, tables):
    valid_body = page(
        record("AAA", 2000, 0, "Å"),
        record("AAA", 2001, None),
        record("AAA", 2002, "1.5"),
        record("AAA", "2003Q1", 1),
        record("", 2004, 1),
        record("AAA", 1979, 1),
        record("ZONE", 2026, 2.5),
    )
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "<html>",
        "[{}]",
        "[{},null]",
        '[{},{"a":1}]',
        '[{},"[]"]',
    ]
    with Tally() as metrics:
        result = extracts.cpi_extract(
            spark, tables(api_responses=responses("cpi", valid_body, *invalid_bodies))
        )

    assert_rows(
        result, [("AAA", "Å", 2000, 0, "", ""), ("ZONE", "", 2026, 2.5, "", "")]
    )
    assert metrics.read() == {
        "cpi pages": {"rows": 9, "unusable": 8},
        "cpi records": {"rows": 7, "unusable": 4, "out_of_range": 1},
    }


def test_skipped_pages_are_counted_when_result_is_empty(spark, tables):
    with Tally() as metrics:
        result = extracts.fx_extract(
            spark, tables(api_responses=responses("fx", "<html>", None))
        )
    assert_rows(result, [])
    assert metrics.read()["fx pages"] == {"rows": 2, "unusable": 2}


def test_parses_pages_with_nonstandard_structure(spark, tables):
    payloads = [
        [{"nested": {"a": [{}]}}, [record("AAA", 2000, 1.25)]],
        [{"note": "a } in text"}, [record("BBB", 2000, 2)]],
        [None, [record("CCC", 2000, 3)], {"third": 1}],
        [{}, [7, "text", None, [], record("DDD", 2000, 4) | {"country": "no object"}]],
        [1, {}, [record("EEE", 2000, 5)]],
    ]
    bodies = [json.dumps(payload, indent=1) for payload in payloads]
    result = extracts.cpi_extract(
        spark, tables(api_responses=responses("cpi", *bodies))
    )
    expected = [
        ("AAA", 2000, 1.25),
        ("BBB", 2000, 2),
        ("CCC", 2000, 3),
        ("DDD", 2000, 4),
    ]
    assert_rows(result, expected, *OBSERVATION_COLUMNS)


def test_deduplication_keeps_latest_non_null_record(spark, tables):
    raw_responses = [
        *responses(
            "fx", page(record("AAA", 1960, 1), record("BBB", 1960, 1)), first_id=9
        ),
        *responses(
            "fx",
            page(
                record("AAA", 1960, 2),
                record("BBB", 1960, None),
                record("CCC", 1960, 9),
            ),
            page(
                record("CCC", 1960, 8), record("CCC", 1960, 3), record("CCC", 1961, 4)
            ),
            fetched_at=day(1),
        ),
    ]
    result = extracts.fx_extract(
        spark, tables(api_responses=raw_responses), last_year=1960
    )
    assert_rows(
        result, [("AAA", 2), ("BBB", 1), ("CCC", 3)], "country_code", "exchange_rate"
    )


def build_sdmx_json(series: dict, units=("EUR", "USD_PPP"), **data_set_fields) -> str:
    def build_dimension(name, values):
        return {"id": name, "values": [{"id": value} for value in values]}

    areas = {"id": "REF_AREA", "values": [{"id": "AAA", "name": "Land"}, {"id": "BBB"}]}
    periods = [
        {"name": name} for name in ("2001", "2000", "2000-Q1", "0000", "2002", "2003")
    ]
    dimensions = {
        "series": [
            areas,
            build_dimension("SEX", ["T"]),
            build_dimension("UNIT_MEASURE", units),
        ],
        "observation": [{"values": periods}],
    }
    series_by_key = {
        key: {"observations": observations} for key, observations in series.items()
    }
    data = {"dataSets": [{"series": series_by_key} | data_set_fields]}
    return json.dumps({"data": data | {"structures": [{"dimensions": dimensions}]}})


def test_sdmx_dimension_indices_are_resolved_per_document(spark, tables):
    observations = {
        "0": [1.5, 0, None],
        "1": 2,
        "2": [3],
        "3": [4],
        "4": ["5"],
        "5": [],
        "9": [6],
    }
    documents = [
        build_sdmx_json(
            {
                "0:0:1": observations,
                "0:0:0": {"0": [7]},
                "5:0:1": {"0": [8]},
                "1:0": {"0": [9]},
            }
        ),
        build_sdmx_json({"1:0:0": {"0": [10], "1": True}}, units=["EUR"], structure=0),
        build_sdmx_json({"0:0:1": {"0": [11]}}, structure=1),
        '{"data": {}}',
        "{",
    ]
    data_dir = tables(api_responses=responses("annual_wage", *documents))
    with Tally() as metrics:
        result = extracts.annual_wage_extract(spark, data_dir)

    assert_rows(
        result,
        [
            (1, "AAA", "Land", 2000, 2),
            (1, "AAA", "Land", 2001, 1.5),
            (2, "BBB", "", 2001, 10),
        ],
    )
    assert metrics.read()["annual wage documents"] == {"rows": 5, "unusable": 3}


def test_wage_columns_are_resolved_from_each_file_header(spark, tables):
    files = wage_files(
        "\N{BYTE ORDER MARK}ref_area,sex,classif1,time,obs_value\r\n"
        " AAA ,SEX_T,CUR_TYPE_LCU, 2000 , 10 \r\n"
        "AAA,SEX_T ,CUR_TYPE_LCU,2001,11\r\n"
        "AAA,SEX_T,CUR_TYPE_USD,2002,12\r\n"
        'AAA,SEX_T,CUR_TYPE_LCU,2003,"1,204.5"\r\n'
        "AAA,SEX_T,CUR_TYPE_LCU",
        'time,note,"obs_value",classif1,sex,ref_area\n'
        '2004,"a,""b""\nc",1e3,CUR_TYPE_LCU,SEX_T,BBB\n',
        "ref_area,sex,classif1,time,obs_value\n",
        "ref_area,sex,classif1,time\nAAA,SEX_T,CUR_TYPE_LCU,2005\n",
        "",
        None,
    )
    with Tally() as metrics:
        result = extracts.wage_primary_extract(spark, tables(wage_files=files))

    assert_rows(result, [(0, "AAA", 2000, 10), (1, "BBB", 2004, 1000)])
    assert metrics.read() == {
        "wage files": {"rows": 6, "unusable": 3},
        "records in wage files": {"rows": 6},
        "primary wage rows": {"rows": 4, "malformed": 2},
    }


def test_missing_total_falls_back_to_mean_of_male_and_female_wages(spark, tables):
    wages_by_year = {
        "2000": [("T", 100), ("T", 110), ("M", 1), ("F", 1)],
        "2001": [("M", 100), ("M", 120), ("F", 90), ("T", "n/a")],
        "2002": [("M", 100), ("O", 100)],
    }
    rows = [
        sector_row("AAA", y, str(v), f"SEX_{s}")
        for y, wages in wages_by_year.items()
        for s, v in wages
    ]
    with Tally() as metrics:
        result = extracts.wage_sector_extract(spark, tables(wage_sectors=rows))

    assert_rows(result, [("AAA", 2000, 105, False), ("AAA", 2001, 100, True)])
    assert metrics.read() == {
        "sector wage rows": {"rows": 9, "malformed": 1},
        "sector wages": {"rows": 2, "from_fallback": 1},
    }


def test_wage_merge_weights_sector_feed_as_one_primary_row(spark, tables):
    data_dir = tables(
        wage_files=wage_files(
            "ref_area,sex,classif1,time,obs_value\n"
            + "AAA,SEX_T,CUR_TYPE_LCU,2000,90\n" * 2
        ),
        wage_sectors=[sector_row("AAA", "2000", "120")] * 5
        + [sector_row("BBB", "2000", "7")],
    )
    with Tally() as metrics:
        result = extracts.monthly_wage_merge(spark, data_dir)

    assert_rows(result, [("AAA", 2000, 100, 2, True), ("BBB", 2000, 7, 0, True)])
    assert metrics.read()["wage feeds"] == {"rows": 4, "primary": 2, "by_sector": 2}


def test_monthly_food_cpi_is_averaged_under_canonical_code_and_name(spark, tables):
    data_dir = tables(
        food_prices=[
            food_row("'008", "2000", "1", area="Beta"),
            food_row(' "8" ', "2000", "2", area=" Alpha ", item_code=" 23013 "),
            food_row("60", "2000", "6", area=None),
            food_row("8", "2000", "50", item_code="23013F"),
            food_row("8", "2000", "NaN"),
            *[food_row("999", "2000", "1")] * 2,
            food_row("'", "2000", "1"),
        ],
        country_codes=[
            code_mapping_row("m49", "8", "BBB"),
            code_mapping_row("m49", "08", "AAA"),
            code_mapping_row("m49", "060", "AAA"),
            code_mapping_row("m49", "000", "ZZZ"),
        ],
    )
    with Tally() as metrics:
        result = extracts.food_cpi_annual(spark, data_dir)

    assert_rows(result, [("AAA", "Alpha", 2000, 3, 3)])
    assert metrics.read() == {
        "food rows": {"rows": 7, "malformed": 1},
        "food areas": {"rows": 6, "unmapped": 3},
    }


def test_quarterly_house_prices_are_averaged_for_years_in_valid_range(spark, tables):
    data_dir = tables(
        house_prices=[
            house_price_row("NA", "2020-Q1", "1"),
            house_price_row(" NA ", "Q3-2020", "1.25"),
            house_price_row("NA", "2021", "3"),
            house_price_row("NA", "2022-Q1", "4"),
            house_price_row("NA", "1979-Q4", "5"),
            house_price_row("na", "2020-Q2", "6"),
            house_price_row("XM", "2020-Q1", "7"),
        ],
        country_codes=[
            code_mapping_row("iso2", "NA", "NAM"),
            code_mapping_row("iso2", "XM", "XM", "Zone"),
        ],
    )
    with Tally() as metrics:
        result = extracts.housing_extract(spark, data_dir, run_year=2020)

    expected = [
        ("NAM", "NAM", 2020, 1.13),
        ("NAM", "NAM", 2021, 3),
        ("XM", "Zone", 2020, 7),
    ]
    assert_rows(result, expected)
    assert metrics.read() == {
        "housing rows": {"rows": 7, "malformed": 2},
        "housing areas": {"rows": 5, "unmapped": 1},
    }


def test_extracts_only_first_member_of_readable_archives(spark, tables):
    lines = [
        "Item Code,Area,Year,Value",
        '23013,"Île, Grande",2025,1.5',
        "23014,x,2025,2",
    ]
    csv_bytes = "\r\n".join(lines).encode()
    valid_zip = build_zip_archive(csv_bytes, csv_bytes)
    corrupt_zip = valid_zip[:50] + bytes(8) + valid_zip[58:]
    contents = [
        valid_zip,
        None,
        b"",
        valid_zip[:-30],
        corrupt_zip,
        build_zip_archive(),
        build_zip_archive(b"\xff" + csv_bytes),
    ]
    archives = [
        {"archive_id": n, "content": content} for n, content in enumerate(contents)
    ]
    with Tally() as metrics:
        result = extracts.food_archive_extract(spark, tables(food_archives=archives))

    assert_rows(result, [(0, "", "Île, Grande", 2025, 1.5)])
    assert metrics.read()["food archives"] == {"rows": 7, "unusable": 6}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_archive_extract_matches_standard_library(spark, sample, folder):
    expected = []
    for row in read_table_rows(sample(folder), "food_archives"):
        if not zipfile.is_zipfile(content := io.BytesIO(row["content"] or b"")):
            continue
        with zipfile.ZipFile(content) as archive:
            text = archive.read(archive.namelist()[0]).decode()
        for csv_row in csv.DictReader(io.StringIO(text), restval=""):
            try:
                year, value = int(csv_row["Year"]), float(csv_row["Value"])
            except ValueError:
                continue
            if csv_row["Item Code"].strip() == "23013" and math.isfinite(value):
                code = csv_row["Area Code (M49)"].strip().strip("'\"")
                expected.append(
                    (row["archive_id"], code, csv_row["Area"].strip(), year, value)
                )
    result = extracts.food_archive_extract(spark, sample(folder))
    assert collect_sorted_rows(result) == sorted(expected)


def test_feed_series_are_sorted_and_flatten_to_annual_values(spark, sample):
    series_df = extracts.feed_series(spark, sample("odd")).checkpoint()
    flattened_df = series_df.selectExpr("feed", "country_code", "inline(points)")
    assert_matches_sql(flattened_df, ANNUAL_VALUES, sample("odd"))

    rows = series_df.collect()
    assert len({(row.feed, row.country_code) for row in rows}) == len(rows)
    for row in rows:
        assert (row.points, row.point_count) == (sorted(row.points), len(row.points))


def test_large_archive_member_is_chunked_at_record_boundaries(spark):
    text = "\ufeffn,note\r\n" + "".join(
        f'{n},"line\n""{n}"", é"\r\n' for n in range(200)
    )
    valid_zip = build_zip_archive(text.encode())
    # The second archive's member deliberately ends with an invalid UTF-8 byte.
    rows = [(1, valid_zip), (2, build_zip_archive(text.encode() + b"\xff"))]
    bodies_df = extract_first_members(
        spark.createDataFrame(rows, "archive_id long, content binary"), 101
    )
    assert bodies_df.where("length(body) > 150").isEmpty()
    records_df = parse_csv_bodies(
        bodies_df, {"n": "n", "note": "note"}, ["n"], "archives"
    )
    assert collect_sorted_rows(records_df) == sorted(
        (1, str(n), f'line\n"{n}", é') for n in range(200)
    )
