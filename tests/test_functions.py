"""Example-based and property-based tests for column expressions."""

import csv
import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, randn, transform

from macroloom.functions import documents, labels, measures, text

NON_NUMERIC_VALUES = [
    *(None, "", " ", "n/a", "..", "+", ".", "1,204.5", "<0.1", "٣"),
    *("NaN", "inf", "-inf", "Infinity", "1d", "2F", "0x1p3"),
]


def evaluate(spark, expression, inputs: list) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(inputs, "string")}))
    return df.select(expression(col("text"))).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            text.finite_number,
            dict.fromkeys([*NON_NUMERIC_VALUES, "1e999", "-", "1e", "1 2"]),
        ),
        (
            text.finite_number,
            {" 1.5 ": 1.5, "-1": -1, "+0": 0, "1.2e+11": 1.2e11, "\t.5\n": 0.5},
        ),
        (
            text.integer,
            dict.fromkeys(
                [*NON_NUMERIC_VALUES, "2019-2020", "2021M3", "2020.0", "9" * 12]
            ),
        ),
        (text.integer, {" 2006 ": 2006, "07": 7, "-3": -3, "+3\r\n": 3}),
        (
            text.unquoted,
            {" '045' ": "045", '"45"': "45", "'": "", "' 4": " 4", None: None},
        ),
        (text.unpadded, {"0400": "400", "000": ""}),
        (labels.indicator_label, {"cpi": "CPI", "CPI": None, None: None}),
        (
            labels.indicator_caption,
            {"food_cpi": "Food CPI", "hourly_wage": "hourly_wage"},
        ),
    ],
)
def test_text_expressions(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


@pytest.mark.parametrize("decimals", [2, 4, 6])
def test_round_half_up_matches_spark_for_ties_and_all_magnitudes(spark, decimals):
    tie = (col("id") + 0.5) / 10**decimals
    random_value = randn(seed=1) * F.pow(10, col("id") % 25)
    edge_cases = [lit(number) for number in (-0.0, -1e-9, 5e-324, 1.7e308, None)]
    candidates = array(
        tie, tie * (1 + 1e-15), tie + 1e7, tie + 1e11, random_value, *edge_cases
    )
    numbers_df = spark.range(-20_000, 20_000).select(
        explode(candidates).alias("number")
    )
    actual = measures.round_half_up(col("number"), decimals)
    expected = F.round("number", decimals)
    assert (
        numbers_df.where(
            ~actual.cast("string").eqNullSafe(expected.cast("string"))
        ).take(3)
        == []
    )


def test_parse_json_document_requires_exactly_one_valid_json_value(spark):
    # Synthetic malformed response bodies.
    malformed = [
        None,
        "",
        "[1",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1][2]",
        "['1']",
        "[NaN]",
        "<html>",
    ]
    bodies = [" [1]\n", *malformed]
    parsed = evaluate(
        spark, lambda body: documents.parse_json_document(body, "array<string>"), bodies
    )
    assert parsed == [["1"], *[None] * len(malformed)]


CSV_FIELDS = st.text(alphabet='ab ,"\n\ré', max_size=6)
CSV_FILES = st.tuples(
    st.lists(st.lists(CSV_FIELDS, min_size=1, max_size=4), max_size=5),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["", "\N{BYTE ORDER MARK}"]),
)


def parse_csv(body):
    def parse_record(record):
        return transform(documents.split_csv_fields(record), documents.csv_value)

    return transform(documents.split_csv_records(body), parse_record)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(CSV_FILES, min_size=10, max_size=20))
def test_csv_parser_round_trips_standard_library_output(spark, files):
    bodies = []
    for rows, quoting, line_terminator, bom in files:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            rows
        )
        bodies.append(bom + buffer.getvalue())
    assert evaluate(spark, parse_csv, bodies) == [rows for rows, *_ in files]


def test_csv_parser_handles_unescaped_quotes_and_long_fields(spark):
    long_field = 'x"\n' * 50_000
    bodies = ['a,5" pipe\nb,c', '"' + long_field.replace('"', '""') + '",end']
    expected = [[["a", '5" pipe'], ["b", "c"]], [[long_field, "end"]]]
    assert evaluate(spark, parse_csv, bodies) == expected
