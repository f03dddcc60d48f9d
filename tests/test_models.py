"""Test that the ML jobs outperform naive baselines on held-out rows, without data leakage."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import mean, median

import pytest

from macroloom.plans import models
from macroloom.plans.terms_sql import WAGES
from macroloom.reporting import Tally
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    run_sql,
    series,
    read_table_rows,
)


def read_positive_values(data_dir, indicator: str) -> dict[tuple, float]:
    return {
        (row["country_code"], row["year"]): row["value"]
        for row in read_table_rows(data_dir, "observations")
        if row["indicator_type"] == indicator and row["value"] > 0
    }


def scale_matching_rows(rows: list[dict], predicate) -> list[dict]:
    return [
        row | {"value": row["value"] * 3} if predicate(row) else row for row in rows
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_naive_baseline(spark, sample, folder):
    prices = read_positive_values(sample(folder), "cpi")
    inflation = {
        (code, year): math.log(price / prices[code, year - 1])
        for (code, year), price in prices.items()
        if (code, year - 1) in prices
    }
    with Tally() as tally:
        result = models.inflation_forecast(spark, sample(folder))

    expected = [
        (code, year + 1, inflation.get((code, year + 1)), rate)
        for (code, year), rate in sorted(inflation.items())
        if year >= 2018
    ]
    assert_rows(result, expected, "country_code", "year", "actual", "naive")
    rows = collect_sorted_rows(result, "predicted", "actual", "naive")
    assert all(math.isfinite(predicted) for predicted, _, _ in rows)
    test_rows = [row for row in rows if row[1] is not None]
    mae = mean(abs(predicted - actual) for predicted, actual, _ in test_rows)
    naive_mae = mean(abs(naive - actual) for _, actual, naive in test_rows)
    assert mae < 0.9 * naive_mae
    assert tally.read()["inflation forecast"] == pytest.approx(
        {"test_rows": len(test_rows), "error": mae, "naive_error": naive_mae}
    )


def test_forecast_has_no_lookahead_leakage(spark, sample, tables):
    observations = read_table_rows(sample("sf0.001"), "observations")
    perturbed_dir = tables(
        observations=scale_matching_rows(observations, lambda row: row["year"] >= 2019)
    )
    original_df, perturbed_df = (
        models.inflation_forecast(spark, data_dir).where("year = 2019").drop("actual")
        for data_dir in (sample("sf0.001"), perturbed_dir)
    )
    assert_rows(perturbed_df, collect_sorted_rows(original_df))


def test_forecast_falls_back_to_previous_year_without_history(spark, tables):
    data_dir = tables(observations=series("AAA", "cpi", {2020: 1, 2021: 2, 2022: 0}))
    rate = math.log(2)
    assert_rows(
        models.inflation_forecast(spark, data_dir), [("AAA", 2022, rate, None, rate)]
    )


def test_forecast_is_zero_for_constant_prices(spark, tables):
    data_dir = tables(
        observations=series("AAA", "cpi", dict.fromkeys(range(2010, 2019), 5))
    )
    assert_rows(models.inflation_forecast(spark, data_dir), [("AAA", 2019, 0, None, 0)])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_imputation_outperforms_nearest_year_baseline(spark, sample, folder):
    sql = f"SELECT country_code, year, wage FROM ({WAGES}) WHERE wage > 0"
    wages = {
        (code, year): wage
        for code, year, wage in collect_sorted_rows(run_sql(sql, sample(folder)))
    }
    roles = {
        key: "missing" if key not in wages else "train" if key[1] % 5 else "test"
        for key in sorted(read_positive_values(sample(folder), "cpi"))
    }
    train_years = defaultdict(list)
    for (code, year), role in roles.items():
        if role == "train":
            train_years[code].append(year)
    with Tally() as tally:
        result = models.wage_imputation(spark, sample(folder))

    expected = [
        (*key, role, wages.get(key))
        for key, role in roles.items()
        if len(train_years[key[0]]) >= 3
    ]
    assert_rows(result.drop("predicted"), expected)
    errors, baseline_errors = [], []
    for code, year, role, actual, predicted in collect_sorted_rows(result):
        assert 0 < predicted < math.inf
        if role == "test":
            nearest_year = min(
                train_years[code], key=lambda train_year: abs(train_year - year)
            )
            errors.append(abs(math.log(predicted / actual)))
            baseline_errors.append(abs(math.log(wages[code, nearest_year] / actual)))
    assert median(errors) <= 0.3 * median(baseline_errors)
    assert tally.read()["wage imputation"] == pytest.approx(
        {
            "test_rows": len(errors),
            "error": median(errors),
            "copy_error": median(baseline_errors),
        },
        rel=0.02,
    )


def test_imputation_does_not_leak_held_out_wages(spark, sample, tables):
    data_dir = sample("sf0.001")
    perturbed_dir = tables(
        observations=scale_matching_rows(
            read_table_rows(data_dir, "observations"),
            lambda row: row["indicator_type"] == "monthly_wage"
            and row["year"] % 5 == 0,
        ),
        currency_history=read_table_rows(data_dir, "currency_history"),
    )
    original_df = models.wage_imputation(spark, data_dir).drop("actual")
    assert_rows(
        models.wage_imputation(spark, perturbed_dir).drop("actual"),
        collect_sorted_rows(original_df),
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_classifier_achieves_high_auc_on_listed_redenominations(spark, sample, folder):
    switch_years = {
        row["country_code"]: [event["switch_year"] for event in row["events"] or []]
        for row in read_table_rows(sample(folder), "currency_history")
    }
    keys = sorted(read_positive_values(sample(folder), "monthly_wage"))
    expected = [
        (
            *(code, year, prev_year, "test" if year % 2 else "train"),
            any(
                prev_year < switch_year <= year
                for switch_year in switch_years.get(code, [])
            ),
        )
        for (prev_code, prev_year), (code, year) in pairwise(keys)
        if prev_code == code
    ]
    with Tally() as tally:
        result = models.redenomination_classifier(spark, sample(folder))

    assert_rows(result.drop("score"), expected)
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(result, "score"))
    test_rows = collect_sorted_rows(result.where("role = 'test'"), "listed", "score")
    positives, negatives = (
        [score for label, score in test_rows if label == target]
        for target in (True, False)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.98
    assert tally.read()["redenomination classifier"]["auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_classifier_does_not_leak_test_labels(spark, sample, tables):
    data_dir = sample("sf0.01")
    original_df = models.redenomination_classifier(spark, data_dir)
    test_intervals = collect_sorted_rows(
        original_df.where("role = 'test'"), "country_code", "previous_year", "year"
    )
    test_keys = {
        (code, year)
        for code, start, end in test_intervals
        for year in range(start + 1, end + 1)
    }
    history = read_table_rows(data_dir, "currency_history")
    for row in history:
        events = row["events"] or []
        row["events"] = [
            e
            for e in events
            if (row["country_code"], e["switch_year"]) not in test_keys
        ]
    perturbed_dir = tables(
        observations=read_table_rows(data_dir, "observations"), currency_history=history
    )
    perturbed_df = models.redenomination_classifier(spark, perturbed_dir)
    assert_rows(
        perturbed_df.drop("listed"), collect_sorted_rows(original_df.drop("listed"))
    )


def test_classifier_returns_constant_score_without_positive_labels(spark, tables):
    observations = series("AAA", "monthly_wage", {2001: 5, 2002: 6, 2003: -1, 2005: 7})
    assert_rows(
        models.redenomination_classifier(spark, tables(observations=observations)),
        [
            ("AAA", 2002, 2001, "train", False, 1 / 3),
            ("AAA", 2005, 2002, "test", False, 1 / 3),
        ],
    )
