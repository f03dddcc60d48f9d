"""Test nearest neighbours, clustering, currency blocs and fixed effects against brute-force NumPy."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from macroloom.operators.components import find_connected_components
from macroloom.operators.effects import fit_year_effects
from macroloom.operators.neighbours import find_nearest_neighbours
from macroloom.plans import patterns
from macroloom.plans.terms_sql import DOLLAR_WAGES, SECTOR_RECORDS
from macroloom.reporting import Tally
from tests.support import (
    assert_rows,
    rates,
    collect_sorted_rows,
    run_sql,
    sector_row,
    series,
    settings,
    read_table_rows,
)

PATH_YEARS = range(2014, 2025)


def compute_inflation_paths(data_dir) -> dict[str, np.ndarray]:
    prices = defaultdict(dict)
    for row in read_table_rows(data_dir, "observations"):
        if (
            row["indicator_type"] == "cpi"
            and row["value"] > 0
            and row["year"] in PATH_YEARS
        ):
            prices[row["country_code"]][row["year"]] = row["value"]
    return {
        code: np.log(
            [cpi_by_year[year] / cpi_by_year[year - 1] for year in PATH_YEARS[1:]]
        )
        for code, cpi_by_year in prices.items()
        if len(cpi_by_year) == len(PATH_YEARS)
    }


def constant_inflation_series(code: str, factor: float) -> list[dict]:
    return series(code, "cpi", {year: factor ** (year - 2014) for year in PATH_YEARS})


def find_exact_neighbours(vectors: dict[str, np.ndarray], k: int) -> list[tuple]:
    ids = sorted(vectors)
    matrix = np.array([vectors[point_id] for point_id in ids])
    neighbours = []
    for point_id in ids:
        ranked = sorted(
            zip(np.linalg.norm(matrix - vectors[point_id], axis=1).tolist(), ids)
        )
        candidates = [
            (other_id, distance)
            for distance, other_id in ranked
            if other_id != point_id
        ]
        neighbours += [
            (point_id, rank, *pair) for rank, pair in enumerate(candidates[:k], start=1)
        ]
    return neighbours


def fit_least_squares_levels(rows: list[tuple]) -> dict[int, float]:
    """Fit year effects to (unit, year, value) rows, using the minimum-norm unit effects."""
    units, years = (sorted({row[index] for row in rows}) for index in (0, 1))
    unit_dummies = np.array(
        [[row[0] == unit for unit in units] for row in rows], dtype=float
    )
    year_dummies = np.array(
        [[row[1] == year for year in years] for row in rows], dtype=float
    )
    values = np.array([row[2] for row in rows])
    year_pinv = np.linalg.pinv(year_dummies)
    demeaned = unit_dummies - year_dummies @ (year_pinv @ unit_dummies)
    demeaned[np.abs(demeaned) < 1e-12] = 0
    unit_effects = np.linalg.lstsq(
        demeaned, values - year_dummies @ (year_pinv @ values), rcond=1e-9
    )[0]
    return dict(zip(years, year_pinv @ (values - unit_dummies @ unit_effects)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_similar_countries_match_exact_neighbours(spark, sample, folder):
    expected = find_exact_neighbours(compute_inflation_paths(sample(folder)), 7)
    assert_rows(patterns.similar_countries(spark, sample(folder)), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_approximate_neighbour_search_has_high_recall(spark, sample, folder):
    paths = compute_inflation_paths(sample(folder))
    kth_distances = {
        code: distance for code, _, _, distance in find_exact_neighbours(paths, 7)
    }
    rows = collect_sorted_rows(
        patterns.similar_countries(spark, sample(folder), reach=0.6)
    )

    assert [row[:2] for row in rows] == [
        (code, n) for code in sorted(paths) for n in range(1, 8)
    ]
    assert len({(code, peer) for code, _, peer, _ in rows if code != peer}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for code, _, peer, distance in rows:
        assert distance == pytest.approx(np.linalg.norm(paths[code] - paths[peer]))
    assert (
        np.mean(
            [distance <= kth_distances[code] + 1e-12 for code, _, _, distance in rows]
        )
        >= 0.95
    )


@pytest.mark.parametrize("count", [2048, 16_384, 131_072])
def test_neighbour_search_scales_with_bounded_visits_and_high_recall(
    spark, sample, monkeypatch, count
):
    monkeypatch.setattr("macroloom.operators.neighbours._LEVELS_PER_PASS", 4)
    rng = np.random.default_rng(1)
    sample_paths = list(compute_inflation_paths(sample("sf0.1")).values())
    paths = rng.choice(sample_paths, count) + rng.normal(0, 0.01, (count, 10))
    points = pa.table({"id": np.arange(count).astype(str), "vector": list(paths)})
    with Tally() as tally:
        neighbours_df = find_nearest_neighbours(
            spark.createDataFrame(points), 7, visits=patterns.PEER_CELLS
        )
    distances = (
        neighbours_df.toPandas()
        .astype({"id": int})
        .sort_values("id")["distance"]
        .to_numpy()
    )

    assert tally.read()["cell visits"]["rows"] <= patterns.PEER_CELLS * count
    kth_distances = [
        np.partition(np.linalg.norm(paths - path, axis=1), 7)[7] for path in paths[:200]
    ]
    assert (
        np.mean(distances.reshape(count, 7)[:200].T <= np.array(kth_distances) + 1e-12)
        >= 0.9
    )


@pytest.mark.parametrize("visits, cell_points", [(patterns.PEER_CELLS, 10), (1, 4)])
def test_finds_neighbours_outside_initial_cells(spark, visits, cell_points):
    matrix = np.random.default_rng(1).normal(size=(1000, 10))
    vectors = {f"p{i}": vector for i, vector in enumerate([*matrix, *matrix[:20]])}
    points_df = spark.createDataFrame(
        pa.table({"id": list(vectors), "vector": [*vectors.values()]})
    )
    neighbours_df = find_nearest_neighbours(
        points_df, 7, cell_points=cell_points, visits=visits
    )
    assert_rows(neighbours_df, find_exact_neighbours(vectors, 7))


def test_full_reach_is_exact_with_duplicates_dense_clusters_and_outliers(spark):
    rng = np.random.default_rng(1)
    matrix = np.concatenate(
        [
            rng.normal(size=(400, 10)),
            np.ones((300, 10)),
            2 + rng.normal(size=(150, 10)) * 1e-10,
            rng.normal(size=(5, 10)) * 1000,
        ]
    )
    vectors = {f"p{i}": vector for i, vector in enumerate(rng.permutation(matrix))}
    points_df = spark.createDataFrame(
        [(point_id, vector.tolist()) for point_id, vector in vectors.items()],
        "id string, vector array<double>",
    )
    assert_rows(
        find_nearest_neighbours(points_df, 7, cell_points=20),
        find_exact_neighbours(vectors, 7),
    )


def test_returns_all_other_countries_when_fewer_than_k(spark, tables):
    incomplete = constant_inflation_series("DDD", 2)[1:]
    complete = (
        constant_inflation_series("AAA", 2)
        + constant_inflation_series("BBB", 2)
        + constant_inflation_series("CCC", 4)
    )
    distance = math.log(2) * math.sqrt(10)
    assert_rows(
        patterns.similar_countries(spark, tables(observations=complete + incomplete)),
        [
            ("AAA", 1, "BBB", 0),
            ("AAA", 2, "CCC", distance),
            ("BBB", 1, "AAA", 0),
            ("BBB", 2, "CCC", distance),
            ("CCC", 1, "AAA", distance),
            ("CCC", 2, "BBB", distance),
        ],
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_converge_and_outperform_quantile_baseline(spark, sample, folder):
    paths = compute_inflation_paths(sample(folder))
    result = patterns.inflation_clusters(spark, sample(folder))
    codes, labels, distances = zip(*collect_sorted_rows(result))
    matrix, labels = np.array([paths[code] for code in codes]), np.array(labels)

    assert list(codes) == sorted(paths) and set(labels) == set(range(5))
    centroids = np.array([matrix[labels == label].mean(axis=0) for label in range(5)])
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(codes)), labels], abs=1e-12
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    groups = np.array_split(matrix[matrix.mean(axis=1).argsort()], 5)
    assert np.square(distances).sum() <= sum(
        ((g - g.mean(axis=0)) ** 2).sum() for g in groups
    )


def test_clusters_do_not_depend_on_row_order(spark, sample, tables):
    observations = read_table_rows(sample("sf0.01"), "observations")
    random.Random(2).shuffle(observations)
    expected = collect_sorted_rows(patterns.inflation_clusters(spark, sample("sf0.01")))
    assert_rows(
        patterns.inflation_clusters(spark, tables(observations=observations)), expected
    )


@pytest.mark.parametrize(("distinct", "clusters"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_duplicate_points_do_not_produce_empty_clusters(
    spark, tables, distinct, clusters
):
    factors = [1.03] * 20 + [1.1 + i / 10 for i in range(distinct - 1)]
    observations = [
        row
        for n, factor in enumerate(factors)
        for row in constant_inflation_series(f"C{n:02}", factor)
    ]
    result = patterns.inflation_clusters(spark, tables(observations=observations))
    assert {label for (label,) in collect_sorted_rows(result, "cluster_no")} == set(
        range(clusters)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handle_long_chains_and_large_hubs(spark, shuffled):
    chain = [f"c{i:03}" for i in range(200)]
    if shuffled:
        random.Random(3).shuffle(chain)
    links = [(node, i + offset) for i, node in enumerate(chain) for offset in (0, 1)]
    hub = [(f"h{i:03}", -1) for i in range(300)]
    links_df = spark.createDataFrame(
        [*links, *hub, ("alone", -2)], "node string, link int"
    )
    expected = [(node, "c000") for node in sorted(chain)[1:]] + [
        (n, "h000") for n, _ in hub[1:]
    ]
    assert_rows(find_connected_components(links_df, "node", ["link"]), expected)


def test_currency_bloc_requires_five_consecutive_matching_rate_changes(spark, tables):
    def constant_rates(code, years, rate=2.0):
        return rates(code, dict.fromkeys(years, rate))

    fx_rates = [
        *constant_rates("AAA", range(2000, 2006)),
        *constant_rates("BBB", range(2000, 2016), 7.0),
        *constant_rates("CCC", range(2010, 2016)),
        *constant_rates("DDD", range(2000, 2005)),
        *constant_rates("EEE", [2000, 2001, 2002, 2004, 2005, 2006, 2007]),
        *constant_rates("FFF", range(2000, 2010), 0.0),
    ]
    assert_rows(
        patterns.currency_blocs(spark, tables(fx_rates=fx_rates)),
        [(code, "AAA", 3) for code in ("AAA", "BBB", "CCC")]
        + [(code, code, 1) for code in ("DDD", "EEE", "FFF")],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spliced_wages_match_least_squares_fit(spark, sample, folder):
    sql = f"""
        SELECT country_code, source, year, ln(wage) FROM ({SECTOR_RECORDS})
        WHERE sex = 'SEX_T' AND classif1 = 'ECO_SECTOR_TOTAL' AND classif2 = 'CUR_TYPE_LCU'
          AND source <> '' AND wage > 0"""
    rows_by_country = defaultdict(list)
    for code, *row in collect_sorted_rows(run_sql(sql, sample(folder))):
        rows_by_country[code].append(row)
    expected = [
        (code, year, math.exp(level), len({row[0] for row in rows if row[1] == year}))
        for code, rows in rows_by_country.items()
        for year, level in fit_least_squares_levels(rows).items()
    ]
    assert_rows(patterns.survey_splicing(spark, sample(folder)), expected)


def test_new_survey_does_not_cause_level_shift(spark, tables):
    surveys = {
        "low": {2000: 100, 2001: 100},
        "high": {2001: 400, 2002: 400},
        "apart": {2010: 7},
    }
    rows = [
        sector_row("AAA", str(year), str(wage), source=name)
        for name, wages in surveys.items()
        for year, wage in wages.items()
    ]
    invalid_rows = [
        sector_row("AAA", "2000", "0"),
        sector_row("AAA", "2000", "5", source=None),
    ]
    assert_rows(
        patterns.survey_splicing(spark, tables(wage_sectors=rows + invalid_rows)),
        [
            ("AAA", 2000, 200, 1),
            ("AAA", 2001, 200, 2),
            ("AAA", 2002, 200, 1),
            ("AAA", 2010, 7, 1),
        ],
    )


def test_year_effects_match_least_squares_across_partitions_and_arrow_batches(spark):
    rng = random.Random(4)
    units = [f"u{rng.randrange(150)}" for _ in range(600)]
    rows = [(unit, rng.randrange(30), rng.random()) for unit in units]
    df = spark.createDataFrame(rows, "unit string, year int, value double")
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with settings(spark, small_batch_conf):
        levels_df = fit_year_effects(df.selectExpr("'one' AS panel", "*"))
        assert_rows(
            levels_df, list(fit_least_squares_levels(rows).items()), "year", "level"
        )


def test_world_trend_matches_least_squares_fit(spark, sample):
    sql = f"SELECT country_code, year, ln(wage_usd) FROM ({DOLLAR_WAGES})"
    rows = collect_sorted_rows(run_sql(sql, sample("sf0.01")))
    levels = fit_least_squares_levels(rows)
    expected = [
        (
            year,
            sum(row[1] == year for row in rows),
            100 * math.exp(level - levels[2016]),
        )
        for year, level in levels.items()
    ]
    assert_rows(patterns.world_wage_trend(spark, sample("sf0.01")), expected)


def test_world_trend_index_is_null_for_years_disconnected_from_base_year(spark, tables):
    wages = {
        "AAA": {2016: 1, 2017: 2},
        "BBB": {2017: 50, 2018: 150},
        "CCC": {1990: 5, 1991: 6},
    }
    data_dir = tables(
        observations=[
            row for code in wages for row in series(code, "monthly_wage", wages[code])
        ],
        fx_rates=[
            row
            for c, years in wages.items()
            for row in rates(c, dict.fromkeys(years, 1))
        ],
    )
    assert_rows(
        patterns.world_wage_trend(spark, data_dir),
        [
            (1990, 1, None),
            (1991, 1, None),
            (2016, 1, 100),
            (2017, 2, 200),
            (2018, 1, 600),
        ],
    )


def test_elasticity_statistics_are_null_for_zero_variance(spark, tables):
    def make_observations(code, prices, wages):
        levels = {"cpi": prices, "monthly_wage": wages}
        by_year = {
            name: dict(enumerate(values, 2000)) for name, values in levels.items()
        }
        return [
            row
            for name, values in by_year.items()
            for row in series(code, name, values)
        ]

    observations = [
        *make_observations("AAA", [1, 2, 8, 64], [1, 4, 64, 4096]),
        *make_observations("BBB", [1, 2, 4, 8], [1, 4, 64, 4096]),
        *make_observations("CCC", [1, 2, 8, 64], [5, 5, 5, 5]),
        *make_observations("DDD", [1, 2, 8, 0], [1, 2, 3, 4]),
        *make_observations("EEE", [100, 110, 121, 133.1, 146.41], [1, 2, 3, 4, 5]),
        *make_observations("FFF", [1, 2, 3, 4, 5], [100, 110, 121, 133.1, 146.41]),
    ]
    assert_rows(
        patterns.wage_price_elasticity(spark, tables(observations=observations)),
        [
            *(
                ("AAA", 3, 2, 0, 1),
                ("BBB", 3, None, None, None),
                ("CCC", 3, 0, 0, None),
            ),
            *(("EEE", 4, None, None, None), ("FFF", 4, 0, math.log(1.1), None)),
        ],
    )
