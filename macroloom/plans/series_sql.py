"""DuckDB reference queries for the series jobs."""

from macroloom.plans.terms_sql import FOOD_ROWS, index, rebased, restated

DROP_SPARSE_WAGES = """
SELECT country_code, year, indicator_type, value FROM observations
WHERE indicator_type <> 'monthly_wage' OR country_code IN (
    SELECT country_code FROM observations WHERE indicator_type = 'monthly_wage'
    GROUP BY country_code HAVING count(*) >= 3)"""

SPARSE_WAGE_SERIES = """
SELECT country_code, count(*) AS points, min(year) AS first_year, max(year) AS last_year
FROM observations WHERE indicator_type = 'monthly_wage' GROUP BY country_code HAVING count(*) < 3"""

REBASE_FIXED_YEAR = f"""
SELECT country_code, indicator_type, year, value, value_rebased FROM ({rebased("observations")})"""

REBASE_EARLIEST_YEAR = f"""
SELECT country_code, indicator_type, year, base_year, {index("value", "base")} AS index_value
FROM observations JOIN (
    SELECT country_code, indicator_type, min(year) AS base_year, arg_min(value, year) AS base
    FROM observations GROUP BY ALL
) USING (country_code, indicator_type)"""

SERIES_BY_COUNTRY = """
SELECT country_code, indicator_type, count(*)::INT AS point_count,
       list({year: year, value: value} ORDER BY year) AS points
FROM observations GROUP BY country_code, indicator_type"""

INDICATOR_PANEL = """
SELECT country_code, year,
       max(value) FILTER (indicator_type = 'cpi') AS cpi,
       max(value) FILTER (indicator_type = 'food_cpi') AS food_cpi,
       max(value) FILTER (indicator_type = 'monthly_wage') AS monthly_wage,
       max(value) FILTER (indicator_type = 'housing_price_index') AS housing_price_index,
       count(*)::INT AS indicator_count, max(exchange_rate) AS exchange_rate
FROM observations LEFT JOIN fx_rates USING (country_code, year)
WHERE indicator_type IN ('cpi', 'food_cpi', 'monthly_wage', 'housing_price_index')
GROUP BY country_code, year"""

ANNUAL_GROWTH = f"""
WITH amounts AS ({restated("observations")}), positive AS (FROM amounts WHERE amount > 0)
SELECT a.country_code, a.indicator_type, a.year, 100 * (a.amount / p.amount - 1) AS growth_pct,
       100 * (pow(a.amount / q.amount, 0.2) - 1) AS growth_5y_pct
FROM amounts a
LEFT JOIN positive p ON a.amount > 0 AND p.year = a.year - 1
 AND p.country_code = a.country_code AND p.indicator_type = a.indicator_type
LEFT JOIN positive q ON a.amount > 0 AND q.year = a.year - 5
 AND q.country_code = a.country_code AND q.indicator_type = a.indicator_type"""

GAP_INTERPOLATION = f"""
WITH amounts AS ({restated("observations")}
), years AS (
    SELECT country_code, indicator_type, unnest(range(min(year), max(year) + 1))::INT AS year
    FROM observations GROUP BY country_code, indicator_type
), filled AS (
    SELECT y.*,
           CASE WHEN b.year = y.year THEN b.amount
                ELSE b.amount + (a.amount - b.amount) * (y.year - b.year) / (a.year - b.year)
           END AS amount,
           b.year <> y.year AS interpolated
    FROM years y
    ASOF JOIN amounts b ON y.year >= b.year
     AND b.country_code = y.country_code AND b.indicator_type = y.indicator_type
    ASOF JOIN amounts a ON y.year <= a.year
     AND a.country_code = y.country_code AND a.indicator_type = y.indicator_type
)
SELECT f.*, f.amount / nullif(b.amount, 0) * 100 AS index_value
FROM filled f LEFT JOIN filled b
  ON b.country_code = f.country_code AND b.indicator_type = f.indicator_type AND b.year = 2016"""

SERIES_QUALITY = """
WITH runs AS (
    SELECT country_code, indicator_type, min(year) AS opens, max(year) AS closes,
           count(*)::INT AS size, bool_or(year = 2016 AND value <> 0) AS has_base
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_type ORDER BY year)
                  AS run
        FROM observations)
    GROUP BY country_code, indicator_type, run
), gaps AS (
    SELECT *, opens - 1 - lag(closes) OVER (
        PARTITION BY country_code, indicator_type ORDER BY opens
    ) AS gap
    FROM runs
)
SELECT country_code, indicator_type, sum(size)::INT AS points, min(opens) AS first_year,
       max(closes) AS last_year, (max(closes) - min(opens) + 1 - sum(size))::INT AS missing_years,
       coalesce(max(gap), 0) AS longest_gap, max(size) AS longest_run,
       first(opens ORDER BY size DESC, opens) AS run_start, bool_or(has_base) AS has_base
FROM gaps GROUP BY country_code, indicator_type"""

COVERAGE_BY_YEAR = f"""
SELECT indicator_type, year, count(*) AS countries, count(nullif(exchange_rate, 0)) AS with_usd,
       count(nullif(base, 0)) AS with_base, count(*) / max(ever) AS coverage,
       row_number() OVER (PARTITION BY indicator_type ORDER BY count(*) DESC, year) = 1 AS best_year
FROM ({rebased("observations")}) LEFT JOIN fx_rates USING (country_code, year)
JOIN (
    SELECT indicator_type, count(DISTINCT country_code) AS ever FROM observations GROUP BY ALL
) USING (indicator_type)
GROUP BY indicator_type, year"""

FOOD_MONTHLY_INFLATION = f"""
WITH months AS (
    SELECT ltrim(m49_code, '0') AS code, year, month, avg(value) AS price_index
    FROM ({FOOD_ROWS})
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND value > 0 AND code <> ''
    GROUP BY ALL
), looks_back AS (SELECT *, unnest(range(13)) AS back FROM months)
SELECT m.code AS m49_code, m.year, m.month, m.price_index,
       m.price_index / max(p.price_index) FILTER (back = 12) AS year_ratio,
       CASE count(*) FILTER (back < 12) WHEN 12 THEN avg(p.price_index) FILTER (back < 12) END
           AS trailing_mean
FROM looks_back m JOIN months p
  ON p.code = m.code AND p.year * 12 + p.month = m.year * 12 + m.month - back
GROUP BY m.code, m.year, m.month, m.price_index"""
