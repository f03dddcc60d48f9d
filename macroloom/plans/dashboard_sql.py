"""Reference DuckDB SQL for the dashboard jobs."""

from macroloom.plans.loading_sql import INDICATOR_LABEL
from macroloom.plans.terms_sql import IN_RANGE, to_usd, index

_USD_SERIES = f"""
SELECT o.*, {to_usd("value", "exchange_rate")} AS value_usd
FROM observations o LEFT JOIN fx_rates USING (country_code, year)"""

_COMPARE_REQUESTS = """
SELECT *, unnest(list_distinct(codes)) AS country_code
FROM view_requests WHERE kind = 'compare' AND len(list_distinct(codes)) <= 8"""

_COUNTRY_ROWS = f"""
SELECT request_id, year_from, year_to, usd, v.*
FROM view_requests JOIN ({_USD_SERIES}) v ON kind = 'country' AND country_code = codes[1]"""

_COMPARED_ROWS = f"""
SELECT request_id, year_from, year_to, usd, v.*
FROM ({_COMPARE_REQUESTS}) JOIN ({_USD_SERIES}) v USING (country_code, indicator_type)"""

_WITH_MEASURE = """
SELECT *, CASE measure WHEN 'usd' THEN value_usd ELSE value END AS amount
FROM (
    SELECT *, CASE WHEN usd AND count(value_usd) OVER (PARTITION BY request_id) > 0
                   THEN 'usd' ELSE 'local' END AS measure
    FROM visible)
WHERE amount IS NOT NULL"""

DASHBOARD_OVERVIEW = f"""
SELECT 'total' AS scope, '' AS indicator_type, '' AS label, count(*) AS records,
       count(DISTINCT country_code) AS countries, coalesce(min(year), 0) AS first_year,
       coalesce(max(year), 0) AS last_year
FROM observations
UNION ALL
SELECT 'indicator', indicator_type, coalesce({INDICATOR_LABEL}, indicator_type), count(*),
       count(DISTINCT country_code), min(year), max(year)
FROM observations GROUP BY indicator_type"""

COUNTRY_VIEW = f"""
WITH visible AS (FROM ({_COUNTRY_ROWS}) WHERE {IN_RANGE}
), measured AS ({_WITH_MEASURE}
), bases AS (
    SELECT request_id, max(first_year) AS base_year
    FROM (SELECT request_id, indicator_type, min(year) AS first_year FROM measured GROUP BY ALL)
    GROUP BY request_id
)
SELECT m.request_id, m.country_code, m.indicator_type, m.year, m.measure, base_year,
       {index("m.amount", "b.amount")} AS index_value
FROM measured m JOIN bases USING (request_id)
LEFT JOIN measured b
  ON b.request_id = m.request_id AND b.indicator_type = m.indicator_type AND b.year = base_year"""

COUNTRY_VIEW_OWN_BASE = f"""
WITH visible AS (FROM ({_COUNTRY_ROWS}) WHERE {IN_RANGE}), measured AS ({_WITH_MEASURE})
SELECT request_id, country_code, indicator_type, year, measure, base_year,
       {index("amount", "base")} AS index_value
FROM measured JOIN (
    SELECT request_id, indicator_type, min(year) AS base_year, arg_min(amount, year) AS base
    FROM measured GROUP BY ALL
) USING (request_id, indicator_type)"""

COMPARE_VIEW = f"""
WITH visible AS (FROM ({_COMPARED_ROWS}) WHERE {IN_RANGE}
), measured AS ({_WITH_MEASURE}
), bases AS (
    SELECT request_id, min(year) AS base_year
    FROM (SELECT request_id, year, count(*) AS countries FROM visible GROUP BY ALL)
    JOIN (SELECT request_id, count(DISTINCT country_code) AS countries FROM visible GROUP BY ALL)
    USING (request_id, countries)
    GROUP BY request_id
)
SELECT m.request_id, m.country_code,
       m.country_code || ' — ' || coalesce(m.country_name, '') AS country_label,
       m.year, m.measure, base_year, {index("m.amount", "b.amount")} AS index_value
FROM measured m LEFT JOIN bases USING (request_id)
LEFT JOIN measured b
  ON b.request_id = m.request_id AND b.country_code = m.country_code AND b.year = base_year"""

COUNTRY_VIEWS_PRECOMPUTED = f"""
WITH measured AS (
    SELECT country_code, 'local' AS measure, indicator_type, year, value AS amount FROM observations
    UNION ALL
    SELECT country_code, 'usd', indicator_type, year, value_usd
    FROM ({_USD_SERIES}) WHERE value_usd IS NOT NULL
), bases AS (
    SELECT country_code, measure, max(first_year) AS base_year
    FROM (
        SELECT country_code, measure, indicator_type, min(year) AS first_year
        FROM measured GROUP BY ALL)
    GROUP BY country_code, measure
)
SELECT m.country_code, m.measure, m.indicator_type, m.year, base_year,
       {index("m.amount", "b.amount")} AS index_value
FROM measured m JOIN bases USING (country_code, measure)
LEFT JOIN measured b ON b.country_code = m.country_code AND b.measure = m.measure
 AND b.indicator_type = m.indicator_type AND b.year = base_year"""

VIEW_CONTROLS = f"""
SELECT request_id,
       CASE WHEN kind = 'compare' AND len(list_distinct(codes)) > 8 THEN 'too_many'
            WHEN min_year IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       min_year, max_year, coalesce(visible, 0) AS visible_rows, coalesce(priced, 0) > 0 AS has_usd
FROM view_requests LEFT JOIN (
    SELECT request_id, min(year) AS min_year, max(year) AS max_year,
           count(*) FILTER ({IN_RANGE}) AS visible, count(value_usd) FILTER ({IN_RANGE}) AS priced
    FROM ({_COUNTRY_ROWS} UNION ALL BY NAME {_COMPARED_ROWS}) GROUP BY request_id
) USING (request_id)
WHERE kind IN ('country', 'compare')"""

COUNTRY_OPTIONS = """
SELECT country_code, name AS country_name, country_code || ' — ' || name AS country_label,
       indicators, row_number() OVER (ORDER BY country_code) AS place
FROM (
    SELECT country_code, coalesce(min(nullif(country_name, '')), '') AS name,
           string_agg(DISTINCT indicator_type, ',' ORDER BY indicator_type) AS indicators
    FROM observations GROUP BY country_code)"""

INDICATOR_OPTIONS = f"""
SELECT indicator_type, label, countries FROM ({DASHBOARD_OVERVIEW}) WHERE scope = 'indicator'
ORDER BY indicator_type"""

MISSING_SELECTION = f"""
SELECT request_id, country_code, coalesce(country_label, country_code || ' — ') AS country_label,
       (row_number() OVER (PARTITION BY request_id ORDER BY country_code))::INT AS place
FROM ({_COMPARE_REQUESTS}) ANTI JOIN observations USING (country_code, indicator_type)
LEFT JOIN ({COUNTRY_OPTIONS}) USING (country_code)"""


def chart_points(source_table: str) -> str:
    """Return SQL for country and comparison chart points from a table with ``value_usd``."""
    return f"""FROM (
WITH visible AS (
    SELECT request_id, kind, usd, s.* FROM view_requests
    JOIN {source_table} s ON kind = 'country' AND country_code = codes[1] WHERE {IN_RANGE}
    UNION ALL
    SELECT request_id, kind, usd, s.* FROM ({_COMPARE_REQUESTS})
    JOIN {source_table} s USING (country_code, indicator_type) WHERE {IN_RANGE}
), measured AS ({_WITH_MEASURE}
), bases AS (
    SELECT request_id, max(first_year) AS base_year
    FROM (SELECT request_id, indicator_type, min(year) AS first_year
          FROM measured WHERE kind = 'country' GROUP BY ALL)
    GROUP BY request_id
    UNION ALL
    SELECT request_id, min(year)
    FROM (SELECT request_id, year, count(*) AS countries
          FROM visible WHERE kind = 'compare' GROUP BY ALL)
    JOIN (SELECT request_id, count(DISTINCT country_code) AS countries FROM visible GROUP BY ALL)
    USING (request_id, countries)
    GROUP BY request_id
)
SELECT m.request_id, m.kind, m.country_code, m.country_name, m.indicator_type, m.year, m.measure,
       m.amount, base_year, {index("m.amount", "b.amount")} AS index_value
FROM measured m LEFT JOIN bases USING (request_id)
LEFT JOIN measured b
  ON b.request_id = m.request_id AND b.country_code = m.country_code
 AND b.indicator_type = m.indicator_type AND b.year = base_year)"""
