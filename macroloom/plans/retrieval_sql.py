"""DuckDB reference queries for the retrieval jobs."""

from macroloom.plans.extracts_sql import ANNUAL_VALUES
from macroloom.plans.terms_sql import (
    FOOD_ROWS,
    IN_RANGE,
    NEWEST_FIRST,
    VERSIONS,
    unquoted,
)

_FETCH_REQUESTS = """
SELECT DISTINCT request_id, requested_at, indicator_type, year_from, year_to,
       upper(code) AS country_code
FROM (SELECT *, unnest(codes) AS code FROM view_requests WHERE kind = 'fetch')
WHERE code IS NOT NULL"""

MULTI_COUNTRY_FETCH = f"""
SELECT request_id, f.country_code, count(year)::INT AS point_count,
       coalesce(list({{year: year, value: value}} ORDER BY year) FILTER (year IS NOT NULL), [])
           AS points
FROM ({_FETCH_REQUESTS}) f LEFT JOIN observations o
  ON o.country_code = f.country_code AND o.indicator_type = f.indicator_type AND {IN_RANGE}
GROUP BY request_id, f.country_code"""

FEED_FETCH = f"""
WITH asked AS (
    SELECT DISTINCT request_id, indicator_type, year_from, year_to, upper(code) AS country_code
    FROM (SELECT *, unnest(codes) AS code FROM feed_requests) WHERE code IS NOT NULL
)
SELECT request_id, asked.country_code, year, value
FROM asked LEFT JOIN ({ANNUAL_VALUES}) f
  ON f.country_code = asked.country_code AND feed = indicator_type AND {IN_RANGE}"""

FETCH_AS_OF = f"""
SELECT request_id, country_code, year, value, ingested_at
FROM ({_FETCH_REQUESTS}) JOIN ({VERSIONS}) USING (country_code, indicator_type)
WHERE {IN_RANGE} AND ingested_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id, country_code, year {NEWEST_FIRST}) = 1"""

_RESOLVED_SEARCHES = f"""
WITH searches AS (
    SELECT request_id, nullif({unquoted("area_query")}, '') AS query
    FROM view_requests WHERE kind = 'search'
), matches AS (
    SELECT query, m49_code, CASE WHEN value IS NOT NULL THEN year END AS year,
           area_name, value, item AS indicator_name,
           CASE WHEN query IN (m49_code, area_code) THEN 'code' ELSE 'name' END AS matched_by
    FROM (SELECT DISTINCT query FROM searches) JOIN ({FOOD_ROWS})
      ON query IN (m49_code, area_code) OR contains(lower(area), lower(query))
    WHERE m49_code <> ''
), best AS (
    SELECT query, matched_by, m49_code, count(year) AS records, min(year) AS first_year,
           max(year) AS last_year
    FROM matches GROUP BY query, matched_by, m49_code
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY matched_by, count(*) DESC, m49_code) = 1
)"""

FOOD_AREA_SEARCH = f"""{_RESOLVED_SEARCHES}
SELECT request_id, coalesce(matched_by, 'none') AS matched_by, m49_code,
       coalesce(records, 0) AS records, first_year, last_year
FROM searches LEFT JOIN best USING (query)"""

FOOD_AREA_RECORDS = f"""{_RESOLVED_SEARCHES}
SELECT request_id, coalesce(matched_by, 'none') AS matched_by, m49_code, area_name, year, value,
       indicator_name
FROM searches LEFT JOIN best USING (query)
LEFT JOIN (FROM matches WHERE year IS NOT NULL) USING (query, matched_by, m49_code)"""
