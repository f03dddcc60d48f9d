"""Reference DuckDB SQL for the full ETL and its run report."""

from macroloom.plans.dashboard_sql import chart_points
from macroloom.plans.extracts_sql import (
    CPI_EXTRACT,
    FOOD_CPI_ANNUAL,
    FX_EXTRACT,
    HOUSING_EXTRACT,
    MONTHLY_WAGE_MERGE,
)
from macroloom.plans.terms_sql import to_usd, convert_rates_to_euros, rebased, restated


def correction_ctes(source_table: str) -> str:
    """Build the ``valued`` and ``published`` CTEs from ``source_table`` and ``landed_rates``."""
    return f"""valued AS (
    SELECT country_code, u.country_name, year, rounded_amount AS value, indicator_type, source,
           ingested_at, {to_usd("rounded_amount", "rate")} AS value_usd,
           indicator_type = 'monthly_wage'
               AND count(*) OVER (PARTITION BY country_code, indicator_type) < 3 AS sparse
    FROM ({restated(source_table)}) u LEFT JOIN ({convert_rates_to_euros("landed_rates")}) USING (country_code, year)
), published AS (
    SELECT country_code, country_name, year, value, value_rebased, value_usd, indicator_type,
           source, ingested_at
    FROM ({rebased("(FROM valued WHERE NOT sparse)")})
)"""


DECODED = f"""
WITH feeds AS (
    SELECT country_code, country_name, year, value, 'cpi' AS indicator_type, 'worldbank' AS source
    FROM ({CPI_EXTRACT})
    UNION ALL
    SELECT country_code, country_name, year, value, 'food_cpi', 'faostat' FROM ({FOOD_CPI_ANNUAL})
    UNION ALL
    SELECT country_code, '', year, value, 'monthly_wage', 'ilostat' FROM ({MONTHLY_WAGE_MERGE})
    UNION ALL
    SELECT country_code, country_name, year, value, 'housing_price_index', 'bis'
    FROM ({HOUSING_EXTRACT})
), unified AS (
    SELECT feeds.* REPLACE (coalesce(nullif(country_name, ''), name, '') AS country_name)
    FROM feeds LEFT JOIN country_codes ON scheme = 'iso3' AND code = country_code
    WHERE length(country_code) = 3
), landed_rates AS ({FX_EXTRACT}
), dated AS (SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingested_at FROM unified)"""

_STAGES = f"{DECODED}, {correction_ctes('dated')}"

UNIFIED_FEEDS = f"{_STAGES} SELECT * FROM unified"

INDICATOR_ETL = f"{_STAGES} SELECT * FROM published"

ETL_TO_DASHBOARD = f"{_STAGES} {chart_points('published')}"

ETL_RUN_REPORT = f"""{_STAGES}
SELECT 'cpi_rows' AS metric, count(*) AS amount FROM feeds WHERE source = 'worldbank'
UNION ALL SELECT 'food_rows', count(*) FROM feeds WHERE source = 'faostat'
UNION ALL SELECT 'wage_rows', count(*) FROM feeds WHERE source = 'ilostat'
UNION ALL SELECT 'housing_rows', count(*) FROM feeds WHERE source = 'bis'
UNION ALL SELECT 'fx_rows', count(*) FROM landed_rates
UNION ALL SELECT 'unified_rows', count(*) FROM unified
UNION ALL SELECT 'usd_rows', count(value_usd) FROM valued
UNION ALL SELECT 'sparse_countries', count(DISTINCT country_code) FROM valued WHERE sparse
UNION ALL SELECT 'sparse_rows', count(*) FROM valued WHERE sparse
UNION ALL SELECT 'published_rows', count(*) FROM published
UNION ALL SELECT 'countries', count(DISTINCT country_code) FROM published
UNION ALL SELECT 'indicators', count(DISTINCT indicator_type) FROM published
UNION ALL SELECT 'first_year', coalesce(min(year), 0) FROM published
UNION ALL SELECT 'last_year', coalesce(max(year), 0) FROM published
UNION ALL SELECT 'rows:' || indicator_type, count(*) FROM published GROUP BY indicator_type"""
