"""DuckDB reference query for the ETL restart job."""

from macroloom.plans.etl_sql import INDICATOR_ETL

ETL_RESTART = f"""
WITH published AS ({INDICATOR_ETL})
SELECT phase, indicator_type, count(*) AS row_count, count(DISTINCT country_code) AS countries,
       min(year) AS first_year, max(year) AS last_year
FROM (
    SELECT 'stopped' AS phase, indicator_type, country_code, year FROM observations
    UNION ALL
    SELECT unnest(['restarted', 'repeated']), indicator_type, country_code, year FROM published)
GROUP BY phase, indicator_type"""
