"""Reference DuckDB SQL for the incremental ETL: a full recompute over the revised values."""

from macroloom.plans.etl_sql import DECODED, correction_ctes
from macroloom.plans.terms_sql import NEWEST_FIRST, VALID_REVISIONS

ETL_INCREMENTAL = f"""{DECODED}, winners AS (
    SELECT r.* REPLACE (coalesce(nullif(country_name, ''), name, '') AS country_name)
    FROM ({VALID_REVISIONS}) r LEFT JOIN country_codes ON scheme = 'iso3' AND code = country_code
    QUALIFY row_number() OVER (PARTITION BY country_code, year, indicator_type {NEWEST_FIRST}) = 1
), merged AS (
    FROM winners
    UNION ALL BY NAME FROM dated ANTI JOIN winners USING (country_code, year, indicator_type)
), {correction_ctes("merged")}
SELECT * FROM published"""
