"""DuckDB SQL for the expected output of the revision streams after all input is processed."""

from macroloom.plans.terms_sql import (
    CURRENT_VERSIONS,
    IS_VALID,
    NEWEST_FIRST,
    VALID_REVISIONS,
    to_usd,
    convert_rates_to_euros,
    rebased,
    restated,
)

STREAM_REVISION_UPSERT = (
    f"SELECT * EXCLUDE (revision_id), revision_id FROM ({CURRENT_VERSIONS})"
)

STREAM_USD_CONVERSION = f"""
SELECT revision_id, country_code, year, indicator_type, rounded_amount AS value,
       {to_usd("rounded_amount", "rate")} AS value_usd
FROM ({restated(f"({VALID_REVISIONS})")})
LEFT JOIN ({convert_rates_to_euros("fx_rates")}) USING (country_code, year)"""

_WINNING_REVISIONS = f"""
FROM ({VALID_REVISIONS})
QUALIFY row_number() OVER (PARTITION BY country_code, year, indicator_type {NEWEST_FIRST}) = 1"""

STREAM_REBASE = f"""
SELECT country_code, indicator_type, year, value, value_rebased
FROM ({rebased(f"({_WINNING_REVISIONS})")})"""

STREAM_LOAD_MONITOR = f"""
SELECT to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AS day_start,
       coalesce(source, '') AS source, count(*) AS revision_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(DISTINCT country_code) FILTER (is_valid) AS countries,
       min(year) FILTER (is_valid) AS first_year, max(year) FILTER (is_valid) AS last_year
FROM (SELECT DISTINCT *, {IS_VALID} AS is_valid FROM revisions)
GROUP BY 1, 2"""
