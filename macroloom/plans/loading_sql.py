"""Reference DuckDB SQL for the jobs that publish and update the store."""

from macroloom.plans.extracts_sql import CPI_EXTRACT
from macroloom.plans.terms_sql import CURRENT_VERSIONS, NEWEST_FIRST, VERSIONS, rebased

INDICATOR_LABEL = """CASE indicator_type
    WHEN 'cpi' THEN 'CPI' WHEN 'food_cpi' THEN 'Food CPI'
    WHEN 'housing_price_index' THEN 'Housing Price Index' WHEN 'monthly_wage' THEN 'Monthly Wage'
END"""

STORE_PUBLISH = f"""
SELECT country_code, country_name, year, value, indicator_type, {INDICATOR_LABEL} AS indicator_label
FROM observations WHERE value IS NOT NULL"""

STAGED_ROW_VALIDATION = """
SELECT revision_id, failed = '' AS valid, failed
FROM (
    SELECT DISTINCT revision_id, concat_ws(',',
        CASE WHEN country_code IS NULL OR length(country_code) <> 3 THEN 'country_code' END,
        CASE WHEN year IS NULL THEN 'year' END,
        CASE WHEN value IS NULL THEN 'value' END,
        CASE WHEN indicator_type IS NULL THEN 'indicator_type' END,
        CASE WHEN source IS NULL THEN 'source' END) AS failed
    FROM revisions)"""

REVISION_UPSERT = f"""
SELECT v.* EXCLUDE (revision_id),
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN o.value IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM ({CURRENT_VERSIONS}) v LEFT JOIN observations o USING (country_code, year, indicator_type)"""

INCREMENTAL_REBASE = f"""
SELECT country_code, indicator_type, year, o.value AS old_value, n.value,
       o.value_rebased AS old_rebased, n.value_rebased
FROM ({rebased(f"({CURRENT_VERSIONS})")}) n
LEFT JOIN ({rebased("observations")}) o USING (country_code, indicator_type, year)
LEFT JOIN (
    SELECT country_code, indicator_type, value AS old_base FROM observations WHERE year = 2016
) USING (country_code, indicator_type)
WHERE n.value IS DISTINCT FROM o.value OR n.base IS DISTINCT FROM old_base"""

CPI_REFRESH = f"""
SELECT country_code, year, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed'
            WHEN o.value = n.value THEN 'same' ELSE 'revised' END AS outcome
FROM (FROM observations WHERE indicator_type = 'cpi') o
FULL JOIN (FROM ({CPI_EXTRACT}) WHERE length(country_code) = 3) n USING (country_code, year)"""

REVISION_HISTORY = f"""
WITH instants AS (
    FROM ({VERSIONS})
    QUALIFY row_number() OVER (
        PARTITION BY country_code, year, indicator_type, ingested_at {NEWEST_FIRST}) = 1
), changes AS (
    FROM instants
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY country_code, year, indicator_type ORDER BY ingested_at)
)
SELECT country_code, year, indicator_type, (row_number() OVER figure)::INT AS version_no, value,
       ingested_at AS valid_from, lead(ingested_at) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY country_code, year, indicator_type ORDER BY ingested_at)"""
