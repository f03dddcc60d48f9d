"""DuckDB reference queries for the audit jobs."""

from macroloom.plans.etl_sql import UNIFIED_FEEDS
from macroloom.plans.extracts_sql import (
    DOCUMENTS,
    WAGE_PRIMARY_EXTRACT,
    WAGE_SECTOR_EXTRACT,
)
from macroloom.plans.terms_sql import (
    FOOD_ROWS,
    HOUSE_ROWS,
    SECTOR_ROWS,
    trimmed,
    unquoted,
)

KEY_VIOLATIONS = """
SELECT country_code, year, indicator_type, count(*) AS row_count,
       count(DISTINCT revision_id) AS revision_count, count(DISTINCT value) AS value_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM revisions GROUP BY country_code, year, indicator_type HAVING count(*) > 1"""

FEED_REJECTS = f"""
WITH in_scope AS (
    SELECT 'food_prices' AS feed, value, year, m49_code <> '' AND ltrim(m49_code, '0') IN (
               SELECT ltrim(code, '0') FROM country_codes WHERE scheme = 'm49' AND code <> ''
           ) AS has_area
    FROM ({FOOD_ROWS})
    UNION ALL
    SELECT 'wage_sectors', wage, year, country_code <> '' FROM ({SECTOR_ROWS})
    WHERE classif1 = 'ECO_SECTOR_TOTAL' AND classif2 = 'CUR_TYPE_LCU'
      AND sex IN ('SEX_T', 'SEX_M', 'SEX_F')
    UNION ALL
    SELECT 'house_prices', value, CASE WHEN year BETWEEN 1980 AND 2027 THEN year END,
           area_code IN (SELECT code FROM country_codes WHERE scheme = 'iso2')
    FROM ({HOUSE_ROWS})
), sizes AS (
    SELECT 'food_prices' AS feed, count(*) AS size FROM food_prices
    UNION ALL SELECT 'wage_sectors', count(*) FROM wage_sectors
    UNION ALL SELECT 'house_prices', count(*) FROM house_prices
), counts AS (
    SELECT feed, CASE WHEN value IS NULL THEN 'bad_value' WHEN year IS NULL THEN 'bad_year'
                      WHEN has_area THEN 'kept' ELSE 'bad_area' END AS outcome,
           count(*) AS row_count
    FROM in_scope GROUP BY ALL
    UNION ALL
    SELECT feed, 'out_of_scope', size - (SELECT count(*) FROM in_scope i WHERE i.feed = s.feed)
    FROM sizes s
)
FROM counts WHERE row_count > 0"""

RESPONSE_AUDIT = f"""
WITH responses AS (
    FROM ({DOCUMENTS}) WHERE feed IN ('cpi', 'fx')
), usable AS (
    SELECT feed, pull_id, (doc ->> '$[0].page')::BIGINT AS page,
           (doc ->> '$[0].pages')::BIGINT AS pages, (doc ->> '$[0].total')::BIGINT AS total,
           json_array_length(doc, '$[1]') AS records,
           row_number() OVER (
               PARTITION BY feed, pull_id, page ORDER BY fetched_at DESC, response_id DESC
           ) = 1 AS counts
    FROM responses
    WHERE json_type(doc, '$[0].page') LIKE '%BIGINT' AND json_type(doc, '$[0].pages') LIKE '%BIGINT'
      AND json_type(doc, '$[0].total') LIKE '%BIGINT' AND json_array_length(doc, '$[1]') > 0
), received AS (
    SELECT feed, pull_id, count(*) AS usable, max(pages) AS pages_announced,
           max(total) AS records_announced, count(*) FILTER (counts) AS page_count,
           sum(records) FILTER (counts) AS record_count
    FROM usable GROUP BY feed, pull_id
)
SELECT feed, pull_id, responses, responses - coalesce(usable, 0) AS unusable, pages_announced,
       records_announced, coalesce(page_count, 0) AS pages_received,
       coalesce(record_count, 0)::BIGINT AS records_received,
       coalesce(page_count = pages_announced AND record_count = records_announced, false)
           AS complete
FROM (SELECT feed, pull_id, count(*) AS responses FROM responses GROUP BY feed, pull_id)
LEFT JOIN received USING (feed, pull_id)"""

CODE_TRANSLATION = f"""
WITH seen AS (
    SELECT 'm49' AS scheme, ltrim({unquoted("area_code_m49")}, '0') AS code FROM food_prices
    UNION ALL SELECT 'iso2', upper({trimmed("ref_area")}) FROM house_prices
)
SELECT s.scheme, s.code, iso3,
       coalesce(name, CASE s.scheme WHEN 'm49' THEN s.code ELSE iso3 END) AS name, row_count
FROM (SELECT scheme, code, count(*) AS row_count FROM seen WHERE code <> '' GROUP BY ALL) s
LEFT JOIN country_codes c ON c.scheme = s.scheme
 AND s.code = CASE c.scheme WHEN 'm49' THEN ltrim(c.code, '0') ELSE c.code END
QUALIFY row_number() OVER (PARTITION BY s.scheme, s.code ORDER BY iso3, c.code) = 1"""

INCOMPLETE_YEARS = f"""
SELECT feed, area_code, year, count(DISTINCT period)::INT AS periods, expected,
       count(*) AS row_count
FROM (
    SELECT 'food' AS feed, ltrim(m49_code, '0') AS area_code, year, month AS period, 12 AS expected
    FROM ({FOOD_ROWS}) WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND value IS NOT NULL
    UNION ALL
    SELECT 'housing', area_code, year, time_period[7]::INT, 4 FROM ({HOUSE_ROWS})
    WHERE value IS NOT NULL AND regexp_full_match(time_period, '[0-9]{{4}}-Q[1-4]'))
WHERE area_code <> ''
GROUP BY feed, area_code, year, expected
HAVING periods < expected OR row_count > periods"""

NAME_CONFLICTS = """
WITH names AS (
    SELECT country_code, country_name, count(*) AS row_count
    FROM (FROM observations UNION ALL BY NAME SELECT DISTINCT * FROM revisions)
    WHERE country_code <> '' AND country_name <> '' GROUP BY country_code, country_name
)
SELECT names.*,
       row_number() OVER (PARTITION BY country_code ORDER BY row_count DESC, country_name) = 1
           AS most_frequent,
       country_name IS NOT DISTINCT FROM name AS is_listed
FROM names LEFT JOIN country_codes ON scheme = 'iso3' AND code = country_code
QUALIFY count(*) OVER (PARTITION BY country_code) > 1"""

WAGE_FEED_RECONCILIATION = f"""
SELECT country_code, year, primary_wage, gross_wage AS sector_wage,
       CASE WHEN primary_wage IS NULL THEN 'sector' WHEN gross_wage IS NULL THEN 'primary'
            ELSE 'both' END AS found_in,
       gross_wage / nullif(primary_wage, 0) AS ratio
FROM (
    SELECT country_code, year, avg(gross_wage) AS primary_wage
    FROM ({WAGE_PRIMARY_EXTRACT}) GROUP BY country_code, year)
FULL JOIN ({WAGE_SECTOR_EXTRACT}) USING (country_code, year)"""

FEED_DRIFT = f"""
SELECT country_code, indicator_type,
       count(*) FILTER (o.value IS NULL) AS added, count(*) FILTER (n.value IS NULL) AS removed,
       count(*) FILTER (abs(n.value - o.value) > 0.001 * abs(o.value)) AS revised,
       count(*) FILTER (abs(n.value - o.value) <= 0.001 * abs(o.value)) AS unchanged,
       max(abs(n.value - o.value) / abs(nullif(o.value, 0))) AS largest_change
FROM observations o FULL JOIN ({UNIFIED_FEEDS}) n USING (country_code, year, indicator_type)
GROUP BY ALL"""
