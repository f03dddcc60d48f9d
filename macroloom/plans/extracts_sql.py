"""Reference DuckDB SQL for the extract jobs."""

from macroloom.plans.terms_sql import (
    FOOD_ROWS,
    HOUSE_ROWS,
    SECTOR_RECORDS,
    round_half_up,
    integer,
    json_number,
    number,
    trimmed,
)

DOCUMENTS = "SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM api_responses"

LATEST_PAGE_VALUES = f"""
WITH listed AS (
    SELECT feed, response_id, fetched_at, unnest(doc -> '$[1][*]') AS entry,
           generate_subscripts(doc -> '$[1][*]', 1) AS place
    FROM ({DOCUMENTS}) WHERE feed IN ('cpi', 'fx') AND json_type(doc, '$[1]') = 'ARRAY'
), typed AS (
    SELECT *, entry ->> 'countryiso3code' AS country_code,
           {integer("(entry ->> 'date')")} AS year, {json_number("entry -> 'value'")} AS value
    FROM listed
)
SELECT feed, country_code, year, value, response_id, fetched_at,
       coalesce(entry ->> '$.country.value', '') AS country_name,
       coalesce(entry ->> '$.indicator.id', '') AS indicator_id,
       coalesce(entry ->> '$.indicator.value', '') AS indicator_name
FROM typed
WHERE value IS NOT NULL AND country_code <> ''
  AND year BETWEEN CASE feed WHEN 'cpi' THEN 1980 ELSE 1960 END AND 2026
QUALIFY row_number() OVER (
    PARTITION BY feed, country_code, year ORDER BY fetched_at DESC, response_id DESC, place DESC
) = 1"""

CPI_EXTRACT = f"""
SELECT country_code, country_name, year, value, indicator_id, indicator_name
FROM ({LATEST_PAGE_VALUES}) WHERE feed = 'cpi'"""

FX_EXTRACT = f"""
SELECT country_code, country_name, year, value AS exchange_rate
FROM ({LATEST_PAGE_VALUES}) WHERE feed = 'fx'"""

FOOD_CPI_EXTRACT = f"""
SELECT m49_code, area_name, year, value, item AS indicator_name
FROM ({FOOD_ROWS}) WHERE year IS NOT NULL AND value IS NOT NULL"""

FOOD_CPI_ANNUAL = f"""
SELECT iso3 AS country_code, coalesce(min(nullif(area_name, '')), '') AS country_name, year,
       avg(value) AS value, count(*) AS row_count
FROM ({FOOD_CPI_EXTRACT}) JOIN (
    SELECT ltrim(code, '0') AS digits, min(iso3) AS iso3
    FROM country_codes WHERE scheme = 'm49' AND code <> '' GROUP BY 1
) ON digits = ltrim(m49_code, '0') AND m49_code <> ''
GROUP BY iso3, year"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n)'

WAGE_PRIMARY_EXTRACT = f"""
WITH files AS (
    SELECT file_id, regexp_extract_all(ltrim(body, chr(65279)) || chr(10), '{_CSV_FIELD_PATTERN}') AS cells
    FROM wage_files
), tokens AS (
    SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM files
), lined AS (
    SELECT file_id, place, regexp_extract(cell, '^{_CSV_FIELD_PATTERN}$', 1) AS field,
           count(*) FILTER (NOT ends_with(cell, ',')) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM tokens
), grid AS (
    SELECT file_id, line_no,
           row_number() OVER (PARTITION BY file_id, line_no ORDER BY place) AS column_no,
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS content
    FROM lined
), records AS (
    SELECT file_id,
           max(r.content) FILTER (h.content = 'ref_area') AS ref_area,
           max(r.content) FILTER (h.content = 'sex') AS sex,
           max(r.content) FILTER (h.content = 'classif1') AS classif1,
           max(r.content) FILTER (h.content = 'time') AS time,
           max(r.content) FILTER (h.content = 'obs_value') AS obs_value
    FROM grid r JOIN grid h USING (file_id, column_no)
    WHERE h.line_no = 0 AND r.line_no > 0 GROUP BY file_id, r.line_no
), typed AS (
    SELECT file_id, {trimmed("ref_area")} AS country_code, {integer("time")} AS year,
           {number("obs_value")} AS gross_wage
    FROM records WHERE sex = 'SEX_T' AND classif1 = 'CUR_TYPE_LCU'
)
FROM typed WHERE country_code <> '' AND year IS NOT NULL AND gross_wage IS NOT NULL"""

WAGE_SECTOR_EXTRACT = f"""
SELECT country_code, year, coalesce(total, (men + women) / 2) AS gross_wage,
       total IS NULL AS from_fallback
FROM (
    SELECT country_code, year, avg(wage) FILTER (sex = 'SEX_T') AS total,
           avg(wage) FILTER (sex = 'SEX_M') AS men, avg(wage) FILTER (sex = 'SEX_F') AS women
    FROM ({SECTOR_RECORDS}) WHERE classif1 = 'ECO_SECTOR_TOTAL' AND classif2 = 'CUR_TYPE_LCU'
    GROUP BY country_code, year)
WHERE total IS NOT NULL OR men + women IS NOT NULL"""

MONTHLY_WAGE_MERGE = f"""
SELECT country_code, year, avg(gross_wage) AS value, count(file_id) AS primary_rows,
       count(from_fallback) > 0 AS has_sector
FROM (FROM ({WAGE_PRIMARY_EXTRACT}) UNION ALL BY NAME FROM ({WAGE_SECTOR_EXTRACT}))
GROUP BY country_code, year"""

HOUSING_EXTRACT = f"""
SELECT iso3 AS country_code, min(coalesce(name, iso3)) AS country_name, year,
       {round_half_up("avg(value)", 2)} AS value
FROM ({HOUSE_ROWS}) JOIN country_codes ON scheme = 'iso2' AND code = area_code
WHERE value IS NOT NULL AND year BETWEEN 1980 AND 2027
GROUP BY iso3, year"""

ANNUAL_WAGE_EXTRACT = f"""
WITH documents AS (
    SELECT response_id, doc -> '$.data.dataSets[0].series' AS series,
           (doc -> '$.data.structures[*]')[
               coalesce((doc ->> '$.data.dataSets[0].structure')::INT, 0) + 1
           ] -> 'dimensions' AS dimensions
    FROM ({DOCUMENTS}) WHERE feed = 'annual_wage'
), lists AS (
    SELECT response_id, series, dimensions -> '$.series[*]' AS listed,
           dimensions -> '$.observation[0].values[*]' AS periods,
           list_position([d ->> 'id' FOR d IN listed], 'UNIT_MEASURE') AS unit_place,
           listed[unit_place] ->> '$.values[*].id' AS units,
           listed[list_position([d ->> 'id' FOR d IN listed], 'REF_AREA')] -> '$.values[*]' AS areas
    FROM documents
), chosen AS (
    SELECT response_id, periods, areas[string_split(s.key, ':')[1]::INT + 1] AS area,
           s.value -> 'observations' AS entries
    FROM lists, json_each(series) s
    WHERE list_position(units, 'USD_PPP') IS NULL
       OR units[string_split(s.key, ':')[unit_place]::INT + 1] = 'USD_PPP'
), entries AS (
    SELECT response_id, area, periods[o.key::INT + 1] ->> 'name' AS period,
           {json_number("CASE o.type WHEN 'ARRAY' THEN o.value -> 0 ELSE o.value END")} AS amount
    FROM chosen, json_each(entries) o WHERE area IS NOT NULL
)
SELECT response_id, coalesce(area ->> 'id', '') AS country_code,
       coalesce(area ->> 'name', '') AS country_name, try_cast(period AS INT) AS year,
       amount AS annual_wage_usd
FROM entries
WHERE amount IS NOT NULL AND regexp_full_match(period, '[0-9]+') AND try_cast(period AS INT) > 0"""

ANNUAL_VALUES = f"""
SELECT 'cpi' AS feed, country_code, year, value FROM ({CPI_EXTRACT})
UNION ALL SELECT 'fx', country_code, year, exchange_rate FROM ({FX_EXTRACT})
UNION ALL SELECT 'food_cpi', country_code, year, value FROM ({FOOD_CPI_ANNUAL})
UNION ALL SELECT 'monthly_wage', country_code, year, value FROM ({MONTHLY_WAGE_MERGE})
UNION ALL SELECT 'housing_price_index', country_code, year, value FROM ({HOUSING_EXTRACT})
UNION ALL SELECT 'annual_wage', country_code, year, avg(annual_wage_usd)
          FROM ({ANNUAL_WAGE_EXTRACT}) GROUP BY country_code, year"""
