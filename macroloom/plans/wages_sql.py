"""DuckDB SQL equivalents of the wage comparison jobs."""

from macroloom.plans.extracts_sql import ANNUAL_WAGE_EXTRACT
from macroloom.plans.terms_sql import (
    DOLLAR_WAGES,
    SECTOR_RECORDS,
    WAGES,
    WAGES_AND_PRICES,
)

_SURVEY_ROWS = f"""
SELECT country_code, year, source AS survey, classif1 AS sector, sex, wage FROM ({SECTOR_RECORDS})
WHERE classif2 = 'CUR_TYPE_LCU' AND source <> '' AND classif1 <> '' AND wage > 0"""

REAL_WAGE_INDEX = f"""
WITH real_wages AS (
    SELECT country_code, year, indicator_type, wage / price AS real_wage FROM ({WAGES_AND_PRICES})
), indexed AS (
    SELECT country_code, r.year, indicator_type, r.real_wage / b.real_wage * 100 AS level
    FROM real_wages r JOIN real_wages b USING (country_code, indicator_type) WHERE b.year = 2016
)
SELECT country_code, year, wage, max(level) FILTER (indicator_type = 'cpi') AS vs_cpi,
       max(level) FILTER (indicator_type = 'food_cpi') AS vs_food,
       max(level) FILTER (indicator_type = 'housing_price_index') AS vs_housing
FROM ({WAGES}) LEFT JOIN indexed USING (country_code, year)
GROUP BY country_code, year, wage"""

HOUSING_AFFORDABILITY = f"""
SELECT *, row_number() OVER (ORDER BY yearly_ratio DESC, country_code) AS place
FROM (
    SELECT country_code, min(year) AS first_year, max(year) AS last_year,
           arg_max(price / wage, year) / arg_min(price / wage, year) AS total_ratio,
           pow(total_ratio, 1 / (last_year - first_year)) AS yearly_ratio
    FROM ({WAGES_AND_PRICES}) WHERE indicator_type = 'housing_price_index'
    GROUP BY country_code HAVING count(*) >= 2)"""

USD_WAGE_RANKING = f"""
SELECT year, country_code, wage_usd,
       row_number() OVER (PARTITION BY year ORDER BY wage_usd DESC, country_code) AS place,
       count(*) OVER (PARTITION BY year) AS countries,
       wage_usd / median(wage_usd) OVER (PARTITION BY year) AS ratio_to_median
FROM ({DOLLAR_WAGES})
WHERE country_code IN (
    SELECT country_code FROM observations WHERE indicator_type = 'monthly_wage'
    GROUP BY country_code HAVING count(*) >= 3)"""

GENDER_PAY_GAP = f"""
WITH means AS (
    SELECT country_code, year, sector, survey, sex, avg(wage) AS wage
    FROM ({_SURVEY_ROWS}) GROUP BY ALL
)
SELECT country_code, year, sector, count(*) AS surveys, avg(m.wage) AS male_wage,
       avg(f.wage) AS female_wage, avg(f.wage) / avg(m.wage) AS female_to_male
FROM means m JOIN means f USING (country_code, year, sector, survey)
WHERE m.sex = 'SEX_M' AND f.sex = 'SEX_F'
GROUP BY country_code, year, sector"""

SECTOR_WAGE_PREMIUM = f"""
WITH totals AS (FROM ({_SURVEY_ROWS}) WHERE sex = 'SEX_T')
SELECT country_code, year, survey, sector, wage, wage / national AS premium,
       rank() OVER (PARTITION BY country_code, year ORDER BY wage DESC) AS place
FROM (
    SELECT country_code, year, survey, sector, avg(wage) AS wage
    FROM totals WHERE sector <> 'ECO_SECTOR_TOTAL' GROUP BY ALL)
LEFT JOIN (
    SELECT country_code, year, avg(wage) AS national
    FROM totals WHERE sector = 'ECO_SECTOR_TOTAL' GROUP BY ALL
) USING (country_code, year)"""

WAGE_SOURCE_FALLBACK = f"""
WITH annual AS ({ANNUAL_WAGE_EXTRACT})
SELECT country_code, year, avg(annual_wage_usd) AS annual_wage_usd, 'annual_feed' AS origin
FROM annual GROUP BY country_code, year
UNION ALL
SELECT country_code, year, 12 * avg(wage), 'monthly_feed'
FROM ({SECTOR_RECORDS}) ANTI JOIN annual USING (country_code)
WHERE sex = 'SEX_T' AND classif1 = 'ECO_SECTOR_TOTAL' AND classif2 = 'CUR_TYPE_PPP' AND wage > 0
GROUP BY country_code, year"""

ANNUAL_WAGE_COVERAGE = f"""
SELECT country_code, count(*) AS records, count(DISTINCT year) AS distinct_years,
       min(year) AS first_year, max(year) AS last_year
FROM ({ANNUAL_WAGE_EXTRACT}) GROUP BY country_code"""

ANNUAL_WAGE_FIRST_YEARS = f"""
SELECT first_year, count(*) AS countries,
       array_to_string(list(country_code ORDER BY country_code)[:10], ', ') AS first_codes,
       count(*) > 10 AS has_more
FROM ({ANNUAL_WAGE_COVERAGE}) GROUP BY first_year"""
