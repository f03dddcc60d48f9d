"""DuckDB reference queries for the currency jobs."""

from macroloom.plans.terms_sql import (
    DOLLAR_WAGES,
    SECTOR_RECORDS,
    WAGES_AND_PRICES,
    to_usd,
    convert_rates_to_euros,
    restated,
)

REDENOMINATE_WAGES = f"""
SELECT country_code, year, indicator_type, value AS reported_value, rounded_amount AS value,
       events_applied
FROM ({restated("observations")})"""

EURO_RATE_CONVERSION = f"""
SELECT country_code, year, exchange_rate AS published_rate, rate AS exchange_rate, converted
FROM ({convert_rates_to_euros("fx_rates")})"""

USD_CONVERSION = f"""
SELECT country_code, year, indicator_type, value, exchange_rate,
       {to_usd("value", "exchange_rate")} AS value_usd
FROM observations LEFT JOIN fx_rates USING (country_code, year)"""

REDENOMINATION_FX_CHECK = """
WITH listed AS (
    SELECT country_code, generate_subscripts(events, 1)::INT AS event_no,
           unnest(events, recursive := true)
    FROM currency_history
), rates AS (FROM fx_rates WHERE exchange_rate > 0)
SELECT e.*, b.exchange_rate / a.exchange_rate AS rate_ratio,
       CASE WHEN rate_ratio IS NULL THEN 'unknown'
            WHEN abs(ln(rate_ratio) - ln(factor)) < abs(ln(rate_ratio)) THEN 'not_restated'
            ELSE 'restated' END AS verdict
FROM listed e
LEFT JOIN rates b ON b.country_code = e.country_code AND b.year = switch_year - 1
LEFT JOIN rates a ON a.country_code = e.country_code AND a.year = switch_year"""

USD_CONTINUITY_CHECK = f"""
WITH changes AS (
    SELECT country_code, 'redenomination' AS kind, unnest(events).switch_year AS change_year
    FROM currency_history
    UNION
    SELECT country_code, 'euro', adoption_year FROM currency_history WHERE adoption_year IS NOT NULL
), usable AS ({DOLLAR_WAGES})
SELECT c.*, b.year AS year_before, a.year AS year_after, a.raw_usd / b.raw_usd AS raw_ratio,
       a.wage_usd / b.wage_usd AS corrected_ratio
FROM changes c
ASOF LEFT JOIN usable b ON b.country_code = c.country_code AND change_year > b.year
ASOF LEFT JOIN usable a ON a.country_code = c.country_code AND change_year <= a.year"""

WAGE_BREAK_DETECTION = f"""
WITH usable AS (
    SELECT country_code, year, wage / price AS real_wage
    FROM ({WAGES_AND_PRICES}) WHERE indicator_type = 'cpi'
)
SELECT u.country_code, u.year, p.year AS previous_year, u.real_wage / p.real_wage AS real_ratio,
       CASE WHEN real_ratio < 1 THEN 'drop' ELSE 'jump' END AS direction
FROM usable u ASOF JOIN usable p ON p.country_code = u.country_code AND u.year > p.year
WHERE real_ratio <= 0.2 OR real_ratio >= 5"""

REDENOMINATION_PROPOSALS = f"""
WITH breaks AS ({WAGE_BREAK_DETECTION})
SELECT country_code, previous_year + 1 AS earliest_year, year AS latest_year,
       pow(10, round(-log10(real_ratio))) AS factor, real_ratio * factor AS remaining_ratio
FROM breaks d
WHERE direction = 'drop' AND NOT EXISTS (
    FROM breaks j WHERE j.country_code = d.country_code AND j.direction = 'jump'
     AND (j.year = d.previous_year OR j.previous_year = d.year))"""

IMPLIED_RATE_CHECK = f"""
WITH means AS (
    SELECT country_code, year, source, classif2, avg(wage) AS wage FROM ({SECTOR_RECORDS})
    WHERE classif1 = 'ECO_SECTOR_TOTAL' AND sex = 'SEX_T' AND source <> '' AND wage > 0
    GROUP BY ALL
), implied AS (
    SELECT country_code, year, 'monthly_wage' AS indicator_type, 1::DOUBLE AS value,
           count(*) AS surveys, geomean(l.wage / d.wage) AS implied_rate
    FROM means l JOIN means d USING (country_code, year, source)
    WHERE l.classif2 = 'CUR_TYPE_LCU' AND d.classif2 = 'CUR_TYPE_USD'
    GROUP BY country_code, year
)
SELECT country_code, year, surveys, implied_rate,
       CASE WHEN rate > 0 THEN rate / amount END AS applied_rate,
       applied_rate / implied_rate AS ratio, ratio BETWEEN 1 / 1.5 AND 1.5 AS agrees
FROM ({restated("implied")}) LEFT JOIN ({convert_rates_to_euros("fx_rates")}) USING (country_code, year)"""
