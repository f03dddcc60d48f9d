"""DuckDB reference queries for the pattern jobs that have exact results."""

from macroloom.plans.terms_sql import WAGES_AND_PRICES, round_half_up

CURRENCY_BLOCS = f"""
WITH RECURSIVE moves AS (
    SELECT a.country_code, a.year, {round_half_up("a.exchange_rate / b.exchange_rate", 6)} AS move
    FROM fx_rates a JOIN fx_rates b ON b.country_code = a.country_code AND b.year = a.year - 1
    WHERE a.exchange_rate > 0 AND b.exchange_rate > 0
), in_step AS (
    SELECT a.country_code AS one, b.country_code AS other, year
    FROM moves a JOIN moves b USING (year, move)
), links AS (
    SELECT DISTINCT one, other FROM in_step
    QUALIFY lag(year, 4) OVER (PARTITION BY one, other ORDER BY year) = year - 4
), reached(country_code, member) AS (
    SELECT DISTINCT country_code, country_code FROM fx_rates
    UNION
    SELECT country_code, other FROM reached JOIN links ON one = member
)
SELECT country_code, min(member) AS bloc, count(*) AS bloc_size FROM reached GROUP BY ALL"""

WAGE_PRICE_ELASTICITY = f"""
WITH usable AS (FROM ({WAGES_AND_PRICES}) WHERE indicator_type = 'cpi')
SELECT country_code, count(*)::INT AS points,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END
           AS r_squared
FROM (
    SELECT a.country_code, ln(a.price / b.price) AS x, ln(a.wage / b.wage) AS y
    FROM usable a JOIN usable b ON b.country_code = a.country_code AND b.year = a.year - 1)
GROUP BY country_code HAVING count(*) >= 3"""
