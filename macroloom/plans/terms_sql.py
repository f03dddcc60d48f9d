"""SQL expressions and subqueries shared by the DuckDB reference queries."""


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def unquoted(text: str) -> str:
    return f"""trim({trimmed(text)}, '''"')"""


def integer(text: str) -> str:
    clean = trimmed(text)
    return f"CASE WHEN regexp_full_match({clean}, '[+-]?[0-9]+') THEN try_cast({clean} AS INT) END"


def number(text: str) -> str:
    clean = trimmed(text)
    regex = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({clean} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({clean}, '{regex}') AND isfinite({value}) THEN {value} END"


def json_number(value: str) -> str:
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({value}) IN {numeric_types} THEN ({value})::DOUBLE END"


def round_half_up(value: str, decimals: int) -> str:
    """Build SQL that rounds a double's shortest decimal representation half-up, matching Spark."""
    decimal_value = f"try_cast(({value})::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({decimal_value}, {decimals})::VARCHAR::DOUBLE, {value})"


def index(amount: str, base: str) -> str:
    return round_half_up(f"{amount} / nullif({base}, 0) * 100", 2)


def to_usd(amount: str, rate: str) -> str:
    return round_half_up(f"{amount} / nullif({rate}, 0)", 4)


def restated(relation: str) -> str:
    """Build SQL adding ``amount`` (current currency), ``rounded_amount`` and ``events_applied``."""
    return f"""
    SELECT * EXCLUDE (factors), coalesce(len(factors), 0)::INT AS events_applied,
           CASE WHEN factors IS NULL THEN value ELSE {round_half_up("amount", 4)} END AS rounded_amount
    FROM (
        SELECT *, list_reduce(list_prepend(value, coalesce(factors, [])), lambda a, f: a / f)
                  AS amount
        FROM (
            SELECT r.*, [e.factor FOR e IN h.events IF e.switch_year > r.year] AS factors
            FROM {relation} r LEFT JOIN currency_history h
              ON h.country_code = r.country_code AND len(h.events) > 0
             AND r.indicator_type = 'monthly_wage'))"""


def convert_rates_to_euros(rates: str) -> str:
    """Build SQL adding a ``converted`` flag and ``rate``, restated in euros before adoption."""
    return f"""
    SELECT r.*, h.country_code IS NOT NULL AS converted,
           r.exchange_rate / coalesce(h.conversion, 1) AS rate
    FROM {rates} r LEFT JOIN currency_history h
      ON h.country_code = r.country_code AND r.year < h.adoption_year
     AND h.conversion IS NOT NULL"""


def rebased(relation: str) -> str:
    """Build SQL adding ``base`` (the series' 2016 value) and ``value_rebased``."""
    return f"""
    WITH series AS MATERIALIZED (FROM {relation})
    SELECT r.*, b.value AS base, {index("r.value", "b.value")} AS value_rebased
    FROM series r LEFT JOIN series b
      ON b.country_code = r.country_code AND b.indicator_type = r.indicator_type
     AND b.year = 2016"""


IN_RANGE = (
    "(year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)"
)

WAGES = f"""
SELECT country_code, year, value, amount AS wage
FROM ({restated("observations")}) WHERE indicator_type = 'monthly_wage'"""

DOLLAR_WAGES = f"""
SELECT country_code, year, wage / rate AS wage_usd, value / exchange_rate AS raw_usd
FROM ({WAGES}) JOIN ({convert_rates_to_euros("fx_rates")}) USING (country_code, year)
WHERE wage > 0 AND rate > 0"""

WAGES_AND_PRICES = f"""
SELECT country_code, year, indicator_type, wage, p.value AS price
FROM ({WAGES}) JOIN observations p USING (country_code, year)
WHERE wage > 0 AND p.value > 0"""

FOOD_ROWS = f"""
SELECT {trimmed("area_code")} AS area_code, coalesce({unquoted("area_code_m49")}, '') AS m49_code,
       area, coalesce({trimmed("area")}, '') AS area_name, coalesce({trimmed("item")}, '') AS item,
       {integer("month")} AS month, {integer("year")} AS year, {number("value")} AS value
FROM food_prices WHERE {trimmed("item_code")} = '23013'"""

SECTOR_ROWS = f"""
SELECT source, sex, classif1, classif2, coalesce({trimmed("ref_area")}, '') AS country_code,
       {integer("time")} AS year, {number("obs_value")} AS wage
FROM wage_sectors"""

SECTOR_RECORDS = f"""
FROM ({SECTOR_ROWS}) WHERE country_code <> '' AND year IS NOT NULL AND wage IS NOT NULL"""

HOUSE_ROWS = f"""
SELECT {trimmed("ref_area")} AS area_code, {trimmed("time_period")} AS time_period,
       try_cast(regexp_extract(time_period, '[0-9]{{4}}') AS INT) AS year,
       {number("obs_value")} AS value
FROM house_prices"""

IS_VALID = """coalesce(length(country_code) = 3, false) AND year IS NOT NULL AND value IS NOT NULL
    AND indicator_type IS NOT NULL AND source IS NOT NULL"""

VALID_REVISIONS = f"SELECT DISTINCT * FROM revisions WHERE {IS_VALID}"

VERSIONS = f"""
SELECT NULL::BIGINT AS revision_id, * FROM observations UNION ALL BY NAME {VALID_REVISIONS}"""

NEWEST_FIRST = "ORDER BY ingested_at DESC, revision_id DESC NULLS LAST"

CURRENT_VERSIONS = f"""
FROM ({VERSIONS})
QUALIFY row_number() OVER (PARTITION BY country_code, year, indicator_type {NEWEST_FIRST}) = 1"""
