"""Keys, names and defaults for the long-format indicator table."""

from datetime import UTC, datetime

KEY = ("country_code", "year", "indicator_type")
SERIES_KEY = ("country_code", "indicator_type")
COUNTRY_YEAR = ("country_code", "year")
FIGURE_COLUMNS = ("country_code", "country_name", "year", "value")
REQUIRED_COLUMNS = (
    "country_code",
    "year",
    "value",
    "indicator_type",
    "source",
    "ingested_at",
)

CPI = "cpi"
FOOD_CPI = "food_cpi"
MONTHLY_WAGE = "monthly_wage"
HOUSING = "housing_price_index"
INDICATORS = (CPI, FOOD_CPI, MONTHLY_WAGE, HOUSING)

# Indicator feeds are named after their indicator. These two additional feeds are not published.
FX_FEED = "fx"
ANNUAL_WAGE_FEED = "annual_wage"
RUN_FEEDS = (*INDICATORS, FX_FEED)
ALL_FEEDS = (*RUN_FEEDS, ANNUAL_WAGE_FEED)

# Display label and publisher of each indicator.
LABELS = {
    CPI: "CPI",
    FOOD_CPI: "Food CPI",
    HOUSING: "Housing Price Index",
    MONTHLY_WAGE: "Monthly Wage",
}
PUBLISHERS = {
    CPI: "worldbank",
    FOOD_CPI: "faostat",
    MONTHLY_WAGE: "ilostat",
    HOUSING: "bis",
}

CODE_LENGTH = 3
BASE_YEAR = 2016
MIN_WAGE_POINTS = 3
MAX_COMPARED_COUNTRIES = 8

# Jobs never read the system clock, so runs are reproducible. A scheduler passes its own timestamp.
RUN_TIME = datetime(2026, 3, 1, tzinfo=UTC)
RUN_YEAR = RUN_TIME.year
