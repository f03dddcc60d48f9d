"""DuckDB SQL for the expected output of the feed streams once all input has been processed."""

from macroloom.plans.extracts_sql import (
    FOOD_CPI_ANNUAL,
    LATEST_PAGE_VALUES,
    WAGE_SECTOR_EXTRACT,
)

STREAM_API_INGEST = f"""
SELECT feed, country_code, year, value, response_id, fetched_at FROM ({LATEST_PAGE_VALUES})"""

STREAM_FOOD_ANNUAL = (
    f"SELECT country_code, year, value, row_count FROM ({FOOD_CPI_ANNUAL})"
)

STREAM_SECTOR_WAGES = WAGE_SECTOR_EXTRACT
